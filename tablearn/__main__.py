"""Entry point for ``python -m tablearn <job> [options]``. Lists the jobs if none is given."""

from __future__ import annotations

from collections.abc import Sequence

from tablearn.catalog import JOBS
from tablearn.cli import run_named_job
from tablearn.sources.schemas import SCHEMAS


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named by the first argument."""
    run_named_job("tablearn", JOBS, SCHEMAS, argv)


if __name__ == "__main__":
    main()
