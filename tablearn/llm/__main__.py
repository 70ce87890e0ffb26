"""``python -m tablearn.llm <job> [options]`` runs a corpus job. Omit the name to list the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from tablearn.cli import run_named_job
from tablearn.llm import jobs
from tablearn.llm.corpus import SCHEMAS

JOBS = {
    job.__name__: job
    for job in (
        jobs.deduplicated_lines,
        jobs.repeated_strings,
        jobs.near_duplicates,
        jobs.benchmark_overlap,
        jobs.toxicity_scores,
        jobs.license_matches,
        jobs.token_counts,
        jobs.source_mix,
        jobs.nearest_vectors,
        jobs.restored_revisits,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named by the first argument."""
    run_named_job("tablearn.llm", JOBS, [*SCHEMAS, "archives"], argv)


if __name__ == "__main__":
    main()
