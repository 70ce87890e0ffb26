"""Command-line interface shared by all jobs."""

from __future__ import annotations

import argparse
import datetime
import inspect
import logging
import sys
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablearn.operators.linear_model import NotConverged
from tablearn.plans.bounded import TooLarge
from tablearn.sources.outputs import JobFolder
from tablearn.sources.schemas import InvalidInput

Job = Callable[..., DataFrame]

# The master, resources and shared directory are configured through spark-submit.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let Spark clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile methods above this size, such as the parser for a wide feed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_STANDARD_PARAMETERS = ("spark", "data", "output")
_PARSERS = {type(None): str, datetime.date: datetime.date.fromisoformat}


def summary(job: Job) -> str:
    """Return the first paragraph of the job's docstring as a single line."""
    return " ".join(inspect.getdoc(job).split("\n\n")[0].split())


def run_named_job(
    module: str,
    jobs: Mapping[str, Job],
    tables: Iterable[str],
    argv: Sequence[str] | None = None,
) -> None:
    """Run the job named by the first argument, or list the available jobs."""
    name, *options = (sys.argv[1:] if argv is None else argv) or ["--help"]
    if name in jobs:
        run_job(jobs[name], tables, options)
    elif name in ("-h", "--help"):
        print(f"usage: python -m {module} <job> [--help] [options]\n")
        for job_name, job in jobs.items():
            print(f"{job_name}\n    {summary(job)}")
    else:
        sys.exit(f"no job is called {name}; python -m {module} --help lists them")


def run_job(job: Job, tables: Iterable[str], argv: Sequence[str] | None = None) -> None:
    """Run a job on the named input tables, write its result and print all output tables."""
    tables = list(tables)
    parser = _build_parser(job, tables)
    options = vars(parser.parse_args(argv))
    paths = {table: options[table] for table in tables if options[table]}
    if bool(paths) == bool(options["data"]):
        parser.error("give either --data or the path of each input table")

    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tablearn").setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName(job.__name__)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    folder = JobFolder(spark, job.__name__, options["output"])
    arguments = options | {
        "spark": spark,
        "data": paths or options["data"],
        "output": folder.path,
    }
    try:
        result = job(
            **{name: arguments[name] for name in inspect.signature(job).parameters}
        )
    except InvalidInput as error:
        parser.exit(2, f"{parser.prog}: invalid input: {error}\n")
    except TooLarge as error:
        parser.exit(3, f"{parser.prog}: too large for this job: {error}\n")
    except NotConverged as error:
        parser.exit(4, f"{parser.prog}: no model: {error}\n")
    if not options["skip_result"]:
        folder.publish(result=result)
    _print_tables(folder, options["show"])


def _print_tables(folder: JobFolder, n_rows: int) -> None:
    for name in folder.table_names():
        print(f"{name} ({folder.path}/{name})")
        if n_rows:
            folder.table(name).read().show(n_rows, truncate=False)


def _build_parser(job: Job, tables: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=job.__name__,
        usage="%(prog)s (--data FOLDER | --<table> PATH ...) [options]",
        description=inspect.getdoc(job),
        formatter_class=argparse.RawDescriptionHelpFormatter,
        allow_abbrev=False,
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if name not in _STANDARD_PARAMETERS:
            _add_option(parser, name, parameter.default)

    inputs = parser.add_argument_group(
        "input", "A PATH is *.parquet, a CSV file or a CSV folder."
    )
    inputs.add_argument(
        "--data", metavar="FOLDER", help="a folder that holds the tables by name"
    )
    for table in tables:
        inputs.add_argument(_to_flag(table), metavar="PATH")

    outputs = parser.add_argument_group("output")
    outputs.add_argument(
        "--output", metavar="FOLDER", help="default: new, in spark.checkpoint.dir"
    )
    outputs.add_argument(
        "--show", metavar="N", type=int, default=20, help="rows printed per table"
    )
    outputs.add_argument(
        "--skip-result", action="store_true", help="store only the other tables"
    )
    return parser


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    """Add a CLI option for a job parameter, inferring its type from the default value."""
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        kwargs = {"type": type(default[0]), "nargs": "+"}
    else:
        kwargs = {"type": _PARSERS.get(type(default), type(default))}
    parser.add_argument(
        _to_flag(name), default=default, help="default: %(default)s", **kwargs
    )


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
