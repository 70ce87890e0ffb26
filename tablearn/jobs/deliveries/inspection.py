"""Schema inference and data quality checks for delivered files before ingestion.

These jobs read the ``csv_lines`` table, whose path may also point to a directory of raw files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tablearn.functions.sql import exprs
from tablearn.jobs.deliveries.feeds import REQUIRED_FIELDS, parse_feed
from tablearn.operators.csv_checks import (
    check_against_headers,
    infer_schemas,
    matches_file_pattern,
)
from tablearn.sources.outputs import JobFolder
from tablearn.sources.tables import DataLocation, read_table


def csv_schema_inference(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Infer each feed's column names and types from its first header and all of its values."""
    return infer_schemas(_read_csv_lines(spark, data))


def csv_bad_line_quarantine(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Validate each delivered CSV file against its own header and return the malformed lines.

    Writes those lines to ``quarantine`` with their raw text unchanged.
    """
    quarantine_table = JobFolder(spark, "csv_bad_line_quarantine", output).table(
        "quarantine"
    )
    return (
        quarantine_table.replace(check_against_headers(_read_csv_lines(spark, data)))
        .read()
        .drop("raw_line")
    )


def delivery_acceptance_report(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count each feed's lines by validation outcome.

    Helps trace errors to a sender and column. ``outcome`` is 'accepted' or a rejection reason such
    as 'invalid_age', and ``first_line_id`` identifies an example line.
    """
    lines = read_table(spark, data, "csv_lines")
    columns = "folder", "line_id", "coalesce(reason, 'accepted') AS outcome"
    outcomes = [
        parse_feed(lines, feed).selectExpr(*columns) for feed in REQUIRED_FIELDS
    ]
    return (
        reduce(DataFrame.union, outcomes)
        .groupBy("folder", "outcome")
        .agg(*exprs("count(1) AS n_lines", "min(line_id) AS first_line_id"))
    )


def _read_csv_lines(spark: SparkSession, data: DataLocation) -> DataFrame:
    return read_table(spark, data, "csv_lines").where(matches_file_pattern("*.csv"))
