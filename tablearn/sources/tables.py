"""Locating, reading and validating a job's input tables."""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablearn.plans.concurrent import run_concurrently
from tablearn.sources.csv_files import read_csv_lines, read_csv_table
from tablearn.sources.files import Location, escape_glob
from tablearn.sources.schemas import (
    MALFORMED,
    SCHEMAS,
    InvalidInput,
    MissingTableError,
    enforce_schema,
)
from tablearn.sources.stored import StoredTable

# Either a directory containing each table as <name>.parquet, <name>.csv or a <name> subdirectory of
# such files, or a mapping from table name to path.
DataLocation = str | os.PathLike | Mapping[str, str]

FILES_PER_BATCH = 1000


def resolve_table_path(spark: SparkSession, data: DataLocation, table: str) -> str:
    """Return the table's path, or raise ``MissingTableError``."""
    if isinstance(data, Mapping):
        if table not in data:
            raise MissingTableError(f"{table}: no path was given")
        return str(data[table]).rstrip("/")
    for suffix in (".parquet", ".csv", ""):
        location = Location(spark, f"{data}/{table}{suffix}")
        if location.exists():
            return location.path
    raise MissingTableError(f"{table}: not found in {data}")


def read_table(
    spark: SparkSession,
    data: DataLocation,
    table: str,
    if_absent: Mapping[str, str] | None = None,
    keep_malformed: bool = False,
) -> DataFrame:
    """Read and validate an input table from Parquet or a ``StoredTable``, falling back to CSV.

    ``if_absent`` provides default expressions for optional columns missing from a CSV export.
    Malformed CSV lines are dropped by default. With ``keep_malformed`` they are kept as null rows
    flagged in the ``MALFORMED`` column, so that a ``RowValidator`` can reject and count them.
    """
    path = resolve_table_path(spark, data, table)
    if _is_parquet(spark, path):
        return enforce_schema(spark.read.parquet(path), table)
    if (stored_table := StoredTable(spark, path)).exists():
        return enforce_schema(stored_table.read(), table)
    if table == "csv_lines":
        return read_csv_lines(spark, path)
    parsed_df = read_csv_table(spark, path, table, if_absent or {})
    df = enforce_schema(parsed_df, table, SCHEMAS[table] | {MALFORMED: "boolean"})
    return df if keep_malformed else df.where(f"NOT {MALFORMED}").drop(MALFORMED)


def read_parquet_table(
    spark: SparkSession, data: DataLocation, table: str
) -> DataFrame:
    """Read a Parquet table or a ``StoredTable`` without schema validation."""
    path = resolve_table_path(spark, data, table)
    if _is_parquet(spark, path):
        return spark.read.parquet(path)
    if (stored_table := StoredTable(spark, path)).exists():
        return stored_table.read()
    raise InvalidInput(f"{table}: no Parquet files at {path}")


def read_tables(
    spark: SparkSession, data: DataLocation, *tables: str
) -> dict[str, DataFrame]:
    """Return validated tables keyed by name, listing their files concurrently."""
    reads = (partial(read_table, spark, data, table) for table in tables)
    return dict(zip(tables, run_concurrently(spark, *reads)))


def stream_table(spark: SparkSession, data: DataLocation, table: str) -> DataFrame:
    """Read and validate a Parquet table as a file stream, oldest files first.

    The stream uses a cloned session so that its configuration does not affect other queries.
    """
    path = resolve_table_path(spark, data, table)
    if not _is_parquet(spark, path):
        raise InvalidInput(f"{table}: streams read Parquet, but the table is at {path}")
    parent, sep, name = escape_glob(path).rpartition("/")
    stream_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    reader = stream_session.readStream.schema(spark.read.parquet(path).schema)
    reader = reader.option("maxFilesPerTrigger", FILES_PER_BATCH)
    # Using a glob lets the path be either a single file or a directory that receives new files.
    return enforce_schema(reader.parquet(f"{parent}{sep}{{{name}}}"), table)


def _is_parquet(spark: SparkSession, path: str) -> bool:
    return path.endswith(".parquet") or Location(spark, path).holds("*.parquet")
