"""Test helpers for building input tables and comparing results."""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tablearn.catalog import get_reference_sql
from tablearn.cli import Job
from tablearn.sources.schemas import SCHEMAS
from tablearn.sources.stored import StoredTable

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float32()),
}


def arrow_table(name: str, rows: pa.Table | Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table for the named input from rows given as sequences or mappings."""
    if isinstance(rows, pa.Table):
        return rows
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[name].items()]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


class Tables:
    """A directory of Parquet input tables."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)

    def add(self, name: str, rows: pa.Table | Iterable[Sequence | Mapping]) -> Tables:
        """Append a part file with a later modification time than the table's existing files."""
        table_dir = self.folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_dir.iterdir()))
        file = table_dir / f"part-{part_number:03d}.parquet"
        pq.write_table(arrow_table(name, rows), file)
        os.utime(file, (1_700_000_000 + part_number,) * 2)
        return self

    def arrow(self, name: str) -> pa.Table:
        return pq.read_table(self.folder / f"{name}.parquet")

    def sql(self, query: str) -> pa.Table:
        """Run a DuckDB query against the tables and return an Arrow table."""
        with duckdb.connect() as connection:
            for table in self.folder.glob("*.parquet"):
                files = table / "*.parquet" if table.is_dir() else table
                connection.execute(
                    f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'"
                )
            return pa.table(connection.sql(query).arrow())

    def frame(self, query: str) -> pd.DataFrame:
        return self.sql(query).to_pandas()


def frame(df: DataFrame, *sort_by: str) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, sorted by the given columns."""
    return df.toArrow().to_pandas().sort_values(list(sort_by), ignore_index=True)


def read_stored_table(
    spark: SparkSession, output: str, name: str, *sort_by: str
) -> pd.DataFrame:
    """Read a job's output table into pandas, sorted by the given columns."""
    return frame(StoredTable(spark, f"{output}/{name}").read(), *sort_by)


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic order that tolerates floating-point noise."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, (float, list))
        ]
        return exact_values, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows are equal, ignoring order and comparing floats within the tolerance."""

    def values_match(a, b) -> bool:
        if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
            return len(a) == len(b) and all(map(values_match, a, b))
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert values_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(
    spark: SparkSession, job: Job, tables: Tables, *args: str
) -> None:
    """Assert that the job returns the same columns and rows as its reference SQL query."""
    actual = job(spark, tables.path, *args)
    expected = tables.sql(get_reference_sql(job))
    assert actual.columns == expected.column_names
    assert_rows(actual, expected)


def assert_split_proportions(df: pd.DataFrame, key: str, **proportions: float) -> None:
    """Assert that each key is in one split (``role``) and splits roughly match the proportions."""
    roles = df[[key, "role"]].drop_duplicates()
    assert roles[key].is_unique
    for role, proportion in proportions.items():
        assert abs((roles["role"] == role).mean() - proportion) <= 3 / math.sqrt(
            len(roles)
        )


def bucket(key: object) -> int:
    return int(hashlib.md5(str(key).encode()).hexdigest()[:8], 16) % 10


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def simulate_executor_loss_after_actions(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Simulate executor loss by dropping cached blocks and shuffle output after each action."""

    def drop_cached_blocks_and_shuffle_output():
        context = spark.sparkContext._jsc
        for rdd_id in context.getPersistentRDDs():
            context.env().blockManager().master().removeRdd(rdd_id, True)
        context.env().mapOutputTracker().removeOutputsOnExecutor(
            context.env().executorId()
        )

    def with_executor_loss(action):
        def wrapper(df, *args):
            result = action(df, *args)
            drop_cached_blocks_and_shuffle_output()
            return result

        return wrapper

    dataframe_cls = type(spark.range(1))
    for action in ("checkpoint", "collect", "count", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, action, with_executor_loss(getattr(dataframe_cls, action))
        )
