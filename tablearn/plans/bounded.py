"""Collect small aggregates to the driver within size limits, and build DataFrames from local data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablearn.functions.sql import estimate_row_bytes

MAX_BYTES = 128 << 20

_IS_FIRST_ROW_IN_PARTITION = "monotonically_increasing_id() % shiftleft(1L, 33) = 0"


class TooLarge(ValueError):
    """Raised when a table to be held in a single process exceeds its size limit."""


def collect_bounded(rows: DataFrame, max_rows: int, what: str) -> pa.Table:
    """Collect all rows, or raise ``TooLarge`` above ``max_rows`` or ``MAX_BYTES``; never truncate."""
    limited_df = rows.limit(max_rows + 1)
    # Callers know the width of numeric and vector columns, but string length is unbounded.
    if has_strings := any(dtype == "string" for _, dtype in rows.dtypes):
        partition_bytes = f"sum({estimate_row_bytes(rows.schema)}) OVER (PARTITION BY spark_partition_id())"
        size_checked_df = limited_df.selectExpr(
            "*", f"{partition_bytes} <= {MAX_BYTES} AS _fits"
        )
        limited_df = size_checked_df.where(f"_fits OR {_IS_FIRST_ROW_IN_PARTITION}")
    table = limited_df.toArrow()
    if table.num_rows > max_rows:
        raise TooLarge(f"more than {max_rows:,} {what}")
    if has_strings and not table["_fits"].to_numpy().all():
        raise TooLarge(f"more than {MAX_BYTES:,} bytes of {what}")
    return table.select(rows.columns)


def local_table(
    spark: SparkSession, records: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of model parameters or metrics that Spark can read without Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )
