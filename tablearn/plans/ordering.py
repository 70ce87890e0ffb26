"""Ranks, running totals and deterministic ordering without a single-partition sort."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import product

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tablearn.plans.bounded import collect_bounded, local_table
from tablearn.plans.lineage import materialize

MAX_SLICES = 1_000_000
ROWS_PER_PARTITION = 500_000
MIN_PARTITIONS = 8


def with_running_totals(
    df: DataFrame,
    value_cols: Sequence[str],
    order_by: Sequence[Column | str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<c>`` (current row included) and ``total_<c>`` for each integer column ``c``.

    A single shuffle range-partitions the rows into ordered slices. Each slice computes a local
    cumulative sum, offset by the total of the preceding slices, so only two numbers per slice and
    group are collected to the driver. ``keys`` must be non-null and define a few large groups;
    ``order_by`` must be unique within each group. Null values are treated as 0.
    """

    @F.arrow_udf("long")
    def cumulative_sum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        total = 0
        for values in batches:
            sums = pc.cumulative_sum_checked(
                values.cast(pa.int64()).fill_null(0), start=total
            )
            total = sums[-1] if len(sums) else total
            yield sums

    sums = {c: cumulative_sum.asNondeterministic()(c) for c in value_cols}
    return _apply_slice_offsets(df, sums, order_by, keys)


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    keys: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers within each group, in the given order, beginning at ``start``."""
    counter = {"_row": F.monotonically_increasing_id()}
    numbered = _apply_slice_offsets(
        df.withColumn("_row", F.lit(1)), counter, order_by, keys
    )
    return numbered.select(
        *df.columns, (F.col("running__row") + (start - 1)).alias(output_col)
    )


def repartition_deterministically(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Repartition and sort so that the layout depends only on the unique ``key`` and ``n_rows``.

    MLlib's random sampling depends on partitioning and row order. This makes it reproducible
    across input file layouts and clusters, and after the loss of an executor.
    """
    n_partitions = max(n_rows // ROWS_PER_PARTITION, MIN_PARTITIONS)
    return df.repartition(n_partitions, key).sortWithinPartitions(key)


def _apply_slice_offsets(
    df: DataFrame,
    sums: Mapping[str, Column],
    order_by: Sequence[Column | str],
    keys: Sequence[str],
) -> DataFrame:
    """Convert per-partition cumulative ``sums``, with any initial value, to per-group sums."""
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    local_cols = {f"_local_{c}": column for c, column in sums.items()}
    local_cols |= {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    # Range bounds are sampled, so materialize to ensure both reads see the same partitions.
    sliced = materialize(sorted_df.withColumns(local_cols))
    joined = sliced.join(
        F.broadcast(_compute_slice_offsets(sliced, list(sums), keys)), [*keys, "_slice"]
    )
    running_cols = {
        f"running_{c}": F.col(f"running_{c}") + F.col(f"_local_{c}") for c in sums
    }
    return joined.withColumns(running_cols).drop(*local_cols)


def _compute_slice_offsets(
    sliced: DataFrame, value_cols: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return the cumulative sum offsets and the group totals for each group and slice."""

    def summarize_slice(c: str) -> Column:
        value = F.coalesce(c, F.lit(0))
        start = F.min_by(F.col(f"_local_{c}") - value, "_place")
        return F.struct(F.sum(value).alias("sum"), start.alias("start")).alias(c)

    sums = sliced.groupBy(*keys, "_slice").agg(*map(summarize_slice, value_cols))
    totals: dict[tuple, Counter] = defaultdict(Counter)
    slice_offsets = []
    for row in (
        collect_bounded(sums, MAX_SLICES, "ordered slices")
        .sort_by("_slice")
        .to_pylist()
    ):
        group = tuple(row[key] for key in keys)
        offsets = [totals[group][c] - row[c]["start"] for c in value_cols]
        slice_offsets.append((group, row["_slice"], offsets))
        totals[group].update({c: row[c]["sum"] for c in value_cols})
    records = [
        (*group, slice_id, *col_offsets, *(totals[group][c] for c in value_cols))
        for group, slice_id, col_offsets in slice_offsets
    ]
    schema = StructType(sums.schema.fields[: len(keys) + 1])
    for prefix, col_name in product(("running", "total"), value_cols):
        schema.add(f"{prefix}_{col_name}", LongType())
    return local_table(sliced.sparkSession, records, schema)
