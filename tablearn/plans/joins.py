"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablearn.functions.sql import quoted, estimate_row_bytes

MAX_BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 250_000
# There is no benefit in having more salts per key than a large cluster has cores.
MAX_SALTS = 20_000
# Only the most frequent keys are salted; the rest hold too small a fraction of rows to cause skew.
MAX_SALTED_KEYS = 100_000
_ROW_OVERHEAD_BYTES = 32


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table, using a broadcast join if it is small and a salted join otherwise.

    The size check scans the lookup an extra time, so materialize it if it is expensive to compute.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    merge: Sequence[Column] = (),
) -> DataFrame:
    """Run an inner or left shuffle join that spreads each hot key of ``df`` over several tasks.

    Only the lookup rows of hot keys are replicated. The salt is derived from the input partition
    ID, so even identical rows are distributed. The aggregates in ``merge`` reduce the lookup to one
    row per key without an extra shuffle.
    """
    key_hash = F.xxhash64(*map(quoted, on))
    hot_keys = F.broadcast(
        df.groupBy(key_hash.alias("_key"))
        .count()
        .where(f"count > {ROWS_PER_SALT}")
        .orderBy(F.desc("count"), "_key")
        .limit(MAX_SALTED_KEYS)
        .selectExpr(
            "_key", f"int(least(ceil(count / {ROWS_PER_SALT}), {MAX_SALTS})) AS _salts"
        )
    )

    def with_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = input_df.withColumn("_key", key_hash).join(hot_keys, "_key", "left")
        return joined_df.withColumn("_salt", F.expr(salt_expr)).drop("_key", "_salts")

    salted_df = with_salt(df, "pmod(spark_partition_id(), coalesce(_salts, 1))")
    replicated_df = with_salt(
        lookup_df, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    join_keys = [*on, "_salt"]
    replicated_df = (
        replicated_df.groupBy(*join_keys).agg(*merge) if merge else replicated_df
    )
    return salted_df.join(replicated_df, join_keys, how).drop("_salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is small enough to broadcast."""
    if df.isLocal():
        return True
    [(total_bytes,)] = df.selectExpr(
        f"sum({_ROW_OVERHEAD_BYTES} + {estimate_row_bytes(df.schema)})"
    ).collect()
    return (total_bytes or 0) <= MAX_BROADCAST_BYTES
