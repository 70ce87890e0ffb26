"""Aggregate and reshape the user-item rating matrix (``user_id``, ``item_id``, ``rating``).

To limit skew, a hot user's duplicate ratings are merged map-side before any grouping by user. That
user then has at most one entry per item, regardless of their share of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablearn.functions.sql import exprs
from tablearn.plans.batches import flatten_lists, get_parent_indices
from tablearn.plans.bounded import collect_bounded
from tablearn.plans.ordering import with_row_number

# Neither Spark's planner nor Parquet footers scale beyond this many columns.
MAX_COLUMNS = 10_000
CELLS_PER_TASK = 250_000
# A user is a hot key if their ratings exceed this fraction of the total, or CELLS_PER_TASK.
HOT_USER_FRACTION = 0.01
# A sketch of this size finds every user with more than about 0.2% of the ratings.
SKETCHED_USERS = 2000

_MAX_CELLS_IN_MEMORY = 4_000_000


def merge_duplicate_ratings(ratings_df: DataFrame, by_user: bool = False) -> DataFrame:
    """Aggregate ratings into one cell per user and item, with ``n_ratings`` and mean ``rating``.

    With ``by_user``, the result is partitioned by user, so grouping or joining by user needs no
    further shuffle. This scans the ratings twice, or three times if there are hot users.
    """
    if by_user:
        return _merge_by_user(ratings_df)
    grouped = ratings_df.groupBy("user_id", "item_id")
    return grouped.agg(*exprs("count(1) AS n_ratings", "avg(rating) AS rating"))


def merge_rating_cells(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Merge two sets of rating cells, summing counts and taking the weighted mean rating."""
    grouped = left_df.unionByName(right_df).groupBy("user_id", "item_id")
    weighted_mean = "sum(n_ratings * rating) / sum(n_ratings) AS rating"
    return grouped.agg(*exprs("sum(n_ratings) AS n_ratings", weighted_mean))


def to_histories(
    cells_df: DataFrame,
    condition: str = "true",
    *aggregates: str,
    by_user: bool = False,
) -> DataFrame:
    """Return one row per user with sorted ``item_ids`` and matching ``counts`` and ``ratings``.

    Histories include only cells that satisfy ``condition``; extra ``aggregates`` use all cells.
    Set ``by_user`` if the input is already partitioned by user.
    """
    entries = (
        f"collect_list(struct(item_id, n_ratings, rating)) FILTER (WHERE {condition})"
    )
    # Cells are already distinct, so map-side aggregation would not reduce the shuffle size.
    partitioned_df = cells_df if by_user else cells_df.repartition("user_id")
    return (
        partitioned_df.groupBy("user_id")
        .agg(*exprs(f"sort_array({entries}) AS entries", *aggregates))
        .selectExpr(
            "* EXCEPT (entries)",
            "entries.item_id AS item_ids",
            "entries.n_ratings AS counts",
            "entries.rating AS ratings",
        )
    )


def to_cells(histories_df: DataFrame) -> DataFrame:
    """Explode histories into one row per user and item. Inverse of ``to_histories``."""
    entries = (
        "inline(arrays_zip(item_ids, counts, ratings)) AS (item_id, n_ratings, rating)"
    )
    return histories_df.selectExpr("user_id", entries)


def own_rating(item_expr: str) -> str:
    """Build an expression for an item's rating in the row's user history, or null if unrated."""
    return f"get(ratings, int(array_position(item_ids, {item_expr})) - 1)"


def get_rated_items(histories_df: DataFrame) -> DataFrame:
    """Return every distinct ``item_id`` with at least one rating."""
    return histories_df.selectExpr("explode(item_ids) AS item_id").distinct()


def pivot_ratings(histories_df: DataFrame) -> DataFrame:
    """Pivot to one row per user and one column per item in a single pass over the users.

    Unrated cells are null. Raises ``TooLarge`` for more than ``MAX_COLUMNS`` items.
    """
    items = np.sort(
        collect_bounded(get_rated_items(histories_df), MAX_COLUMNS, "items")["item_id"]
    )
    column_names = ["user_id", *map(str, items)]
    chunk_size = _MAX_CELLS_IN_MEMORY // len(column_names) + 1

    def pivot_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(chunk_size):
                cells = np.full((len(items), len(chunk)), np.nan)
                item_idx = np.searchsorted(items, flatten_lists(chunk["item_ids"]))
                cells[item_idx, get_parent_indices(chunk["item_ids"])] = flatten_lists(
                    chunk["ratings"]
                )
                columns = (pa.array(column, from_pandas=True) for column in cells)
                yield pa.record_batch([chunk["user_id"], *columns], column_names)

    schema = ", ".join(["user_id bigint", *(f"`{item}` double" for item in items)])
    return histories_df.select("user_id", "item_ids", "ratings").mapInArrow(
        pivot_batches, schema
    )


def build_dense_indexes(cells_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign contiguous zero-based indexes to users and items, ordered by id."""
    ids_df = cells_df.selectExpr(
        "stack(2, 'user', user_id, 'item', item_id) AS (side, id)"
    ).distinct()
    numbered_df = with_row_number(ids_df, "position", ["id"], ["side"])

    def select_index(side: str) -> DataFrame:
        side_df = numbered_df.where(f"side = '{side}'")
        return side_df.selectExpr(f"id AS {side}_id", f"int(position) AS {side}_index")

    return select_index("user"), select_index("item")


def get_most_popular_items(cells_df: DataFrame, count: int) -> DataFrame:
    """Return the items rated by the most users, breaking ties by id.

    The output columns are ``item_id``, ``n_viewers`` and ``mean_rating``.
    """
    item_stats_df = cells_df.groupBy("item_id").agg(
        *exprs(
            "count(1) AS n_viewers",
            "sum(n_ratings * rating) / sum(n_ratings) AS mean_rating",
        )
    )
    return item_stats_df.orderBy(F.desc("n_viewers"), "item_id").limit(count)


def _merge_by_user(ratings_df: DataFrame) -> DataFrame:
    """Merge duplicates after repartitioning by user, pre-aggregating only where they are frequent.

    The estimates affect only where aggregation happens, never the result.
    """
    n_ratings, n_cells, top_users = ratings_df.selectExpr(
        "count(1)",
        "approx_count_distinct(xxhash64(user_id, item_id))",
        f"approx_top_k(xxhash64(user_id), {SKETCHED_USERS}, {SKETCHED_USERS})",
    ).first()
    hot_keys = {
        key: n
        for key, n in top_users
        if n > min(HOT_USER_FRACTION * n_ratings, CELLS_PER_TASK)
    }
    n_partitions = _estimate_partition_count(ratings_df.sparkSession, n_cells)
    if n_ratings - sum(hot_keys.values()) > 2 * n_cells:
        # With this many duplicates, shuffling cells twice is cheaper than shuffling ratings once.
        return merge_duplicate_ratings(ratings_df).repartition(n_partitions, "user_id")
    if not hot_keys:
        return merge_duplicate_ratings(ratings_df.repartition(n_partitions, "user_id"))
    is_hot = F.xxhash64("user_id").isin(*hot_keys)
    non_hot_df = ratings_df.where(~is_hot).selectExpr(
        "user_id", "item_id", "1L AS n_ratings", "rating"
    )
    # Each cell of a hot user is already aggregated into one row, so the mean needs no weights.
    return (
        non_hot_df.unionByName(merge_duplicate_ratings(ratings_df.where(is_hot)))
        .repartition(n_partitions, "user_id")
        .groupBy("user_id", "item_id")
        .agg(*exprs("sum(n_ratings) AS n_ratings", "avg(rating) AS rating"))
    )


def _estimate_partition_count(spark: SparkSession, n_cells: int) -> int:
    """Estimate the partitions needed for each task to fit its partial and final hash aggregates.

    Capped at four times the session's shuffle partitions, which leaves enough room. More would only
    split the shuffle into blocks too small to compress.
    """
    n_partitions = max(
        math.ceil(n_cells / CELLS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return min(n_partitions, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
