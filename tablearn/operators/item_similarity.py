"""Item-item similarity: Pearson correlation between columns of the user-item matrix."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablearn.functions.metrics import variance
from tablearn.functions.sql import exprs
from tablearn.operators.ratings import to_cells
from tablearn.plans.batches import flatten_lists, get_parent_indices
from tablearn.plans.joins import fits_broadcast
from tablearn.plans.lineage import materialize

# To bound matrix sizes, a block of users is halved until it has at most this many distinct items.
BLOCK_ITEMS = 1024
# 32 MB of ids and ratings, half of Spark's default post-shuffle partition size.
MULTIPLIED_CELLS_PER_TASK = 2_000_000


def find_related_items(histories: DataFrame, count: int) -> DataFrame:
    """Return each item's ``count`` most correlated items among those that share a user with it.

    Missing ratings are treated as 0, and items with zero variance are excluded. Column dot products
    are computed by matrix multiplication over blocks of users, so a long history is never exploded
    into one row per item pair. ``histories`` is scanned three times.
    """
    n_users, n_cells, max_history_length = histories.selectExpr(
        "count(1)",
        "coalesce(sum(size(item_ids)), 0)",
        "coalesce(max(size(item_ids)), 0)",
    ).first()
    # Coalesce small partitions, since every task shuffles its own partial sum for each item pair.
    n_cores = histories.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(math.ceil(n_cells / MULTIPLIED_CELLS_PER_TASK), n_cores)
    ratings_df = histories.select("item_ids", "ratings").coalesce(n_tasks)
    if max_history_length > BLOCK_ITEMS:
        ratings_df = _split_long_histories(ratings_df)
    # An item's variance has two parts: within its ratings, and between them and the implicit zeros.
    between_group_term = f"(1 - count(1) / {n_users}) * pow(avg(rating), 2)"
    sum_of_squares = f"count(1) * ({variance('rating')} + {between_group_term})"
    item_stats = materialize(
        to_cells(histories)
        .groupBy("item_id")
        .agg(*exprs("sum(rating) AS total", f"sqrt({sum_of_squares}) AS norm"))
        .where("norm > 0")
    )
    # With one row per item regardless of user count, this is usually small enough to broadcast.
    if fits_broadcast(item_stats):
        item_stats = F.broadcast(item_stats)
    symmetric_pairs = "stack(2, low, high, high, low) AS (item_id, related_item_id)"
    centred_product = f"product - total * related_total / {n_users}"
    pairs = (
        ratings_df.mapInArrow(
            _compute_column_products, "low long, high long, shared long, product double"
        )
        .groupBy("low", "high")
        .agg(*exprs("sum(shared) AS n_shared", "sum(product) AS product"))
        .selectExpr(symmetric_pairs, "n_shared", "product")
        .join(
            item_stats.toDF("related_item_id", "related_total", "related_norm"),
            "related_item_id",
        )
        .join(item_stats, "item_id")
        .selectExpr("*", f"({centred_product}) / (norm * related_norm) AS correlation")
    )
    # Round correlations to nine decimals so floating-point noise does not affect the ranking.
    rank_window = Window.partitionBy("item_id").orderBy(
        F.round("correlation", 9).desc(), "related_item_id"
    )
    return (
        pairs.withColumn("rank", F.row_number().over(rank_window))
        .where(f"rank <= {count}")
        .select("item_id", "rank", "related_item_id", "n_shared", "correlation")
    )


def _split_long_histories(histories: DataFrame) -> DataFrame:
    """Distribute long histories across tasks as suffixes starting every ``BLOCK_ITEMS`` items."""
    is_long = f"size(item_ids) > {BLOCK_ITEMS}"
    n_tasks = int(histories.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    suffixes = (
        histories.where(is_long)
        .selectExpr(
            "*", f"explode(sequence(1, size(item_ids), {BLOCK_ITEMS})) AS start"
        )
        .selectExpr(
            "slice(item_ids, start, size(item_ids)) AS item_ids",
            "slice(ratings, start, size(ratings)) AS ratings",
        )
        .repartition(n_tasks, "item_ids", "ratings")
    )
    return histories.where(f"NOT {is_long}").union(suffixes)


def _compute_column_products(
    blocks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute dot products of each block's first ``BLOCK_ITEMS`` columns with all later columns.

    Only a suffix of a long history has more columns than that, and the next suffix covers the rest.
    """
    for block in blocks:
        item_ids, item_indices = np.unique(
            flatten_lists(block["item_ids"]), return_inverse=True
        )
        if len(item_ids) > BLOCK_ITEMS and len(block) > 1:
            mid = len(block) // 2
            yield from _compute_column_products(
                iter([block.slice(0, mid), block.slice(mid)])
            )
            continue
        rated_mask, ratings = np.zeros((2, len(item_ids), len(block)))
        cell_indices = item_indices, get_parent_indices(block["item_ids"])
        rated_mask[cell_indices], ratings[cell_indices] = 1.0, flatten_lists(
            block["ratings"]
        )
        cooccurrences = np.triu(rated_mask[:BLOCK_ITEMS] @ rated_mask.T, 1)
        products = ratings[:BLOCK_ITEMS] @ ratings.T
        low, high = np.nonzero(cooccurrences)
        yield pa.record_batch(
            {
                "low": item_ids[low],
                "high": item_ids[high],
                "shared": cooccurrences[low, high].astype(np.int64),
                "product": products[low, high],
            }
        )
