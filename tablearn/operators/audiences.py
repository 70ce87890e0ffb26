"""Compute the top-k users for each item of a factor model.

To avoid shuffling users, each task scores its own users in matrix chunks and emits a partial top-k
list per item. A tree aggregation merges the lists. User-item pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablearn.functions.sql import exprs
from tablearn.operators.factor_model import FactorModel
from tablearn.operators.matching import (
    dot_products,
    cross_apply_blocks,
    iter_score_chunks,
    unpack_candidates,
)
from tablearn.plans.bounded import TooLarge, collect_bounded

# Each task receives all items if their factors and top-k lists total at most this many values.
MAX_NUMBERS_PER_TASK = 2_000_000
# Maximum number of users per item held in a single merge.
MAX_MERGED_USERS = 50_000
# Round scores to this many decimals so that users with equal factors tie across tasks.
DECIMALS = 6

_TOP_USERS_SCHEMA = "item_id bigint, n_candidates bigint, best array<struct<cost: double, user_id: bigint>>"


def get_top_users(model: FactorModel, count: int) -> DataFrame:
    """Return each item's top ``count`` ``user_ids`` and ``scores``, breaking ties by lowest id.

    Users who already rated the item are excluded; ``n_candidates`` counts the remaining users.
    An item rated by every user gets empty lists.
    """
    users = model.users.select("user_id", "item_ids", "factors")
    items = model.items.selectExpr("item_id AS id", "factors AS vector")
    block_size = max(MAX_NUMBERS_PER_TASK // (model.rank + count), 1)

    def score_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        return pa.table(
            _compute_partial_top_users(*unpack_candidates(block), count, [shard])
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _compute_partial_top_users(*collected_items, count, batches)

    try:
        collected_items = unpack_candidates(collect_bounded(items, block_size, "items"))
    except TooLarge:
        partials, n_partials = cross_apply_blocks(
            users, items, "user_id", block_size, score_shard, _TOP_USERS_SCHEMA
        )
    else:
        partials, n_partials = (
            users.mapInArrow(score_partition, _TOP_USERS_SCHEMA),
            users.rdd.getNumPartitions(),
        )
    return _merge_top_users(partials, n_partials, count).selectExpr(
        "item_id",
        "n_candidates",
        "best.user_id AS user_ids",
        "transform(best, entry -> -entry.cost) AS scores",
    )


def _merge_top_users(partials: DataFrame, n_partials: int, count: int) -> DataFrame:
    """Merge up to ``n_partials`` partial top-k lists per item into one by tree aggregation."""
    merge_exprs = exprs(
        "sum(n_candidates) AS n_candidates",
        f"slice(sort_array(flatten(collect_list(best))), 1, {count}) AS best",
    )
    fan_in = max(MAX_MERGED_USERS // count, 2)
    while n_partials > fan_in:
        n_partials = -(-n_partials // fan_in)
        partials = partials.groupBy(
            "item_id", *exprs(f"pmod(xxhash64(best), {n_partials})")
        ).agg(*merge_exprs)
    return partials.groupBy("item_id").agg(*merge_exprs)


def _compute_partial_top_users(
    item_ids: np.ndarray,
    item_factors: np.ndarray,
    count: int,
    user_batches: Iterable[pa.RecordBatch | pa.Table],
) -> pa.RecordBatch:
    top_users = _TopUsersAccumulator(len(item_ids), count)
    n_candidates = np.zeros(len(item_ids), dtype=np.int64)
    for batch in user_batches:
        user_ids = batch["user_id"].to_numpy()
        chunks = iter_score_chunks(
            "factors", "item_ids", dot_products, item_ids, item_factors, batch
        )
        for start, scores in chunks:
            n_candidates += (scores > -np.inf).sum(axis=0)
            top_users.offer(user_ids[start:], scores.round(DECIMALS))
    return pa.record_batch(
        {"item_id": item_ids, "n_candidates": n_candidates, "best": top_users.lists()}
    )


class _TopUsersAccumulator:
    """Running top-k users per item. Few new scores reach an item's threshold, so sorts are rare."""

    def __init__(self, n_items: int, count: int):
        self._count = count
        self._bars = np.full(n_items, np.finfo(float).min)
        self._entries = [(np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))]
        self._n_unsorted = 0

    def offer(self, user_ids: np.ndarray, scores: np.ndarray) -> None:
        """Add candidates from a score matrix with one row per user and one column per item."""
        rows, items = np.nonzero(scores >= self._bars)
        self._entries.append((items, -scores[rows, items], user_ids[rows]))
        self._n_unsorted += len(items)
        if self._n_unsorted > len(self._bars) * self._count:
            self._prune()

    def lists(self) -> pa.ListArray:
        """Return each item's top users in descending score order."""
        self._prune()
        [(items, costs, user_ids)] = self._entries
        offsets = np.searchsorted(items, np.arange(len(self._bars) + 1)).astype(
            np.int32
        )
        entries = pa.StructArray.from_arrays([costs, user_ids], ["cost", "user_id"])
        return pa.ListArray.from_arrays(offsets, entries)

    def _prune(self) -> None:
        items, costs, user_ids = map(np.concatenate, zip(*self._entries))
        order = np.lexsort((user_ids, costs, items))
        ranks = np.arange(len(order)) - np.searchsorted(items[order], items[order])
        top_idx = order[ranks < self._count]
        cutoff_idx = order[ranks == self._count - 1]
        self._bars[items[cutoff_idx]] = -costs[cutoff_idx]
        self._entries, self._n_unsorted = [
            (items[top_idx], costs[top_idx], user_ids[top_idx])
        ], 0
