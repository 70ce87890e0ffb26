"""Top-k inner product search for a block of queries within one bucket of integer vectors.

This follows LEMP (Teflioudi et al., 2015). To beat a query's current k-th score, a vector needs a
cosine similarity of at least that score divided by the product of their norms: the *local
threshold*. No vector can meet a threshold above 1. For a high threshold, the query's largest
coordinates restrict a candidate's coordinates to narrow intervals. Otherwise vectors are pruned by
norm only. Inner products are computed for the remaining candidates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablearn.llm.arrays import start_offsets
from tablearn.plans.batches import flatten_lists

VECTORS_AT_ONCE = 512
COORDINATE_PRUNING_MIN_COSINE = 0.8
FOCUS_COORDINATES = 4
# Below this fraction of candidate pairs, pairwise dot products are faster than a matrix product.
SPARSE_FRACTION = 0.02
# Bounds are computed in floating point and relaxed by this fraction of the product of the norms.
ROUNDING_TOLERANCE = 1e-10

_LONG = np.iinfo(np.int64)
_COMPONENTS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Vectors:
    """A batch of integer vectors with their ids and norms."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, width: int) -> Vectors:
        """Build from rows of ``id``, ``vector`` and ``norm``, zero-padding vectors to ``width``."""
        values = np.zeros((len(rows), width), dtype=np.int64)
        values[np.arange(width) < _vector_dims(rows)[:, None]] = flatten_lists(
            rows["vector"]
        )
        return cls(rows["id"].to_numpy(), values, rows["norm"].to_numpy())

    def __getitem__(self, index: np.ndarray | slice) -> Vectors:
        return Vectors(self.ids[index], self.values[index], self.norms[index])


def top_k_in_bucket(
    query_rows: pa.Table | pa.RecordBatch,
    floors: np.ndarray,
    bucket_rows: pa.Table,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find each query's top ``k`` vectors, excluding its own id and scores below its floor.

    Returns rows of (query index, vector id, score) and the updated score floors.
    """
    width = max(_vector_dims(rows).max(initial=1) for rows in (query_rows, bucket_rows))
    queries = Vectors.of(query_rows, width)
    bucket = Vectors.of(bucket_rows, width)
    bucket = bucket[np.lexsort((bucket.ids, -bucket.norms))]
    top_k = np.empty((0, 3), dtype=np.int64)
    floors, kth_ids = floors.copy(), np.full(len(floors), _LONG.max)
    for start in range(0, len(bucket.ids), VECTORS_AT_ONCE):
        vectors = bucket[start : start + VECTORS_AT_ONCE]
        upper_bounds = queries.norms * vectors.norms[0]
        min_scores = floors - ROUNDING_TOLERANCE * upper_bounds
        active_idx = np.flatnonzero(min_scores <= upper_bounds)
        if not len(active_idx):
            break
        query, vector = _candidates(
            queries[active_idx], min_scores[active_idx], kth_ids[active_idx], vectors, k
        )
        scores = _products(queries, active_idx[query], vectors, vector)
        top_k = np.vstack(
            [top_k, np.column_stack([active_idx[query], vectors.ids[vector], scores])]
        )
        top_k = top_k[top_k[:, 2] >= floors[top_k[:, 0]]]
        top_k = top_k[np.lexsort((top_k[:, 1], ~top_k[:, 2], top_k[:, 0]))]
        rank = (
            np.arange(1, len(top_k) + 1)
            - start_offsets(np.bincount(top_k[:, 0]))[top_k[:, 0]]
        )
        filled_idx, kth_ids[filled_idx], floors[filled_idx] = top_k[rank == k].T
        top_k = top_k[rank <= k]
    return top_k, floors


def _candidates(
    queries: Vectors,
    min_scores: np.ndarray,
    kth_ids: np.ndarray,
    vectors: Vectors,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs that may reach ``min_scores``. The largest-norm vector must come first."""
    upper_bounds = queries.norms * vectors.norms[0]
    is_candidate = queries.norms[:, None] * vectors.norms >= min_scores[:, None]
    is_candidate &= queries.ids[:, None] != vectors.ids
    prunable = np.flatnonzero(min_scores > COORDINATE_PRUNING_MIN_COSINE * upper_bounds)
    is_candidate[prunable] &= _within_angle(
        queries[prunable], min_scores[prunable] / upper_bounds[prunable], vectors
    )
    if is_candidate.mean() <= SPARSE_FRACTION:
        return np.nonzero(is_candidate)

    candidate_idx = np.flatnonzero(is_candidate.any(axis=0))
    approx_scores = (
        queries.values.astype(float) @ vectors.values[candidate_idx].astype(float).T
    )
    approx_scores = np.where(
        is_candidate[:, candidate_idx],
        approx_scores.clip(_LONG.min, _LONG.max),
        -np.inf,
    )
    # Scores are integers, and a vector only wins a tie if its id is smaller than the k-th result's.
    loses_ties = vectors.ids[candidate_idx] > kth_ids[:, None]
    is_candidate = is_candidate[:, candidate_idx] & (
        approx_scores >= min_scores[:, None] + loses_ties
    )
    if len(over_k := np.flatnonzero(is_candidate.sum(axis=1) > k)):
        kth_scores = (
            np.partition(approx_scores[over_k], -k, axis=1)[:, -k]
            - ROUNDING_TOLERANCE * upper_bounds[over_k]
        )
        is_candidate[over_k] &= approx_scores[over_k] >= kth_scores[:, None]
    query, vector = np.nonzero(is_candidate)
    return query, candidate_idx[vector]


def _within_angle(
    queries: Vectors, min_cosines: np.ndarray, vectors: Vectors
) -> np.ndarray:
    """Return a mask of the pairs that pass coordinate-based pruning.

    The angle between two vectors is at least the difference between their angles to any one axis.
    """
    directions = (vectors.values / np.maximum(vectors.norms, 1)[:, None]).T
    max_angle = np.arccos(min_cosines.clip(max=1)) + np.sqrt(ROUNDING_TOLERANCE)
    is_within = np.ones((len(min_cosines), len(vectors.ids)), dtype=bool)
    for axis in np.argsort(-np.abs(queries.values), axis=1).T[:FOCUS_COORDINATES]:
        axis_cosine = queries.values[np.arange(len(axis)), axis] / queries.norms
        angle = np.arccos(axis_cosine.clip(-1, 1))
        low, high = (
            np.cos((angle + delta).clip(0, np.pi))[:, None]
            for delta in (max_angle, -max_angle)
        )
        is_within &= (directions[axis] >= low - ROUNDING_TOLERANCE) & (
            directions[axis] <= high + ROUNDING_TOLERANCE
        )
    return is_within


def _products(
    queries: Vectors, query: np.ndarray, vectors: Vectors, vector: np.ndarray
):
    """Compute exact inner products for the given index pairs, clamped to the int64 range."""
    scores = np.empty(len(query), dtype=np.int64)
    batch_size = _COMPONENTS_PER_BATCH // queries.values.shape[1] + 1
    for start in range(0, len(query), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.vecdot(
            queries.values[query[batch]], vectors.values[vector[batch]]
        )
    for pair in np.flatnonzero(
        queries.norms[query] * vectors.norms[vector] > _LONG.max / 2
    ):
        exact_score = (
            queries.values[query[pair]].astype(object)
            @ vectors.values[vector[pair]].tolist()
        )
        scores[pair] = min(max(exact_score, _LONG.min), _LONG.max)
    return scores


def _vector_dims(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_value_length(rows["vector"]).to_numpy()
