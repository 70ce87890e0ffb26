"""Top-k similarity search against a table of candidate vectors.

Tasks compute scores one matrix at a time and emit only the top matches as rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablearn.functions.sql import exprs
from tablearn.plans.batches import (
    flatten_lists,
    get_parent_indices,
    to_lists,
    to_matrix,
    with_batch_columns,
)
from tablearn.plans.bounded import TooLarge, collect_bounded
from tablearn.plans.lineage import materialize

# Candidates are broadcast to every task if their vectors have at most this many elements in total.
MAX_BROADCAST_NUMBERS = 4_000_000
ROWS_PER_SHARD = 200_000
_MAX_SCORES_PER_CHUNK = 1_000_000

Similarity = Callable[[np.ndarray, np.ndarray], np.ndarray]


def dot_products(vectors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the dot product of every vector-candidate pair, as used to score factor models."""
    return vectors @ candidates.T


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances.

    Uses differences rather than norms, so that a point midway between two centres ties exactly.
    """
    coordinates = np.ascontiguousarray(points.T)
    diffs = (coordinates - centre[:, None] for centre in centres)
    return np.array([np.einsum("ij,ij->j", diff, diff) for diff in diffs]).T


def closeness(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return negative squared distances, so that the nearest centre scores highest."""
    return -squared_distances(points, centres)


def find_top_matches(
    rows: DataFrame,
    candidates: DataFrame,
    *,
    key: str,
    vector: str,
    width: int,
    similarity: Similarity,
    count: int = 1,
    exclude: str | None = None,
) -> DataFrame:
    """Replace ``vector`` with each row's top ``count`` ``matches`` and their ``scores``.

    Matches are sorted by descending score, with ties broken by lowest id.

    ``candidates`` has two columns, an integer id and a vector of ``width`` doubles. ``key`` is the
    rows' unique bigint key, and ``exclude`` names an array column of ids to skip for each row.
    """
    candidates = candidates.toDF("id", "vector")
    block_size = max(MAX_BROADCAST_NUMBERS // width, 1)
    match_fn = partial(_match_batch, vector, exclude, similarity, count)
    try:
        collected = unpack_candidates(
            collect_bounded(candidates, block_size, "candidates")
        )
    except TooLarge:
        rows = materialize(rows)
        queries_df = rows.select(*filter(None, [key, vector, exclude]))
        matches_df = _match_in_blocks(
            queries_df, candidates, key, match_fn, count, block_size
        )
        return rows.drop(vector).join(matches_df, key)
    added_schema = "matches array<bigint>, scores array<double>"
    return with_batch_columns(
        rows, partial(match_fn, *collected), added_schema, drop=[vector]
    )


def cross_apply_blocks(
    rows: DataFrame,
    candidates: DataFrame,
    key: str,
    block_size: int,
    apply_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> tuple[DataFrame, int]:
    """Call ``apply_fn`` on every (row shard, candidate block) pair.

    Returns the combined results and the number of shards.
    """
    n_shards = max(math.ceil(rows.count() / ROWS_PER_SHARD), 1)
    n_blocks = math.ceil(candidates.count() / block_size)
    shards_df = rows.selectExpr(
        "*",
        f"int(pmod(xxhash64({key}), {n_shards})) AS shard",
        f"explode(sequence(0, {n_blocks - 1})) AS block",
    )
    blocks_df = candidates.selectExpr(
        "*",
        f"explode(sequence(0, {n_shards - 1})) AS shard",
        f"int(pmod(xxhash64(id), {n_blocks})) AS block",
    )
    cogrouped = shards_df.groupBy("shard", "block").cogroup(
        blocks_df.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(apply_fn, schema), n_shards


def unpack_candidates(candidates: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate ids in ascending order and their vectors as the rows of a matrix."""
    ordered = candidates.sort_by("id")
    return ordered["id"].to_numpy().astype(np.int64), to_matrix(ordered["vector"])


def iter_score_chunks(
    vector: str,
    exclude: str | None,
    similarity: Similarity,
    ids: np.ndarray,
    candidates: np.ndarray,
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row offset, score matrix) chunks of bounded size. Excluded candidates score -inf."""
    chunk_size = max(_MAX_SCORES_PER_CHUNK // max(len(ids), 1), 1)
    for start in range(0, len(rows) if len(ids) else 0, chunk_size):
        chunk = rows.slice(start, chunk_size)
        scores = similarity(to_matrix(chunk[vector]), candidates)
        if exclude:
            excluded_ids = flatten_lists(chunk[exclude])
            positions = np.searchsorted(ids, excluded_ids).clip(max=len(ids) - 1)
            found = ids[positions] == excluded_ids
            scores[get_parent_indices(chunk[exclude])[found], positions[found]] = (
                -np.inf
            )
        yield start, scores


def _match_in_blocks(
    rows: DataFrame,
    candidates: DataFrame,
    key: str,
    match_fn: Callable,
    count: int,
    block_size: int,
) -> DataFrame:
    """Score every row shard against every candidate block, then merge the per-block top matches."""

    def match_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        return pa.table(
            [shard[key], *match_fn(*unpack_candidates(block), shard)],
            [key, "matches", "scores"],
        )

    schema = f"{key} bigint, matches array<bigint>, scores array<double>"
    block_matches_df, _ = cross_apply_blocks(
        rows, candidates, key, block_size, match_block, schema
    )
    entries = "zip_with(scores, matches, (score, id) -> named_struct('cost', -score, 'id', id))"
    top_k_expr = (
        f"slice(sort_array(flatten(collect_list({entries}))), 1, {count}) AS best"
    )
    return (
        block_matches_df.groupBy(key)
        .agg(*exprs(top_k_expr))
        .selectExpr(
            key, "best.id AS matches", "transform(best, entry -> -entry.cost) AS scores"
        )
    )


def _match_batch(
    vector: str,
    exclude: str | None,
    similarity: Similarity,
    count: int,
    ids: np.ndarray,
    candidates: np.ndarray,
    rows: pa.RecordBatch | pa.Table,
) -> list[pa.Array]:
    matches = np.zeros((len(rows), count), dtype=np.int64)
    best_scores = np.full(matches.shape, -np.inf)
    for start, scores in iter_score_chunks(
        vector, exclude, similarity, ids, candidates, rows
    ):
        chunk = slice(start, start + len(scores))
        for rank in range(count):
            best_indices = np.arange(len(scores)), scores.argmax(axis=1)
            matches[chunk, rank] = ids[best_indices[1]]
            best_scores[chunk, rank] = scores[best_indices]
            scores[best_indices] = -np.inf
    found = best_scores > -np.inf
    return [to_lists(matches, found), to_lists(best_scores, found)]
