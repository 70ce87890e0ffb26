"""K-means on dense points, fitting several sets of initial centres at once.

MLlib's estimator does not accept initial centres and fits one k per run. Here each pass over the
data updates every set of centres, so a sweep over k takes as many passes as a single fit. The input
has ``point`` and ``copies`` columns: points are deduplicated and counted before the first pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablearn.functions.splits import SEED, hash_uniform
from tablearn.operators.matching import squared_distances
from tablearn.plans.batches import sum_over_batches, to_matrix, with_batch_columns

MAX_ITERATIONS = 20
SEED_DRAWS = 3
CANDIDATES_PER_DRAW = 64


@dataclass(frozen=True)
class Clustering:
    """Centres with each cluster's point count, coordinate sums and sum of squared distances."""

    centres: np.ndarray
    sizes: np.ndarray
    totals: np.ndarray
    costs: np.ndarray

    @classmethod
    def from_sums(cls, centres: np.ndarray, sums: np.ndarray) -> Clustering:
        """Build from one row per centre: point count, sum of squared distances, coordinate sums."""
        return cls(
            centres, sums[:, 0].round().astype(np.int64), sums[:, 2:], sums[:, 1]
        )

    @property
    def means(self) -> np.ndarray:
        """The mean of each cluster; an empty cluster keeps its current centre."""
        return self.means_with(np.zeros_like(self.sizes))

    def means_with(self, prior_counts: np.ndarray) -> np.ndarray:
        """Return running means, treating each centre as the mean of ``prior_counts`` points."""
        sizes = (self.sizes + prior_counts)[:, None]
        totals = self.totals + prior_counts[:, None] * self.centres
        return np.where(sizes > 0, totals / np.maximum(sizes, 1), self.centres)

    @property
    def gains(self) -> np.ndarray:
        """The cost reduction from moving each cluster's centre to its mean."""
        return self.sizes * np.square(self.means - self.centres).sum(axis=1)

    def has_settled(self, tolerance: float) -> bool:
        """Check convergence: whether the next relative cost reduction is at most ``tolerance``."""
        return self.gains.sum() <= tolerance * self.costs.sum()


def assign(points: DataFrame, centre_sets: Sequence[np.ndarray]) -> list[Clustering]:
    """Assign points to the nearest centre of each set in one pass; ties go to the lowest index."""

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        coordinates, weights = _unpack(batch)
        return np.vstack(
            [_cluster_sums(coordinates, weights, centres) for centres in centre_sets]
        )

    end_offsets = np.cumsum([len(centres) for centres in centre_sets])
    sums = sum_over_batches(
        points, aggregate_batch, (int(end_offsets[-1]), 2 + centre_sets[0].shape[1])
    )
    return list(
        map(Clustering.from_sums, centre_sets, np.split(sums, end_offsets[:-1]))
    )


def fit(
    points: DataFrame,
    initial_centres: Sequence[np.ndarray],
    iterations: int = MAX_ITERATIONS,
    tolerance: float = 0.0,
) -> list[Clustering]:
    """Run Lloyd's algorithm from each set of initial centres.

    Each fit stops early once its relative cost reduction is at most ``tolerance``.
    """
    clusterings = assign(points, initial_centres)
    for _ in range(iterations):
        unconverged = [
            i
            for i, clustering in enumerate(clusterings)
            if not clustering.has_settled(tolerance)
        ]
        if not unconverged:
            break
        for i, updated in zip(
            unconverged, assign(points, [clusterings[j].means for j in unconverged])
        ):
            clusterings[i] = updated
    return clusterings


def init_centres(
    points: DataFrame, k_values: Sequence[int], seed: int = SEED
) -> list[np.ndarray]:
    """Return initial centres for each k, capped at the number of distinct points.

    Uses k-means|| (Bahmani et al., 2012): candidates are sampled from all points by squared
    distance to earlier candidates, weighted by the number of points nearest to them, and clustered.
    Sampling uses a hash of the point, so the result does not depend on row order or partitioning.
    Returns an empty list if there are no points.
    """
    candidates = _sample_candidates(points.withColumn("distance", F.lit(1.0)), seed, 0)
    if not candidates:
        return []
    for step in range(1, SEED_DRAWS):
        compute_distances = partial(_nearest_candidate_distances, np.array(candidates))
        candidates += _sample_candidates(
            with_batch_columns(points, compute_distances, "distance double"), seed, step
        )
    [clustering] = assign(points, [np.array(candidates)])
    choose_centres = partial(
        _cluster_candidates, clustering.centres, clustering.sizes.astype(float)
    )
    return [choose_centres(k, np.random.default_rng([seed, k])) for k in k_values]


def compute_silhouette_scores(
    points: DataFrame, clusterings: Sequence[Clustering]
) -> list[float | None]:
    """Compute each clustering's mean silhouette score in one pass, using squared distances.

    The score is None with fewer than two non-empty clusters. A point's mean squared distance to a
    cluster is its squared distance to the cluster mean plus the cluster variance, so no pairwise
    distances are needed.
    """
    is_defined = [np.count_nonzero(clustering.sizes) > 1 for clustering in clusterings]

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        coordinates, weights = _unpack(batch)
        pairs = zip(clusterings, is_defined)
        return np.array(
            [
                weights @ _point_silhouettes(coordinates, c) if defined else 0.0
                for c, defined in pairs
            ]
        )

    sums = sum_over_batches(points, aggregate_batch, (len(clusterings),))
    return [
        float(s / c.sizes.sum()) if defined else None
        for s, c, defined in zip(sums, clusterings, is_defined)
    ]


def _sample_candidates(points: DataFrame, seed: int, step: int) -> list[list[float]]:
    """Draw a priority sample (Duffield et al., 2007) weighted by ``copies * distance``."""
    priority = F.expr(f"copies * distance / {hash_uniform(f'point, {step}', seed)}")
    ranked_df = points.where("distance > 0").orderBy(priority.desc(), "point")
    return [row.point for row in ranked_df.take(CANDIDATES_PER_DRAW)]


def _nearest_candidate_distances(
    candidates: np.ndarray, batch: pa.RecordBatch
) -> list[pa.Array]:
    return [pa.array(squared_distances(_unpack(batch)[0], candidates).min(axis=1))]


def _unpack(points: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return np.asfortranarray(to_matrix(points["point"])), points[
        "copies"
    ].to_numpy().astype(float)


def _cluster_sums(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Return one row per centre: point count, sum of squared distances, then coordinate sums."""
    distances = squared_distances(points, centres)
    assignments = distances.argmin(axis=1)
    terms = [1.0, distances.min(axis=1), *points.T]
    return np.array(
        [np.bincount(assignments, weights * term, len(centres)) for term in terms]
    ).T


def _cluster_candidates(
    candidates: np.ndarray, weights: np.ndarray, k: int, random: np.random.Generator
) -> np.ndarray:
    """Cluster the weighted candidates and return the centres.

    Uses k-means++ (Arthur and Vassilvitskii, 2007) followed by Lloyd's algorithm.
    """
    chosen_indices, sampling_weights = [], weights
    while len(chosen_indices) < k and sampling_weights.any():
        chosen_indices.append(
            random.choice(len(candidates), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(
            candidates, candidates[chosen_indices]
        ).min(axis=1)
    centres = candidates[chosen_indices]
    for _ in range(MAX_ITERATIONS):
        centres = Clustering.from_sums(
            centres, _cluster_sums(candidates, weights, centres)
        ).means
    return centres


def _point_silhouettes(points: np.ndarray, clustering: Clustering) -> np.ndarray:
    sizes = clustering.sizes
    assigned_indices = np.arange(len(points)), squared_distances(
        points, clustering.centres
    ).argmin(axis=1)
    variances = (clustering.costs - clustering.gains).clip(min=0) / np.maximum(sizes, 1)
    distances = squared_distances(points, clustering.means) + np.where(
        sizes > 0, variances, np.inf
    )
    n_other_members = sizes[assigned_indices[1]] - 1
    intra_dist = (
        distances[assigned_indices]
        * (n_other_members + 1)
        / np.maximum(n_other_members, 1)
    )
    distances[assigned_indices] = np.inf
    inter_dist = distances.min(axis=1)
    nonzero_mask = (n_other_members > 0) & (intra_dist != inter_dist)
    max_dist = np.maximum(intra_dist, inter_dist)
    return np.divide(
        inter_dist - intra_dist, max_dist, out=np.zeros(len(points)), where=nonzero_mask
    )
