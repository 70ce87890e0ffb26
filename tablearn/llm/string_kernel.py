"""The gap-weighted subsequence kernel (Lodhi et al., 2002) and a Nyström SVM built on it.

Similarity is based on shared subsequences of ``SUBSEQUENCE_LENGTH`` characters. Each occurrence is
weighted by a factor of ``DECAY`` per skipped character, so an insertion or deletion weakens a match
without breaking it. Strings are padded with a boundary character at each end, and the kernel is
normalised.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from tablearn.llm.arrays import (
    flatten_code_points,
    start_offsets,
    run_start_mask,
    mix64,
)

SUBSEQUENCE_LENGTH = 3
DECAY = 0.7
MAX_SKIPPED = 3
# Subsequences are hashed to feature indices of this many bits.
FEATURE_BITS = 22
NEWTON_STEPS = 200

_SKIP_BITS = MAX_SKIPPED.bit_length()
_CHARACTERS_PER_BATCH = 20_000
_POINTS_PER_BATCH = 512


@dataclass(frozen=True)
class KernelMachine:
    """A classifier that scores ``bias`` plus a weighted sum of kernel values against landmarks.

    The sum is precomputed as one weight per subsequence, so scoring cost is independent of the
    number of landmark strings.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, strings: pa.Array) -> np.ndarray:
        """Return each string's decision value. Positive values indicate the positive class."""
        dense_weights = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
        dense_weights[self.features] = self.weights
        margins = np.full(len(strings), self.bias)
        for rows, starts, features, values in feature_vectors(strings):
            margins[rows] += np.add.reduceat(
                dense_weights.take(features) * values, starts
            )
        return margins


class NystroemMap:
    """A Nyström feature map over landmark strings. Its inner products approximate the kernel."""

    def __init__(self, landmarks: pa.Array):
        batches = list(feature_vectors(landmarks))
        self._features = np.unique(
            np.concatenate([features for _, _, features, _ in batches])
        )
        self._row_of = np.full(1 << FEATURE_BITS, len(self._features), dtype=np.int32)
        self._row_of[self._features] = np.arange(len(self._features))
        # Subsequences that appear in no landmark map to the last row, which stays zero.
        self._vectors = np.zeros(
            (len(self._features) + 1, len(landmarks)), dtype=np.float32
        )
        for rows, starts, features, values in batches:
            landmark_ids = np.repeat(rows, np.diff(starts, append=len(features)))
            self._vectors[self._row_of[features], landmark_ids] = values
        eigvals, eigvecs = np.linalg.eigh(self.kernel(landmarks).astype(float))
        above_tol = eigvals > 1e-4
        self._whitening = (eigvecs[:, above_tol] / np.sqrt(eigvals[above_tol])).astype(
            np.float32
        )

    def kernel(self, strings: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between the strings and the landmarks."""
        matrix = np.zeros((len(strings), self._vectors.shape[1]), dtype=np.float32)
        for rows, starts, features, values in feature_vectors(strings):
            feature_rows = self._row_of[features]
            for row, start, end in zip(rows, starts, [*starts[1:], None]):
                matrix[row] = values[start:end] @ self._vectors[feature_rows[start:end]]
        return matrix

    def fit(
        self, strings: pa.Array, labels: np.ndarray, costs: np.ndarray
    ) -> KernelMachine:
        """Fit an SVM to strings labelled +1 or -1, with per-sample misclassification costs."""
        points = np.empty((len(strings), self._whitening.shape[1]), dtype=np.float32)
        for rows in _split_into_batches(np.arange(len(strings)), _POINTS_PER_BATCH):
            points[rows] = self.kernel(strings.take(rows)) @ self._whitening
        coef, bias = fit_linear_svm(points, labels, costs)
        weights = self._vectors[:-1] @ (self._whitening @ coef).astype(np.float32)
        return KernelMachine(self._features, weights, bias)


def fit_linear_svm(
    points: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss by Newton's method. Return its weights and bias."""

    def margins(coef: np.ndarray) -> np.ndarray:
        return labels * (np.einsum("ij,j", points, coef[:-1]) + coef[-1])

    def objective(coef: np.ndarray) -> float:
        return coef @ coef + costs @ np.maximum(1 - margins(coef), 0) ** 2

    coef = np.zeros(points.shape[1] + 1)
    for _ in range(NEWTON_STEPS):
        hessian = np.eye(len(coef))
        rhs = np.zeros(len(coef))
        for rows in _split_into_batches(
            np.flatnonzero(margins(coef) < 1), _POINTS_PER_BATCH
        ):
            sqrt_costs = np.sqrt(costs[rows])
            scaled = np.column_stack([points[rows] * sqrt_costs[:, None], sqrt_costs])
            hessian += scaled.T @ scaled
            rhs += (labels[rows] * sqrt_costs) @ scaled
        step = np.linalg.solve(hessian, rhs) - coef
        prev_loss = objective(coef)
        while objective(coef + step) > prev_loss:
            step /= 2
        coef = coef + step
        if objective(coef) > prev_loss * (1 - 1e-9):
            return coef[:-1], float(coef[-1])
    raise ArithmeticError("the support vector machine did not converge")


def feature_vectors(strings: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield sparse L2-normalised subsequence vectors in batches of non-empty, equal-length strings.

    Each batch holds row indices, each vector's start offset, and the flattened features and values.
    """
    characters, lengths = flatten_code_points(strings)
    starts = start_offsets(lengths)
    for length in np.unique(lengths[lengths > 0]).tolist():
        for rows in _split_into_batches(
            np.flatnonzero(lengths == length), _CHARACTERS_PER_BATCH // length + 1
        ):
            matrix = characters.take(starts[rows, None] + np.arange(length))
            yield rows, *_subsequence_weights(np.pad(matrix, ((0, 0), (1, 1))))


def _split_into_batches(rows: np.ndarray, batch_size: int) -> list[np.ndarray]:
    return np.split(rows, range(batch_size, len(rows), batch_size))


def _subsequence_weights(
    code_points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    width = code_points.shape[1]
    shift = np.uint64(64 - FEATURE_BITS)
    position_hashes = [
        (mix64(code_points + np.uint64(n + 1 << 32)) >> shift).astype(np.uint32)
        << _SKIP_BITS
        for n in range(SUBSEQUENCE_LENGTH)
    ]
    occurrences = []
    for offsets in combinations(
        range(1, min(SUBSEQUENCE_LENGTH + MAX_SKIPPED, width)), SUBSEQUENCE_LENGTH - 1
    ):
        n_starts = width - offsets[-1]
        code = position_hashes[0][:, :n_starts] | offsets[-1] + 1 - SUBSEQUENCE_LENGTH
        for hashes, offset in zip(position_hashes[1:], offsets):
            code ^= hashes[:, offset : offset + n_starts]
        occurrences.append(code)
    codes = np.sort(np.hstack(occurrences), axis=1)

    features = codes.ravel() >> _SKIP_BITS
    is_run_start = run_start_mask(features)
    is_run_start[:: codes.shape[1]] = True
    decays = (DECAY ** np.arange(1 << _SKIP_BITS)).take(
        codes.ravel() & (1 << _SKIP_BITS) - 1
    )
    run_ids = is_run_start.cumsum() - 1
    values = np.bincount(run_ids, decays)
    starts = run_ids[:: codes.shape[1]]
    norms = np.sqrt(np.add.reduceat(values * values, starts))
    values /= np.repeat(norms, np.diff(starts, append=len(values)))
    return starts, features.compress(is_run_start), values.astype(np.float32)
