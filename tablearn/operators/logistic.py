"""Elastic-net logistic regression that fits a whole parameter grid in a few shared passes.

Each pass sums the loss, gradient and Hessian of every unconverged model over all rows, and each
model then takes a proximal Newton step (Friedman, Hastie and Tibshirani, 2010). MLlib's
estimator would scan the data dozens of times for each parameter combination.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablearn.functions.sql import quoted
from tablearn.operators import elastic_net
from tablearn.operators.features import FeatureLayout, hot_slots
from tablearn.operators.linear_model import LinearModel, NotConverged, ElasticNetParams
from tablearn.operators.moments import Moments, weighted_gram
from tablearn.plans.batches import sum_over_batches
from tablearn.plans.lineage import cached

MAX_PASSES = 100
# A model has converged when a step's predicted relative decrease in the objective is below this.
TOLERANCE = 1e-6
# Finite substitute for the infinite log odds of a single-class training set.
_SATURATION_MARGIN = 40.0


def fit(
    df: DataFrame,
    label_col: str,
    moments: Moments,
    layout: FeatureLayout,
    param_grid: Sequence[ElasticNetParams],
) -> list[LinearModel]:
    """Fit one logistic regression model per parameter combination.

    Minimises log loss + penalty * (mix * sum|b| + (1 - mix) * sum(b^2) / 2), where b is a
    coefficient times its feature's standard deviation. Constant features get 0. Rows are weighted
    by ``copies``. The first step is computed from ``moments`` without scanning the data.
    """
    solvers = [_NewtonSolver(setting, moments, layout) for setting in param_grid]
    if not all(solver.finished for solver in solvers):
        with cached(_prepare_examples(df, label_col, layout)) as examples_df:
            _run_until_converged(examples_df, solvers, moments, len(layout.numbers))
    return [solver.model() for solver in solvers]


def _prepare_examples(
    df: DataFrame, label_col: str, layout: FeatureLayout
) -> DataFrame:
    """Select the training columns: numeric features, one-hot indices, label and row weight."""
    sizes = layout.block_sizes
    features = [
        *map(quoted, layout.numbers),
        *hot_slots(sizes, none=sum(sizes.values())),
    ]
    feature_exprs = [f"{feature} AS feature_{i}" for i, feature in enumerate(features)]
    return layout.encode(df).selectExpr(*feature_exprs, quoted(label_col), "copies")


def _run_until_converged(
    examples_df: DataFrame,
    solvers: Sequence[_NewtonSolver],
    moments: Moments,
    n_numeric: int,
) -> None:
    width = len(moments.mean)
    for _ in range(MAX_PASSES):
        active = [solver for solver in solvers if not solver.finished]
        if not active:
            return
        proposals = np.array([solver.proposal for solver in active])
        derivatives_fn = partial(
            _compute_derivatives, proposals, moments.mean[:n_numeric]
        )
        sums = sum_over_batches(
            examples_df, derivatives_fn, (len(active), width + 2, width)
        )
        for solver, means in zip(active, sums / moments.n_rows):
            solver.advance(loss=means[0, 0], gradient=means[1], hessian=means[2:])
    if not all(solver.finished for solver in solvers):
        raise NotConverged(
            f"logistic regression is not at its optimum after {MAX_PASSES} passes"
        )


def _compute_derivatives(
    proposals: np.ndarray, centre: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    """Return the batch's loss, gradient and Hessian for each proposal, stacked as rows."""
    *features, label, copies = (column.to_numpy() for column in batch.columns)
    dense = np.array(
        [np.ones(len(batch)), *(x - mean for x, mean in zip(features, centre))]
    )
    slots = [slot.astype(np.intp) for slot in features[len(centre) :]]
    n_dense, width = len(dense), proposals.shape[1]

    results = np.zeros((len(proposals), width + 2, width))
    for result, weights in zip(results, proposals):
        effects = np.append(weights[n_dense:], 0.0)
        margin = weights[:n_dense] @ dense + sum(effects[slot] for slot in slots)
        # Use the odds of the less likely class to avoid overflow.
        odds = np.exp(-np.abs(margin))
        probability = np.where(margin > 0, 1.0, odds) / (1 + odds)
        residual = copies * (probability - label)
        result[0, 0] = np.sum(
            copies * (margin.clip(min=0) + np.log1p(odds) - label * margin)
        )
        result[1, :n_dense] = dense @ residual
        result[1, n_dense:] = sum(
            np.bincount(slot, residual, len(effects))[:-1] for slot in slots
        )
        result[2:] = weighted_gram(
            dense, slots, copies * odds / (1 + odds) ** 2, width - n_dense
        )
    return results


class _NewtonSolver:
    """Proximal Newton solver for one parameter combination.

    Each iterate is [intercept, weights], defined on centred numeric features.
    """

    def __init__(
        self, setting: ElasticNetParams, moments: Moments, layout: FeatureLayout
    ):
        self._setting = setting
        self._layout = layout
        self._n_rows = moments.n_rows
        self._centre = moments.mean[: len(layout.numbers)]
        self._free = 1 + np.flatnonzero(moments.deviation[:-1])
        self._scale = moments.deviation[self._free - 1]
        self._objective = math.inf
        self._point = self.proposal = np.zeros(len(moments.mean))
        self.finished = True

        base_rate = moments.mean[-1] if moments.n_rows else 0.5
        if not 0 < base_rate < 1:
            self.proposal[0] = _SATURATION_MARGIN if base_rate else -_SATURATION_MARGIN
            return
        self.proposal[0] = math.log(base_rate / (1 - base_rate))
        if len(self._free):
            self._first_step(moments, base_rate)

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Accept the proposal and take a Newton step, or halve the step if the objective rose."""
        objective = loss + self._penalty(self.proposal)
        if objective > self._objective:
            self.proposal = (self._point + self.proposal) / 2
            return
        self._point, self._objective = self.proposal, objective
        self.proposal = self._newton_step(gradient, hessian)
        step = self.proposal - self._point
        expected = (
            loss
            + gradient @ step
            + step @ hessian @ step / 2
            + self._penalty(self.proposal)
        )
        self.finished = objective - expected < TOLERANCE * max(objective, 1e-3)

    def model(self) -> LinearModel:
        """Build a model from the latest proposal, adjusting the intercept for uncentred inputs."""
        weights = self.proposal[1:]
        intercept = float(
            self.proposal[0] - weights[: len(self._centre)] @ self._centre
        )
        return LinearModel(
            self._layout,
            self._setting,
            self._n_rows,
            intercept,
            tuple(weights.tolist()),
            True,
        )

    def _first_step(self, moments: Moments, base_rate: float) -> None:
        """Take the first step from the moments alone, as all rows start with equal probability."""
        n_numeric = len(self._centre)
        mean = np.concatenate([[1.0], np.zeros(n_numeric), moments.mean[n_numeric:-1]])
        gram = np.pad(moments.covariance[:-1, :-1], (1, 0)) + np.outer(mean, mean)
        self.advance(
            loss=-base_rate * math.log(base_rate)
            - (1 - base_rate) * math.log(1 - base_rate),
            gradient=np.concatenate([[0.0], -moments.covariance[:-1, -1]]),
            hessian=base_rate * (1 - base_rate) * gram,
        )

    def _newton_step(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        free, scale = self._free, self._scale
        # The intercept is not penalised, so eliminate it first and back-substitute afterwards.
        coupling = hessian[0, free] / hessian[0, 0]
        gram = hessian[np.ix_(free, free)] - np.outer(coupling, hessian[0, free])
        gram /= np.outer(scale, scale)
        reduced_grad = (gradient[free] - coupling * gradient[0]) / scale
        current = self._point[free] * scale
        solution = elastic_net.minimise(
            gram, gram @ current - reduced_grad, self._setting, current
        )
        point = self._point.copy()
        point[free] = solution / scale
        point[0] -= gradient[0] / hessian[0, 0] + coupling @ (point - self._point)[free]
        return point

    def _penalty(self, point: np.ndarray) -> float:
        penalty, l1_ratio = self._setting
        scaled = point[self._free] * self._scale
        return penalty * (
            l1_ratio * np.abs(scaled).sum() + (1 - l1_ratio) * scaled @ scaled / 2
        )
