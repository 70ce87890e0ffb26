"""Penalised least squares from moments. Cost scales with the feature count, not the row count."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablearn.operators import elastic_net
from tablearn.operators.features import FeatureLayout
from tablearn.operators.linear_model import LinearModel, ModelMetrics, ElasticNetParams
from tablearn.operators.moments import Moments, moment_aggregates
from tablearn.plans.batches import with_batch_columns


def fit(
    moments: Moments, layout: FeatureLayout, settings: Sequence[ElasticNetParams]
) -> list[LinearModel]:
    """For each setting, minimise MSE/2 + penalty * (mix * sum|b| + (1 - mix) * sum(b^2) / 2s).

    As in MLlib, b is a coefficient scaled by its feature's standard deviation and s is the label's
    standard deviation. Constant features get a coefficient of 0.
    """
    feature_stds = moments.deviation[:-1]
    label_std = moments.deviation[-1]
    nonconstant = np.flatnonzero(feature_stds * label_std)
    correlation = moments.correlation
    gram = correlation[np.ix_(nonconstant, nonconstant)]
    target = correlation[nonconstant, -1]

    # Warm-start each fit from the previous solution.
    solution = np.zeros(len(nonconstant))
    models = []
    for params in settings:
        weights = np.zeros(len(feature_stds))
        if len(nonconstant):
            scaled_params = ElasticNetParams(params.penalty / label_std, params.mix)
            solution = elastic_net.minimise(gram, target, scaled_params, solution)
            weights[nonconstant] = solution * label_std / feature_stds[nonconstant]
        intercept = float(moments.mean[-1] - weights @ moments.mean[:-1])
        models.append(
            LinearModel(
                layout, params, moments.n_rows, intercept, tuple(weights.tolist())
            )
        )
    return models


def score(model: LinearModel, moments: Moments) -> ModelMetrics:
    """Compute the model's RMSE and R^2 from moments, which must match the model's layout."""
    if not (moments.n_rows and model.n_rows):
        return ModelMetrics(moments.n_rows)
    residual_weights = np.array([*model.weights, -1.0])
    bias = model.intercept + residual_weights @ moments.mean
    mse = float(residual_weights @ moments.covariance @ residual_weights + bias**2)
    label_variance = float(moments.covariance[-1, -1])
    if mse < elastic_net.NUMERICAL_TOLERANCE * label_variance:
        mse = 0.0
    r2 = 1 - mse / label_variance if label_variance > 0 else None
    return ModelMetrics(moments.n_rows, math.sqrt(max(mse, 0.0)), r2)


def fit_per_group(
    df: DataFrame,
    by: Sequence[str],
    numbers: Sequence[str],
    label: str,
    min_rows: int = 1,
) -> DataFrame:
    """Fit ordinary least squares per group, for any number of groups of any size.

    Each group is aggregated to its moments map-side, so no task has to hold its rows. Returns the
    grouping keys with ``n_rows``, ``intercept``, ``weights``, ``r2`` and ``rmse``.
    """
    layout = FeatureLayout(tuple(numbers))
    columns = [*numbers, label]

    def fit_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        group_moments = [Moments.from_record(record) for record in batch.to_pylist()]
        models = [
            fit(moments, layout, [ElasticNetParams()])[0] for moments in group_moments
        ]
        scores = [
            score(model, moments) for model, moments in zip(models, group_moments)
        ]
        return [
            pa.array([model.intercept for model in models], pa.float64()),
            pa.array([model.weights for model in models], pa.list_(pa.float64())),
            pa.array([metrics.r2 for metrics in scores], pa.float64()),
            pa.array([metrics.rmse for metrics in scores], pa.float64()),
        ]

    moments_df = (
        df.groupBy(*by).agg(*moment_aggregates(columns)).where(f"n_rows >= {min_rows}")
    )
    result_schema = "intercept double, weights array<double>, r2 double, rmse double"
    return with_batch_columns(
        moments_df, fit_batch, result_schema, drop=("mean", "covariance")
    )
