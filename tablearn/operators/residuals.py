"""Standardized prediction residuals (z-scores) from a fixed-effects least-squares model.

The model has a slope per numeric feature and an intercept per level of one categorical feature.
Slopes come from the within-group scatter matrix, and a row's leverage from its distance to its group
mean. The model is therefore a table with one row per level, and no matrix grows with cardinality.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from tablearn.functions.sql import array_of, double_array, nullable_double, quoted
from tablearn.operators.elastic_net import NUMERICAL_TOLERANCE
from tablearn.operators.moments import from_upper_triangle, moment_aggregates
from tablearn.plans.joins import lookup_join
from tablearn.plans.lineage import materialize


def fit_fixed_effects(
    df: DataFrame, numeric_cols: Sequence[str], group_col: str, label_col: str
) -> DataFrame:
    """Fit ordinary least squares and return one row per group. The input must not contain nulls.

    Each row holds the group's ``n_rows`` and the ``mean`` of the numeric features and the label. All
    groups share the ``slopes``, the features' ``inverse_scatter`` and the residual standard error
    ``sigma``, which is null if features are collinear, there are too few rows or the fit is perfect.
    """
    n_cols = len(numeric_cols) + 1
    group_stats_df = materialize(
        df.groupBy(quoted(group_col)).agg(
            *moment_aggregates([*numeric_cols, label_col])
        )
    )
    scatter_exprs = (
        f"coalesce(sum(n_rows * covariance[{i}]), 0)"
        for i in range(math.comb(n_cols + 1, 2))
    )
    within_dof, upper_triangle = group_stats_df.selectExpr(
        "coalesce(sum(n_rows - 1), 0)", array_of(scatter_exprs)
    ).first()
    scatter = from_upper_triangle(np.array(upper_triangle), n_cols)
    slopes, inverse_scatter, sigma = _solve(scatter, within_dof - len(numeric_cols))
    return group_stats_df.selectExpr(
        "* EXCEPT (covariance)",
        f"{double_array(slopes)} AS slopes",
        f"{double_array(inverse_scatter.ravel())} AS inverse_scatter",
        f"{nullable_double(sigma)} AS sigma",
    )


def with_z_scores(
    df: DataFrame,
    model_df: DataFrame,
    numeric_cols: Sequence[str],
    group_col: str,
    label_col: str,
) -> DataFrame:
    """Add ``prediction`` and ``z`` = (label - prediction) / (sigma * sqrt(1 + leverage)).

    Both are null if the row has a null feature or an unseen category, or if ``sigma`` is null.
    """
    n_features = len(numeric_cols)
    deviations = [
        f"({quoted(name)} - _model.mean[{i}])" for i, name in enumerate(numeric_cols)
    ]
    effects = " + ".join(
        f"_model.slopes[{i}] * {deviation}" for i, deviation in enumerate(deviations)
    )
    distance = " + ".join(
        f"_model.inverse_scatter[{i}] * {left} * {right}"
        for i, (left, right) in enumerate(product(deviations, repeat=2))
    )
    prediction = f"(_model.mean[{n_features}] + {effects})"
    leverage = f"1 / _model.n_rows + {distance}"
    lookup_df = model_df.where("sigma IS NOT NULL").selectExpr(
        quoted(group_col),
        "struct(n_rows, mean, slopes, inverse_scatter, sigma) AS _model",
    )
    return lookup_join(df, lookup_df, [group_col], "left").selectExpr(
        *map(quoted, df.columns),
        f"{prediction} AS prediction",
        f"({quoted(label_col)} - {prediction}) / (_model.sigma * sqrt(1 + {leverage})) AS z",
    )


def _solve(
    scatter: np.ndarray, residual_dof: int
) -> tuple[np.ndarray, np.ndarray, float | None]:
    sxx = scatter[:-1, :-1]
    sxy = scatter[:-1, -1]
    syy = scatter[-1, -1]
    scale = np.sqrt(np.outer(np.diag(sxx), np.diag(sxx)))
    if (
        residual_dof < 1
        or not scale.all()
        or np.linalg.eigvalsh(sxx / scale)[0] < NUMERICAL_TOLERANCE
    ):
        return np.zeros_like(sxy), np.zeros_like(sxx), None
    inverse_scatter = np.linalg.inv(sxx / scale) / scale
    slopes = inverse_scatter @ sxy
    squared_error = float(syy - slopes @ sxy)
    sigma = (
        math.sqrt(squared_error / residual_dof)
        if squared_error > NUMERICAL_TOLERANCE * syy
        else None
    )
    return slopes, inverse_scatter, sigma
