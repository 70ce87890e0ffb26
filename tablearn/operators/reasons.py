"""Per-row feature contributions that explain linear and logistic model predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablearn.functions import metrics
from tablearn.functions.sql import array_of, literal, string_array
from tablearn.functions.values import zero_if_null
from tablearn.operators.linear_model import LinearModel


def with_feature_contributions(
    df: DataFrame,
    model: LinearModel,
    background_df: DataFrame,
    weight_col: str | None = None,
) -> DataFrame:
    """Decompose each row's margin into ``base_margin`` and per-feature ``contributions``.

    The base margin is the mean margin over ``background_df``. Each contribution is a feature's
    effect minus its background mean, with numeric features before categorical ones. ``main_reason``
    names the first feature with the largest contribution, or is null if none is positive.
    """
    features = [*model.layout.numbers, *model.layout.categories]
    effects = [f"effects[{i}]" for i in range(len(features))]
    mean_exprs = (zero_if_null(metrics.mean(effect, weight_col)) for effect in effects)
    means = model.with_effects(background_df).selectExpr(*mean_exprs).first()
    contributions = (
        f"{effect} - ({literal(mean)})" for effect, mean in zip(effects, means)
    )
    argmax = "int(array_position(contributions, array_max(contributions)))"
    reason = f"IF(array_max(contributions) > 0, element_at({string_array(features)}, {argmax}), NULL)"
    return (
        model.with_effects(df)
        .selectExpr(
            "* EXCEPT (effects)",
            f"{literal(model.intercept + sum(means))} AS base_margin",
            f"{array_of(contributions)} AS contributions",
        )
        .selectExpr("*", f"{reason} AS main_reason")
    )
