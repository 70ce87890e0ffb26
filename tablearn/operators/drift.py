"""Measure feature drift relative to a model's training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablearn.functions.sql import exprs, literal, quoted, stack
from tablearn.plans.joins import lookup_join
from tablearn.plans.lineage import materialize


def compute_feature_drift(
    df: DataFrame,
    period_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Compare each ``feature`` in each period with the baseline (rows whose period is null).

    ``shift`` is the total variation distance: the fraction of the period's rows that would have to
    change value to match the baseline. ``unseen_share`` is the fraction with a value absent from
    the baseline. Integers are bucketed by power of two; categories are compared as exact strings.
    Features must not be null. The result is empty if there are no baseline rows.
    """
    feature_exprs = [
        (literal(name), f"string({_log2_bucket(quoted(name))})")
        for name in numeric_cols
    ]
    feature_exprs += [
        (literal(name), f"string({quoted(name)})") for name in categorical_cols
    ]
    counts = materialize(
        df.selectExpr(period_col, f"{stack(feature_exprs)} AS (feature, value)")
        .groupBy(period_col, "feature", "value")
        .agg(*exprs("count(1) AS n"))
    )
    # Each feature's counts cover all rows, so any one feature gives the row count per period.
    first_feature, _ = feature_exprs[0]
    period_sizes = (
        counts.where(f"feature = {first_feature}")
        .groupBy(period_col)
        .agg(*exprs("sum(n) AS size"))
    )
    n_baseline = (
        period_sizes.where(f"{period_col} IS NULL")
        .selectExpr("coalesce(sum(size), 0)")
        .first()[0]
    )
    baseline = counts.where(f"{period_col} IS NULL").selectExpr(
        "feature", "value", f"try_divide(n, {n_baseline}) AS usual_share"
    )
    comparison_counts = counts.where(f"{period_col} IS NOT NULL AND {n_baseline} > 0")
    return (
        lookup_join(comparison_counts, period_sizes, [period_col])
        .join(baseline, ["feature", "value"], "left")
        .groupBy(period_col, "feature")
        .agg(
            *exprs(
                "sum(n) AS n_rows",
                "sum(greatest(n / size - coalesce(usual_share, 0), 0)) AS shift",
                "sum(IF(usual_share IS NULL, n, 0)) / sum(n) AS unseen_share",
            )
        )
    )


def _log2_bucket(value: str) -> str:
    """Bucket by signed bit length: 0 -> 0, 1 -> 1, 2..3 -> 2, 4..7 -> 3, negated for negatives."""
    return f"int(sign({value})) * length(bin(abs(bigint({value}))))"
