"""Exact search for each feature's best split on a binary ``label``, without binning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablearn.functions.sql import exprs, literal, quoted, stack
from tablearn.plans.ordering import with_running_totals

# Gains within this tolerance are treated as tied.
TIE_TOLERANCE = 1e-12


def find_best_splits(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Return the ``threshold`` with the highest Gini ``gain`` for each non-constant ``feature``.

    Values <= the threshold go left, and ties resolve to the lowest threshold. Categories are encoded
    by their positive rate, an ordering known to contain the optimal split.
    """
    stack_entries = [
        (literal(name), f"double({quoted(name)})", "string(NULL)")
        for name in numeric_cols
    ]
    stack_entries += [
        (literal(name), "double(NULL)", f"string({quoted(name)})")
        for name in categorical_cols
    ]
    threshold_counts_df = (
        df.selectExpr(f"{stack(stack_entries)} AS (feature, number, category)", "label")
        .groupBy("feature", "number", "category")
        .agg(*exprs("count(1) AS n", "sum(label) AS ones"))
        .groupBy("feature", *exprs("coalesce(number, ones / n) AS threshold"))
        .agg(*exprs("sum(n) AS n", "sum(ones) AS ones"))
    )
    # For binary labels, Gini gain = 2 * left fraction * right fraction * (rate difference)^2.
    gain_expr = (
        "2 * (n_left / total_n) * (n_right / total_n) * pow(rate_left - rate_right, 2)"
    )
    splits_df = (
        with_running_totals(
            threshold_counts_df, ["n", "ones"], ["threshold"], ["feature"]
        )
        .where("running_n < total_n")
        .selectExpr(
            "feature",
            "threshold",
            "total_n",
            "running_n AS n_left",
            "total_n - running_n AS n_right",
            "running_ones / running_n AS rate_left",
            "try_divide(total_ones - running_ones, total_n - running_n) AS rate_right",
        )
        .selectExpr("*", f"{gain_expr} AS gain")
    )
    # One row per feature, so it is safe to broadcast.
    max_gain_df = splits_df.groupBy("feature").agg(*exprs("max(gain) AS greatest_gain"))
    return (
        splits_df.join(F.broadcast(max_gain_df), "feature")
        .where(f"gain >= greatest_gain - {literal(TIE_TOLERANCE)}")
        .groupBy("feature")
        .agg(
            *exprs(
                "min(struct(threshold, gain, n_left, n_right, rate_left, rate_right)) AS best"
            )
        )
        .select("feature", "best.*")
    )
