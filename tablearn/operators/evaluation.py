"""Evaluate predictions against labels. All metrics are exact, and null where undefined."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablearn.functions import metrics
from tablearn.functions.sql import exprs, literal
from tablearn.functions.values import safe_divide
from tablearn.plans.ordering import with_running_totals


def regression_metrics(
    label: str = "label", prediction: str = "prediction"
) -> list[Column]:
    """Return aggregate expressions for ``n_rows``, ``rmse`` and ``r2``."""
    return exprs(
        "count(1) AS n_rows",
        f"{metrics.rmse(label, prediction)} AS rmse",
        f"{metrics.r2(label, prediction)} AS r2",
    )


def compute_confusion_counts(
    df: DataFrame, by: Sequence[str] = (), copies: str = "1"
) -> DataFrame:
    """Return ``n_rows`` for each observed combination of ``label`` and ``prediction``."""
    return df.groupBy(*by, "label", "prediction").agg(
        *exprs(f"sum({copies}) AS n_rows")
    )


def compute_rates_by_label(confusion: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute rates from binary confusion counts, with one row per label as the positive class.

    ``positive_correctness`` is the label's TPR divided by the sum of that TPR and the other label's
    FPR. Despite its name, it always equals the TPR, so ``precision`` is reported separately.
    """
    count_exprs = (
        f"coalesce(sum(IF(label = {y} AND prediction = {p}, n_rows, 0)), 0) AS n{y}{p}"
        for y, p in product((0, 1), repeat=2)
    )
    unpivot_expr = "stack(2, 0, n00, n10, n01, n11, 1, n11, n01, n10, n00) AS (label, tp, fp, fn, tn)"
    counts = (
        confusion.groupBy(*by).agg(*exprs(*count_exprs)).selectExpr(*by, unpivot_expr)
    )
    tpr = safe_divide("tp", "tp + fn")
    other_fpr = safe_divide("fn", "tp + fn")
    return counts.selectExpr(
        "*",
        f"{tpr} AS tpr",
        f"{safe_divide('fp', 'fp + tn')} AS fpr",
        f"{safe_divide('tp', 'tp + fp')} AS precision",
        f"{safe_divide('tp + tn', 'tp + fp + fn + tn')} AS accuracy",
        f"{safe_divide(tpr, f'{tpr} + {other_fpr}')} AS positive_correctness",
    )


def compute_roc_curve(
    df: DataFrame, score: str, by: Sequence[str] = (), copies: str = "1"
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``tpr`` and ``fpr`` using each distinct score as the ``threshold``.

    ``positives`` and ``negatives`` count the rows with exactly that score, and ``area`` is their
    contribution to the AUC. Rows are weighted by ``copies``.
    """
    score_counts = df.groupBy(*by, *exprs(f"{score} AS threshold")).agg(
        *exprs(
            f"sum(label * {copies}) AS positives",
            f"sum((1 - label) * {copies}) AS negatives",
        )
    )
    curve = with_running_totals(
        score_counts, ["positives", "negatives"], [F.desc("threshold")], by
    )
    midpoint_tpr = safe_divide("running_positives - positives / 2", "total_positives")
    return curve.selectExpr(
        *by,
        "threshold",
        "positives",
        "negatives",
        "running_positives AS tp",
        "running_negatives AS fp",
        f"{safe_divide('running_positives', 'total_positives')} AS tpr",
        f"{safe_divide('running_negatives', 'total_negatives')} AS fpr",
        f"{midpoint_tpr} * {safe_divide('negatives', 'total_negatives')} AS area",
    )


def summarize_roc_curve(
    curve: DataFrame, by: Sequence[str] = (), cutoff: float = 0.5
) -> DataFrame:
    """Return a ROC curve's ``n_rows``, ``accuracy`` (predicting 1 above ``cutoff``) and ``auc``.

    ``auc`` is the probability that a positive row outscores a negative row, counting ties as half.
    """
    n_rows = "sum(positives + negatives)"
    n_correct = f"sum(IF(threshold > {literal(cutoff)}, positives, negatives))"
    return curve.groupBy(*by).agg(
        *exprs(
            f"{n_rows} AS n_rows",
            f"{n_correct} / {n_rows} AS accuracy",
            "sum(area) AS auc",
        )
    )


def gains(curve: DataFrame, n_bands: int) -> DataFrame:
    """Build a gains table from a ROC curve, in roughly equal-sized bands by descending score.

    Tied scores stay in one band, so a band may be missing. ``captured`` is the cumulative fraction
    of positives, including this band, and ``lift`` divides it by the cumulative fraction of rows.
    """
    n_rows = curve.selectExpr("coalesce(max(tp + fp), 1)").first()[0]
    band = f"int(ceil({n_bands} * (tp + fp) / {n_rows})) AS band"
    return curve.groupBy(*exprs(band)).agg(
        *exprs(
            "min(threshold) AS threshold",
            "sum(positives + negatives) AS n_rows",
            "sum(positives) AS n_positive",
            "max(tpr) AS captured",
            f"max(tpr) * {n_rows} / max(tp + fp) AS lift",
        )
    )
