"""Single-feature threshold analysis for trials: ROC curve, best splits and split candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablearn.functions.sql import nullable_double
from tablearn.jobs.trials.trials import (
    CATEGORICAL_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    VALID_TRIAL,
    read_trials,
)
from tablearn.operators.evaluation import summarize_roc_curve, compute_roc_curve
from tablearn.operators.profile import compute_bin_edges
from tablearn.operators.split_search import find_best_splits
from tablearn.sources.tables import DataLocation, read_table


def trial_watch_time_roc(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the ROC curve of watch time as a conversion predictor, at every distinct value."""
    trials = read_table(spark, data, "free_trials").where("seconds_watched IS NOT NULL")
    curve = compute_roc_curve(
        trials.selectExpr("seconds_watched", LABEL), "seconds_watched"
    )
    [summary] = summarize_roc_curve(curve).collect()
    auc_expr = f"{nullable_double(summary.auc)} AS auc"
    return curve.selectExpr("threshold", "tp", "fp", "tpr", "fpr", auc_expr)


def trial_best_splits(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Find the split on each feature that best separates converted from unconverted trials.

    For ``country_group`` the threshold applies to the group's conversion rate.
    """
    return find_best_splits(
        VALID_TRIAL.usable(read_trials(spark, data)),
        NUMERIC_FEATURES,
        CATEGORICAL_FEATURES,
    )


def trial_split_candidates(
    spark: SparkSession, data: DataLocation, bins: int = 32
) -> DataFrame:
    """Compute approximate equal-frequency bin edges for each numeric feature."""
    bin_edges = compute_bin_edges(
        read_table(spark, data, "free_trials"), NUMERIC_FEATURES, bins
    )
    return bin_edges.withColumnRenamed("column_name", "feature")
