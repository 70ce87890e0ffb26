"""Rule export, feature importance, depth tuning and error analysis for the conversion models.

In a node table the root is node 1, and node n's children are 2n (left) and 2n + 1. An internal
node routes values up to ``threshold``, or the country groups in ``left_groups``, to its left child.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablearn.functions import metrics
from tablearn.functions.splits import md5_bucket
from tablearn.functions.sql import array_of, exprs
from tablearn.jobs.trials.trials import (
    MAX_DEPTH,
    VALID_TRIAL,
    fit_conversion_forest,
    conversion_trainer,
    read_trials,
)
from tablearn.operators.trees import vectorize
from tablearn.plans.bounded import local_table
from tablearn.sources.tables import DataLocation

VALIDATION_SPLIT = f"IF({md5_bucket('trial_id')} < 8, 'train', 'validation') AS side"

_RULE_SCHEMA = "node int, feature string, threshold double, left_groups array<string>"


def trial_tree_rules(
    spark: SparkSession, data: DataLocation, depth: int = MAX_DEPTH
) -> DataFrame:
    """Fit a conversion decision tree and return each node's split rule and trial counts."""
    with conversion_trainer(VALID_TRIAL.usable(read_trials(spark, data))) as trainer:
        nodes = trainer.tree(depth).nodes(spark)
    records = (
        (*node.rule, node.n_rows, node.n_positive, node.prediction) for node in nodes
    )
    schema = f"{_RULE_SCHEMA}, n_trials bigint, n_converted bigint, prediction int"
    return local_table(spark, records, schema)


def trial_forest_rules(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Export the conversion forest as a node table that any system can use to score trials.

    A trial's conversion probability is the mean ``probability`` of its leaf in each tree.
    """
    nodes = fit_conversion_forest(read_trials(spark, data)).nodes(spark)
    records = ((node.tree, *node.rule, node.probability) for node in nodes)
    return local_table(spark, records, f"tree int, {_RULE_SCHEMA}, probability double")


def trial_feature_importance(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Rank the features by their normalized impurity decrease in the conversion forest."""
    importances = fit_conversion_forest(read_trials(spark, data)).importances()
    ranked = sorted(importances.items(), key=lambda entry: (-entry[1], entry[0]))
    records = ((rank, *entry) for rank, entry in enumerate(ranked, start=1))
    return local_table(spark, records, "rank int, feature string, importance double")


def trial_tree_depth_tuning(
    spark: SparkSession, data: DataLocation, max_depth: int = 6
) -> DataFrame:
    """Compute the tree's training and validation accuracy at each depth from a single fit.

    ``is_best`` marks the smallest depth with the highest validation accuracy.
    """
    valid_trials = VALID_TRIAL.usable(read_trials(spark, data)).selectExpr(
        "*", VALIDATION_SPLIT
    )
    with conversion_trainer(valid_trials.where("side = 'train'")) as trainer:
        tree = trainer.tree(max_depth)
    scored = tree.with_predictions_by_depth(
        vectorize(valid_trials, tree.layout), max_depth
    )
    accuracy_by_depth = array_of(
        metrics.accuracy("label", f"predictions[{i}]") for i in range(max_depth)
    )
    split_stats = scored.groupBy("side").agg(
        *exprs("count(1) AS n_rows", f"{accuracy_by_depth} AS accuracies")
    )
    stats_by_split = {
        split: (n_rows, accuracies)
        for split, n_rows, accuracies in split_stats.collect()
    }

    n_train, train_accuracies = stats_by_split.get("train", (0, [None] * max_depth))
    n_validation, validation_accuracies = stats_by_split.get(
        "validation", (0, [None] * max_depth)
    )
    best_idx = max(range(max_depth), key=lambda i: validation_accuracies[i] or 0.0)
    records = (
        (
            i + 1,
            n_train,
            n_validation,
            train_accuracies[i],
            validation_accuracies[i],
            i == best_idx,
        )
        for i in range(max_depth)
    )
    schema = """max_depth int, n_train bigint, n_validation bigint, train_accuracy double,
                validation_accuracy double, is_best boolean"""
    return local_table(spark, records, schema)


def trial_errors_by_country(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Evaluate the conversion forest per country group on a 20% validation split.

    If ``mean_probability`` is far from ``conversion_rate``, the forest is biased for that group.
    """
    trials = read_trials(spark, data).selectExpr("*", VALIDATION_SPLIT)
    forest = fit_conversion_forest(trials.where("side = 'train'"))
    scored = forest.transform(VALID_TRIAL.usable(trials).where("side = 'validation'"))
    return scored.groupBy("country_group").agg(
        *exprs(
            "count(1) AS n_trials",
            "avg(label) AS conversion_rate",
            "avg(probability) AS mean_probability",
            f"{metrics.accuracy('label', 'prediction')} AS accuracy",
            "avg(IF(label = 1, prediction, NULL)) AS tpr",
            "avg(IF(label = 0, prediction, NULL)) AS fpr",
        )
    )
