"""Repeated holdout validation of the conversion decision tree and random forest."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablearn.functions import metrics
from tablearn.functions.splits import md5_bucket
from tablearn.jobs.trials.trials import (
    CATEGORICAL_FEATURES,
    MAX_DEPTH,
    N_TREES,
    NUMERIC_FEATURES,
    VALID_TRIAL,
    conversion_trainer,
    read_trials,
)
from tablearn.plans.bounded import local_table
from tablearn.plans.concurrent import run_concurrently
from tablearn.plans.lineage import cached
from tablearn.sources.outputs import JobFolder
from tablearn.sources.schemas import InvalidInput
from tablearn.sources.tables import DataLocation

SEEDS = (1, 2, 3, 4, 5)

_COUNTS_SCHEMA = "seed int, n_holdout bigint, n_both bigint, n_tree_only bigint, n_forest_only bigint"


def trial_repeated_holdouts(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    seeds: Sequence[int] = SEEDS,
) -> DataFrame:
    """Compare tree and forest accuracy across several splits to check that a gap is consistent.

    Each of the ``seeds`` holds out a different 20% of the trials. Returns one row per seed with the
    number of holdout trials classified correctly by both models, only the tree and only the forest.
    The accuracies are null if the training or holdout set is empty. Writes ``row_counts``,
    ``tree_<seed>`` and ``forest_<seed>`` (loadable with ``TreeModel.from_table``), and
    ``forest_lead``, the mean and standard deviation of the accuracy difference across seeds.
    """
    if not seeds:
        raise InvalidInput("at least one seed must be given")
    trials = read_trials(spark, data, keep_malformed=True)
    folder = JobFolder(spark, "trial_repeated_holdouts", output)
    with cached(
        VALID_TRIAL.usable(trials).select(
            "trial_id", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES, "label"
        )
    ) as valid_trials:
        n_trials = valid_trials.count()
        runs = (
            partial(_fit_and_evaluate, valid_trials, seed, folder)
            for seed in dict.fromkeys(seeds)
        )
        counts = local_table(spark, run_concurrently(spark, *runs), _COUNTS_SCHEMA)

    def accuracy_expr(model_name: str) -> str:
        ratio = f"(n_both + n_{model_name}_only) / n_holdout"
        return (
            f"IF(n_holdout IN (0, {n_trials}), NULL, {ratio}) AS {model_name}_accuracy"
        )

    result = counts.selectExpr(
        "seed",
        f"{n_trials} - n_holdout AS n_train",
        "* EXCEPT (seed)",
        accuracy_expr("tree"),
        accuracy_expr("forest"),
    )
    difference_stats = result.selectExpr(
        "forest_accuracy - tree_accuracy AS difference"
    ).selectExpr(
        "count(difference) AS n_seeds",
        "count_if(difference > 0) AS n_forest_ahead",
        "count_if(difference < 0) AS n_tree_ahead",
        "avg(difference) AS mean",
        f"{metrics.sample_stddev('difference')} AS deviation",
    )
    folder.publish(row_counts=VALID_TRIAL.counts(trials), forest_lead=difference_stats)
    return result


def _fit_and_evaluate(
    trials: DataFrame, seed: int, folder: JobFolder
) -> tuple[int, ...]:
    """Fit and save both models for one seed, and count their correct holdout predictions."""
    is_train = md5_bucket(f"concat('{seed:d}:', trial_id)") + " < 8"
    with conversion_trainer(trials.where(is_train)) as trainer:
        models = {
            "tree": trainer.tree(MAX_DEPTH),
            "forest": trainer.forest(MAX_DEPTH, N_TREES),
        }
    holdout = trials.where(f"NOT ({is_train})")
    model_outputs = {}
    for name, model in models.items():
        model_outputs[f"{name}_{seed}"] = partial(
            model.to_table, folder.spark, folder.path
        )
        is_correct = f"prediction = label AS {name}_right"
        holdout = model.transform(holdout).selectExpr(*holdout.columns, is_correct)
    folder.publish(**model_outputs)
    counts = holdout.selectExpr(
        "count(1)",
        "count_if(tree_right AND forest_right)",
        "count_if(tree_right AND NOT forest_right)",
        "count_if(forest_right AND NOT tree_right)",
    )
    return seed, *counts.first()
