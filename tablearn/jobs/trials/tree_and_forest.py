"""A shallow decision tree and a random forest that predict whether a trial leads to a payment."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablearn.cli import run_job
from tablearn.functions import metrics
from tablearn.functions.splits import SEED, assign_split
from tablearn.functions.sql import nullable_double
from tablearn.functions.values import predicted
from tablearn.jobs.trials.trials import (
    MAX_DEPTH,
    N_TREES,
    VALID_TRIAL,
    conversion_trainer,
    read_trials,
)
from tablearn.operators.trees import TreeModel, vectorize
from tablearn.plans.bounded import local_table
from tablearn.plans.concurrent import run_concurrently
from tablearn.sources.outputs import JobFolder
from tablearn.sources.tables import DataLocation

SPLIT_FRACTIONS = {"train": 0.8, "holdout": 0.2}


def trial_conversion_tree_and_forest(
    spark: SparkSession, data: DataLocation, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Predict conversion with both a depth-3 decision tree and a random forest of 20 such trees.

    Returns every valid trial with each model's probability, prediction and holdout accuracy.
    Writes ``row_counts``, ``country_indexes``, ``tree_rules`` and ``forest_rules`` as text, and
    ``tree`` and ``forest`` for ``TreeModel.from_table``. ``seed`` controls the train/holdout split.
    """
    trials = read_trials(spark, data, keep_malformed=True)
    split_expr = assign_split("trial_id", SPLIT_FRACTIONS, seed)
    valid_trials = VALID_TRIAL.usable(trials).selectExpr("*", f"{split_expr} AS role")
    with conversion_trainer(valid_trials.where("role = 'train'")) as trainer:
        tree, forest = run_concurrently(
            spark,
            partial(trainer.tree, MAX_DEPTH),
            partial(trainer.forest, MAX_DEPTH, N_TREES),
        )
    folder = JobFolder(spark, "trial_conversion_tree_and_forest", output)
    folder.publish(
        tree=partial(tree.to_table, spark, folder.path),
        forest=partial(forest.to_table, spark, folder.path),
        row_counts=VALID_TRIAL.counts(trials),
        country_indexes=trainer.layout.labels(spark),
        tree_rules=_build_rules_table(spark, tree),
        forest_rules=_build_rules_table(spark, forest),
    )

    scored = tree.with_probability(
        vectorize(valid_trials, trainer.layout), "tree_probability"
    )
    scored = forest.with_probability(scored, "forest_probability").selectExpr(
        "*",
        f"{predicted('tree_probability')} AS tree_prediction",
        f"{predicted('forest_probability')} AS forest_prediction",
    )
    holdout = scored.where("role = 'holdout'")
    tree_accuracy, forest_accuracy = holdout.selectExpr(
        metrics.accuracy("label", "tree_prediction"),
        metrics.accuracy("label", "forest_prediction"),
    ).first()
    return scored.selectExpr(
        "trial_id",
        "country_group",
        "label",
        "role",
        "tree_probability",
        "tree_prediction",
        f"{nullable_double(tree_accuracy)} AS tree_accuracy",
        "forest_probability",
        "forest_prediction",
        f"{nullable_double(forest_accuracy)} AS forest_accuracy",
    )


def _build_rules_table(spark: SparkSession, model: TreeModel) -> DataFrame:
    lines = enumerate(model.text().splitlines(), start=1)
    return local_table(spark, lines, "line int, rule string")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the command line. Reads Parquet, or CSV with a header and inferred schema."""
    run_job(trial_conversion_tree_and_forest, ["free_trials", "country_groups"], argv)


if __name__ == "__main__":
    main()
