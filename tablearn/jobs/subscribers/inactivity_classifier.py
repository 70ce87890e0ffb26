"""Classifier that predicts which active subscribers will have no views next month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablearn.cli import run_job
from tablearn.functions.splits import SEED
from tablearn.jobs.subscribers.observations import (
    ANONYMOUS_USERS,
    PARAM_GRID,
    INACTIVITY_DESIGN,
    VALID_OBSERVATION,
    label_and_split,
)
from tablearn.operators.evaluation import (
    compute_confusion_counts,
    compute_rates_by_label,
)
from tablearn.operators.training import Trainer
from tablearn.plans.lineage import materialize
from tablearn.sources.outputs import JobFolder
from tablearn.sources.tables import DataLocation, read_table


def subscriber_inactivity_classifier(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    seed: int = SEED,
    metric: str = "r2",
) -> DataFrame:
    """Predict next month's inactivity with a logistic regression tuned over a 21-point grid.

    Candidates are ranked by the r2 of their 0/1 predictions, which is equivalent to ranking by
    accuracy, or by ROC AUC when ``metric`` is 'auc'. ``seed`` controls the split.

    Returns ``role``, ``probability`` and ``prediction`` for each valid observation. Writes
    ``row_counts``, ``settings``, ``model`` and ``coefficients``, plus ``confusion`` counts and
    per-label ``rates`` (including accuracy) for the training and holdout sets.
    """
    observations_df = read_table(
        spark, data, "chapter_views", ANONYMOUS_USERS, keep_malformed=True
    )
    labelled_df = label_and_split(observations_df, seed)
    trainer = Trainer.of(labelled_df, INACTIVITY_DESIGN, "role")
    tuning_result = trainer.tune(
        PARAM_GRID, trainer.layout(drop_last=True), "fit", "validation", metric
    )
    predictions_df = tuning_result.model.transform(labelled_df).selectExpr(
        "user_id",
        "observation_date",
        "inactive_label AS label",
        "role",
        "probability",
        "prediction",
        *tuning_result.model.setting.columns,
    )
    evaluation_df = tuning_result.model.transform(trainer.rows()).selectExpr(
        "*", "inactive_label AS label", "IF(part = 'holdout', part, 'train') AS side"
    )
    confusion_df = materialize(
        compute_confusion_counts(evaluation_df, ["side"], copies="copies")
    )
    JobFolder(spark, "subscriber_inactivity_classifier", output).publish(
        row_counts=VALID_OBSERVATION.counts(observations_df),
        settings=tuning_result.table(spark),
        model=tuning_result.model.to_table(spark),
        coefficients=tuning_result.model.coefficients(spark),
        confusion=confusion_df,
        rates=compute_rates_by_label(confusion_df, ["side"]),
    )
    return predictions_df


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the CLI. Accepts Parquet, or CSV with a header and an inferred schema."""
    run_job(subscriber_inactivity_classifier, ["chapter_views"], argv)


if __name__ == "__main__":
    main()
