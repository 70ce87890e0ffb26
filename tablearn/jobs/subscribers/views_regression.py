"""Regression model that forecasts next month's views for each active subscriber."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablearn.cli import run_job
from tablearn.functions.splits import SEED
from tablearn.jobs.subscribers.observations import (
    ANONYMOUS_USERS,
    PARAM_GRID,
    VALID_OBSERVATION,
    VIEWS_DESIGN,
    label_and_split,
)
from tablearn.operators.training import Trainer, build_metrics_table
from tablearn.sources.outputs import JobFolder
from tablearn.sources.tables import DataLocation, read_table


def next_month_views_regression(
    spark: SparkSession, data: DataLocation, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Forecast next month's views with a regularised regression tuned over a 21-point grid.

    The model with the best validation r2 is refitted on all non-holdout rows. Returns ``role`` and
    ``prediction`` for each valid observation. Writes ``row_counts``, ``settings``, ``model``,
    ``coefficients``, ``scores`` and ``watching_holdout`` (holdout rows with non-zero views).
    ``seed`` controls the split.
    """
    observations_df = read_table(
        spark, data, "chapter_views", ANONYMOUS_USERS, keep_malformed=True
    )
    labelled_df = label_and_split(observations_df, seed)
    trainer = Trainer.of(labelled_df, VIEWS_DESIGN, "role")
    tuning_result = trainer.tune(
        PARAM_GRID, trainer.layout(drop_last=True), "fit", "validation"
    )
    model = tuning_result.model
    train_metrics = trainer.score(model, ["fit", "validation"])
    holdout_metrics = trainer.score(model, ["holdout"])
    predictions_df = model.transform(labelled_df).selectExpr(
        "user_id",
        "observation_date",
        "double(views_label) AS label",
        "role",
        "prediction",
        *model.setting.columns,
    )
    JobFolder(spark, "next_month_views_regression", output).publish(
        row_counts=VALID_OBSERVATION.counts(observations_df),
        settings=tuning_result.table(spark),
        model=model.to_table(spark),
        coefficients=model.coefficients(spark),
        scores=build_metrics_table(spark, train=train_metrics, holdout=holdout_metrics),
        watching_holdout=predictions_df.where("role = 'holdout' AND label != 0"),
    )
    return predictions_df


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the CLI. Accepts Parquet, or CSV with a header and an inferred schema."""
    run_job(next_month_views_regression, ["chapter_views"], argv)


if __name__ == "__main__":
    main()
