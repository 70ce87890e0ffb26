"""Baseline metrics, regularisation analysis and monthly backtesting for the views forecast."""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession

from tablearn.jobs.subscribers.observations import (
    IS_ACTIVE,
    PARAM_GRID,
    HOLDOUT_SPLIT,
    VIEWS_DESIGN,
    VIEWS_RIDGE,
    read_labelled_observations,
)
from tablearn.operators.evaluation import regression_metrics
from tablearn.operators.linear_model import ElasticNetParams
from tablearn.operators.training import Trainer
from tablearn.plans.bounded import local_table
from tablearn.sources.files import Location, escape_glob, fingerprint
from tablearn.sources.outputs import JobFolder
from tablearn.sources.tables import DataLocation

_SETTING_SCORE_SCHEMA = """
    penalty double, mix double, n_train bigint, n_validation bigint, rmse double, r2 double"""


def views_baseline_metrics(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute monthly and overall r2 and RMSE for a baseline that repeats last month's views."""
    active_df = read_labelled_observations(spark, data, IS_ACTIVE)
    return (
        active_df.selectExpr("*", "trunc(observation_date, 'month') AS month_start")
        .rollup("month_start")
        .agg(*regression_metrics("views_label", "last_month_views"))
        .selectExpr(
            "coalesce(date_format(month_start, 'yyyy-MM'), 'all') AS period",
            "n_rows",
            "rmse",
            "r2",
        )
    )


def views_penalty_path(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the ridge, elastic net and lasso regularisation paths over the 21-point grid."""
    trainer = Trainer.of(read_labelled_observations(spark, data), VIEWS_DESIGN)
    models = trainer.fit_each(PARAM_GRID, trainer.layout(drop_last=True))
    records = (
        (*model.setting, *named_weight)
        for model in models
        for named_weight in model.named_weights
    )
    schema = "penalty double, mix double, term string, coefficient double"
    return local_table(spark, records, schema)


def views_grid_scores(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Run a resumable grid search and return all validation scores, flagging the best one.

    Each score is checkpointed as soon as it is computed. A rerun with the same ``output`` and input
    files fits only the remaining candidates. Validation excludes rows with a category unseen in
    training.
    """
    labelled_df = read_labelled_observations(spark, data)
    folder = JobFolder(spark, "views_grid_scores", output)
    checkpoint_dir = Location(spark, f"{folder.path}/scores-{fingerprint(labelled_df)}")
    checkpoint_files = checkpoint_dir.find("*.json")
    if pending_params := [
        params for params in PARAM_GRID if _file_name(params) not in checkpoint_files
    ]:
        trainer = Trainer.of(labelled_df, VIEWS_DESIGN, HOLDOUT_SPLIT)
        layout = trainer.layout(["train"])
        for params in pending_params:
            [model] = trainer.fit_each([params], layout, ["train"])
            n_rows, rmse, r2 = trainer.score(model, ["holdout"], seen_only=True)
            metrics = {
                "n_train": model.n_rows,
                "n_validation": n_rows,
                "rmse": rmse,
                "r2": r2,
            }
            checkpoint_dir.add_text_file(
                _file_name(params), json.dumps(params._asdict() | metrics)
            )

    scores = sorted(
        spark.read.json(
            escape_glob(checkpoint_dir.path), _SETTING_SCORE_SCHEMA
        ).collect()
    )
    best_row = min(scores, key=lambda row: math.inf if row.rmse is None else row.rmse)
    records = ((*row, row is best_row) for row in scores)
    return local_table(spark, records, f"{_SETTING_SCORE_SCHEMA}, is_best boolean")


def watching_subscriber_forecasts(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return predicted and actual views for holdout observations with non-zero views next month."""
    labelled_df = read_labelled_observations(spark, data)
    model = Trainer.of(labelled_df, VIEWS_DESIGN, HOLDOUT_SPLIT).fit(
        VIEWS_RIDGE, ["train"]
    )
    predictions_df = model.transform(
        labelled_df.where(f"views_label != 0 AND {HOLDOUT_SPLIT} = 'holdout'")
    )
    return predictions_df.selectExpr(
        "user_id", "observation_date", "double(views_label) AS label", "prediction"
    )


def views_monthly_backtest(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Run an expanding-window backtest in one scan: train on all prior months, test on the next."""
    trainer = Trainer.of(
        read_labelled_observations(spark, data),
        VIEWS_DESIGN,
        "trunc(observation_date, 'month')",
    )
    months = sorted(trainer.sizes)
    records = []
    for n_train_months, test_month in enumerate(months[1:], start=1):
        model = trainer.fit(VIEWS_RIDGE, months[:n_train_months])
        records.append((test_month, model.n_rows, *trainer.score(model, [test_month])))
    schema = "month_start date, n_train bigint, n_test bigint, rmse double, r2 double"
    return local_table(spark, records, schema)


def _file_name(params: ElasticNetParams) -> str:
    return f"penalty-{params.penalty}-mix-{params.mix}.json"
