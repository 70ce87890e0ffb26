"""Streaming jobs for subscriber features, model training, scoring and monitoring."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from tablearn.functions.sql import literal
from tablearn.jobs.subscribers.observations import (
    IS_ACTIVE,
    DEPLOYED_ON,
    FEATURE_COLUMNS,
    INACTIVITY_DESIGN,
    INACTIVITY_RIDGE,
    NUMERIC_FEATURES,
    VIEWS_DESIGN,
    VIEWS_RIDGE,
    label_observations,
    read_labelled_observations,
    predict_inactivity_baseline,
)
from tablearn.operators import least_squares
from tablearn.operators.evaluation import compute_confusion_counts
from tablearn.operators.features import FeatureLayout
from tablearn.operators.linear_model import LinearModel
from tablearn.operators.moments import Moments, moment_aggregates
from tablearn.operators.screening import RowValidator
from tablearn.operators.training import Trainer
from tablearn.sources.outputs import JobFolder
from tablearn.sources.stored import MergeRule
from tablearn.sources.tables import DataLocation, stream_table
from tablearn.streaming.runner import append_to_files, for_each_batch


def stream_active_subscribers(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Upsert the latest feature row per active subscriber, and soft-delete subscribers who cancel.

    The ``subscribers`` table keeps a deleted user's last row as a tombstone, hidden from readers,
    so that a late-arriving older observation cannot reinsert the user.
    """
    folder = JobFolder(spark, "stream_active_subscribers", output)
    merge_rule = MergeRule(
        key=["user_id"], latest_by=["observation_date"], removed="removed"
    )
    subscribers_table = folder.table("subscribers", merge=merge_rule)
    removed_expr = f"({IS_ACTIVE.passed}) IS NOT TRUE AS removed"
    changes_df = stream_table(spark, data, "chapter_views").selectExpr(
        *FEATURE_COLUMNS, removed_expr
    )
    for_each_batch(changes_df, folder, subscribers_table.upsert)
    return subscribers_table.read()


def stream_views_regression(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Incrementally fit a ridge regression that forecasts views, without rereading past data.

    The only streaming state is one row of moments. The ``model`` written after each micro-batch is
    identical to a fit on all rows seen so far.
    """
    folder = JobFolder(spark, "stream_views_regression", output)
    model_table = folder.table("model")

    def fit_and_save_model(moments_df: DataFrame, version: int) -> None:
        [moments] = map(Moments.from_record, moments_df.collect())
        [model] = least_squares.fit(
            moments, FeatureLayout(NUMERIC_FEATURES), [VIEWS_RIDGE]
        )
        n_rows, rmse, r2 = least_squares.score(model, moments)
        model_table.replace(
            model.coefficients(spark, n_rows=n_rows, r2=r2, rmse=rmse), version
        )

    labelled_df = label_observations(
        stream_table(spark, data, "chapter_views"),
        IS_ACTIVE & RowValidator.filled("age"),
    )
    moments_df = labelled_df.agg(
        *moment_aggregates([*NUMERIC_FEATURES, VIEWS_DESIGN.label])
    )
    for_each_batch(moments_df, folder, fit_and_save_model, "complete", state="small")
    return model_table.read()


def stream_inactivity_scoring(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    deployed_on: datetime.date = DEPLOYED_ON,
) -> DataFrame:
    """Score incoming observations with a saved inactivity classifier.

    The first run trains the ``model`` on observations before ``deployed_on``. Every run loads it,
    scores observations on or after that date and appends them to the Parquet table ``scores``.
    """
    folder = JobFolder(spark, "stream_inactivity_scoring", output)
    model_table = folder.table("model")
    is_live = f"observation_date >= {literal(deployed_on)}"
    if not model_table.exists():
        train_df = read_labelled_observations(spark, data).where(f"NOT {is_live}")
        model_table.replace(
            Trainer.of(train_df, INACTIVITY_DESIGN)
            .fit(INACTIVITY_RIDGE)
            .to_table(spark)
        )
    live_df = label_observations(stream_table(spark, data, "chapter_views")).where(
        is_live
    )
    predictions_df = LinearModel.from_table(model_table.read()).transform(live_df)
    scores_df = predictions_df.select(
        "user_id", "observation_date", "probability", "prediction"
    )
    return append_to_files(scores_df, folder, "scores")


def stream_inactivity_confusion(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Track monthly confusion counts and accuracy for the baseline that inactive users stay inactive.

    Results are written to the ``confusion`` table after each micro-batch.
    """
    folder = JobFolder(spark, "stream_inactivity_confusion", output)
    confusion_table = folder.table("confusion")
    month_window = "OVER (PARTITION BY month_start)"
    accuracy_expr = f"sum(IF(label = prediction, n_rows, 0)) {month_window} / sum(n_rows) {month_window}"

    def write_metrics(counts_df: DataFrame, version: int) -> None:
        confusion_table.replace(
            counts_df.selectExpr("*", f"{accuracy_expr} AS month_accuracy"), version
        )

    predictions_df = predict_inactivity_baseline(
        stream_table(spark, data, "chapter_views")
    )
    monthly_counts_df = compute_confusion_counts(predictions_df, ["month_start"])
    for_each_batch(monthly_counts_df, folder, write_metrics, "complete", state="small")
    return confusion_table.read()
