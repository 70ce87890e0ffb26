"""Profiling and feature preparation for subscriber observations."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from tablearn.functions.sql import array_of, literal
from tablearn.jobs.subscribers.observations import (
    IS_ACTIVE,
    CATEGORICAL_FEATURES,
    DEPLOYED_ON,
    NUMERIC_FEATURES,
    HOLDOUT_SPLIT,
    read_labelled_observations,
)
from tablearn.operators.drift import compute_feature_drift
from tablearn.operators.encoded_correlation import compute_encoded_correlations
from tablearn.operators.features import hot_slots, index_categories
from tablearn.operators.profile import summarize
from tablearn.sources.outputs import JobFolder
from tablearn.sources.tables import DataLocation, read_table


def active_subscriber_table(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Build the training table for both subscriber models from active observations.

    Null counts are filled with 0. ``views_label`` is next month's view count, and
    ``inactive_label`` is 1 unless that count is positive. Each run overwrites ``observations``.
    """
    output_table = JobFolder(spark, "active_subscriber_table", output).table(
        "observations"
    )
    return output_table.replace(
        read_labelled_observations(spark, data, IS_ACTIVE)
    ).read()


def subscriber_column_summary(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute count, mean, stddev, min and max for each numeric and string observation column."""
    return summarize(read_table(spark, data, "chapter_views"))


def subscriber_category_encoding(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Index and one-hot encode the categories of active observations, fitting on training rows only.

    Nulls and unseen categories get the index after the last known one and are encoded as all zeros.
    """
    active_df = read_labelled_observations(spark, data, IS_ACTIVE).selectExpr(
        "*", f"{HOLDOUT_SPLIT} = 'train' AS is_train"
    )
    indexed = index_categories(
        active_df, active_df.where("is_train"), CATEGORICAL_FEATURES
    )
    return indexed.rows.selectExpr(
        "user_id",
        "observation_date",
        "is_train",
        "payment_method_type_index AS payment_index",
        "country_index",
        "rebill_period_in_months_index AS rebill_index",
        f"{sum(indexed.sizes.values())} AS vector_size",
        f"array_remove({array_of(hot_slots(indexed.sizes))}, -1) AS hot_slots",
    )


def subscriber_encoded_correlations(
    spark: SparkSession, data: DataLocation
) -> DataFrame:
    """Correlate encoded features with the label and each other to assess signal and redundancy."""
    labelled_df = read_labelled_observations(spark, data).withColumnRenamed(
        "views_label", "next_month_views"
    )
    return compute_encoded_correlations(
        labelled_df, (*NUMERIC_FEATURES, "next_month_views"), CATEGORICAL_FEATURES
    )


def subscriber_feature_drift(
    spark: SparkSession, data: DataLocation, deployed_on: datetime.date = DEPLOYED_ON
) -> DataFrame:
    """Measure monthly feature drift against the training period to signal when to retrain.

    Drift needs no labels, so it is available a month before accuracy metrics. ``shift`` ranges from
    0 for identical distributions to 1 for disjoint ones. ``unseen_share`` is the share of values
    unseen in training.
    """
    month_expr = f"IF(observation_date < {literal(deployed_on)}, NULL, trunc(observation_date, 'month'))"
    labelled_df = read_labelled_observations(spark, data).selectExpr(
        "*", f"{month_expr} AS month_start"
    )
    return compute_feature_drift(
        labelled_df, "month_start", NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )
