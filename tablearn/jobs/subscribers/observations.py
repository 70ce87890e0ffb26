"""Features, labels, validation rules and data splits for monthly subscriber observations."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from tablearn.functions.splits import md5_bucket, assign_split
from tablearn.functions.values import label_not_positive, zero_if_null
from tablearn.operators.linear_model import ElasticNetParams, build_param_grid
from tablearn.operators.screening import RowValidator
from tablearn.operators.training import ModelSpec
from tablearn.sources.csv_files import GENERATED_ID_EXPR
from tablearn.sources.tables import DataLocation, read_table

NUMERIC_FEATURES = ("age", "first_sub", "all_time_views", "last_month_views")
CATEGORICAL_FEATURES = ("payment_method_type", "country", "rebill_period_in_months")

VIEWS_DESIGN = ModelSpec(NUMERIC_FEATURES, CATEGORICAL_FEATURES, label="views_label")
INACTIVITY_DESIGN = ModelSpec(
    NUMERIC_FEATURES, CATEGORICAL_FEATURES, label="inactive_label", logistic=True
)

PARAM_GRID = build_param_grid(
    penalties=(0.001, 0.01, 0.1, 0.3, 0.5, 0.7, 1), mixes=(0, 0.5, 1)
)
# Default hyperparameters for jobs that skip tuning.
VIEWS_RIDGE = ElasticNetParams(penalty=0.1)
INACTIVITY_RIDGE = ElasticNetParams(penalty=0.01)

# The deployed models were trained on observations before this date.
DEPLOYED_ON = datetime.date(2024, 1, 1)

IS_ACTIVE = RowValidator({"is_cancelled": "is_cancelled = false"})
VALID_OBSERVATION = IS_ACTIVE & RowValidator.filled("age", *CATEGORICAL_FEATURES)

# Split by user to prevent a subscriber's data from leaking between the training and test sets.
HOLDOUT_SPLIT = f"IF({md5_bucket('user_id')} < 9, 'train', 'holdout')"
SPLIT_FRACTIONS = {"fit": 0.81, "validation": 0.09, "holdout": 0.1}

# In an anonymised CSV export, each observation is treated as a separate user.
ANONYMOUS_USERS = {"user_id": GENERATED_ID_EXPR}

# The export represents 0 as null in first_sub and the view counts.
FEATURE_COLUMNS = (
    "user_id",
    "observation_date",
    *CATEGORICAL_FEATURES,
    f"{zero_if_null('first_sub')} AS first_sub",
    "age",
    f"{zero_if_null('all_time_views')} AS all_time_views",
    f"{zero_if_null('last_month_views')} AS last_month_views",
)
VIEWS_LABEL = f"{zero_if_null('next_month_views')} AS views_label"
INACTIVE_LABEL = f"{label_not_positive('next_month_views')} AS inactive_label"


def label_observations(
    observations_df: DataFrame, validator: RowValidator = VALID_OBSERVATION
) -> DataFrame:
    """Return the features and both labels for observations that pass validation."""
    return validator.usable(observations_df).selectExpr(
        *FEATURE_COLUMNS, VIEWS_LABEL, INACTIVE_LABEL
    )


def label_and_split(observations_df: DataFrame, seed: int) -> DataFrame:
    """Apply ``label_observations`` and add a seeded per-user split as the ``role`` column."""
    return label_observations(observations_df).selectExpr(
        "*", f"{assign_split('user_id', SPLIT_FRACTIONS, seed)} AS role"
    )


def read_labelled_observations(
    spark: SparkSession, data: DataLocation, validator: RowValidator = VALID_OBSERVATION
) -> DataFrame:
    """Read the ``chapter_views`` table and apply ``label_observations``."""
    return label_observations(read_table(spark, data, "chapter_views"), validator)


def predict_inactivity_baseline(observations_df: DataFrame) -> DataFrame:
    """Return ``label`` and a baseline ``prediction`` that repeats last month's inactivity."""
    return IS_ACTIVE.usable(observations_df).selectExpr(
        "trunc(observation_date, 'month') AS month_start",
        f"{label_not_positive('next_month_views')} AS label",
        f"{label_not_positive('last_month_views')} AS prediction",
    )
