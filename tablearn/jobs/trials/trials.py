"""Shared features, label and training helpers for the free trial conversion models."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tablearn.functions.values import label_at_least
from tablearn.operators.grouping import register_grouping
from tablearn.operators.screening import RowValidator
from tablearn.operators.trees import TreeModel, TreeTrainer, tree_trainer
from tablearn.sources.csv_files import GENERATED_ID_EXPR
from tablearn.sources.tables import DataLocation, read_table

NUMERIC_FEATURES = ("rebill_period", "chapter_access_count", "seconds_watched")
CATEGORICAL_FEATURES = ("country_group",)
VALID_TRIAL = RowValidator.filled(*NUMERIC_FEATURES)

MAX_DEPTH = 3
N_TREES = 20

# A trial with at least one payment is converted. Refunds (-1) and unknown counts are unconverted.
LABEL = f"{label_at_least('payments_made', 1)} AS label"
COUNTRY_GROUP = "group_country(country) AS country_group"


def register_country_grouping(spark: SparkSession, data: DataLocation) -> None:
    """Register ``group_country(text)`` for this session, based on the ``country_groups`` table.

    It can be called from SQL or through ``F.call_function``. Unlisted codes map to 'OTHER'.
    """
    register_grouping("group_country", read_table(spark, data, "country_groups"))


def read_trials(
    spark: SparkSession, data: DataLocation, keep_malformed: bool = False
) -> DataFrame:
    """Read the trials and add ``country_group`` and ``label``. CSV input may omit ``trial_id``."""
    trials = read_table(
        spark, data, "free_trials", {"trial_id": GENERATED_ID_EXPR}, keep_malformed
    )
    register_country_grouping(spark, data)
    return trials.selectExpr("*", COUNTRY_GROUP, LABEL)


def conversion_trainer(trials: DataFrame) -> AbstractContextManager[TreeTrainer]:
    """Return a context-managed tree and forest trainer. The trials must already be validated."""
    return tree_trainer(trials, NUMERIC_FEATURES, CATEGORICAL_FEATURES, key="trial_id")


def fit_conversion_forest(trials: DataFrame) -> TreeModel:
    """Filter out invalid trials and fit a random forest on the rest."""
    with conversion_trainer(VALID_TRIAL.usable(trials)) as trainer:
        return trainer.forest(MAX_DEPTH, N_TREES)
