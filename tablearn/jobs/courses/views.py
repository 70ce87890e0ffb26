"""Convert course views to the item ratings that the operators expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablearn.operators.ratings import merge_duplicate_ratings, to_histories
from tablearn.operators.screening import RowValidator
from tablearn.plans.lineage import materialize
from tablearn.sources.tables import DataLocation, read_table

N_RECOMMENDATIONS = 5

VALID_RATING = RowValidator.filled("user_id", "course_id") & RowValidator(
    {"proportion_watched": "proportion_watched >= 0 AND proportion_watched <= 1"}
)


def views_to_ratings(views: DataFrame) -> DataFrame:
    """Convert each valid view to a ``rating``: the percentage of the course watched."""
    return VALID_RATING.usable(views).selectExpr(
        "user_id",
        "course_id AS item_id",
        "100 * proportion_watched AS rating",
        "viewed_at",
    )


def read_views(
    spark: SparkSession, data: DataLocation, keep_malformed: bool = False
) -> DataFrame:
    """Read all course views. The ``viewed_at`` column is optional in CSV exports."""
    return read_table(
        spark, data, "course_views", {"viewed_at": "NULL"}, keep_malformed
    )


def read_ratings(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Read the valid course views as ratings."""
    return views_to_ratings(read_views(spark, data))


def build_user_histories(ratings: DataFrame, by_user: bool = False) -> DataFrame:
    """Aggregate ratings into one row per user, materialized for reuse in later passes.

    ``by_user`` replaces one of the two shuffles with a scan. It produces more, smaller partitions,
    which is a poor fit for models that collect per-partition sums on every iteration.
    """
    return materialize(
        to_histories(merge_duplicate_ratings(ratings, by_user), by_user=by_user)
    )


def rename_items_to_courses(df: DataFrame) -> DataFrame:
    """Rename the operators' item columns to course columns, e.g. ``item_id`` to ``course_id``."""
    return df.toDF(*(name.replace("item", "course") for name in df.columns))


def rename_courses_to_items(df: DataFrame) -> DataFrame:
    """Rename course columns to item columns; the inverse of ``rename_items_to_courses``."""
    return df.toDF(*(name.replace("course", "item") for name in df.columns))
