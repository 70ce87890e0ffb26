"""Streaming jobs that update course ratings and viewer counts from course views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablearn.functions.sql import exprs
from tablearn.jobs.courses.views import views_to_ratings, rename_items_to_courses
from tablearn.sources.outputs import JobFolder
from tablearn.sources.stored import MergeRule
from tablearn.sources.tables import DataLocation, stream_table
from tablearn.streaming.runner import deduplicate_stream, for_each_batch

WEEK_START = "trunc(date(viewed_at), 'week') AS week_start"
RATING_MERGE_RULE = MergeRule(
    key=["user_id", "course_id"],
    latest_by=["last_viewed_at", "last_rating"],
    combined={"n_ratings": "sum", "total_rating": "sum"},
)


def stream_course_ratings_upsert(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Upsert incoming views into the ``ratings`` table, keyed by user and course.

    ``last_rating`` comes from the latest view. Null timestamps count as the earliest and ties go to
    the highest rating, so the result does not depend on arrival order.
    """
    folder = JobFolder(spark, "stream_course_ratings_upsert", output)
    ratings_table = folder.table("ratings", merge=RATING_MERGE_RULE)
    updates_df = _read_rating_stream(spark, data).selectExpr(
        "user_id",
        "course_id",
        "1L AS n_ratings",
        "rating AS total_rating",
        "viewed_at AS last_viewed_at",
        "rating AS last_rating",
    )
    for_each_batch(updates_df, folder, ratings_table.upsert)
    return ratings_table.read()


def stream_weekly_course_activity(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Aggregate the rating count, exact distinct viewer count and mean rating per course and week.

    Weeks start on Monday. Each micro-batch upserts only the groups it changes into ``weeks``.
    """
    key_columns = ["week_start", "course_id"]
    ratings_df = (
        _read_rating_stream(spark, data)
        .where("viewed_at IS NOT NULL")
        .selectExpr(WEEK_START, "course_id", "user_id", "rating")
    )
    # Streaming does not support distinct counts, so add one null-rating row per distinct viewer.
    viewers_df = deduplicate_stream(
        ratings_df.drop("rating"), [*key_columns, "user_id"]
    )
    activity_df = (
        ratings_df.unionByName(viewers_df, allowMissingColumns=True)
        .groupBy(*key_columns)
        .agg(
            *exprs(
                "count(rating) AS n_ratings",
                "count_if(rating IS NULL) AS n_viewers",
                "avg(rating) AS mean_rating",
            )
        )
    )
    folder = JobFolder(spark, "stream_weekly_course_activity", output)
    weeks_table = folder.table(
        "weeks", merge=MergeRule(key_columns, latest_by=["n_ratings"])
    )
    for_each_batch(activity_df, folder, weeks_table.upsert, "update", state="growing")
    return weeks_table.read()


def _read_rating_stream(spark: SparkSession, data: DataLocation) -> DataFrame:
    return rename_items_to_courses(
        views_to_ratings(stream_table(spark, data, "course_views"))
    )
