"""Jobs that build and analyse the user-course matrix."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tablearn.functions.sql import exprs
from tablearn.jobs.courses.views import (
    build_user_histories,
    rename_items_to_courses,
    read_ratings,
    read_views,
)
from tablearn.operators.item_similarity import find_related_items
from tablearn.operators.profile import SKETCH_BITS
from tablearn.operators.ratings import (
    build_dense_indexes,
    merge_duplicate_ratings,
    get_rated_items,
    pivot_ratings,
)
from tablearn.operators.user_segments import segment_users
from tablearn.plans.bounded import TooLarge
from tablearn.plans.joins import lookup_join
from tablearn.plans.lineage import fixed_partitioning, materialize
from tablearn.sources.outputs import JobFolder
from tablearn.sources.tables import DataLocation

log = logging.getLogger(__name__)

_RATING_SUMS = "zip_with(counts, ratings, (n, mean) -> n * mean)"


def course_watch_pivot(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Compute the percentage watched per user and course, summed over repeat viewings.

    Returns each user's non-empty cells as arrays, with a count of the empty cells. Writes the same
    data to ``watch_table`` with one column per course.
    """
    users = build_user_histories(read_ratings(spark, data), by_user=True)
    n_courses = store_watch_table(users, JobFolder(spark, "course_watch_pivot", output))
    return users.selectExpr(
        "user_id",
        "item_ids AS course_ids",
        f"{_RATING_SUMS} AS percents",
        f"{n_courses}L - size(item_ids) AS n_empty",
    )


def store_watch_table(users: DataFrame, folder: JobFolder) -> int:
    """Write the pivot table of summed ratings and return the number of courses.

    Falls back to a single map column, ``percents``, if there are too many courses to pivot.
    """
    rating_sums = users.selectExpr("user_id", "item_ids", f"{_RATING_SUMS} AS ratings")
    try:
        watch_table = pivot_ratings(rating_sums)
        n_courses = len(watch_table.columns) - 1
    except TooLarge as exc:
        log.warning("storing watch_table as a map by course: %s", exc)
        watch_table = rating_sums.selectExpr(
            "user_id", "map_from_arrays(item_ids, ratings) AS percents"
        )
        n_courses = get_rated_items(users).count()
    folder.table("watch_table").replace(watch_table)
    return n_courses


def course_rating_matrix(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Merge duplicate ratings and assign dense user and course indexes for tools with 32-bit ids.

    Writes ``user_indexes`` and ``course_indexes``, which map the indexes back to the original ids.
    """
    merged = merge_duplicate_ratings(read_ratings(spark, data), by_user=True)
    # Preserve the ratings' partitioning so that the user join only moves the user indexes.
    with fixed_partitioning(spark):
        ratings = materialize(merged)
    user_indexes, item_indexes = build_dense_indexes(ratings)
    tables = JobFolder(spark, "course_rating_matrix", output).publish(
        user_indexes=user_indexes, course_indexes=rename_items_to_courses(item_indexes)
    )
    # A user has at most one row per course, so only the course join can have a skewed key.
    with_user_index = rename_items_to_courses(ratings).join(
        tables["user_indexes"].read(), "user_id"
    )
    return lookup_join(
        with_user_index, tables["course_indexes"].read(), ["course_id"]
    ).select(
        "user_id", "course_id", "user_index", "course_index", "n_ratings", "rating"
    )


def course_audience_estimates(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count views and approximate distinct viewers for each course, per quarter and overall.

    The overall estimate merges the quarterly HyperLogLog sketches, so the views are scanned once.
    """
    views = read_views(spark, data).dropna(subset=["user_id", "course_id"])
    quarterly_stats = views.groupBy(
        "course_id", *exprs("trunc(date(viewed_at), 'quarter') AS start")
    ).agg(
        *exprs(
            "count(1) AS n_views", f"hll_sketch_agg(user_id, {SKETCH_BITS}) AS sketch"
        )
    )
    period_expr = "explode(array_compact(array('all', concat(year(start), '-Q', quarter(start)))))"
    viewers_expr = (
        "least(hll_sketch_estimate(hll_union_agg(sketch)), sum(n_views)) AS viewers"
    )
    return (
        quarterly_stats.selectExpr("*", f"{period_expr} AS period")
        .groupBy("course_id", "period")
        .agg(*exprs("sum(n_views) AS n_views", viewers_expr))
    )


def related_courses(
    spark: SparkSession, data: DataLocation, count: int = 5
) -> DataFrame:
    """Return each course's ``count`` most correlated courses in the user-course matrix."""
    users = build_user_histories(read_ratings(spark, data), by_user=True)
    return rename_items_to_courses(find_related_items(users, count))


def viewer_taste_segments(
    spark: SparkSession, data: DataLocation, k: int = 8
) -> DataFrame:
    """Cluster viewers by their mean rating per course to find segments with similar preferences."""
    return segment_users(read_ratings(spark, data), k)
