"""Course recommendations in the formats that downstream consumers need.

Jobs that accept ``model`` load the factors that ``course_model_factors`` wrote to that directory.
If it is omitted, they fit a new model with the given ``penalty``. Scores are unclipped estimates of
the percentage watched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablearn.functions.sql import array_of, exprs, literal
from tablearn.jobs.courses.model import load_or_fit_course_model
from tablearn.jobs.courses.views import (
    N_RECOMMENDATIONS,
    rename_courses_to_items,
    rename_items_to_courses,
    read_ratings,
)
from tablearn.operators.factor_model import FactorModel
from tablearn.operators.factorization import PENALTY
from tablearn.operators.ratings import merge_duplicate_ratings, get_most_popular_items
from tablearn.sources.tables import DataLocation, read_table

_POPULAR_COURSES_TYPE = "ARRAY<STRUCT<rank: INT, course_id: BIGINT, n_viewers: BIGINT, mean_rating: DOUBLE>>"


def course_pair_scores(
    spark: SparkSession,
    data: DataLocation,
    model: str | None = None,
    keep_unknown: bool = False,
    penalty: float = PENALTY,
) -> DataFrame:
    """Predict how much of a requested course a user would watch.

    Requests for a user or course with no ratings are dropped, or kept with a null score if
    ``keep_unknown`` is set.
    """
    requests = read_table(spark, data, "course_requests")
    return score_requests(
        load_or_fit_course_model(spark, data, model, penalty), requests, keep_unknown
    )


def course_recs_for_requested_users(
    spark: SparkSession,
    data: DataLocation,
    model: str | None = None,
    penalty: float = PENALTY,
) -> DataFrame:
    """Recommend five courses to each known user in the requests."""
    requests = read_table(spark, data, "course_requests")
    return rank_courses(
        load_or_fit_course_model(spark, data, model, penalty).for_users(requests)
    )


def course_recs_with_history(
    spark: SparkSession,
    data: DataLocation,
    model: str | None = None,
    penalty: float = PENALTY,
) -> DataFrame:
    """Return each user's top five courses along with their full watch history."""
    return recommend_with_history(load_or_fit_course_model(spark, data, model, penalty))


def course_recs_unwatched(
    spark: SparkSession,
    data: DataLocation,
    model: str | None = None,
    penalty: float = PENALTY,
) -> DataFrame:
    """Recommend the top five unwatched courses to each user."""
    return rank_courses(
        load_or_fit_course_model(spark, data, model, penalty), unwatched_only=True
    )


def course_recs_coverage(
    spark: SparkSession,
    data: DataLocation,
    model: str | None = None,
    penalty: float = PENALTY,
) -> DataFrame:
    """Compare how often each catalogue course is recommended with its actual viewer count."""
    catalogue = read_table(spark, data, "courses")
    # Watched courses come first, so place is negative for them and starts at 0 for recommendations.
    explode_expr = "posexplode(concat(item_ids, matches)) AS (position, course_id)"
    counts = (
        load_or_fit_course_model(spark, data, model, penalty)
        .top_items(N_RECOMMENDATIONS)
        .selectExpr("size(item_ids) AS n_watched", explode_expr)
        .selectExpr("course_id", "position - n_watched AS place")
        .groupBy("course_id")
        .agg(
            *exprs(
                "count_if(place < 0) AS n_viewers",
                "count_if(place >= 0) AS n_recommended",
                "count_if(place = 0) AS n_first",
            )
        )
    )
    return catalogue.join(counts, "course_id", "left").fillna(0, counts.columns[1:])


def cold_start_fallback_recs(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Recommend the five most popular courses to each requested user with no ratings."""
    ratings = read_ratings(spark, data)
    requested_users = (
        read_table(spark, data, "course_requests").select("user_id").dropna().distinct()
    )
    cold_start_users = requested_users.join(
        ratings.select("user_id").distinct(), "user_id", "left_anti"
    )
    return with_popular_courses(cold_start_users, merge_duplicate_ratings(ratings))


def score_requests(
    model: FactorModel, requests: DataFrame, keep_unknown: bool = False
) -> DataFrame:
    """Return ``own_rating`` and ``score`` for each request, preserving duplicates."""
    return rename_items_to_courses(
        model.score(rename_courses_to_items(requests), keep_unknown)
    )


def rank_courses(model: FactorModel, unwatched_only: bool = False) -> DataFrame:
    """Return ``rank``, ``course_id`` and ``score`` for each user's top courses."""
    return rename_items_to_courses(
        model.recommend(N_RECOMMENDATIONS, unwatched_only).drop("own_rating")
    )


def recommend_with_history(model: FactorModel) -> DataFrame:
    """Return one row per user, with recommended and watched courses as arrays."""
    return model.top_items(N_RECOMMENDATIONS).selectExpr(
        "user_id",
        "matches AS recommended",
        "scores",
        "item_ids AS watched",
        "ratings AS watched_ratings",
        "size(array_intersect(matches, item_ids)) AS n_already_watched",
    )


def with_popular_courses(users: DataFrame, deduped_ratings: DataFrame) -> DataFrame:
    """Expand each row into one per popular course, with its rank, viewer count and mean rating."""
    popular_courses = get_most_popular_items(
        deduped_ratings, N_RECOMMENDATIONS
    ).collect()
    courses_expr = array_of(
        f"struct({', '.join(map(literal, (rank, *course)))})"
        for rank, course in enumerate(popular_courses, start=1)
    )
    return users.selectExpr(
        "*", f"inline(CAST({courses_expr} AS {_POPULAR_COURSES_TYPE}))"
    )
