"""End-to-end course recommender: train the model, recommend to all users and score requests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablearn.cli import run_job
from tablearn.jobs.courses.recommendations import (
    recommend_with_history,
    rank_courses,
    score_requests,
)
from tablearn.jobs.courses.views import (
    VALID_RATING,
    N_RECOMMENDATIONS,
    views_to_ratings,
    build_user_histories,
    rename_items_to_courses,
    read_views,
)
from tablearn.jobs.courses.watch_table import store_watch_table
from tablearn.operators.factorization import PENALTY, factorize
from tablearn.plans.concurrent import run_concurrently
from tablearn.sources.outputs import JobFolder
from tablearn.sources.tables import DataLocation, read_table

N_EXAMPLE_USERS = 5


def course_recommender(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    penalty: float = PENALTY,
) -> DataFrame:
    """Train on the percentage of each course watched and recommend five courses to every user.

    Results may include watched courses, in which case ``own_rating`` is the user's mean rating.
    Writes ``row_counts``, the wide ``watch_table``, five ``example_users`` with their history, and
    ``request_scores`` and ``request_recommendations`` for the requests. Use ``course_model_tuning``
    to choose a ``penalty`` for the data.
    """
    views = read_views(spark, data, keep_malformed=True)
    requests = read_table(spark, data, "course_requests")
    folder = JobFolder(spark, "course_recommender", output)
    histories = build_user_histories(views_to_ratings(views))
    fitted_model, _ = run_concurrently(
        spark,
        partial(factorize, histories, penalty),
        partial(store_watch_table, histories, folder),
    )
    model = fitted_model.materialized()
    example_model = replace(
        model, users=model.users.orderBy("user_id").limit(N_EXAMPLE_USERS)
    )
    folder.publish(
        row_counts=VALID_RATING.counts(views),
        example_users=lambda: recommend_with_history(example_model),
        request_scores=lambda: score_requests(model, requests),
        request_recommendations=lambda: rank_courses(model.for_users(requests)),
    )
    return rename_items_to_courses(model.recommend(N_RECOMMENDATIONS))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the CLI. Reads Parquet, or CSV with a header and an inferred schema."""
    run_job(course_recommender, ["course_views", "course_requests"], argv)


if __name__ == "__main__":
    main()
