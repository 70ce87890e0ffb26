"""Campaign targeting: use the tuned recommender to select the top users for each course."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablearn.cli import run_job
from tablearn.jobs.courses.model import IS_TRAIN, PENALTIES, load_or_fit_course_model
from tablearn.jobs.courses.views import (
    VALID_RATING,
    views_to_ratings,
    build_user_histories,
    rename_items_to_courses,
    read_views,
)
from tablearn.operators.audiences import get_top_users
from tablearn.operators.factor_tuning import compute_holdout_errors
from tablearn.operators.factorization import factorize
from tablearn.sources.outputs import JobFolder
from tablearn.sources.schemas import InvalidInput
from tablearn.sources.tables import DataLocation

AUDIENCE_SIZE = 100


def course_campaign_audiences(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    penalties: Sequence[float] = PENALTIES,
    audience_size: int = AUDIENCE_SIZE,
) -> DataFrame:
    """Tune and publish the recommender, then select the top-scoring new viewers for each course.

    The model is refit on all ratings using the penalty with the lowest holdout error. Returns each
    rated course's ``factors``, its candidate count (users who rated other courses but not this
    one), and the top ``audience_size`` candidates as ``user_ids`` and ``scores``.

    Writes ``row_counts``, ``errors`` per penalty, and ``user_factors`` and ``course_factors`` with
    their ``penalty``. To reuse the factors, pass this job's ``output`` as the ``model`` of a
    recommendation job.
    """
    if (
        audience_size < 1
        or not penalties
        or not all(0 < value < math.inf for value in penalties)
    ):
        raise InvalidInput(
            "the audience size and at least one penalty must be given and positive"
        )
    views = read_views(spark, data, keep_malformed=True)
    ratings = views_to_ratings(views)
    errors = compute_holdout_errors(
        ratings, IS_TRAIN, [float(penalty) for penalty in penalties]
    )
    best_penalty = errors.where("is_best").first().penalty
    fitted_model = factorize(build_user_histories(ratings), best_penalty)
    folder = JobFolder(spark, "course_campaign_audiences", output)
    folder.publish(
        row_counts=VALID_RATING.counts(views),
        errors=errors,
        user_factors=rename_items_to_courses(fitted_model.users).withColumn(
            "penalty", F.lit(best_penalty)
        ),
        course_factors=rename_items_to_courses(fitted_model.items).withColumn(
            "penalty", F.lit(best_penalty)
        ),
    )
    saved_model = load_or_fit_course_model(spark, data, folder.path)
    return saved_model.items.join(
        get_top_users(saved_model, audience_size), "item_id"
    ).selectExpr(
        "item_id AS course_id",
        "penalty",
        "CAST(factors AS ARRAY<FLOAT>) AS factors",
        "n_candidates",
        "user_ids",
        "scores",
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the CLI. Reads Parquet, or CSV with a header and an inferred schema."""
    run_job(course_campaign_audiences, ["course_views"], argv)


if __name__ == "__main__":
    main()
