"""Train, publish, load and tune the matrix factorization model used for recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablearn.functions.splits import md5_bucket
from tablearn.jobs.courses.views import (
    N_RECOMMENDATIONS,
    rename_courses_to_items,
    build_user_histories,
    rename_items_to_courses,
    read_ratings,
)
from tablearn.operators.factor_model import FactorModel
from tablearn.operators.factor_tuning import compute_holdout_errors, evaluate_ranking
from tablearn.operators.factorization import PENALTY, RANK, factorize
from tablearn.sources.outputs import JobFolder
from tablearn.sources.stored import StoredTable
from tablearn.sources.tables import DataLocation

PENALTIES = (0.1, 1.0, 3.0, 10.0)
# Split by (user, course) pair so that duplicate ratings cannot leak between train and holdout.
IS_TRAIN = md5_bucket("concat(user_id, ':', item_id)") + " < 8"


def load_or_fit_course_model(
    spark: SparkSession,
    data: DataLocation,
    model_path: str | None = None,
    penalty: float = PENALTY,
) -> FactorModel:
    """Load the model saved by ``course_model_factors``, or fit one if ``model_path`` is None."""
    if model_path is None:
        return factorize(build_user_histories(read_ratings(spark, data)), penalty)
    user_factors, course_factors = (
        rename_courses_to_items(StoredTable(spark, f"{model_path}/{name}").read())
        for name in ("user_factors", "course_factors")
    )
    return FactorModel(user_factors, course_factors, RANK)


def course_model_factors(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    penalty: float = PENALTY,
) -> DataFrame:
    """Fit and publish ten latent factors per user and course, so downstream jobs can skip training.

    Writes ``user_factors`` and ``course_factors``. To reuse them, pass this job's ``output`` as the
    ``model`` of a recommendation job.
    """
    model = load_or_fit_course_model(spark, data, penalty=penalty)
    tables = JobFolder(spark, "course_model_factors", output).publish(
        user_factors=rename_items_to_courses(model.users),
        course_factors=rename_items_to_courses(model.items),
    )

    def read_factors(side: str, n_ratings: str) -> DataFrame:
        factors = "CAST(factors AS ARRAY<FLOAT>) AS factors"
        columns = (
            f"'{side}' AS side",
            f"{side}_id AS id",
            f"{n_ratings} AS n_ratings",
            factors,
        )
        return tables[f"{side}_factors"].read().selectExpr(*columns)

    user_factors = read_factors(
        "user", "aggregate(counts, 0L, (total, n) -> total + n)"
    )
    return user_factors.union(read_factors("course", "n_ratings"))


def course_model_tuning(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compare the recommender's holdout error at four penalties against a mean-rating baseline.

    Holds out 20% of the (user, course) pairs. Their ratings are scored if both the user and the
    course appear in the training set, and counted as dropped otherwise.
    """
    return compute_holdout_errors(read_ratings(spark, data), IS_TRAIN, PENALTIES)


def course_ranking_quality(
    spark: SparkSession, data: DataLocation, penalty: float = PENALTY
) -> DataFrame:
    """Evaluate the top five recommendations against a popularity baseline.

    Low rating error does not imply good ranking. Holds out 20% of the (user, course) pairs and
    reports ``hit_rate``, ``precision`` and ``recall`` on them for each ``method``.
    """
    return evaluate_ranking(
        read_ratings(spark, data), IS_TRAIN, N_RECOMMENDATIONS, penalty
    )
