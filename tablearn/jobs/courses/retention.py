"""Recommendations for subscribers at risk of becoming inactive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablearn.functions.sql import literal
from tablearn.jobs.courses.model import load_or_fit_course_model
from tablearn.jobs.courses.recommendations import rank_courses, with_popular_courses
from tablearn.jobs.subscribers.inactivity_studies import predict_inactivity_risk
from tablearn.operators.factor_model import FactorModel
from tablearn.operators.factorization import PENALTY
from tablearn.operators.ratings import to_cells
from tablearn.plans.concurrent import run_concurrently
from tablearn.plans.lineage import materialize
from tablearn.sources.tables import DataLocation, read_table


def retention_recommendations(
    spark: SparkSession,
    data: DataLocation,
    model: str | None = None,
    min_probability: float = 0.5,
    penalty: float = PENALTY,
) -> DataFrame:
    """Recommend five unwatched courses to each current subscriber likely to be inactive next month.

    ``source`` is 'personal' for subscribers in the model. Cold-start subscribers fall back to the
    most popular courses, marked 'popular', with the course's mean rating as the ``score``.
    """

    def find_at_risk_users() -> DataFrame:
        risk_scores = predict_inactivity_risk(read_table(spark, data, "chapter_views"))
        high_risk_df = risk_scores.where(f"probability > {literal(min_probability)}")
        return materialize(
            high_risk_df.selectExpr("user_id", "probability AS idle_probability")
        )

    def get_factor_model() -> FactorModel:
        fitted_model = load_or_fit_course_model(spark, data, model, penalty)
        return fitted_model if model else fitted_model.materialized()

    at_risk_users, factor_model = run_concurrently(
        spark, find_at_risk_users, get_factor_model
    )
    unwatched_recs = rank_courses(
        factor_model.for_users(at_risk_users), unwatched_only=True
    )
    personal_recs = at_risk_users.join(unwatched_recs, "user_id")
    cold_start_users = at_risk_users.join(factor_model.users, "user_id", "left_anti")
    popular_recs = with_popular_courses(cold_start_users, to_cells(factor_model.users))
    common_columns = "user_id", "idle_probability", "rank", "course_id"
    return personal_recs.selectExpr(
        *common_columns, "score", "'personal' AS source"
    ).union(popular_recs.selectExpr(*common_columns, "mean_rating", "'popular'"))
