"""Incremental updates to the course recommender between full retraining runs.

A course's normal equations are a sum over its users. Each batch therefore subtracts the affected
users' old contributions from the stored sums and adds their new ones, without needing other users'
ratings. Users are bucketed by a hash of their ID, and a batch reads only the affected buckets.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from tablearn.functions.sql import literal
from tablearn.jobs.courses.views import (
    N_RECOMMENDATIONS,
    views_to_ratings,
    build_user_histories,
    rename_items_to_courses,
)
from tablearn.operators import factorization
from tablearn.operators.factor_model import FactorModel, explode_matches
from tablearn.operators.ratings import (
    merge_rating_cells,
    merge_duplicate_ratings,
    to_cells,
    to_histories,
)
from tablearn.plans.concurrent import run_concurrently
from tablearn.plans.joins import lookup_join
from tablearn.plans.lineage import materialize
from tablearn.sources.outputs import JobFolder
from tablearn.sources.stored import MergeRule
from tablearn.sources.tables import DataLocation, read_table, stream_table
from tablearn.streaming.runner import for_each_batch

RETRAINED_ON = datetime.date(2024, 7, 1)
USER_BUCKETS = 4096

_BUCKET = f"pmod(xxhash64(user_id), {USER_BUCKETS}) AS bucket"


def stream_course_model_refresh(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    retrained_on: datetime.date = RETRAINED_ON,
    penalty: float = factorization.PENALTY,
) -> DataFrame:
    """Refresh the factors and the affected users' recommendations as views arrive.

    The first run trains a full model on all views before ``retrained_on`` and records their source
    files in ``trained_files``. All other views, including late arrivals, update that model
    incrementally: the user's factors are recomputed from their full history, then the course
    factors are recomputed, and the user is recommended five unwatched courses. ``version`` is the
    batch that last updated the user, or 0 for the full training. To retrain, use a new ``output``.
    """
    ratings_stream = _ratings_with_file_path(stream_table(spark, data, "course_views"))
    folder = JobFolder(spark, "stream_course_model_refresh", output)
    model = _StoredModel(folder, penalty)
    trained_files = folder.table("trained_files")
    is_before_cutoff = f"viewed_at < {literal(retrained_on)}"

    def with_training_flag(ratings: DataFrame) -> DataFrame:
        files = trained_files.read().selectExpr("file", "true AS listed")
        joined_df = lookup_join(ratings, files, ["file"], "left")
        return joined_df.selectExpr(
            "*", f"(listed AND {is_before_cutoff}) IS TRUE AS in_training"
        )

    if not model.recommendations.exists():
        initial_ratings = _ratings_with_file_path(
            read_table(spark, data, "course_views")
        )
        # Persist the file list first, so an interrupted training run restarts on the same files.
        if not trained_files.exists():
            trained_files.replace(
                initial_ratings.where(is_before_cutoff).select("file").distinct()
            )
        model.train(with_training_flag(initial_ratings).where("in_training"))

    def process_batch(ratings: DataFrame, version: int) -> None:
        model.refresh(with_training_flag(ratings).where("NOT in_training"), version)

    for_each_batch(ratings_stream, folder, process_batch)
    ranked_df = explode_matches(model.recommendations.read())
    return rename_items_to_courses(
        ranked_df.select("user_id", "rank", "item_id", "score", "version")
    )


def select_users(users: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Filter the stored ``users`` to those in ``user_ids``, reading only their buckets."""
    buckets = [
        str(bucket) for (bucket,) in user_ids.selectExpr(_BUCKET).distinct().collect()
    ]
    pruned_df = users.where(f"bucket IN ({', '.join(buckets)})" if buckets else "false")
    return lookup_join(pruned_df, user_ids, ["user_id"], "left_semi")


def _ratings_with_file_path(views: DataFrame) -> DataFrame:
    return views_to_ratings(views).selectExpr("*", "_metadata.file_path AS file")


class _StoredModel:
    """The model's three tables. Each batch builds only on earlier versions, so replays are safe."""

    def __init__(self, folder: JobFolder, penalty: float):
        self.penalty = penalty
        latest_rule = MergeRule(key=["user_id"], latest_by=["version"])
        bucketed_rule = MergeRule(
            ["bucket", "user_id"], latest_by=["version"], clustered_by="bucket"
        )
        self.users = folder.table("users", merge=bucketed_rule)
        self.courses = folder.table("courses")
        self.recommendations = folder.table("recommendations", merge=latest_rule)

    def train(self, ratings: DataFrame) -> None:
        users = materialize(
            factorization.factorize(build_user_histories(ratings), self.penalty).users
        )
        self._store(0, users, factorization.item_equations(users))

    def refresh(self, ratings: DataFrame, version: int) -> None:
        new_ratings = materialize(merge_duplicate_ratings(ratings))
        affected_user_ids = new_ratings.select("user_id").distinct()
        old_users = materialize(
            select_users(self.users.read(before=version), affected_user_ids)
        )
        courses = self.courses.read(before=version)
        factors_expr = (
            f"coalesce(factors, {factorization.random_factors('item_id')}) AS factors"
        )
        all_courses = courses.join(
            new_ratings.select("item_id").distinct(), "item_id", "full"
        )
        updated_users = materialize(
            factorization.solve_users(
                to_histories(merge_rating_cells(to_cells(old_users), new_ratings)),
                all_courses.selectExpr("item_id", factors_expr),
                self.penalty,
            )
        )
        self._store(
            version,
            updated_users,
            factorization.update_item_equations(courses, old_users, updated_users),
        )

    def _store(self, version: int, users: DataFrame, equations: DataFrame) -> None:
        versioned_users = users.selectExpr("*", f"{version}L AS version")
        courses = factorization.solve_items(equations, self.penalty)
        run_concurrently(
            users.sparkSession,
            lambda: self.users.append(
                versioned_users.selectExpr("*", _BUCKET), version
            ),
            lambda: self.courses.replace(courses, version),
        )
        model = FactorModel(versioned_users, self.courses.read(), factorization.RANK)
        top_items = model.top_items(N_RECOMMENDATIONS, unrated_only=True)
        self.recommendations.append(
            top_items.select("user_id", "matches", "scores", "version"), version
        )
