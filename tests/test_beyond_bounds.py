"""Test that results are unchanged when inputs exceed the broadcast or collect limits."""

from __future__ import annotations

import pytest

from tablearn.catalog import JOBS
from tablearn.jobs.courses.views import build_user_histories, read_ratings
from tablearn.operators.factorization import factorize
from tablearn.sources.stored import StoredTable
from tests.support import assert_matches_sql, assert_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

TINY_LIMITS = {
    "operators.factorization.MAX_BROADCAST_ITEMS": 3,
    "operators.features.MAX_INLINE_VALUES": 2,
    "operators.grouping.MAX_INLINE_VALUES": 2,
    "operators.item_similarity.BLOCK_ITEMS": 3,
    "operators.matching.MAX_BROADCAST_NUMBERS": 30,
    "operators.matching.ROWS_PER_SHARD": 10,
    "operators.moments.MAX_CELLS": 2,
    "operators.ratings.MAX_COLUMNS": 4,
    "plans.batches.MAX_UNREDUCED_SUMS": 0,
    "plans.joins.MAX_BROADCAST_BYTES": 0,
    "plans.joins.ROWS_PER_SALT": 5,
}


@pytest.fixture
def shrink_bounds(monkeypatch):
    def apply_limits(**overrides: int) -> None:
        for name, limit in (TINY_LIMITS | overrides).items():
            monkeypatch.setattr(f"tablearn.{name}", limit)

    return apply_limits


@pytest.mark.parametrize(
    "name",
    [
        "course_rating_matrix",
        "csv_bad_line_quarantine",
        "csv_schema_inference",
        "house_feature_vectors",
        "house_sales_merge",
        "labelled_cluster_quality",
        "nearest_centre_assignment",
        "related_courses",
        "stream_trial_files_ingest",
        "subscriber_category_encoding",
        "subscriber_encoded_correlations",
        "subscriber_feature_drift",
        "trial_best_splits",
        "trial_country_index_lookup",
    ],
)
def test_exact_jobs_match_reference_sql(spark, awkward, shrink_bounds, name):
    shrink_bounds(**{"operators.features.MAX_VALUES": 2})
    assert_matches_sql(spark, JOBS[name], awkward)


@pytest.mark.parametrize(
    ("name", "tolerance"),
    [
        ("gym_reps_regression", 1e-8),
        ("house_cross_validation", 1e-6),
        ("watching_subscriber_forecasts", 1e-8),
        ("views_forecast_from_history", 1e-8),
        ("inactivity_coefficients", 1e-3),
        ("inactivity_score_reasons", 1e-3),
        ("stream_inactivity_scoring", 1e-4),
    ],
)
def test_mllib_fallback_fits_same_linear_models(
    spark, awkward, shrink_bounds, name, tolerance
):
    moments_result = JOBS[name](spark, awkward.path).toArrow()
    shrink_bounds()
    assert_rows(JOBS[name](spark, awkward.path), moments_result, tolerance)


def test_screening_with_joined_model_matches_broadcast_model(
    spark, small, shrink_bounds
):
    broadcast_result = JOBS["gym_delivery_screening"](spark, small.path).toArrow()
    shrink_bounds()
    assert_rows(JOBS["gym_delivery_screening"](spark, small.path), broadcast_result)


def test_join_based_als_matches_broadcast_als(spark, awkward, shrink_bounds):
    users = build_user_histories(read_ratings(spark, awkward.path))
    expected = factorize(users, iterations=2).recommend(5, unrated_only=True).toArrow()
    shrink_bounds()
    assert_rows(
        factorize(users, iterations=2).recommend(5, unrated_only=True), expected, 1e-7
    )


def test_pivot_over_column_limit_stores_all_cells_as_maps(
    spark, awkward, shrink_bounds, output
):
    shrink_bounds()
    assert_matches_sql(spark, JOBS["course_watch_pivot"], awkward, output)
    stored_df = StoredTable(spark, f"{output}/watch_table").read()
    cells = stored_df.selectExpr(
        "user_id", "map_keys(percents)", "map_values(percents)"
    )
    assert_rows(cells, JOBS["course_watch_pivot"](spark, awkward.path).drop("n_empty"))
