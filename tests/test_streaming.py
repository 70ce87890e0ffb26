"""Test that streaming results are consistent across batching, arrival order and restarts."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pytest import approx

from tablearn.catalog import JOBS
from tablearn.jobs.courses.model import load_or_fit_course_model
from tablearn.jobs.gym.standing_segments import INITIAL_CENTROIDS
from tablearn.sources import tables as table_sources
from tablearn.sources.stored import StoredTable
from tablearn.streaming.course_model import select_users, stream_course_model_refresh
from tablearn.streaming.gym import stream_gym_clusters
from tablearn.streaming.subscribers import (
    stream_active_subscribers,
    stream_inactivity_scoring,
)
from tablearn.streaming.trials import stream_trial_files_ingest
from tests import brute_force as brute
from tests.samples import COUNTRY_GROUPS, build_csv_line_rows, observation
from tests.support import assert_rows, frame, get_executed_plan, read_stored_table

INPUTS = {
    "stream_trial_files_ingest": "csv_lines",
    "stream_course_ratings_upsert": "course_views",
    "stream_weekly_course_activity": "course_views",
    "stream_active_subscribers": "chapter_views",
    "stream_views_regression": "chapter_views",
    "stream_inactivity_confusion": "chapter_views",
    "stream_house_profile": "house_sales",
}


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    monkeypatch.setattr(table_sources, "FILES_PER_BATCH", 1)


def split_into_thirds(table):
    return [table.take(np.arange(start, table.num_rows, 3)) for start in range(3)]


def uncommit_last_batch(output):
    """Simulate a crash after the last micro-batch was written but before it was committed."""
    commits_dir = Path(output, "progress", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.mark.parametrize("name", INPUTS)
def test_results_are_unchanged_by_batching_and_replay(
    spark, awkward, tables, output, name
):
    job, table_name = JOBS[name], INPUTS[name]
    first, second, third = split_into_thirds(awkward.arrow(table_name))
    tables.add("country_groups", COUNTRY_GROUPS).add(table_name, first).add(
        table_name, second
    )
    job(spark, tables.path, output)
    uncommit_last_batch(output)
    tables.add(table_name, third)
    assert_rows(job(spark, tables.path, output), job(spark, awkward.path))


def test_late_rows_do_not_change_subscriber_status(spark, tables, output):
    def ingest_and_get_active_ids(*rows):
        tables.add(
            "chapter_views",
            [
                observation(user_id, month, is_cancelled=cancelled)
                for user_id, month, cancelled in rows
            ],
        )
        result = stream_active_subscribers(spark, tables.path, output)
        table = StoredTable(spark, f"{output}/subscribers")
        assert_rows(table.read(), result)
        assert_rows(table.compact().read(), result)
        return set(frame(result)["user_id"])

    assert ingest_and_get_active_ids((1, 5, False), (2, 5, True), (3, 5, False)) == {
        1,
        3,
    }
    assert ingest_and_get_active_ids((1, 4, True), (2, 4, False), (3, 6, None)) == {1}
    assert ingest_and_get_active_ids((2, 6, False)) == {1, 2}


def test_failure_between_table_writes_does_not_lose_quarantined_lines(
    spark, tables, output, monkeypatch
):
    # The malformed line is synthetic test data.
    lines = ["header", "1,US,1,1,1,1", "2,US,one,1,1,1"]
    tables.add("country_groups", COUNTRY_GROUPS)
    tables.add("csv_lines", build_csv_line_rows([("free_trials", "a.csv", lines)]))
    original_append = StoredTable.append

    def fail_on_quarantine_append(table, rows, version=None):
        if table.path.endswith("quarantine"):
            raise InterruptedError
        return original_append(table, rows, version)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "append", fail_on_quarantine_append)
        stream_trial_files_ingest(spark, tables.path, output)
    assert stream_trial_files_ingest(spark, tables.path, output).count() == 1
    quarantine = read_stored_table(spark, output, "quarantine")[
        ["file_name", "line_no", "raw_line", "reason"]
    ]
    assert quarantine.to_numpy().tolist() == [
        ["a.csv", 3, lines[2], "invalid_rebill_period"]
    ]


def test_scoring_reuses_model_and_scores_each_row_exactly_once(spark, tables, output):
    tables.add(
        "chapter_views",
        [observation(user_id, month) for user_id in range(60) for month in (0, 5)],
    )
    before = frame(stream_inactivity_scoring(spark, tables.path, output), "user_id")
    uncommit_last_batch(output)
    late_training_rows = [
        observation(user_id, 1, next_month_views=0) for user_id in range(60)
    ]
    tables.add(
        "chapter_views",
        late_training_rows + [observation(user_id, 5) for user_id in range(60)],
    )
    after = frame(stream_inactivity_scoring(spark, tables.path, output), "user_id")
    assert after["probability"].tolist() == before["probability"].repeat(2).tolist()


def test_gym_centroid_updates_count_each_point_exactly_once(
    spark, sample, tables, output
):
    centroids = INITIAL_CENTROIDS
    seen_points = np.empty((0, 4))
    assignments = np.empty(0, dtype=int)
    for batch in split_into_thirds(sample.arrow("gym_results")):
        points = batch.to_pandas().iloc[:, 2:].dropna().to_numpy()
        seen_points = np.vstack([seen_points, points])
        assignments = np.r_[
            assignments, brute.distances(points, centroids).argmin(axis=1)
        ]
        centroids = brute.cluster_means(seen_points, assignments, centroids)

        tables.add("gym_results", batch)
        actual = frame(stream_gym_clusters(spark, tables.path, output), "cluster")
        assert np.stack(actual["centre"]) == approx(centroids)
        assert (
            actual["n_absorbed"].tolist()
            == np.bincount(assignments, minlength=4).tolist()
        )
        uncommit_last_batch(output)


def test_batching_increases_gym_kmeans_cost_by_at_most_ten_percent(
    spark, medium, tables
):
    def compute_cost(dataset) -> float:
        centroids = np.stack(frame(stream_gym_clusters(spark, dataset.path))["centre"])
        return brute.distances(points, centroids).min(axis=1).sum()

    points = medium.arrow("gym_results").to_pandas().iloc[:, 2:].dropna().to_numpy()
    for batch in split_into_thirds(medium.arrow("gym_results")):
        tables.add("gym_results", batch)
    assert compute_cost(tables) <= 1.1 * compute_cost(medium)


def test_initial_training_is_not_limited_by_files_per_batch(
    spark, small, tables, output
):
    historical_views = small.sql("FROM course_views WHERE viewed_at < '2024-07-01'")
    tables.add("course_views", historical_views[:50]).add(
        "course_views", historical_views[50:]
    )
    recommendations = stream_course_model_refresh(
        spark, tables.path, output, penalty=3.0
    )
    assert set(frame(recommendations)["version"]) == {0}
    batch_factors = load_or_fit_course_model(
        spark, tables.path, penalty=3.0
    ).users.select("user_id", "factors")
    streaming_factors = (
        StoredTable(spark, f"{output}/users").read().select("user_id", "factors")
    )
    assert_rows(streaming_factors, batch_factors, tolerance=1e-6)
    assert recommendations.count() == 5 * batch_factors.count()


def test_refreshed_course_model_stays_consistent_with_all_ratings(
    spark, small, tables, output
):
    historical_views = small.sql("FROM course_views WHERE viewed_at < '2024-07-01'")
    recent_views = small.sql(
        "FROM course_views WHERE (viewed_at < '2024-07-01') IS NOT true"
    )
    first, second, third = split_into_thirds(recent_views)
    tables.add("course_views", historical_views).add("course_views", first).add(
        "course_views", second
    )
    stream_course_model_refresh(spark, tables.path, output)
    uncommit_last_batch(output)
    cold_start_view = (-1, -1, 0.9, None)
    late_view = (-2, 1001, 0.4, dt.datetime(2023, 1, 1))
    tables.add("course_views", [*third.to_pylist(), cold_start_view, late_view])
    recommendations = frame(
        stream_course_model_refresh(spark, tables.path, output), "user_id", "rank"
    )

    ratings = tables.frame(
        """SELECT user_id, course_id, 100 * proportion_watched AS rating FROM course_views
           WHERE user_id + course_id IS NOT NULL AND proportion_watched BETWEEN 0 AND 1"""
    )
    users = read_stored_table(spark, output, "users", "user_id")
    courses = read_stored_table(spark, output, "courses", "item_id")
    assert courses["n_ratings"].tolist() == ratings.groupby("course_id").size().tolist()
    user_factors = pd.DataFrame(np.stack(users["factors"]), users["user_id"])
    expected_course_factors = brute.solve_factors(ratings, "course_id", user_factors)
    np.testing.assert_allclose(
        np.stack(courses["factors"]), expected_course_factors, atol=1e-6
    )
    squared_error = brute.factor_loss(ratings, user_factors, expected_course_factors, 0)
    assert squared_error < 0.25 * len(ratings) * ratings["rating"].var()

    assert recommendations["user_id"].tolist() == users["user_id"].repeat(5).tolist()
    assert recommendations.merge(ratings, on=["user_id", "course_id"]).empty
    latest_recs = recommendations[recommendations["version"] == 4]
    assert {-1, -2} < set(latest_recs["user_id"]) and set(
        recommendations["version"]
    ) == {0, 2, 3, 4}
    factor_products = (
        user_factors.loc[latest_recs["user_id"]].to_numpy()
        * expected_course_factors.loc[latest_recs["course_id"]].to_numpy()
    )
    np.testing.assert_allclose(
        latest_recs["score"], factor_products.sum(axis=1), atol=1e-4
    )


def test_select_users_pushes_down_bucket_filter(spark, small, output):
    stream_course_model_refresh(spark, small.path, output)
    users_df = StoredTable(spark, f"{output}/users").read()
    user = users_df.selectExpr("max(user_id)").first()[0]
    selected_df = select_users(users_df, spark.range(user, user + 1).toDF("user_id"))
    assert_rows(selected_df, users_df.where(f"user_id = {user}"))
    scans = [
        line
        for line in get_executed_plan(selected_df).splitlines()
        if "FileScan" in line
    ]
    assert scans and all(
        "EqualTo(bucket," in scan for scan in scans if "factors" in scan
    )
    assert select_users(users_df, spark.range(0).toDF("user_id")).collect() == []
    for file in Path(output, "users").rglob("*.parquet"):
        assert pd.read_parquet(file)["bucket"].is_monotonic_increasing


def test_state_store_is_disk_backed_without_changing_session_config(
    spark, awkward, output, monkeypatch
):
    monkeypatch.setattr(spark.conf, "set", None)
    original_conf = spark.conf.getAll
    JOBS["stream_inactivity_confusion"](spark, awkward.path)
    JOBS["stream_house_profile"](spark, awkward.path, output)
    assert spark.conf.getAll == original_conf
    assert any(Path(output, "progress", "state").rglob("*.changelog"))
