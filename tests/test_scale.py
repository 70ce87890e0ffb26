"""Scalability tests for scan pushdown, join strategies, data skew and fault tolerance."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tablearn.catalog import JOBS
from tablearn.operators.ratings import merge_duplicate_ratings, to_histories
from tests.support import (
    assert_matches_sql,
    assert_rows,
    simulate_executor_loss_after_actions,
    get_executed_plan,
)


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("views_baseline_metrics", "Not(EqualTo(is_cancelled,true))", "country"),
        ("next_month_views_regression", "IsNotNull(payment_method_type)", None),
        ("house_price_raw_row_model", "Not(EqualTo(sqft_living,0))", "latitude"),
        (
            "cold_start_fallback_recs",
            "LessThanOrEqual(proportion_watched,1.0)",
            "viewed_at",
        ),
        ("csv_schema_inference", "StringEndsWith(file_name,.csv)", "line_id"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, small, configure, name, pushed, unread
):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    plan = get_executed_plan(JOBS[name](spark, small.path))
    assert pushed in plan
    assert f"{unread}:" not in " ".join(re.findall(r"ReadSchema: \S+", plan))


def test_scoring_and_country_grouping_avoid_shuffles_and_udfs(spark, small):
    for name in ("house_price_tuned_regression", "trial_country_grouping"):
        assert not re.search(
            "Exchange|Arrow|Python|UDF",
            get_executed_plan(JOBS[name](spark, small.path)),
        )


@pytest.mark.parametrize(
    "name", ["csv_bad_line_quarantine", "labelled_cluster_quality"]
)
def test_checkpoint_joins_to_source_with_aqe_disabled(spark, medium, configure, name):
    configure({"spark.sql.adaptive.enabled": "false"})
    assert_matches_sql(spark, JOBS[name], medium)


@pytest.mark.parametrize(("bound", "n_broadcast"), [(1 << 20, 2), (0, 0)])
def test_course_totals_are_broadcast_only_below_size_threshold(
    spark, awkward, many_partitions, monkeypatch, bound, n_broadcast
):
    monkeypatch.setattr("tablearn.plans.joins.MAX_BROADCAST_BYTES", bound)
    plan = get_executed_plan(JOBS["related_courses"](spark, awkward.path))
    assert plan.count("BroadcastHashJoin") == n_broadcast
    assert plan.count("SortMergeJoin") == 2 - n_broadcast
    assert_matches_sql(spark, JOBS["related_courses"], awkward)


def test_partitions_stay_balanced_with_skewed_user_and_item_keys(
    spark, many_partitions
):
    ratings = spark.range(0, 90_000, 1, 6).selectExpr(
        "IF(id % 3 = 0, 7, pmod(xxhash64(id), 5000)) AS user_id",
        "IF(id % 3 = 1, 1, pmod(xxhash64(id, 1), 200)) AS item_id",
        "50D AS rating",
    )
    histories = to_histories(merge_duplicate_ratings(ratings))
    items_per_user = histories.select(
        F.spark_partition_id().alias("task"), F.size("item_ids").alias("n")
    )
    items_per_partition = items_per_user.toPandas().groupby("task")["n"].sum()
    assert (
        len(items_per_partition) == 8
        and items_per_partition.max() < 1.15 * items_per_partition.mean()
    )


@pytest.mark.parametrize(
    "name",
    [
        "at_risk_subscribers",
        "course_campaign_audiences",
        "course_pair_scores",
        "gym_cluster_sweep",
        "trial_forest_rules",
        "views_forecast_from_history",
    ],
)
def test_results_are_unchanged_by_executor_loss_between_actions(
    spark, small, monkeypatch, name
):
    expected = JOBS[name](spark, small.path).toArrow()
    simulate_executor_loss_after_actions(spark, monkeypatch)
    assert_rows(JOBS[name](spark, small.path), expected, tolerance=1e-7)
