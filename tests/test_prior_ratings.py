"""Tests that prior rating aggregates are exact and partition sizes stay bounded as inputs grow."""

from __future__ import annotations

import re

import pytest

from tablearn.operators.prior_ratings import with_prior_ratings
from tests.support import assert_rows, get_executed_plan


def make_observations_and_ratings(spark, n_rows, n_ratings, n_users):
    user_expr = f"pmod(xxhash64(id), {n_users}) AS user_id"
    date_expr = (
        "date_add(DATE '2024-01-01', int(nullif(pmod(xxhash64(id, 1), 60), 13)))"
    )
    observations = spark.range(n_rows).selectExpr(
        "id", user_expr, f"{date_expr} AS asked_on"
    )
    ratings = spark.range(-n_ratings, 0).selectExpr(
        user_expr,
        "pmod(xxhash64(id, 2), 25) AS item_id",
        "double(pmod(id, 101)) AS rating",
        f"to_timestamp_ntz({date_expr}) AS rated_at",
    )
    return observations, ratings


@pytest.mark.parametrize(
    ("n_rows", "n_ratings"), [(10, 10**7), (10, 10**8), (10**8, 10)]
)
def test_partition_count_scales_with_input_size(spark, n_rows, n_ratings):
    observations, ratings = make_observations_and_ratings(
        spark, n_rows, n_ratings, n_users=10**6
    )
    plan = get_executed_plan(
        with_prior_ratings(observations, "asked_on", ratings, "rated_at", 30)
    )
    [(n_partitions, shuffle_origin)] = re.findall(
        r"hashpartitioning\(user_id#\d+L, (\d+)\), (\w+)", plan
    )
    n_dated_rows = observations.dropna().count() + ratings.dropna().count()
    assert n_dated_rows / int(n_partitions) <= 500_000
    # Adaptive query execution may coalesce the partitions of any other kind of shuffle.
    assert shuffle_origin == "REPARTITION_BY_NUM"


@pytest.mark.parametrize("recent_days", [1, 30, 1000])
def test_matches_reference_join_with_many_ratings_per_day(spark, tables, recent_days):
    observations, ratings = make_observations_and_ratings(
        spark, n_rows=400, n_ratings=1500, n_users=5
    )
    tables.add("asked", observations.toArrow()).add("ratings", ratings.toArrow())
    expected = tables.sql(f"""
        SELECT id, a.user_id, asked_on, count(*) FILTER (rated_at >= asked_on - {recent_days}),
               count(DISTINCT item_id), coalesce(avg(rating), 0)
        FROM asked a LEFT JOIN ratings r ON r.user_id = a.user_id AND rated_at < asked_on
        GROUP BY ALL""")
    assert_rows(
        with_prior_ratings(observations, "asked_on", ratings, "rated_at", recent_days),
        expected,
    )
