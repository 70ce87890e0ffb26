"""Tests that ratings are partitioned by user in one shuffle and skewed users do not overload a task."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tablearn.catalog import JOBS
from tablearn.operators import item_similarity
from tablearn.operators.ratings import merge_duplicate_ratings
from tablearn.plans.lineage import ADAPTIVE_SETTING, fixed_partitioning
from tests.support import assert_matches_sql, assert_rows, get_executed_plan

pytestmark = pytest.mark.usefixtures("many_partitions")

WATCH_JOBS = ["course_rating_matrix", "course_watch_pivot", "related_courses"]
N_VIEWS, N_COURSES = 40_000, 30
UNIFORM_USER_EXPR = "pmod(xxhash64(id), 4000)"
USER_DISTRIBUTIONS = {
    "even": UNIFORM_USER_EXPR,
    "some unknown": f"nullif({UNIFORM_USER_EXPR}, 7)",
    "one busy": f"IF(id % 3 = 0, 7, nullif({UNIFORM_USER_EXPR}, 8))",
    "many unknown": f"IF(id % 3 = 0, NULL, {UNIFORM_USER_EXPR})",
    "all repeating": "id DIV 200",
}


def make_views(spark, distribution):
    return spark.range(0, N_VIEWS, 1, 4).selectExpr(
        f"{USER_DISTRIBUTIONS[distribution]} AS user_id",
        f"nullif(pmod(xxhash64(id, 1), {N_COURSES}), 0) AS course_id",
        "nullif(pmod(xxhash64(id, 2), 17), 5) / 16 AS proportion_watched",
        "CAST(NULL AS timestamp_ntz) AS viewed_at",
    )


def make_ratings(spark, distribution):
    return make_views(spark, distribution).toDF(
        "user_id", "item_id", "rating", "viewed_at"
    )


@pytest.fixture
def watch(spark, monkeypatch):
    """Return a function that spies on a DataFrame method, recording each DataFrame it is called on."""

    def spy_on(method_name):
        recorded_dfs, df_class = [], type(spark.range(1))
        original_method = getattr(df_class, method_name)

        def spy(df, *args):
            recorded_dfs.append(df)
            return original_method(df, *args)

        monkeypatch.setattr(df_class, method_name, spy)
        return recorded_dfs

    return spy_on


@pytest.mark.parametrize("users", USER_DISTRIBUTIONS)
def test_merge_by_user_matches_default_and_colocates_user_rows(spark, users):
    ratings = make_ratings(spark, users)
    merged_df = merge_duplicate_ratings(ratings, by_user=True)
    assert merged_df.dtypes == merge_duplicate_ratings(ratings).dtypes
    assert_rows(merged_df, merge_duplicate_ratings(ratings), tolerance=0)
    user_partitions = merged_df.select(
        "user_id", F.spark_partition_id().alias("task")
    ).toPandas()
    assert user_partitions.groupby("user_id", dropna=False)["task"].nunique().max() == 1


def test_merging_empty_ratings_returns_no_rows(spark):
    assert (
        merge_duplicate_ratings(
            make_ratings(spark, "even").limit(0), by_user=True
        ).collect()
        == []
    )


@pytest.mark.parametrize("users", ["one busy", "many unknown", "all repeating"])
def test_heavily_duplicated_ratings_are_merged_before_repartitioning_by_user(
    spark, watch, users
):
    repartition_inputs = watch("repartition")
    merge_duplicate_ratings(make_ratings(spark, users), by_user=True)
    [df] = repartition_inputs
    assert df.toPandas()["user_id"].value_counts(dropna=False).max() <= N_COURSES


@pytest.mark.parametrize(
    ("n_cells", "fewest", "most"), [(10**7, 34, 46), (3 * 10**7, 80, 80)]
)
def test_merge_partition_count_scales_with_rating_count(
    spark, configure, monkeypatch, n_cells, fewest, most
):
    configure({"spark.sql.shuffle.partitions": "20"})
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    ratings = spark.range(n_cells).selectExpr(
        "id AS user_id", "1L AS item_id", "1D AS rating"
    )
    plan = get_executed_plan(merge_duplicate_ratings(ratings, by_user=True))
    [n_partitions] = re.findall(
        r"hashpartitioning\(user_id#\d+L, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert fewest <= int(n_partitions) <= most and plan.count("Exchange") == 1


@pytest.mark.parametrize("name", WATCH_JOBS)
def test_job_shuffles_ratings_once(spark, tables, watch, capsys, name):
    tables.add("course_views", make_views(spark, "even").toArrow())
    checkpoint_inputs = watch("checkpoint")
    result = JOBS[name](spark, tables.path)
    for df in (*checkpoint_inputs, result):
        # Explain a fresh DataFrame: an executed one would print both its initial and final plans.
        df.select("*").explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert (
        sum(
            bool(re.search("user_id.*(item|course)_id", columns))
            for columns in shuffle_inputs
        )
        == 1
    )


@pytest.mark.parametrize("users", ["some unknown", "one busy", "all repeating"])
@pytest.mark.parametrize("name", WATCH_JOBS)
def test_job_matches_sql_across_user_distributions(spark, tables, name, users):
    tables.add("course_views", make_views(spark, users).toArrow())
    assert_matches_sql(spark, JOBS[name], tables)


@pytest.mark.parametrize(("n_users", "n_tasks"), [(50, 2), (250, 5)])
def test_pair_aggregation_task_count_scales_with_rating_count(
    spark, tables, monkeypatch, n_users, n_tasks
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr("tablearn.operators.ratings.CELLS_PER_TASK", 10)
    monkeypatch.setattr(item_similarity, "MULTIPLIED_CELLS_PER_TASK", 100)
    tables.add(
        "course_views", [(n // 2, n % 7, n % 9 / 8, None) for n in range(2 * n_users)]
    )
    assert f"Coalesce {n_tasks}\n" in get_executed_plan(
        JOBS["related_courses"](spark, tables.path)
    )
    assert_matches_sql(spark, JOBS["related_courses"], tables)


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_fixed_partitioning_restores_session_config_on_error(
    spark, configure, adaptive
):
    configure({ADAPTIVE_SETTING: adaptive})
    with pytest.raises(OSError), fixed_partitioning(spark):
        raise OSError
    assert spark.conf.get(ADAPTIVE_SETTING) == adaptive
