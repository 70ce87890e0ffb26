"""Tests that the query plan helpers return exact results with skewed keys and many partitions."""

from __future__ import annotations

import tempfile
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablearn.plans import batches, bounded, joins
from tablearn.plans.bounded import TooLarge, collect_bounded
from tablearn.plans.concurrent import run_concurrently
from tablearn.plans.lineage import materialize, get_shared_folder
from tablearn.plans.ordering import with_row_number, with_running_totals
from tests.support import assert_rows, get_executed_plan

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_collect_bounded_enforces_row_limit(spark):
    assert collect_bounded(spark.range(5), 5, "numbers").num_rows == 5
    with pytest.raises(TooLarge, match="more than 4 numbers"):
        collect_bounded(spark.range(5), 4, "numbers")


def test_collect_bounded_enforces_byte_limit_on_strings(spark, monkeypatch):
    monkeypatch.setattr(bounded, "MAX_BYTES", 3000)
    text_df = materialize(spark.range(5).selectExpr("repeat('x', 1000) AS text"))
    assert collect_bounded(text_df.limit(2), 9, "texts").to_pydict() == {
        "text": ["x" * 1000] * 2
    }
    with pytest.raises(TooLarge, match="more than 3,000 bytes of texts"):
        collect_bounded(text_df, 9, "texts")


@pytest.mark.parametrize("by", [[], ["side"]])
def test_running_totals_and_row_numbers_match_window_functions(spark, by):
    df = spark.range(3000).selectExpr(
        "id", "IF(id % 7 = 0, 'a', 'b') AS side", "id % 5 AS n"
    )
    partition_window = Window.partitionBy(*by)
    running_window = partition_window.orderBy(F.desc("id"))
    totals_df = with_running_totals(df, ["n"], [F.desc("id")], by)
    assert_rows(
        totals_df.select("id", "running_n", "total_n"),
        df.select(
            "id", F.sum("n").over(running_window), F.sum("n").over(partition_window)
        ),
    )
    assert "SinglePartition" not in get_executed_plan(totals_df)
    numbered_df = with_row_number(df, "position", [F.desc("id")], by, start=1)
    assert_rows(numbered_df, df.select("*", F.row_number().over(running_window)))
    assert "Exchange hashpartitioning" not in get_executed_plan(
        totals_df
    ) + get_executed_plan(numbered_df)


def test_running_totals_handle_negatives_nulls_and_empty_input(spark):
    df = spark.range(500).selectExpr(
        "id", "id % 20 AS side", "nullif(id % 7 - 4, 1) AS n"
    )
    running_sum = F.sum(F.coalesce("n", F.lit(0))).over(
        Window.partitionBy("side").orderBy("id")
    )
    totals_df = with_running_totals(df, ["n"], ["id"], ["side"])
    assert_rows(totals_df.select("id", "running_n"), df.select("id", running_sum))
    assert with_running_totals(df.where("id < 0"), ["n"], ["id"]).collect() == []


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_large_lookup_uses_salted_join(spark, monkeypatch, how):
    skewed_key_expr = "IF(id % 2 = 0, 7, nullif(id % 90, 1)) AS key"
    df = spark.range(0, 6000, 1, 12).selectExpr("id", skewed_key_expr)
    lookup_df = spark.range(80).selectExpr("id AS key", "string(id) AS name")
    assert "BroadcastHashJoin [key" in get_executed_plan(
        joins.lookup_join(df, lookup_df, ["key"], how)
    )

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 250)
    salted_df = joins.lookup_join(df, lookup_df, ["key"], how)
    assert_rows(salted_df, df.join(lookup_df, ["key"], how))
    assert "BroadcastHashJoin [key" not in get_executed_plan(salted_df)
    key_partitions = salted_df.select(
        "key", F.spark_partition_id().alias("task")
    ).toPandas()
    assert key_partitions.query("key == 7")["task"].value_counts().max() <= 1500


@pytest.mark.parametrize("max_unreduced", [0, 1000])
def test_batch_sums_with_and_without_a_shuffle(spark, monkeypatch, max_unreduced):
    monkeypatch.setattr(batches, "MAX_UNREDUCED_SUMS", max_unreduced)
    monkeypatch.setattr(batches, "CHUNK_SIZE", 3)
    monkeypatch.setattr(batches, "FAN_IN", 3)

    def aggregate_batch(batch):
        return np.array([[len(batch), 0], [0, batch["id"].to_numpy().sum()]])

    sums = batches.sum_over_batches(spark.range(0, 5, 1, 8), aggregate_batch, (2, 2))
    assert sums.tolist() == [[5, 0], [0, 10]]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    df = materialize(spark.range(10))
    leaf_node = df._jdf.queryExecution().analyzed().collectLeaves().head()
    checkpoint_path = leaf_node.rdd().getCheckpointFile().get()
    assert spark.conf.get("spark.checkpoint.dir") in checkpoint_path


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_mode_falls_back_to_temporary_checkpoint_dir(monkeypatch, tmp_path):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[8]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert get_shared_folder(SimpleNamespace(sparkContext=context, conf={})).startswith(
        str(tmp_path)
    )


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
