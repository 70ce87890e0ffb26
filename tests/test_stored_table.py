from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tablearn.plans import joins
from tablearn.sources import stored
from tablearn.sources.stored import MergeRule, StoredTable
from tests.support import assert_rows, get_executed_plan

SUM_MERGE_RULE = MergeRule(["key"], combined={"n": "sum"})


def counts(spark, *pairs):
    values = ", ".join(map(str, pairs))
    return spark.sql(f"SELECT col1 AS key, bigint(col2) AS n FROM VALUES {values}")


def test_replace_and_append(spark, output):
    table = StoredTable(spark, output)
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3)).replace(spark.range(5, 6)).append(spark.range(7, 8))
    assert_rows(StoredTable(spark, output).read(), [(5,), (7,)])
    assert_rows(table.read(before=1), [(0,), (1,), (2,)])
    assert [Path(path).name[:15] for path in table.superseded()] == ["0000000000-full"]


def test_upsert_is_idempotent_per_version(spark, output):
    table = StoredTable(spark, output, merge=SUM_MERGE_RULE)
    table.upsert(counts(spark, ("a", 1), ("a", 1)), version=1)
    for _ in range(2):
        table.upsert(counts(spark, ("a", 10), ("b", 5)), version=2)
    assert_rows(table.read(), [("a", 12), ("b", 5)])
    table.compact().upsert(counts(spark, ("a", 10), ("b", 5)), version=2)
    assert_rows(table.read(), [("a", 12), ("b", 5)])
    assert "Exchange" not in get_executed_plan(table.read())


def test_new_reader_gets_latest_row_per_key(spark, output):
    table = StoredTable(spark, output, merge=MergeRule(["key"], latest_by=["n"]))
    table.upsert(counts(spark, ("a", 2), ("b", 1)).selectExpr("'first' AS note", "*"))
    table.upsert(counts(spark, ("a", 1), ("b", 3)).selectExpr("'second' AS note", "*"))
    assert_rows(
        StoredTable(spark, output).read(), [("first", "a", 2), ("second", "b", 3)]
    )
    with pytest.raises(ValueError, match="no merge rule"):
        StoredTable(spark, f"{output}-plain").upsert(counts(spark, ("a", 1)))


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1000])
def test_merge_result_is_same_with_and_without_broadcast(
    spark, output, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    df = spark.range(1000).selectExpr("nullif(id, 0) AS key", "1L AS n")
    table = StoredTable(spark, output, merge=SUM_MERGE_RULE).upsert(
        df.where("key IS DISTINCT FROM 2")
    )
    merged_df = table.upsert(df.where("key IS NULL OR key < 3")).read()
    assert_rows(merged_df, df.selectExpr("key", "IF(key IS NULL OR key = 1, 2, 1)"))
    assert ("LeftAnti" in get_executed_plan(merged_df)) == bool(max_broadcast_bytes)


def test_failed_or_uncommitted_write_leaves_table_unchanged(spark, output):
    table = StoredTable(spark, output).replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("IF(id = 8, raise_error('stop'), id) AS id")
        )
    table.replace(spark.range(50))
    [success_marker] = Path(output).glob("0000000001-*/_SUCCESS")
    success_marker.unlink()
    assert_rows(table.read(), [(0,), (1,)])


def test_auto_compacts_at_part_count_threshold(spark, output, monkeypatch):
    monkeypatch.setattr(stored, "MIN_PARTS_TO_COMPACT", 2)
    table = StoredTable(spark, output, merge=SUM_MERGE_RULE)
    for _ in range(3):
        table.upsert(counts(spark, ("a", 1)))
    assert len(table.read().inputFiles()) == 1
    assert_rows(table.read(), [("a", 3)])


def test_supports_paths_with_spaces_and_glob_characters(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "run [1] {a}")).replace(spark.range(1))
    assert_rows(table.read(), [(0,)])
