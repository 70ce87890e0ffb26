"""Test that results are unaffected by data skew (one row as a third of a table) or executor loss."""

from __future__ import annotations

import pyarrow as pa
import pytest

from tablearn.llm import jobs, mixing
from tablearn.llm.corpus import SCHEMAS
from tablearn.plans import joins
from tests.support import Tables, assert_rows, simulate_executor_loss_after_actions


@pytest.fixture(scope="module")
def repeated(small, tmp_path_factory) -> Tables:
    """Return the smallest tables plus 12 files, each with 10 copies of the same document."""
    tables = Tables(tmp_path_factory.mktemp("repeated"))
    for table in SCHEMAS:
        tables.add(table, small.arrow(table))
    for _ in range(12):
        tables.add("documents", small.arrow("documents").take(pa.array([2] * 10)))
    return tables


@pytest.mark.parametrize(
    "job",
    [
        jobs.deduplicated_lines,
        jobs.repeated_strings,
        jobs.benchmark_overlap,
        jobs.near_duplicates,
    ],
)
def test_hot_key_spans_partitions(
    spark, small, repeated, many_partitions, monkeypatch, job
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    result = job(spark, repeated.path).drop("component_size")
    rows = result.selectExpr("*", "spark_partition_id() AS task").collect()
    partition_ids = [row.task for row in rows if row.doc_id == 2]
    assert len(partition_ids) == 121 and len(set(partition_ids)) >= 3
    assert_rows(
        {row[:-1] for row in rows}, job(spark, small.path).drop("component_size")
    )


def test_mix_spreads_duplicate_rows_across_output(spark, repeated, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_SLICE", 7)
    docs = spark.read.parquet(f"{repeated.path}/documents.parquet")
    one_source = docs.selectExpr("doc_id", "text", "'all' AS source")
    first_epoch = (
        jobs.plan_standard_mix(one_source)
        .texts(docs)
        .where("epoch = 0 AND first_word = 0")
    )
    is_duplicate = [
        row.doc_id == 2 for row in first_epoch.orderBy("slot", "position").collect()
    ]
    assert sum(is_duplicate) == 121 and 40 < sum(is_duplicate[:160]) < 80


@pytest.mark.parametrize(
    "job", [jobs.repeated_strings, jobs.near_duplicates, jobs.source_mix]
)
def test_executor_loss_between_actions_does_not_affect_results(
    spark, small, monkeypatch, job
):
    expected = job(spark, small.path).toArrow()
    simulate_executor_loss_after_actions(spark, monkeypatch)
    assert_rows(job(spark, small.path), expected)
