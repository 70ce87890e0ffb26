from __future__ import annotations

import random
from functools import reduce
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablearn.llm import hamming_links, simhash
from tablearn.llm.components import find_component_roots
from tablearn.llm.simhash import find_near_duplicate_groups, remove_near_duplicates
from tablearn.plans import joins
from tablearn.plans.bounded import local_table
from tests.llm import brute_force
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
)
from tests.support import assert_rows


def build_corpus() -> list[tuple]:
    similar_docs = [
        (100 - i, f"{generate_text(i % 4, 300)} {generate_text(50 + i, i % 5)}")
        for i in range(40)
    ]
    short_docs = [(200 + n, generate_text(7, n)) for n in range(1, 7)]
    return [
        *similar_docs,
        *short_docs,
        (300, "Ab  Cd\nÉ"),
        (301, "ab cd É"),
        (302, "ab cd é"),
        *edge_case_documents(),
    ]


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART_BYTES", 9)
    groups = find_near_duplicate_groups(documents(spark, build_corpus()))
    expected = brute_force.find_near_duplicates(build_corpus())
    assert_rows(
        groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint")),
        expected,
    )
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 10


def test_deduplication_keeps_one_row_per_group(spark):
    result = remove_near_duplicates(documents(spark, build_corpus()))
    fingerprints = {row: brute_force.fingerprint(row[1]) for row in build_corpus()}
    roots = brute_force.find_connected_components(list(fingerprints.values()), 4)
    first_ids = {
        roots[int(row[1], 16)]: row[2]
        for row in brute_force.find_near_duplicates(build_corpus())
    }
    actual = [
        (roots[fingerprints[row.doc_id, row.text]], row.doc_id)
        for row in result.collect()
    ]
    assert_rows(actual, first_ids.items())
    assert_columns_preserved(result)


def test_simhash_does_not_truncate_long_text(spark):
    text = "a b c d e " * 120_000 + "f g " * 400_000
    [(fingerprint,)] = (
        documents(spark, [(1, text)]).select(simhash.simhash("text")).collect()
    )
    assert fingerprint % 2**64 == brute_force.fingerprint(
        "a b c d e " * 120 + "f g " * 400
    )


@pytest.mark.parametrize("max_bits", [2, 4])
def test_splitting_oversized_cells_preserves_connected_components(
    spark, monkeypatch, max_bits
):
    monkeypatch.setattr(hamming_links, "MAX_CELL_SIZE", 60)
    rng = random.Random(max_bits)

    def generate_mask(n_bits: int, width: int = 64) -> int:
        return sum(1 << bit for bit in rng.sample(range(width), n_bits))

    cluster = [
        0xF0F0_1234_5678_9ABC ^ generate_mask(rng.randint(2, 8), 24) for _ in range(600)
    ]
    step_masks = [generate_mask(max_bits + (i % 9 == 0)) for i in range(100)]
    values = {
        value - 2**63 for value in [*cluster, *accumulate(step_masks, int.__xor__)]
    }
    df = local_table(spark, zip(values), "value bigint")

    expected_roots = brute_force.find_connected_components(list(values), max_bits)
    roots = find_component_roots(hamming_links.find_spanning_links(df, max_bits))
    assert_rows(roots, [pair for pair in expected_roots.items() if pair[0] != pair[1]])
    cells = list(hamming_links._cells(df, max_bits))
    max_size = (
        reduce(DataFrame.union, cells)
        .groupBy("cell")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert len(cells) > 1 and max_size <= 60


def test_connected_components_of_long_path_and_star_graph(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *pairwise(path),
        *((1999, leaf) for leaf in range(1000, 1200)),
        (7, 7),
        (5000, 5000),
    ]
    roots = find_component_roots(local_table(spark, edges * 2, "a bigint, b bigint"))
    star_roots = [(node, 1000) for node in [*range(1001, 1200), 1999]]
    assert_rows(roots, [(node, 0) for node in range(1, 100)] + star_roots)


def test_deduplication_is_independent_of_input_order(spark):
    docs = documents(
        spark,
        [(1, generate_text(1, 40), source) for source in "bac"],
        ", source string",
    )
    for ascending in (True, False):
        sorted_docs = (
            docs.coalesce(1)
            .sortWithinPartitions("source", ascending=ascending)
            .limit(3)
        )
        assert [
            row.source for row in remove_near_duplicates(sorted_docs).collect()
        ] == ["a"]
