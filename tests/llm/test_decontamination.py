from __future__ import annotations

import random

import pytest

from tablearn.llm import bloom
from tablearn.llm.decontamination import (
    OverlapConfig,
    find_contamination,
    remove_contaminated,
)
from tablearn.plans import joins
from tablearn.plans.bounded import local_table
from tests.llm.brute_force import compute_contamination
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
)
from tests.support import assert_rows

BENCHMARK_ITEMS = [
    (2, generate_text(1, 25)),
    (10, generate_text(1, 12)),
    (10, generate_text(2, 10)),
    (11, generate_text(3, 7)),
    (12, "Zero"),
    (13, "two-words"),
    (14, "la " * 12),
    (15, "a_very_long_identifier antidisestablishmentarianism É"),
    (None, generate_text(4, 11)),
    (16, None),
    (17, " ?! "),
    (2, generate_text(1, 25)),
]


def build_corpus() -> list[tuple]:
    rng, rows = random.Random(0), []
    for doc_id in range(120):
        words = (rng.choice(BENCHMARK_ITEMS)[1] or "").split()[
            rng.choice([0, 0, 1, 3]) :
        ]
        words = words[: rng.choice([9, 10, 11, 30])]
        if words and doc_id % 3 == 0:
            words[rng.randrange(len(words))] = "changed"
        excerpt = rng.choice([" ", ",\n", " - "]).join(words).replace("a", "A")
        rows.append(
            (
                doc_id,
                f"{generate_text(100 + doc_id, doc_id % 4)} {excerpt} {generate_text(0, doc_id % 5)}",
            )
        )
    split_item_rows = [
        (200, " ".join(generate_text(2, 10).split()[:5])),
        (201, generate_text(2, 10).split(" ", 5)[5]),
    ]
    near_miss = (202, "a very long identifier antidiseXXXXXXXXXXXXarianism É")
    return [
        *rows,
        *split_item_rows,
        near_miss,
        (203, "la " * 40),
        *edge_case_documents(),
    ]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return local_table(spark, items, "item_id bigint, text string")


def run_contamination_check(
    spark, rows, items=BENCHMARK_ITEMS, overlap=OverlapConfig()
):
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), overlap
    )
    return result_df.select("doc_id", "n_words", "n_hit", "item_ids")


@pytest.mark.parametrize("max_changed", [0, 2])
def test_matches_brute_force(spark, max_changed):
    result_df = run_contamination_check(
        spark, build_corpus(), overlap=OverlapConfig(max_changed=max_changed)
    )
    assert_rows(
        result_df, compute_contamination(build_corpus(), BENCHMARK_ITEMS, max_changed)
    )


def test_handles_benchmark_exceeding_bloom_filter_and_broadcast_limits(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_CELL_BITS", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    assert_rows(
        run_contamination_check(spark, build_corpus()),
        compute_contamination(build_corpus(), BENCHMARK_ITEMS),
    )


def test_detects_overlap_at_end_of_long_document(spark):
    rows = [(1, "word " * 1_500_000 + generate_text(2, 10))]
    assert_rows(run_contamination_check(spark, rows), [(1, 1_500_010, 10, [10])])


def test_detects_overlap_at_end_of_long_benchmark_item(spark):
    item = " ".join(map(str, range(60_000)))
    assert_rows(
        run_contamination_check(spark, [(1, f"x{item[-66:]} x")], [(7, item)]),
        [(1, 13, 11, [7])],
    )


def test_empty_benchmark_has_no_matches(spark):
    assert_rows(
        run_contamination_check(spark, edge_case_documents(), []),
        compute_contamination(edge_case_documents(), []),
    )


def test_removes_only_contaminated_documents(spark):
    result_df = remove_contaminated(documents(spark, build_corpus()), benchmark(spark))
    hit_counts = [
        n_hit
        for _, _, n_hit, _ in compute_contamination(build_corpus(), BENCHMARK_ITEMS)
    ]
    clean_rows = [row for row, n_hit in zip(build_corpus(), hit_counts) if not n_hit]
    assert_rows(result_df.select("doc_id", "text"), clean_rows)
    assert_columns_preserved(result_df)
