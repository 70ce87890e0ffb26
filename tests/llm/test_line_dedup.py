from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablearn.llm.line_dedup import split_line_chunks, remove_repeated_chunks
from tests.llm.support import (
    assert_built_in_only,
    assert_columns_preserved,
    documents,
    null_last,
    edge_case_documents,
    generate_text,
)
from tests.support import assert_rows


def lines(seed: int, n_lines: int) -> str:
    return "\n".join(generate_text(seed * 100_000 + i, 5) for i in range(n_lines))


def run_line_dedup(spark, rows) -> dict:
    return dict(
        remove_repeated_chunks(documents(spark, rows))
        .select("doc_id", "text")
        .collect()
    )


def test_keeps_only_first_occurrence_of_each_chunk(spark, many_partitions):
    footer = lines(1, 12)
    rows = [
        (i, f"{lines(10 + i, i % 7 + 1)}\n{footer}" + "\n" * (i % 2)) for i in range(60)
    ]
    rows += [
        (70, "\n".join([lines(2, 9)] * 4)),
        (None, rows[4][1]),
        (5, lines(3, 4)),
        rows[0],
    ]
    rows += [(71, "\n\n\n"), (72, "\n\n\n"), (73, "\n"), *edge_case_documents()]
    docs_df = documents(spark, rows)

    chunked_rows = docs_df.select(
        "doc_id", F.xxhash64("text"), "text", split_line_chunks(F.col("text"))
    ).collect()
    seen, expected_by_doc, expected = set(), {}, []
    for doc_id, _, text, chunks in sorted(
        chunked_rows, key=lambda row: (null_last(row[0]), row[1])
    ):
        if (doc_id, text) not in expected_by_doc:
            kept_lines = []
            for chunk in map(tuple, chunks or []):
                if chunk not in seen or sum(bool(line.strip()) for line in chunk) < 2:
                    kept_lines += chunk
                seen.add(chunk)
            n_lines = sum(map(len, chunks or []))
            deduped_text = (
                "\n".join(kept_lines) + "\n" * text.endswith("\n")
                if kept_lines
                else text and ""
            )
            expected_by_doc[doc_id, text] = (
                doc_id,
                deduped_text,
                n_lines,
                n_lines - len(kept_lines),
            )
        expected.append(expected_by_doc[doc_id, text])

    result_df = remove_repeated_chunks(docs_df)
    assert_rows(
        result_df.select("doc_id", "text", "n_lines", "n_removed_lines"), expected
    )
    assert all(
        new == old
        for (_, old), (_, new, _, n_removed) in expected_by_doc.items()
        if not n_removed
    )
    assert sum(n_removed for *_, n_removed in expected) > 59 * 6
    assert_columns_preserved(result_df)
    assert_built_in_only(result_df)


def test_chunk_boundaries_are_shift_invariant(spark):
    passage = lines(1, 60)
    rows = [(shift, f"{lines(shift + 1, shift)}\n{passage}") for shift in range(1, 9)]
    chunks_df = documents(spark, rows).select(split_line_chunks(F.col("text")))
    chunks_per_doc = [chunks for (chunks,) in chunks_df.collect()]
    assert min(len(chunk) for chunks in chunks_per_doc for chunk in chunks) == 2
    common_chunks = set.intersection(
        *(set(map(tuple, chunks)) for chunks in chunks_per_doc)
    )
    assert sum(map(len, common_chunks)) >= 52 and len(common_chunks) >= 12


def test_empties_duplicate_but_keeps_single_lines_and_near_misses(spark):
    rows = [
        (1, "a\nb"),
        (2, "a\nb"),
        (3, "a\nB"),
        (4, "a\r\nb"),
        (5, "a"),
        (6, "a"),
        (7, "b\na"),
    ]
    assert run_line_dedup(spark, rows) == dict(rows) | {2: ""}


@pytest.mark.parametrize("gap", ["\n\n", "\r\n\r\n", "\n \t\n\n\n"])
def test_empties_duplicate_with_blank_lines_between_paragraphs(spark, gap):
    texts = [lines(n, n).replace("\n", gap) for n in range(2, 30)]
    texts = [gap * (i % 2) + text + gap * (i % 3) for i, text in enumerate(texts)]
    originals = list(enumerate(texts))
    duplicates = list(enumerate(texts, 100))
    short_docs = list(enumerate([f"{gap}a{gap * 3}", gap * 4] * 2, 200))
    expected = dict(originals + short_docs) | {doc_id: "" for doc_id, _ in duplicates}
    assert run_line_dedup(spark, originals + duplicates + short_docs) == expected


def test_blank_lines_do_not_prevent_passage_deduplication(spark):
    passage = lines(1, 60)
    rows = [
        (i, f"{lines(10 + i, i)}\n{passage}\n{lines(20 + i, 3)}") for i in range(1, 9)
    ]
    single_spaced = run_line_dedup(spark, rows)
    double_spaced = run_line_dedup(
        spark, [(i, text.replace("\n", "\n\n")) for i, text in rows]
    )
    assert double_spaced == {
        i: text.replace("\n", "\n\n") for i, text in single_spaced.items()
    }
    interior_lines = set(passage.split("\n")[6:-6])
    assert [
        i for i, text in double_spaced.items() if interior_lines & set(text.split("\n"))
    ] == [1]


def test_collapses_long_runs_of_identical_lines(spark):
    def build_text(i: int) -> str:
        return "\n".join([lines(i, i), *["buy now"] * (300 + i), lines(i + 9, 2)])

    rows = [(i, build_text(i)) for i in range(1, 6)]
    for doc_id, text in run_line_dedup(spark, rows).items():
        assert 1 <= text.count("buy now") <= 8
        assert text.replace("buy now\n", "") == build_text(doc_id).replace(
            "buy now\n", ""
        )


def test_keeps_distinct_chunks_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(7).cast("long"))
    rows = [(1, "a\nb"), (2, "c\nd"), (3, "a\nb")]
    assert run_line_dedup(spark, rows) == dict(rows) | {3: ""}


def test_deduplicates_long_documents(spark):
    text = "\n".join(map(str, range(200_000)))
    assert run_line_dedup(spark, [(1, text), (2, text)]) == {1: text, 2: ""}
