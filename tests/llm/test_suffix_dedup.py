from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablearn.llm import suffix_buckets, suffix_dedup
from tablearn.llm.multikey_sort import multikey_quicksort
from tablearn.llm.suffix_dedup import remove_repeated_strings
from tablearn.llm.suffixes import Windows
from tests.llm.brute_force import remove_duplicate_substrings
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
)
from tests.support import assert_rows


def assert_matches_brute_force(spark, rows, min_length=50, **options):
    result = remove_repeated_strings(documents(spark, rows), min_length, **options)
    spans = F.transform(
        "removed_spans", lambda span: F.array(span["start"], span["end"])
    )
    expected = [
        (i, str(removed), kept)
        for i, removed, kept in remove_duplicate_substrings(rows, min_length)
    ]
    assert_rows(result.select("doc_id", spans.cast("string"), "kept"), expected)
    return result


def generate_overlapping_documents(n_docs: int) -> list[tuple[int, str]]:
    """Generate documents from variable-length excerpts of a text; some share a phrase or passage."""
    rng = random.Random(1)
    source = generate_text(1, 500)

    def sample_excerpt() -> str:
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(20, 90)] + generate_text(
            rng.random(), 2
        )

    shared = ("as everybody keeps on saying, ", generate_text(2, 30), "")
    ids = rng.sample(range(-n_docs, n_docs), n_docs)
    return [
        (i, sample_excerpt() + shared[i % 3] + sample_excerpt() + sample_excerpt())
        for i in ids
    ]


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from([0, 0, 0, 1, 255]), min_size=19, max_size=19)))
def test_multikey_quicksort_matches_builtin_sort(strings):
    strings = strings + strings[::3]
    order, is_group_start = multikey_quicksort(
        np.array(strings, dtype=np.uint8).reshape(-1, 19)
    )
    expected = sorted(strings)
    assert sorted(order) == list(range(len(strings)))
    assert [strings[row] for row in order] == expected
    assert is_group_start.tolist() == [
        a != b for a, b in zip(expected, [None, *expected])
    ]


@pytest.mark.parametrize(
    ("length", "bucket_suffixes", "fan_out"),
    [(50, 200_000, 9999), (50, 40, 9999), (25, 64, 7)],
)
def test_deduplication_matches_brute_force(
    spark, monkeypatch, length, bucket_suffixes, fan_out
):
    monkeypatch.setattr(suffix_dedup, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(suffix_buckets, "STRETCH_BYTES", 100_000)
    monkeypatch.setattr(suffix_buckets, "BUFFER_BYTES", 50_000)
    rng = random.Random(2)
    rows = generate_overlapping_documents(300) + edge_case_documents()
    rows += [(400 + i, "ab"[i % 2] * 700 + "abc" * i * 30) for i in range(6)]
    rows += [(500 + i, "".join(rng.choices("xy", (19, 1), k=300))) for i in range(20)]
    assert_matches_brute_force(spark, rows, length, bucket_suffixes=bucket_suffixes)


def test_duplicate_must_reach_min_length_within_one_earlier_document(
    spark, many_partitions
):
    text = "".join(map(chr, range(40, 120)))
    rows = [
        (1, text[:30]),
        (2, text[30:]),
        (3, text[:60]),
        (4, text[:49]),
        (5, f"é{text[1:51]}é"),
    ]
    result = assert_matches_brute_force(spark, rows)
    deduplicated_texts = {row.doc_id: row.kept.decode() for row in result.collect()}
    assert deduplicated_texts == dict(rows) | {5: "éé"}
    assert_columns_preserved(result)


def test_handles_very_long_texts(spark):
    text = generate_text(3, 80_000)
    assert_matches_brute_force(
        spark, [(1, text), (2, text[999:] + "a" * 900_000), (3, "a" * 500_000)]
    )


def test_frequent_phrase_and_duplicate_documents_do_not_skew_buckets(spark):
    phrase = "as everybody keeps on saying and saying, "
    rows = [
        (
            i,
            (
                phrase.join(generate_text(i, 12).split())
                if i % 3
                else generate_text(0, 40)
            ),
        )
        for i in range(3000)
    ]
    texts = documents(spark, rows).selectExpr(
        "doc_id AS doc", "0L AS variant", "binary(text) text"
    )
    keys = suffix_dedup._compute_splitters(texts, Windows(50), 0, 2000)
    splitters = suffix_buckets.Splitters(Windows(50), *keys)
    blocks = suffix_buckets.partition_suffixes(
        texts.toArrow().to_batches(20), splitters
    )
    blocks = pa.Table.from_batches(blocks).to_pandas()
    bucket_sizes = blocks[blocks["bucket"] >= 0].groupby("bucket")["n_rows"].sum()
    assert len(bucket_sizes) > 50 and bucket_sizes.max() < 3 * 2000
