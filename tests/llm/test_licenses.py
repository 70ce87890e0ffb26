from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablearn.llm.alignment import GAP, MATCH, MISMATCH, align
from tablearn.llm.license_templates import TEMPLATES, Template
from tablearn.llm.licenses import WINNOW_WINDOW_SIZE, winnow, with_licenses
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
)

MIT = TEMPLATES[0].text


def scan(spark, texts, **options) -> list[list[tuple]]:
    """Return a list of (license, coverage, matched text) tuples for each text."""
    result_df = with_licenses(documents(spark, enumerate(texts)), **options).orderBy(
        "doc_id"
    )
    return [
        [
            (m.license, m.coverage, row.text.encode()[m.start : m.end].decode())
            for m in row.licenses
        ]
        for row in result_df.collect()
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), min_size=1, max_size=9), st.integers(0, 5), st.randoms()
)
def test_banded_alignment_score_matches_naive_dynamic_programming(
    pattern, band_width, rng
):
    sequence = [rng.randint(1, 3) for _ in range(len(pattern) + band_width)]
    scores = {}
    for i, token in enumerate(pattern):
        for j in range(i, i + band_width + 1):
            diagonal_score = scores.get((i - 1, j - 1), 0) + (
                MATCH if token == sequence[j] else -MISMATCH
            )
            gap_score = max(scores.get((i - 1, j), 0), scores.get((i, j - 1), 0)) - GAP
            scores[i, j] = max(0, diagonal_score, gap_score)
    assert align(np.array(pattern), np.array([sequence])).score[0] == max(
        scores.values()
    )


def test_winnowing_selects_sparse_hashes_covering_every_window():
    positions = winnow(np.random.default_rng(0).permutation(1000), WINNOW_WINDOW_SIZE)
    assert (
        np.diff(positions, prepend=-1, append=1000).max() <= WINNOW_WINDOW_SIZE
        and len(positions) < 450
    )


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"{generate_text(i, i % 9)}\n{t.text} {generate_text(i, i % 4)}"
        for i, t in enumerate(TEMPLATES)
    ]
    expected = [[(t.license, 1.0, t.text.strip().rstrip("./"))] for t in TEMPLATES]
    assert scan(spark, texts) == expected


def test_reports_coverage_and_span_for_modified_licenses(spark):
    words = MIT.replace("/", " ").split()
    commented = "\n".join(f"# {line.upper()}" for line in MIT.splitlines())
    edited = " ".join([*words[:30], "Example", "Inc", *words[31:90], *words[100:]])
    texts = [commented, f"é {edited} é", " ".join(words[:120]), " ".join(words[:60])]
    commented_matches, edited_matches, long_prefix_matches, short_prefix_matches = scan(
        spark, texts
    )
    assert [match[:2] for match in commented_matches] == [("MIT", 1.0)]
    assert edited_matches == [
        ("MIT", pytest.approx(1 - 11 / len(words)), edited.rstrip("."))
    ]
    assert [match[:2] for match in long_prefix_matches] == [
        ("MIT", pytest.approx(120 / len(words)))
    ]
    assert short_prefix_matches == []


def test_ignores_near_misses_and_notices_split_across_documents(spark):
    texts = [
        "under the Acme License",
        "GNU General Public License, version 9",
        "CC BY",
        "4.0",
    ]
    result_df = with_licenses(
        documents(spark, enumerate(texts)).orderBy("doc_id").coalesce(1)
    )
    assert [row.licenses for row in result_df.collect()] == [[]] * 4


def test_returns_notices_in_order_for_long_document(spark):
    text = (
        "All rights reserved. " * 2
        + "word " * 1_500_000
        + "Licensed under CC BY-NC 4.0."
    )
    reserved = ("LicenseRef-All-Rights-Reserved", 1.0, "All rights reserved")
    assert scan(spark, [text]) == [
        [reserved, reserved, ("CC-BY-NC-4.0", 1.0, "CC BY-NC 4.0")]
    ]


def test_handles_custom_templates_and_edge_case_rows(spark):
    custom_templates = [Template("Own", "text", generate_text(9005, 30))]
    result_df = with_licenses(documents(spark, edge_case_documents()), custom_templates)
    match_counts = [(row.text, len(row.licenses)) for row in result_df.collect()]
    assert len(match_counts) == len(edge_case_documents())
    assert all(
        n_matches == (text == generate_text(9005, 40))
        for text, n_matches in match_counts
    )
    assert_columns_preserved(result_df)


def test_detects_mit_without_attribution_clause_as_mit_0(spark):
    no_attribution = (
        MIT[: MIT.index(", subject to")] + ".\n" + MIT[MIT.index("THE SOFTWARE IS") :]
    )
    texts = [
        MIT,
        no_attribution,
        "SPDX-License-Identifier: MIT",
        "SPDX-License-Identifier: MIT-0",
    ]
    assert [license for [(license, _, _)] in scan(spark, texts)] == ["MIT", "MIT-0"] * 2
