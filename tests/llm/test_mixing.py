from __future__ import annotations

import math

import numpy as np
import pytest

from tablearn.llm import mixing
from tablearn.llm.mixing import assign_cyclic_weights, lattice_step, plan_mix
from tablearn.plans.bounded import local_table
from tests.llm.support import (
    assert_built_in_only,
    documents,
    edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, frame

BLOCK_WORDS = 16


def build_corpus() -> list[tuple]:
    sources = ["hot", "hot", "hot", "Z", "é", None, "a"]
    rows = [
        (i, generate_text(i, i % 40).replace(" ", " \n", 2), sources[i % 7])
        for i in range(210)
    ]
    rows += [
        (300, " one ", "tiny"),
        (301, None, "empty"),
        (302, generate_text(302, 3000), "a"),
    ]
    return rows + [(*row, "") for row in edge_case_documents()]


def build_mix_plan(docs, **options):
    return plan_mix(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), block_words=BLOCK_WORDS, **options
    )


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, build_corpus(), ", source string")


@pytest.fixture(scope="module")
def mix(docs):
    return build_mix_plan(docs)


def test_weights_cycle_over_sources_in_code_point_order_nulls_last(
    docs, many_partitions
):
    sources = ["", "Z", "a", "empty", "hot", "tiny", "é", None]
    assert_rows(
        assign_cyclic_weights(docs, (3, 1, 2)), zip(sources, [3.0, 1.0, 2.0] * 3)
    )


def test_excess_quota_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 900, "c": 200, "d": 890, "unweighted": 1000}
    rows = [(i, "w " * size, source) for i, (source, size) in enumerate(sizes.items())]
    weights = local_table(
        spark, zip("abcdx", (3, 1, 2, 3, 9)), "source string, weight int"
    )
    mix = plan_mix(documents(spark, rows, ", source string"), weights, total_share=0.5)
    # Of 1,500 words, "a" is capped at 20, then "c" at 400; "b" and "d" split the rest 1:3.
    expected = [
        (0, 20.0, 20),
        (1, 270.0, 270),
        (2, 400.0, 400),
        (3, 810.0, 810),
        (4, 0.0, 0),
    ]
    assert_rows(mix.documents().select("doc_id", "target", "taken"), expected)


def test_sources_meet_targets_and_documents_are_used_at_most_twice(mix):
    sizes = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text, _ in build_corpus()
    ]
    assert_rows(mix.documents().select("doc_id", "size"), sizes)
    rows = frame(mix.documents(), "doc_id")
    assert rows["taken"].between(0, 2 * rows["size"]).all()
    by_source = rows.groupby("source", dropna=False)
    assert (by_source["size"].sum() == by_source["source_size"].first()).all()
    assert (by_source["taken"].sum() - by_source["target"].first()).abs().max() <= 0.5
    assert by_source["target"].first().sum() == pytest.approx(1.5 * rows["size"].sum())
    is_upsampled = rows["target"] >= rows["source_size"]
    assert (rows["taken"] >= rows["size"])[is_upsampled].all()
    assert (rows["taken"] <= rows["size"])[~is_upsampled].all()
    assert_built_in_only(mix.documents())


def test_text_is_packed_into_fixed_size_blocks_with_sources_evenly_interleaved(
    docs, mix
):
    pieces = mix.texts(docs).orderBy("slot", "position").toArrow().to_pylist()
    rows, blocks = build_corpus(), {}
    for piece in pieces:
        block = blocks.setdefault((piece["slot"], piece["source"]), [])
        assert piece["position"] == len(block)
        words, start = piece["text"].encode().split(), piece["first_word"]
        originals = [
            text.encode().split()
            for i, text, _ in rows
            if i == piece["doc_id"] and text
        ]
        assert words in [
            original[start : start + piece["n_words"]] for original in originals
        ]
        block += words
    assert [slot for slot, _ in blocks] == list(range(len(blocks)))
    for source in {source for _, source in blocks}:
        lengths = [
            len(block)
            for (_, block_source), block in blocks.items()
            if block_source == source
        ]
        assert set(lengths[:-1]) <= {BLOCK_WORDS}
        source_mask = np.array([block_source == source for _, block_source in blocks])
        assert np.abs((source_mask - source_mask.mean()).cumsum()).max() < 4
    assert_built_in_only(mix.texts(docs))


def test_mix_depends_on_seed_but_not_on_row_order_or_partitioning(spark, docs, mix):
    columns = ("key.doc_id", "slot", "position", "n_words")
    repartitioned = documents(
        spark, build_corpus()[::-1], ", source string"
    ).repartition(5)
    assert_rows(
        build_mix_plan(repartitioned).pieces.select(*columns),
        mix.pieces.select(*columns),
    )
    reseeded = build_mix_plan(docs, seed=1).pieces.select(*columns)
    assert reseeded.exceptAll(mix.pieces.select(*columns)).head()


def test_handles_one_source_per_document_and_very_long_text(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_SLICE", 50)
    rows = [(i, "w " * (300_000 if i == 7 else 20), f"s{i}") for i in range(400)]
    docs = documents(spark, rows, ", source string")
    pieces = frame(build_mix_plan(docs).texts(docs), "slot")
    assert pieces["text"].str.count("w").sum() == 1.5 * (399 * 20 + 300_000)
    assert (pieces.groupby("slot")["source"].nunique() == 1).all()


@pytest.mark.parametrize("n_points", [1, 2, 6, 30_030, 10**12])
def test_lattice_step_is_coprime_with_point_count(n_points):
    step = lattice_step(n_points)
    assert (
        math.gcd(step, n_points) == 1 and abs(step - 0.6180339887499 * n_points) <= 101
    )
