from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tablearn.llm import token_counts, transducer
from tablearn.llm.jobs import TOKENIZER_FILE
from tablearn.llm.token_counts import count_tokens, read_merge_ranks, with_token_counts
from tablearn.llm.transducer import Transducer
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, get_executed_plan


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(model_path):
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_path)
    return lambda texts: [
        len(tokens) for tokens in tokenizer.encode([text or "" for text in texts])
    ]


@pytest.fixture(scope="module")
def machine(model_path) -> Transducer:
    return Transducer(read_merge_ranks(model_path))


def test_counts_match_sentencepiece(spark, model_path, library):
    texts = [generate_text(i, i * 7) for i in range(40)] + [
        generate_text(1, 200_000),
        "a" * 300_001,
    ]
    texts += [
        "<s> </s><unk> <0x41>",
        "▁marked▁ ▁",
        "日本語のテキスト 𠜎",
        " ",
        "\n",
        "12345.678",
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    result = with_token_counts(documents(spark, rows), model_path)
    ids, texts = zip(*rows)
    assert_rows(result.select("doc_id", "n_tokens"), zip(ids, library(texts)))
    assert_columns_preserved(result)
    assert get_executed_plan(result).count("Exchange") == get_executed_plan(
        documents(spark, rows)
    ).count("Exchange")


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(st.text(max_size=3) | st.text(" -=aeint.*"), st.integers(1, 300))
    )
)
def test_counts_match_for_repeated_patterns_and_arbitrary_characters(
    machine, library, runs
):
    parts = [pattern * count for pattern, count in runs]
    texts = ["".join(parts), *parts]
    assert count_tokens(machine, texts).tolist() == library(texts)


def test_counts_match_for_vocabulary_pieces_and_random_concatenations(
    machine, model_path, library
):
    pieces = list(read_merge_ranks(model_path))
    rng = random.Random(0)
    subwords = [piece for piece in pieces if piece.isascii() and piece.islower()]
    texts = pieces + [
        "".join(rng.choices(pool, k=400)) for pool in (pieces, subwords) * 40
    ]
    assert count_tokens(machine, texts).tolist() == library(texts)


def test_mispredicted_states_and_cache_resets_preserve_counts(
    model_path, library, monkeypatch
):
    machine = Transducer(read_merge_ranks(model_path))
    monkeypatch.setattr(token_counts, "CHUNK_SYMBOLS", 5)
    monkeypatch.setattr(token_counts, "LOOK_BACK", 2)
    monkeypatch.setattr(transducer, "MAX_SLOTS", 0)
    for seed in range(3):
        texts = [
            generate_text(seed, 200),
            "internationalization responsibilities" * 9,
            " " * 99,
            "",
        ]
        assert count_tokens(machine, texts).tolist() == library(texts)
