from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tablearn.llm import string_kernel
from tablearn.llm.string_kernel import NystroemMap
from tablearn.llm.toxic_terms import split_terms
from tablearn.llm.toxicity import (
    sample_labelled_sentences,
    remove_toxic,
    toxicity_score,
    train_toxicity_model,
)
from tablearn.plans.bounded import local_table
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
)
from tests.support import assert_rows

# Mild insults inserted into synthetic text to create toxic test examples.
INSULTS = ("blockhead", "nincompoop", "dimwit", "scoundrel")


def generate_toxic_text(seed: int, insult: str) -> str:
    words = generate_text(seed, 24).split()
    words.insert(random.Random(seed).randrange(24), insult)
    return " ".join(words[:12]) + ". " + " ".join(words[12:]) + "!"


def create_labels_df(spark, rows):
    return local_table(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_toxic_text(i, "" if i % 5 else INSULTS[i % 4])) for i in range(400)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(400)]
    labels += [(0, 0), (1, None), (2, 7), (None, 1), (9001, 1), (9002, 0), (777_777, 1)]
    docs = documents(spark, rows + edge_case_documents())
    return train_toxicity_model(
        sample_labelled_sentences(docs, create_labels_df(spark, labels)),
        n_landmarks=128,
    )


def scores(spark, model, texts) -> np.ndarray:
    scored = documents(spark, enumerate(texts)).select(
        "doc_id", toxicity_score("text", model)
    )
    return np.array([score for _, score in sorted(scored.collect())])


def test_string_kernel_matches_brute_force():
    def compute_features(text: str) -> Counter:
        weights, padded = Counter(), f"\0{text}\0"
        for indices in combinations(
            range(len(padded)), string_kernel.SUBSEQUENCE_LENGTH
        ):
            n_skipped = indices[-1] - indices[0] + 1 - string_kernel.SUBSEQUENCE_LENGTH
            if n_skipped <= string_kernel.MAX_SKIPPED:
                weights["".join(padded[i] for i in indices)] += (
                    string_kernel.DECAY**n_skipped
                )
        norm = math.hypot(*weights.values())
        return Counter({feature: weight / norm for feature, weight in weights.items()})

    strings = [
        "dimwit",
        "dimmwit",
        "dmwit",
        "banana",
        "aaaaaaa",
        "a",
        "größe",
        "日本語",
    ]
    vectors = list(map(compute_features, strings))
    expected = [
        [sum(a[feature] * b[feature] for feature in a) for a in vectors]
        for b in vectors
    ]
    kernel = NystroemMap(pa.array(strings)).kernel(pa.array(strings))
    np.testing.assert_allclose(kernel, expected, atol=1e-6)


def test_split_terms_ignores_case_and_punctuation_and_chunks_long_words():
    long_word = "abcdefghijklmnopqrstuvwxyz0123456789X"
    terms, text_ids, term_ids = split_terms(
        pa.array(["O.k, f o o ?", None, "x", f"y z {long_word}"])
    )
    actual = [sorted(terms.take(term_ids[text_ids == i]).to_pylist()) for i in range(4)]
    parts = [long_word[:24], long_word[12:36], "y", long_word[24:].lower(), "z"]
    assert actual == [["f", "foo", "o", "o", "ok"], [], ["x"], parts]


def test_classifies_unseen_texts(spark, model):
    toxic = [generate_toxic_text(1000 + i, INSULTS[i % 4].title()) for i in range(100)]
    clean = [generate_text(2000 + i, 10 * i) for i in range(100)]
    assert scores(spark, model, toxic).min() >= 0.5 > scores(spark, model, clean).max()


def test_detects_obfuscated_insults(spark, model):
    obfuscated = [
        "d i m w i t",
        "b.l.o.c.k*h.e.a.d",
        "nincxompoop",
        "scouundrel",
        "nincompop",
    ]
    assert (
        scores(
            spark, model, [generate_toxic_text(5, insult) for insult in obfuscated]
        ).min()
        >= 0.5
    )


def test_keeps_edge_case_rows_and_detects_insults_at_end_of_long_text(spark, model):
    long_text = generate_text(1, 50) * 40_000
    rows = [
        *edge_case_documents(),
        (1, long_text),
        (2, f"{long_text} you dimwit, you blockhead"),
    ]
    result = remove_toxic(documents(spark, rows), model)
    assert_rows(result.select("doc_id"), [row[:1] for row in rows[:-1]])
    assert_columns_preserved(result)


def test_sample_is_bounded_and_single_class_model_flags_nothing(spark):
    docs = documents(spark, [(i, "dimwit " * 200) for i in range(20)])
    sentences = sample_labelled_sentences(
        docs, create_labels_df(spark, [(i, 1) for i in range(20)]), 3
    )
    assert_rows(
        sentences.selectExpr("count(DISTINCT doc_id)", "max(len(sentence))"), [(3, 497)]
    )
    assert scores(spark, train_toxicity_model(sentences), ["dimwit", None]).max() < 0.5
