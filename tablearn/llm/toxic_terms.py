"""Learn which terms make a sentence toxic without term-level labels.

This is a multiple-instance SVM (Andrews et al., 2002). A sentence's score is its maximum term
score. Every term in a clean sentence is a negative example; a toxic sentence is represented by its
highest-scoring term, the *witness*. Training alternates between fitting the classifier and
selecting the witnesses as positive examples.

Long texts are more likely to contain a harmless use of an ambiguous word. A final step therefore
uses the same labels to learn weights for a text's top margin, top two margins and top 2% of margins.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablearn.llm.arrays import (
    to_list_array,
    flatten_code_points,
    start_offsets,
    iter_chunk_slices,
    concat_ranges,
    release_memory,
    run_start_mask,
    mix64,
)
from tablearn.llm.string_kernel import KernelMachine, NystroemMap, fit_linear_svm

# Longer words are split into overlapping terms of this length.
MAX_TERM_CHARACTERS = 24
MIN_SPELLED_LETTERS = 3
REFITS = 4
ERROR_COST = 2.0
# Each fit uses the most frequent positive terms and adds hard negatives from the previous fit.
MAX_POSITIVE_TERMS = 2000
CLEAN_TERMS_PER_FIT = 2000
MISSPELLINGS_PER_POSITIVE_TERM = 2
# The initial positive terms are selected using character n-grams of this length, assuming that at
# most this fraction of a toxic term's occurrences are in clean text.
NGRAM_CHARACTERS = 5
MAX_TOXIC_TERM_CLEAN_FRACTION = 0.03
TOP_MARGIN_FRACTION = 0.02

MODEL_SCHEMA = pa.schema(
    {
        "features": pa.list_(pa.int32()),
        "feature_weights": pa.list_(pa.float32()),
        "term_bias": pa.float64(),
        "weights": pa.list_(pa.float64()),
        "bias": pa.float64(),
    }
)

_NGRAM_HASH_BITS = 23
_TRAINING_CHUNK_BYTES = 1 << 19
_ALWAYS_CLEAN_CLASSIFIER = KernelMachine(
    np.empty(0, np.uint32), np.empty(0, np.float32), bias=-1.0
)


@dataclass(frozen=True)
class ToxicityModel:
    """A term classifier with the weights and bias used to pool its margins."""

    machine: KernelMachine = _ALWAYS_CLEAN_CLASSIFIER
    weights: tuple[float, ...] = (1.0, 0.0, 0.0)
    bias: float = 0.0

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the decision value of each text. Values of 0 or more are toxic."""
        terms, text_idx, term_idx = split_terms(texts)
        pooled = _pool_margins(
            self.machine.margins(terms).take(term_idx), text_idx, len(texts)
        )
        return (pooled * self.weights).sum(axis=1) + self.bias

    def to_record(self) -> dict:
        """Serialize the model to a dict of plain values matching ``MODEL_SCHEMA``."""
        classifier_params = (
            self.machine.features.tolist(),
            self.machine.weights.tolist(),
            self.machine.bias,
        )
        return dict(
            zip(MODEL_SCHEMA.names, (*classifier_params, self.weights, self.bias))
        )

    @classmethod
    def from_record(cls, record: Mapping) -> ToxicityModel:
        """Deserialize a model from the output of ``to_record``."""
        features, feature_weights, term_bias, weights, bias = (
            record[name] for name in MODEL_SCHEMA.names
        )
        classifier = KernelMachine(
            np.array(features, int), np.array(feature_weights), term_bias
        )
        return cls(classifier, tuple(weights), bias)


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, plus the text index and term index of each occurrence.

    A term is a lowercased word with punctuation removed, so ``I.d.i.o.t`` is a single term. A run
    of single letters also yields the word that it spells.
    """
    words = pc.utf8_split_whitespace(texts.fill_null(""))
    text_idx = words.value_parent_indices().to_numpy()
    encoded = words.flatten().dictionary_encode()
    terms = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary), r"[^\pL\pN]+", ""
    )
    term_idx = encoded.indices.to_numpy()
    lengths = pc.utf8_length(terms).to_numpy().take(term_idx)

    letter_idx = np.flatnonzero(lengths == 1)
    run_starts = np.flatnonzero(
        run_start_mask(letter_idx - np.arange(len(letter_idx)), text_idx[letter_idx])
    )
    n_letters = np.diff(run_starts, append=len(letter_idx))
    is_word = n_letters >= MIN_SPELLED_LETTERS
    joined_runs = pc.binary_join(
        to_list_array(terms.take(term_idx[letter_idx]), n_letters), ""
    ).filter(is_word)
    text_idx = np.append(text_idx, text_idx[letter_idx[run_starts[is_word]]])
    term_idx = np.append(
        term_idx, len(terms) + np.arange(len(joined_runs), dtype=term_idx.dtype)
    )
    return _normalize_terms(pa.concat_arrays([terms, joined_runs]), text_idx, term_idx)


def fit_sentence_model(
    sentences: pa.Array, groups: np.ndarray, is_toxic: np.ndarray, n_landmarks: int
) -> ToxicityModel:
    """Fit a model to labelled sentences. A toxic label only needs to hold for one per group.

    Group ids must be consecutive integers starting at 0.
    """
    terms, sentence_idx, term_idx = _split_terms_chunked(sentences)
    toxic_mask = is_toxic[sentence_idx]
    if toxic_mask.all() or not toxic_mask.any():
        return ToxicityModel()
    n_clean = _count_independent_occurrences(
        term_idx[~toxic_mask], groups[sentence_idx[~toxic_mask]], len(terms)
    )
    classifier = _fit_kernel_machine(
        terms,
        sentence_idx[toxic_mask],
        term_idx[toxic_mask],
        groups,
        n_clean,
        n_landmarks,
    )

    labels = np.where(np.bincount(groups, is_toxic) > 0, 1.0, -1.0)
    pooled = _pool_margins(
        classifier.margins(terms).take(term_idx), groups[sentence_idx], len(labels)
    )
    while True:
        weights, bias = fit_linear_svm(pooled, labels, np.full(len(labels), ERROR_COST))
        if weights.min() >= 0:
            return ToxicityModel(classifier, tuple(weights), bias)
        # Keep weights non-negative: a more toxic term must never lower a text's score.
        pooled[:, weights.argmin()] = 0


def _split_terms_chunked(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Run ``split_terms`` in chunks to keep peak memory close to the size of the result."""
    parts, n_terms = [], 0
    for rows in iter_chunk_slices(texts, _TRAINING_CHUNK_BYTES):
        terms, text_idx, term_idx = split_terms(texts[rows])
        parts.append(
            (terms, text_idx.astype(np.int32) + rows.start, term_idx + n_terms)
        )
        n_terms += len(terms)
    terms, text_idx, term_idx = zip(*parts)
    encoded = pa.concat_arrays(terms).dictionary_encode()
    release_memory()
    return (
        encoded.dictionary,
        np.concatenate(text_idx),
        encoded.indices.to_numpy()[np.concatenate(term_idx)],
    )


def _pool_margins(
    margins: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return the means of each text's top 1, top 2 and top ``TOP_MARGIN_FRACTION`` of margins.

    Margins are clipped to a minimum of -1, and texts with too few terms are padded with -1.
    """
    n_top = np.maximum(
        np.ceil(np.bincount(text_idx, minlength=n_texts) * TOP_MARGIN_FRACTION), 2
    )
    unclipped_idx = np.flatnonzero(margins > -1)
    unclipped_idx = unclipped_idx[
        np.lexsort((-margins[unclipped_idx], text_idx[unclipped_idx]))
    ]
    text_idx, shifted_margins = text_idx[unclipped_idx], margins[unclipped_idx] + 1
    rank = (
        np.arange(len(text_idx))
        - start_offsets(np.bincount(text_idx, minlength=n_texts))[text_idx]
    )
    pool_sizes = (np.ones(n_texts), np.full(n_texts, 2), n_top)
    means = [
        np.bincount(text_idx, shifted_margins * (rank < size[text_idx]), n_texts) / size
        for size in pool_sizes
    ]
    return np.column_stack(means) - 1


def _fit_kernel_machine(
    terms: pa.Array,
    sentence_idx: np.ndarray,
    term_idx: np.ndarray,
    groups: np.ndarray,
    n_clean: np.ndarray,
    n_landmarks: int,
) -> KernelMachine:
    """Fit the term classifier, reselecting positives and hard negatives on each iteration.

    ``sentence_idx`` and ``term_idx`` identify the term occurrences in sentences labelled toxic.
    """
    n_toxic = _count_independent_occurrences(term_idx, groups[sentence_idx], len(terms))
    is_candidate = n_clean <= n_toxic // 2
    clean_idx = np.flatnonzero(~is_candidate)
    sentence_idx = sentence_idx[is_candidate[term_idx]]
    term_idx = term_idx[is_candidate[term_idx]]
    rng = np.random.default_rng(0)
    negatives = rng.permutation(clean_idx)[:CLEAN_TERMS_PER_FIT]
    classifier = _ALWAYS_CLEAN_CLASSIFIER
    margins = _substring_log_odds(terms, n_toxic, n_clean)
    for _ in range(REFITS):
        release_memory()
        positives, positive_counts = _select_positive_terms(
            margins[term_idx], term_idx, sentence_idx, groups
        )
        if not len(positives):
            break
        classifier = _fit_term_classifier(
            terms, positives, positive_counts, negatives, n_clean, n_landmarks, rng
        )
        margins = classifier.margins(terms)
        hard_negatives = clean_idx[
            np.argsort(-margins[clean_idx], kind="stable")[:CLEAN_TERMS_PER_FIT]
        ]
        negatives = np.union1d(negatives, hard_negatives)
        negatives = negatives[np.argsort(-margins[negatives], kind="stable")]
    return classifier


def _normalize_terms(
    terms: pa.Array, text_idx: np.ndarray, term_idx: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Drop occurrences of empty terms, split long terms and deduplicate the vocabulary."""
    lengths = pc.utf8_length(terms).to_numpy()
    stride = MAX_TERM_CHARACTERS // 2
    is_long = lengths > MAX_TERM_CHARACTERS
    tails = [
        long_term[start : start + MAX_TERM_CHARACTERS]
        for long_term in terms.filter(is_long).to_pylist()
        for start in range(stride, len(long_term) - stride, stride)
    ]
    n_tails = np.where(is_long, (lengths - stride - 1) // stride, 0)
    heads = pc.utf8_slice_codeunits(terms, 0, MAX_TERM_CHARACTERS)
    encoded = pa.concat_arrays([heads, pa.array(tails, terms.type)]).dictionary_encode()

    is_nonempty = (lengths > 0).take(term_idx)
    long_idx = np.flatnonzero(is_long.take(term_idx))
    tail_idx = len(terms) + concat_ranges(
        start_offsets(n_tails)[term_idx[long_idx]], n_tails[term_idx[long_idx]]
    )
    text_idx = np.append(
        text_idx[is_nonempty],
        np.repeat(text_idx[long_idx], n_tails[term_idx[long_idx]]),
    )
    return (
        encoded.dictionary,
        text_idx,
        encoded.indices.to_numpy().take(np.append(term_idx[is_nonempty], tail_idx)),
    )


def _count_independent_occurrences(
    term_idx: np.ndarray, group_idx: np.ndarray, n_terms: int
) -> np.ndarray:
    """Count each term's distinct groups or distinct preceding terms, whichever is lower.

    Taking the minimum means that duplicated text is counted only once.
    """

    def count_distinct(context_idx: np.ndarray) -> np.ndarray:
        pairs = term_idx.astype(np.int64) << 32 | context_idx
        pairs.sort()
        return np.bincount(pairs[run_start_mask(pairs)] >> 32, minlength=n_terms)

    return np.minimum(count_distinct(group_idx), count_distinct(np.roll(term_idx, 1)))


def _substring_log_odds(
    terms: pa.Array, n_toxic: np.ndarray, n_clean: np.ndarray
) -> np.ndarray:
    """Score each term by the log odds (toxic vs. chance) of its most predictive substring."""
    base_rate = n_toxic.sum() / (n_toxic.sum() + n_clean.sum())
    log_ratios = n_toxic * np.log((1 - MAX_TOXIC_TERM_CLEAN_FRACTION) / base_rate)
    log_ratios += n_clean * np.log(MAX_TOXIC_TERM_CLEAN_FRACTION / (1 - base_rate))
    ngram_log_ratios = np.zeros(1 << _NGRAM_HASH_BITS, dtype=np.float32)
    for term_idx, ngram_hashes in _substring_hashes(terms):
        np.add.at(
            ngram_log_ratios, ngram_hashes, log_ratios[term_idx].astype(np.float32)
        )
    for term_idx, ngram_hashes in _substring_hashes(terms):
        np.maximum.at(
            log_ratios, term_idx, ngram_log_ratios[ngram_hashes].astype(float)
        )
    return log_ratios - np.log(len(terms))


def _substring_hashes(terms: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the term indices and hashes of character n-grams, including boundary markers."""
    for rows in iter_chunk_slices(terms, _TRAINING_CHUNK_BYTES):
        code_points, lengths = flatten_code_points(
            pc.binary_join_element_wise("<", terms[rows], ">", "")
        )
        n_ngrams = np.maximum(lengths - NGRAM_CHARACTERS + 1, 0)
        starts = concat_ranges(start_offsets(lengths), n_ngrams)
        hashes = np.zeros(len(starts), dtype=np.uint64)
        for offset in range(NGRAM_CHARACTERS):
            hashes = mix64(hashes + code_points[starts + offset])
        yield np.repeat(
            np.arange(rows.start, rows.stop), n_ngrams
        ), hashes >> 64 - _NGRAM_HASH_BITS


def _select_positive_terms(
    scores: np.ndarray,
    term_idx: np.ndarray,
    sentence_idx: np.ndarray,
    groups: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top-scoring term of each group, and of each sentence with a positive score.

    Returns the term indices and their counts, most frequent first.
    """
    by_score = np.argsort(-scores, kind="stable")
    top_per_sentence = by_score[
        np.sort(np.unique(sentence_idx[by_score], return_index=True)[1])
    ]
    top_per_group = top_per_sentence[
        np.unique(groups[sentence_idx[top_per_sentence]], return_index=True)[1]
    ]
    selected = np.union1d(top_per_group, top_per_sentence[scores[top_per_sentence] > 0])
    positives, counts = np.unique(term_idx[selected], return_counts=True)
    most_frequent = np.argsort(-counts, kind="stable")[:MAX_POSITIVE_TERMS]
    return positives[most_frequent], counts[most_frequent]


def _fit_term_classifier(
    terms: pa.Array,
    positives: np.ndarray,
    positive_counts: np.ndarray,
    negatives: np.ndarray,
    n_clean: np.ndarray,
    n_landmarks: int,
    rng: np.random.Generator,
) -> KernelMachine:
    """Fit a kernel SVM with positives as up to half the landmarks and hard negatives as the rest."""
    landmarks = np.append(positives[: n_landmarks // 2], negatives)[:n_landmarks]
    misspellings = [
        _insert_random_letter(term, rng)
        for term in terms.take(positives).to_pylist()
        for _ in range(MISSPELLINGS_PER_POSITIVE_TERM)
    ]
    examples = [
        terms.take(positives),
        pa.array(misspellings, terms.type),
        terms.take(negatives),
    ]
    weights = np.log1p(positive_counts)
    misspelling_weights = np.repeat(
        weights / MISSPELLINGS_PER_POSITIVE_TERM, MISSPELLINGS_PER_POSITIVE_TERM
    )
    costs = ERROR_COST * np.concatenate(
        [weights, misspelling_weights, np.log1p(n_clean[negatives])]
    )
    labels = np.repeat([1.0, 1.0, -1.0], list(map(len, examples)))
    return NystroemMap(terms.take(landmarks)).fit(
        pa.concat_arrays(examples), labels, costs
    )


def _insert_random_letter(term: str, rng: np.random.Generator) -> str:
    position = rng.integers(1, len(term) + 1)
    return term[:position] + chr(rng.integers(ord("a"), ord("z") + 1)) + term[position:]
