"""Detect benchmark contamination in documents with a prefix-filtered set join.

A *window* is a sequence of consecutive words from a benchmark item, and a *token* is the hash of a
word shingle. A text that contains a window contains all of its tokens, or all but a few if word
mismatches are allowed. It is therefore enough to join on a short prefix of each window's tokens,
ordered by ascending corpus frequency. A matching token determines the window's candidate position;
if the window is in bounds there, the words are compared.

The documents are scanned twice and never shuffled. Tasks only emit the positions that pass a Bloom
filter of the tokens, and the benchmark may be of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablearn.llm.arrays import to_list_array, iter_chunk_slices, concat_ranges
from tablearn.llm.bloom import build_bloom_filter, probe_bloom_filter
from tablearn.llm.corpus import (
    document_key,
    merge_spans,
    pack_documents,
    subarray,
    total_span_length,
    unpack_documents,
)
from tablearn.llm.words import TokenizedTexts
from tablearn.plans.joins import lookup_join, salted_join
from tablearn.plans.lineage import materialize

PROBES_PER_BATCH = 50_000


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria: ``window`` consecutive item words, of which ``max_changed`` may differ.

    A shorter item forms a single window. At least ``shingle`` consecutive words must match exactly,
    so short windows allow fewer mismatches.
    """

    window: int = 10
    shingle: int = 3
    max_changed: int = 0

    def __post_init__(self):
        if not 1 <= self.shingle <= self.window:
            raise ValueError(
                "a shingle must have between one word and a window of them"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Report the benchmark overlap of each document.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``hit_spans`` and the sorted ``item_ids``.
    ``benchmark`` has ``item_id`` and ``text``. A word is a hit if it falls within a matched window;
    the spans are half-open ranges of word indices. See ``words`` for the tokenization rules.

    Null texts have no words, and an item without words matches nothing. An item with a null id
    produces hits but is not listed. Duplicate item ids are listed once.
    """
    word_counts, matches, item_windows = _find_matches(docs, benchmark, config)
    matches = materialize(matches)
    matched_items = lookup_join(
        matches.select("key", "words").distinct(), item_windows, ["words"]
    )
    item_ids = matched_items.groupBy("key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    spans = F.coalesce("spans", F.array())
    doc_matches = matches.groupBy("key").agg(merge_spans()).join(item_ids, "key")
    return salted_join(word_counts, doc_matches, ["key"], "left").select(
        "key.doc_id",
        "n_words",
        total_span_length(spans).alias("n_hit"),
        spans.alias("hit_spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop documents that match any benchmark window and return the rest unchanged."""
    _, matches, _ = _find_matches(docs, benchmark, config)
    contaminated = materialize(matches.groupBy("key").count())
    return unpack_documents(
        lookup_join(pack_documents(docs), contaminated, ["key"], "left").where(
            "count IS NULL"
        )
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document word counts, the verified matches and the window-to-item mapping."""
    item_windows = materialize(_build_windows(benchmark, config))
    windows = materialize(item_windows.select("words", "tokens").distinct())
    distinct_sizes = windows.select(
        F.least(F.size("words"), F.lit(config.shingle))
    ).distinct()
    shingle_sizes = [size for (size,) in distinct_sizes.collect()]

    texts = docs.select(document_key().alias("key"), F.col("text").cast("binary"))
    prefixes = materialize(_select_prefix_tokens(windows, texts, shingle_sizes, config))
    probes = materialize(_build_probes(texts, prefixes, shingle_sizes, config))

    length = F.size("words")
    context_offset = (F.col("n_before") - F.col("offset")).cast("int")
    in_bounds = (context_offset >= 0) & (context_offset + length <= F.size("context"))
    mismatches = F.zip_with(
        F.slice("context", context_offset + 1, length), "words", lambda a, b: a != b
    )
    is_match = F.size(F.array_remove(mismatches, False)) <= F.col("max_changed")
    start = F.col("position") - F.col("offset")
    matches = (
        lookup_join(probes.where("token IS NOT NULL"), prefixes, ["token"])
        .where(F.when(in_bounds, is_match))
        .select("key", "words", start.alias("start"), (start + length).alias("end"))
    )
    word_counts = probes.where("token IS NULL").select(
        "key", F.col("position").alias("n_words")
    )
    return word_counts, matches, item_windows.select("words", "item_id")


def _build_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Explode benchmark items into sliding windows with ``item_id``, ``words`` and ``tokens``."""

    @F.arrow_udf("words array<binary>, tokens array<bigint>")
    def tokenize(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        n_words = np.diff(words.edges)
        shingle_sizes = np.clip(n_words, 1, config.shingle)
        tokens = np.zeros(words.edges[-1], dtype=np.uint64)
        for size in np.unique(shingle_sizes).tolist():
            shingle_starts, hashes = words.shingles(size)
            tokens[shingle_starts] = hashes
        n_tokens = n_words - shingle_sizes + 1
        columns = (
            to_list_array(words.spelled(np.arange(words.edges[-1])), n_words),
            to_list_array(
                tokens[concat_ranges(words.edges[:-1], n_tokens)].view(np.int64),
                n_tokens,
            ),
        )
        return pa.StructArray.from_arrays(columns, ["words", "tokens"])

    words = F.col("item.words")
    tokens = F.col("item.tokens")
    last_start = F.greatest(F.size(words) - config.window, F.lit(0))

    def build_window(start: Column) -> Column:
        return F.struct(
            subarray(words, start, start + F.size(words) - last_start).alias("words"),
            subarray(tokens, start, start + F.size(tokens) - last_start).alias(
                "tokens"
            ),
        )

    windows = F.when(
        F.size(words) > 0, F.transform(F.sequence(F.lit(0), last_start), build_window)
    )
    tokenized = benchmark.select(
        "item_id", tokenize(F.col("text").cast("binary")).alias("item")
    )
    return tokenized.select("item_id", F.inline(windows))


def _select_prefix_tokens(
    windows: DataFrame,
    texts: DataFrame,
    shingle_sizes: list[int],
    config: OverlapConfig,
) -> DataFrame:
    """Select each window's rarest tokens: one more than its allowed mismatches could invalidate."""
    tokens = windows.select("words", F.posexplode("tokens").alias("offset", "token"))
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(
        build_bloom_filter(tokens, "token")
    )

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _tokenize_batches(batches):
            for size in shingle_sizes:
                _, hashes = words.shingles(size)
                unique_tokens, counts = np.unique(
                    hashes[probe_bloom_filter(bloom_broadcast.value, hashes)],
                    return_counts=True,
                )
                yield pa.record_batch(
                    {"token": unique_tokens.view(np.int64), "uses": counts}
                )

    partial_counts = texts.select("text").mapInArrow(
        count_tokens, "token bigint, uses bigint"
    )
    token_counts = (
        partial_counts.union(tokens.select("token", F.lit(1)))
        .groupBy("token")
        .sum("uses")
    )
    tokens_with_counts = lookup_join(
        tokens, materialize(token_counts.toDF("token", "uses")), ["token"]
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("uses", "token", "offset")))
    max_changed = F.least(
        F.lit(config.max_changed), F.floor((F.count("*") - 1) / config.shingle)
    )
    prefix = F.slice(by_frequency, 1, (max_changed * config.shingle + 1).cast("int"))
    prefixes = tokens_with_counts.groupBy("words").agg(
        max_changed.alias("max_changed"), prefix.alias("prefix")
    )
    return prefixes.select("words", "max_changed", F.inline("prefix")).drop("uses")


def _build_probes(
    texts: DataFrame,
    prefixes: DataFrame,
    shingle_sizes: list[int],
    config: OverlapConfig,
) -> DataFrame:
    """Return each candidate prefix token position with the context words a window could cover.

    Also emits one sentinel row per text, with a null token and the word count as its position.
    """
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(
        build_bloom_filter(prefixes, "token")
    )
    column_names = ["key", "position", "token", "n_before", "context"]

    def build_columns(
        keys: pa.Array,
        words: TokenizedTexts,
        size: int,
        shingle_starts: np.ndarray,
        tokens: np.ndarray,
    ):
        context_radius = config.window - size if size == config.shingle else 0
        text_idx = words.text_of(shingle_starts)
        context_starts = np.maximum(
            shingle_starts - context_radius, words.edges[text_idx]
        )
        n_words = (
            np.minimum(
                shingle_starts + size + context_radius, words.edges[text_idx + 1]
            )
            - context_starts
        )
        context = to_list_array(
            words.spelled(concat_ranges(context_starts, n_words)), n_words
        )
        positions = shingle_starts - words.edges[text_idx]
        return [
            keys.take(text_idx),
            positions,
            tokens.view(np.int64),
            shingle_starts - context_starts,
            context,
        ]

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in _tokenize_batches(batches):
            dtypes = (pa.int64(), pa.int64(), pa.list_(pa.binary()))
            nulls = [pa.nulls(len(batch), dtype) for dtype in dtypes]
            yield pa.record_batch(
                [batch["key"], np.diff(words.edges), *nulls], column_names
            )
            for size in shingle_sizes:
                shingle_starts, hashes = words.shingles(size)
                candidate_idx = probe_bloom_filter(bloom_broadcast.value, hashes)
                for start in range(0, len(candidate_idx), PROBES_PER_BATCH):
                    indices = candidate_idx[start : start + PROBES_PER_BATCH]
                    columns = build_columns(
                        batch["key"],
                        words,
                        size,
                        shingle_starts[indices],
                        hashes[indices],
                    )
                    yield pa.record_batch(columns, column_names)

    key_type = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(
        generate_probes,
        f"key {key_type}, position bigint, token bigint, n_before bigint, context array<binary>",
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            yield batch[chunk], TokenizedTexts(batch["text"][chunk])
