"""Jobs that apply the operators to the corpus tables, given a SparkSession and a data location."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablearn.llm.corpus import read_corpus_table, total_span_length
from tablearn.llm.decontamination import OverlapConfig, find_contamination
from tablearn.llm.licenses import with_licenses
from tablearn.llm.line_dedup import remove_repeated_chunks
from tablearn.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from tablearn.llm.revisits import resolve_revisits
from tablearn.llm.simhash import find_near_duplicate_groups
from tablearn.llm.suffix_dedup import remove_repeated_strings
from tablearn.llm.token_counts import with_token_counts
from tablearn.llm.top_k import quantize, top_inner_products
from tablearn.llm.toxic_terms import ToxicityModel
from tablearn.llm.toxicity import (
    THRESHOLD,
    sample_labelled_sentences,
    toxicity_score,
    train_toxicity_model,
)
from tablearn.llm.warc import read_warc
from tablearn.sources.tables import DataLocation, resolve_table_path

SOURCE_WEIGHTS = (3, 1, 2)
TOKENIZER_FILE = "piece_bpe_32k.model"


def deduplicated_lines(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Deduplicate multi-line chunks across the corpus, keeping the first occurrence."""
    deduplicated = remove_repeated_chunks(_texts(spark, data))
    return deduplicated.select("doc_id", "n_lines", "n_removed_lines", "text")


def repeated_strings(
    spark: SparkSession, data: DataLocation, length: int = 50, with_bytes: bool = False
) -> DataFrame:
    """Remove long substrings seen in earlier documents and return per-document removal counts.

    Each row also has a SHA-256 digest of the remaining bytes. ``with_bytes`` adds the
    ``removed_spans`` column and the remaining bytes as ``kept``.
    """
    return remove_repeated_strings(_texts(spark, data), length).select(
        "doc_id",
        _n_bytes(),
        total_span_length("removed_spans").alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        *(["removed_spans", "kept"] if with_bytes else []),
    )


def source_mix(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the number of words sampled per document for a mix of 150% of the corpus size.

    Sources are weighted 3, 1, 2, 3, ... in name order. Each is limited to two epochs.
    """
    docs = read_corpus_table(spark, data, "documents", "doc_id", "text", "source")
    return plan_standard_mix(docs).documents()


def token_counts(
    spark: SparkSession,
    data: DataLocation,
    tokenizer: str | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Count the bytes and tokens in each document and flag those over ``limit`` tokens.

    ``tokenizer`` is a SentencePiece model path, defaulting to $TOKENIZER_DIR/piece_bpe_32k.model.
    """
    model_path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    counts = with_token_counts(_texts(spark, data), model_path)
    return counts.select("doc_id", _n_bytes(), "n_tokens", over_limit)


def benchmark_overlap(
    spark: SparkSession, data: DataLocation, window: int = 10
) -> DataFrame:
    """Count each document's words that overlap a benchmark and hash the matched item IDs."""
    benchmark = read_corpus_table(spark, data, "benchmark")
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(
        _texts(spark, data), benchmark, OverlapConfig(window)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    score = toxicity_score("text", toxicity_model(spark, data)).alias("score")
    scored = _texts(spark, data).select(
        "doc_id", _is_held_out().alias("held_out"), score
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def nearest_vectors(
    spark: SparkSession, data: DataLocation, k: int = 10, every: int = 100
) -> DataFrame:
    """Return the top-k fixed-point inner products per vector whose ID is divisible by ``every``."""
    embeddings = read_corpus_table(spark, data, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_inner_products(vectors.where(F.col("vec_id") % every == 0), vectors, k)


def near_duplicates(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(_texts(spark, data))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def restored_revisits(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Resolve not-modified revisit records in the ``archives`` WARC directory to their pages."""
    return resolve_revisits(
        read_warc(spark, resolve_table_path(spark, data, "archives"))
    )


def license_matches(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return one row per license match, with its coverage and byte span.

    A document without matches gets a single row with null match fields.
    """
    matches = with_licenses(_texts(spark, data)).select(
        "doc_id", F.inline_outer("licenses")
    )
    return matches.withColumnsRenamed({"start": "start_byte", "end": "end_byte"})


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with ``SOURCE_WEIGHTS`` assigned cyclically to the documents' sources."""
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def toxicity_model(spark: SparkSession, data: DataLocation) -> ToxicityModel:
    """Train a toxicity model on the labels, excluding the 20% holdout set."""
    labels = read_corpus_table(spark, data, "labels").where(~_is_held_out())
    return train_toxicity_model(sample_labelled_sentences(_texts(spark, data), labels))


def _texts(spark: SparkSession, data: DataLocation) -> DataFrame:
    return read_corpus_table(spark, data, "documents", "doc_id", "text")


def _n_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
