"""Exact substring deduplication: sort suffixes to remove long substrings seen in earlier documents.

1. Choose splitters from a sample of the corpus's windows (see ``suffixes`` for terminology).
2. Range-partition suffixes by their leading bytes. To handle skew, suffixes with a hot minimizer
   are exploded into individual windows, which can be spread across buckets.
3. Sort each bucket with multikey quicksort and compare adjacent entries.
4. Compare windows that fall on a bucket boundary, as all very frequent windows do, in a single
   aggregation across all buckets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablearn.llm.arrays import flatten_bytes
from tablearn.llm.corpus import let, merge_spans, pack_documents, unpack_documents
from tablearn.llm.suffix_buckets import (
    BLOCK_SCHEMA,
    REPEATED,
    SPAN_SCHEMA,
    Splitters,
    as_binary,
    partition_suffixes,
    split_group_blocks,
    find_repeats_in_bucket,
)
from tablearn.llm.suffixes import LOCATION_DTYPE, Suffixes, Windows
from tablearn.plans.joins import lookup_join, salted_join
from tablearn.plans.lineage import materialize

# Caps the number of splitters broadcast to every task. Larger corpora get larger buckets instead.
MAX_BUCKETS = 2_000_000
MIN_BUCKET_SUFFIXES = 20_000
SAMPLES_PER_BUCKET = 32
# Above this many buckets, suffixes are shuffled in two stages to avoid tiny blocks.
MAX_FAN_OUT = 16_384
_MAX_DOC_ID = (1 << 63) - 1


def remove_repeated_strings(
    docs: DataFrame, length: int = 50, bucket_suffixes: int = 200_000
) -> DataFrame:
    """Remove every ``length``-byte substring that occurs in a document with a smaller ``doc_id``.

    Adds ``removed_spans``, the maximal removed spans as half-open UTF-8 byte offsets, and ``kept``,
    the remaining bytes. ``kept`` is binary because a span may end inside a character. Substrings
    are matched against the original input and never cross texts. Each task sorts up to
    ``bucket_suffixes`` suffixes at a time.

    Null text is treated as empty, and null ids sort last. Rows with the same id are not
    deduplicated against each other or themselves, and each is evaluated on its own text.
    """
    windows = Windows(length)
    doc_id = F.coalesce(F.col("row.doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    text = F.coalesce(F.col("row.text").cast("binary"), F.lit(b""))
    rows = pack_documents(docs).withColumn("doc", doc_id)
    id_stats = rows.groupBy("doc").agg(
        F.count("*").alias("n"), F.sum(F.length(text)).alias("bytes")
    )
    max_rows_per_id, n_bytes = id_stats.agg(F.max("n"), F.sum("bytes")).first()
    # Every suffix is shuffled with its text's key, so include a digest only if ids are not unique.
    variant = F.lit(0).cast("long") if max_rows_per_id == 1 else F.col("key.digest")
    rows = rows.withColumn("variant", variant)

    texts = rows.select("doc", "variant", text.alias("text"))
    splitters = _compute_splitters(texts, windows, n_bytes or 0, bucket_suffixes)
    repeats = _find_repeated_spans(texts, windows, splitters)
    spans = F.coalesce("spans", F.array())
    return unpack_documents(
        salted_join(rows, repeats, ["doc", "variant"], "left", merge=[merge_spans()]),
        removed_spans=spans,
        kept=_remove_spans(text, spans),
    )


def _find_repeated_spans(
    texts: DataFrame, windows: Windows, splitters: tuple[np.ndarray, np.ndarray]
) -> DataFrame:
    splitters_bc = texts.sparkSession.sparkContext.broadcast(splitters)
    buckets_per_group = len(splitters[0]) // MAX_FAN_OUT + 1
    # Sort the input so that a retried task produces the same shuffle output for every bucket.
    blocks = texts.sortWithinPartitions("doc", "variant").mapInArrow(
        lambda batches: partition_suffixes(
            batches, Splitters(windows, *splitters_bc.value), buckets_per_group
        ),
        BLOCK_SCHEMA,
    )
    if buckets_per_group > 1:
        by_group = blocks.repartition("bucket").sortWithinPartitions("bucket")
        blocks = by_group.mapInArrow(
            lambda batches: split_group_blocks(
                batches, Splitters(windows, *splitters_bc.value)
            ),
            BLOCK_SCHEMA,
        )
    bucket_spans = blocks.groupBy("bucket").applyInArrow(
        lambda bucket: find_repeats_in_bucket(bucket, windows), SPAN_SCHEMA
    )
    spans = materialize(bucket_spans)
    # The suffix shuffle files account for most of the job's disk usage and are not read again.
    bucket_spans.rdd.cleanShuffleDependencies(blocking=True)

    boundary_spans = spans.where(F.col("boundary") != REPEATED)
    first_docs = materialize(
        boundary_spans.groupBy("boundary").agg(F.min("doc").alias("first_doc"))
    )
    boundary_repeats = lookup_join(boundary_spans, first_docs, ["boundary"]).where(
        "doc > first_doc"
    )
    return spans.where(F.col("boundary") == REPEATED).unionByName(
        boundary_repeats.drop("first_doc")
    )


def _compute_splitters(
    texts: DataFrame, windows: Windows, n_bytes: int, bucket_suffixes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted bucket boundaries and a mask of those that split a hot minimizer."""
    windows_per_suffix = windows.reach // 2 + 1
    n_suffixes = n_bytes // windows_per_suffix
    # Use smaller buckets if some shuffle partitions would otherwise be empty.
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    balanced_size = max(n_suffixes // n_partitions // 2, MIN_BUCKET_SUFFIXES)
    bucket_suffixes = max(
        min(bucket_suffixes, balanced_size), n_suffixes // MAX_BUCKETS
    )
    stride = max(bucket_suffixes // SAMPLES_PER_BUCKET, 1)
    sample = materialize(_sample_windows(texts, windows, stride))

    hot_keys = (
        sample.groupBy("lead").count().where(F.col("count") >= 2 * SAMPLES_PER_BUCKET)
    )
    is_hot = F.col("count").isNotNull()
    # Windows of a hot minimizer are routed individually. Others share a suffix, so downsample them.
    keys = materialize(
        lookup_join(sample, materialize(hot_keys), ["lead"], "left")
        .where(is_hot | (F.pmod("draw", F.lit(windows_per_suffix)) == 0))
        .select(
            F.when(is_hot, F.col("key")).otherwise(F.col("lead")).alias("key"), "draw"
        )
    )
    n_keys = keys.count()
    step = max(SAMPLES_PER_BUCKET, -(-n_keys // MAX_BUCKETS))
    by_range = keys.repartitionByRange(n_keys // (step * 10_000) + 1, "key", "draw")
    numbered = by_range.sortWithinPartitions("key").withColumn(
        "n", F.monotonically_increasing_id()
    )
    bounds = sorted(
        set(numbered.where(F.col("n") % step == 0).toArrow()["key"].to_pylist())
    )
    return np.array(bounds, dtype="S"), np.array(
        [len(key) > windows.lead for key in bounds], bool
    )


def _sample_windows(texts: DataFrame, windows: Windows, stride: int) -> DataFrame:
    """Randomly sample one window in every ``stride`` and return its minimizer and sort key."""

    def extract_keys(batches):
        for batch in filter(len, batches):
            data, offsets = flatten_bytes(batch["window"])
            suffixes = Suffixes.of(
                windows, data, offsets, np.zeros(len(batch), dtype=LOCATION_DTYPE)
            )
            minimizer, key = map(
                as_binary, (suffixes.around_lead(), suffixes.sort_keys())
            )
            columns = [
                minimizer.cast(pa.binary()),
                key.cast(pa.binary()),
                batch["draw"],
            ]
            yield pa.record_batch(columns, names=["lead", "key", "draw"])

    def sample_window(text: Column, stratum: Column) -> Column:
        sample_hash = F.xxhash64("doc", "variant", stratum)
        start = (stratum * stride + F.pmod(sample_hash, F.lit(stride))).cast("int")
        window = F.substring(text, start + 1, F.lit(windows.length))
        return F.struct(window.alias("window"), F.xxhash64(sample_hash).alias("draw"))

    strata = F.sequence(F.lit(0), F.floor(F.length("text") / stride))
    samples = let(
        F.col("text"),
        lambda text: F.transform(strata, lambda n: sample_window(text, n)),
    )
    full_windows = texts.select(F.inline(samples)).where(
        F.length("window") == windows.length
    )
    return full_windows.mapInArrow(extract_keys, "lead binary, key binary, draw bigint")


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text))

    def extract_gaps(data: Column) -> Column:
        return F.zip_with(
            starts, ends, lambda a, b: F.substring(data, a + 1, b - a).cast("string")
        )

    return F.array_join(let(text, extract_gaps), "").cast("binary")
