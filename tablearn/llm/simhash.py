"""Near-duplicate document detection with SimHash (Charikar, 2002).

Texts are hashed to 64-bit fingerprints in one scan. Fingerprints are deduplicated first, so exact
duplicates add no comparisons. ``hamming_links`` then links fingerprints by Hamming distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablearn.llm.components import find_component_roots
from tablearn.llm.corpus import document_key, pack_documents, unpack_documents
from tablearn.llm.hamming_links import find_spanning_links
from tablearn.plans.joins import salted_join
from tablearn.plans.lineage import materialize

HASH_SEED = 42
# Texts longer than this are tokenized in chunks.
PART_BYTES = 1 << 20

_SPACE = re.compile(rb"\s")


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the fingerprint as a signed long: the bitwise majority of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count each
    time. A text with fewer than ``shingle_words`` words forms one shingle. The fingerprint is zero
    if the text is null or has no words.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        values = (_fingerprint(text.as_py() or b"", shingle_words) for text in texts)
        return pa.array(np.fromiter(values, np.int64, len(texts)))

    return fingerprint((F.col(text) if isinstance(text, str) else text).cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` per document.

    Fingerprints are linked if their Hamming distance is at most ``max_bits``. A connected
    component's id is its smallest ``doc_id``, and is null only if all its ids are. Texts without
    words are linked like any others. Every row is counted, and sharing an id does not link rows.
    """
    members = _members(docs, shingle_words, max_bits)
    components = members.groupBy("group").agg(
        F.min("key.doc_id").alias("component_id"), F.count("*").alias("component_size")
    )
    labelled = salted_join(members, components, ["group"])
    return labelled.select(
        "key.doc_id", "fingerprint", "component_id", "component_size"
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Keep one unchanged row per connected component, by smallest ``doc_id`` with nulls last.

    Ties are broken by a hash of the text, then by the other columns cast to a string. This makes
    the result deterministic across input partitionings and task retries.
    """
    min_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]
    keys_to_keep = (
        _members(docs, shingle_words, max_bits)
        .groupBy("group")
        .agg(min_key.alias("key"))
    )
    tiebreaker = F.col("row").withField("text", F.lit("")).cast("string")
    rows = (
        pack_documents(docs)
        .groupBy("key")
        .agg(F.min_by("row", tiebreaker).alias("row"))
    )
    return unpack_documents(rows.join(keys_to_keep, "key"))


def _members(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Return each document's ``key``, ``fingerprint`` and ``group`` (component min fingerprint)."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(document_key().alias("key"), fingerprint))
    links = find_spanning_links(
        materialize(fingerprints.select("fingerprint").distinct()), max_bits
    )
    roots = find_component_roots(links).toDF("fingerprint", "root")
    with_roots = salted_join(fingerprints, roots, ["fingerprint"], "left")
    return materialize(
        with_roots.withColumn("group", F.coalesce("root", "fingerprint")).drop("root")
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, dtype=np.int64)
    n_shingles = 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    words, n_words, start = [], 0, 0
    while start < len(text):
        space = _SPACE.search(text, start + PART_BYTES)
        end = space.end() if space else len(text)
        chunk_words = text[start:end].lower().split()
        words = words[max(len(words) - size + 1, 0) :] + chunk_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
        n_words, start = n_words + len(chunk_words), end
    if 0 < n_words < size:
        yield iter([b" ".join(words)])
