"""Corpus table schemas, and helpers for joining results back to their source rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablearn.sources.schemas import enforce_schema
from tablearn.sources.tables import DataLocation, read_parquet_table

SCHEMAS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "toxic": "bigint"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
}


def read_corpus_table(
    spark: SparkSession, data: DataLocation, table: str, *columns: str
) -> DataFrame:
    """Read and validate a table's ``columns``, defaulting to all those declared in ``SCHEMAS``.

    The benchmark's ``item_id`` may also be a string.
    """
    df = read_parquet_table(spark, data, table)
    schema = {name: SCHEMAS[table][name] for name in columns or SCHEMAS[table]}
    if "item_id" in schema and ("item_id", "string") in df.dtypes:
        schema["item_id"] = "string"
    return enforce_schema(df, table, schema)


def document_key() -> Column:
    """Return a non-null join key that identifies documents even with null or duplicate ids."""
    return F.struct(F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("digest"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into ``key`` and ``row`` to avoid name collisions with intermediate columns."""
    return docs.select(document_key().alias("key"), F.struct("*").alias("row"))


def unpack_documents(packed_docs: DataFrame, **columns: Column) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, replacing or appending ``columns``."""
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return packed_docs.select(row.alias("row")).select("row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if an array function's lambda uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def subarray(values: Column, start: Column, end: Column) -> Column:
    """Return a non-empty half-open range of an array.

    Avoids ``slice``, which would copy the entire array when used inside a lambda.
    """
    return F.transform(F.sequence(start, end - 1), lambda i: values[i])


def merge_spans() -> Column:
    """Aggregate ``[start, end)`` rows into sorted ``spans``, merging overlapping or adjacent ones."""

    def merge_sorted(starts: Column, ends: Column) -> Column:
        # With both arrays sorted, there is a gap exactly where an end is less than the next start.
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        last_idx = F.size(ends) - 1
        merged_ends = F.filter(
            ends, lambda end, i: (i == last_idx) | (end < F.get(starts, i + 1))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: F.struct(a.alias("start"), b.alias("end")),
        )

    def merge(spans: Column) -> Column:
        starts = F.sort_array(spans["start"])
        ends = F.sort_array(spans["end"])
        return let(
            starts,
            lambda sorted_starts: let(
                ends, lambda sorted_ends: merge_sorted(sorted_starts, sorted_ends)
            ),
        )

    return let(F.collect_set(F.struct("start", "end")), merge).alias("spans")


def total_span_length(spans: Column | str) -> Column:
    """Return the number of positions covered by an array of disjoint spans."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )
