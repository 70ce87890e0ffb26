"""Exact top-k inner product search over vectors bucketed by norm.

The vectors with the largest norms give each query a lower bound on its k-th best score. The query
is then routed only to buckets whose norms are large enough to reach that bound. Each task handles
one bucket and one block of queries, both bounded in size even when many vectors share a norm.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablearn.llm.bucket_search import ROUNDING_TOLERANCE, top_k_in_bucket
from tablearn.plans.batches import with_batch_columns
from tablearn.plans.lineage import materialize

# Norms within a band differ by at most this factor, so 64-bit components yield under 600 bands.
BAND_RATIO = 1.1
BUCKET_COMPONENTS = 2_000_000
MAX_BUCKET_VECTORS = 16_384
BLOCK_QUERIES = 4096
N_SEEDS = 512


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Map each component to ``floor(scale * x)``, or return null if any is null or non-finite."""
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int = 10
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``vector``, an array of integers. Vectors with the query's own
    id are excluded. Ties go to the smaller id, and a query with fewer than ``k`` candidates
    returns all of them.

    Rows with a null id, vector or component are dropped. Shorter vectors are treated as
    zero-padded. Duplicate candidates are ranked separately, duplicate queries are deduplicated,
    and distinct queries that share an id each get their own results. Scores that overflow 64 bits
    are clamped.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors = materialize(
        _prepare_vectors(vectors).withColumn("serial", F.monotonically_increasing_id())
    )
    band_stats = vectors.groupBy("band").agg(
        F.count("*"), F.max("norm"), F.max(F.size("vector"))
    )
    band_stats = band_stats.toDF("band", "n_vectors", "longest", "width").collect()
    max_dim = max([1, *(row.width for row in band_stats)])
    bucket_size = min(BUCKET_COMPONENTS // max_dim + 1, MAX_BUCKET_VECTORS)
    n_buckets = _build_band_map(
        {row.band: -(-row.n_vectors // bucket_size) for row in band_stats}, "int"
    )
    max_norms = _build_band_map({row.band: row.longest for row in band_stats}, "double")

    queries = materialize(
        _with_score_lower_bounds(
            _prepare_vectors(queries).drop("band").distinct(), vectors, k
        )
    )
    n_blocks = queries.count() // min(BLOCK_QUERIES, bucket_size) + 1
    routed_queries = (
        queries.select("*", F.explode(max_norms).alias("band", "longest"))
        .where(
            F.col("norm") * F.col("longest") * (1 + ROUNDING_TOLERANCE)
            >= F.col("floor")
        )
        .withColumn(
            "part", F.explode(F.sequence(F.lit(0), n_buckets[F.col("band")] - 1))
        )
        .withColumn("block", F.pmod(F.hash("id", "digest"), F.lit(n_blocks)))
    )
    salt = F.pmod(F.hash("serial"), n_buckets[F.col("band")])
    candidates = vectors.withColumn("part", salt).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )

    def search_bucket(block: pa.Table, bucket: pa.Table) -> pa.Table:
        query_idx, ids, scores = top_k_in_bucket(
            block, block["floor"].to_numpy(), bucket, k
        )[0].T
        query_keys = block.select(["id", "digest"]).take(query_idx)
        return pa.table(
            [*query_keys.columns, ids, scores],
            ["query_id", "digest", "vec_id", "score"],
        )

    group_keys = ("band", "part", "block")
    matches = (
        routed_queries.groupBy(*group_keys)
        .cogroup(candidates.groupBy(*group_keys))
        .applyInArrow(
            search_bucket, "query_id long, digest long, vec_id long, score long"
        )
    )
    rank_window = Window.partitionBy("query_id", "digest").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = matches.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame) -> DataFrame:
    """Select ``id`` and ``vector`` from valid rows and add ``digest``, ``norm`` and ``band``."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid = df.where(
        F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull)
    ).select(
        F.col("vec_id").cast("long").alias("id"), F.col("vector").cast("array<long>")
    )
    with_norms = valid.withColumns(
        {"digest": F.xxhash64("vector"), "norm": F.sqrt(squared_norm)}
    )
    return with_norms.withColumn(
        "band", (F.log1p("norm") / math.log(BAND_RATIO)).cast("int")
    )


def _with_score_lower_bounds(
    queries: DataFrame, vectors: DataFrame, k: int
) -> DataFrame:
    seeds = vectors.orderBy(F.desc("norm"), "id").limit(N_SEEDS + k).toArrow()

    def compute_lower_bounds(block: pa.RecordBatch) -> list[pa.Array]:
        return [
            pa.array(top_k_in_bucket(block, np.full(len(block), -np.inf), seeds, k)[1])
        ]

    return with_batch_columns(queries, compute_lower_bounds, "floor double")


def _build_band_map(values: dict[int, float], kind: str) -> Column:
    literals = (F.lit(x) for entry in values.items() for x in entry)
    return F.create_map(*literals).cast(f"map<int,{kind}>")
