from __future__ import annotations

import math

import numpy as np
import pytest

from tablearn.llm import bucket_search, top_k
from tablearn.llm.bucket_search import Vectors
from tablearn.llm.top_k import quantize, top_inner_products
from tablearn.plans.bounded import local_table
from tests.llm.brute_force import top_k_dot_products
from tests.support import assert_rows


def assert_matches_brute_force(spark, queries, vectors, k=10):
    def create_vectors_df(rows):
        df = local_table(spark, rows, "vec_id bigint, vector array<bigint>")
        return df.selectExpr("*", "'x' AS norm", "'x' AS id", "'x' AS score")

    result = top_inner_products(
        create_vectors_df(queries), create_vectors_df(vectors), k
    )
    assert_rows(result, top_k_dot_products(queries, vectors, k))


def generate_vectors(kind: str) -> np.ndarray:
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(1500, 8))
    if kind == "all lengths":
        return 50 * noise * rng.lognormal(0, 1.5, size=(1500, 1))
    if kind == "tight clusters":
        centroids = rng.normal(size=(60, 8))
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
        return 1000 * rng.choice(centroids, 1500) + 10 * noise
    return np.where(rng.random((1500, 1)) < 1 / 3, 1, noise.clip(-1, 1))


@pytest.mark.parametrize("kind", ["all lengths", "tight clusters", "ties"])
def test_matches_brute_force_across_buckets_and_blocks(spark, monkeypatch, kind):
    monkeypatch.setattr(top_k, "MAX_BUCKET_VECTORS", 900)
    monkeypatch.setattr(top_k, "BLOCK_QUERIES", 40)
    monkeypatch.setattr(top_k, "N_SEEDS", 20)
    monkeypatch.setattr(bucket_search, "VECTORS_AT_ONCE", 64)
    rows = list(enumerate(generate_vectors(kind).astype(int).tolist()))
    assert_matches_brute_force(spark, rows[::15], rows, k=5)


def test_handles_edge_case_vectors(spark):
    rows = [
        (1, [3, -4]),
        (1, [3, -4]),
        (1, [5]),
        (2, []),
        (3, [0, 0]),
        (4, None),
        (5, [1, None]),
    ]
    rows += [(None, [9, 9]), (6, [-1, -1, -1]), (7, [2**62, 1]), (8, [-(2**63), 0])]
    rows += [(9, [2**30, 2**30])]
    rows += [(-(2**63), [2**30 + 1, 2**30 - 2]), (2**63 - 1, [2**30 - 1, 2**30 + 1])]
    assert_matches_brute_force(spark, rows, rows, k=20)
    assert_matches_brute_force(spark, rows, rows, k=2)


def test_coordinate_pruning_drops_most_vectors_without_false_negatives():
    values = generate_vectors("tight clusters").astype(int)
    vectors = Vectors(np.arange(len(values)), values, np.linalg.norm(values, axis=1))
    is_candidate = bucket_search._within_angle(vectors[:50], np.full(50, 0.97), vectors)
    cosines = values[:50] @ values.T / np.outer(vectors.norms[:50], vectors.norms)
    assert is_candidate[cosines >= 0.97].all() and is_candidate.mean() < 0.1


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [[0.5, -0.0001, 0.0009], [], None, [1.0, None], [math.nan], [1.0, -math.inf]]
    result = local_table(spark, zip(rows), "x array<float>").select(quantize("x"))
    assert [row[0] for row in result.collect()] == [
        [512, -1, 0],
        [],
        None,
        None,
        None,
        None,
    ]
