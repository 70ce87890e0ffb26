"""Evaluate an existing clustering of the embeddings and find misassigned vectors.

Only vectors of exactly ``width`` finite values are used. Distances are squared Euclidean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablearn.functions.values import is_finite
from tablearn.operators.cluster_quality import (
    compute_cluster_centres,
    evaluate_clusters,
    assign_nearest_centres,
)
from tablearn.sources.tables import DataLocation, read_table

EMBEDDING_DIM = 64


def labelled_cluster_quality(
    spark: SparkSession, data: DataLocation, width: int = EMBEDDING_DIM
) -> DataFrame:
    """Compute each labelled cluster's size, centre, cost and silhouette over all of its vectors."""
    return evaluate_clusters(
        _read_embedding_points(spark, data, width), "vec_id", width
    )


def nearest_centre_assignment(
    spark: SparkSession, data: DataLocation, width: int = EMBEDDING_DIM
) -> DataFrame:
    """Assign each vector to the nearest cluster centre and flag those that would change cluster.

    Unlabelled vectors are assigned too; ``moved`` is null for them.
    """
    points = _read_embedding_points(spark, data, width)
    centres = compute_cluster_centres(points).select("label", "centre")
    assigned = assign_nearest_centres(points, centres, "vec_id", width)
    moved_expr = "cluster != label AS moved"
    return assigned.selectExpr("vec_id", "label", "cluster", "distance", moved_expr)


def _read_embedding_points(
    spark: SparkSession, data: DataLocation, width: int
) -> DataFrame:
    is_valid = f"size(embedding) = {width} AND forall(embedding, x -> {is_finite('x')})"
    embeddings = read_table(spark, data, "embeddings")
    return embeddings.where(is_valid).selectExpr(
        "vec_id", "label", "embedding AS point"
    )
