"""Cluster statistics and quality metrics from a label column, for any number of clusters.

Points have a unique bigint key, ``point`` (``width`` doubles) and an integer ``label``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablearn.functions.metrics import variance
from tablearn.functions.sql import exprs, nullable_double
from tablearn.operators.matching import find_top_matches, closeness
from tablearn.plans.joins import lookup_join
from tablearn.plans.lineage import materialize


def compute_cluster_centres(points: DataFrame) -> DataFrame:
    """Return ``size``, mean ``centre`` and ``cost`` (sum of squared errors) per non-null ``label``."""
    axis_stats = (
        points.where("label IS NOT NULL")
        .selectExpr("label", "posexplode(point) AS (axis, x)")
        .groupBy("label", "axis")
        .agg(*exprs("count(1) AS n", "avg(x) AS mean", f"{variance('x')} AS spread"))
    )
    return axis_stats.groupBy("label").agg(
        *exprs(
            "max(n) AS size",
            "sort_array(collect_list(struct(axis, mean))).mean AS centre",
            "sum(n * spread) AS cost",
        )
    )


def assign_nearest_centres(
    points: DataFrame, centres: DataFrame, key: str, width: int
) -> DataFrame:
    """Replace ``point`` with the nearest ``cluster`` and its squared ``distance``.

    ``centres`` has two columns, the cluster id and its centre. Ties go to the lowest cluster id.
    """
    matched = find_top_matches(
        points, centres, key=key, vector="point", width=width, similarity=closeness
    )
    return matched.where("size(matches) > 0").selectExpr(
        "* EXCEPT (matches, scores)",
        "int(matches[0]) AS cluster",
        "abs(scores[0]) AS distance",
    )


def evaluate_clusters(points: DataFrame, key: str, width: int) -> DataFrame:
    """Extend ``compute_cluster_centres`` with mean ``silhouette`` and ``overall_silhouette``.

    A point's mean squared distance to a cluster is its squared distance to the centre plus the
    cluster's variance. Appending the square root of the variance to each centre reduces finding the
    closest other cluster to a nearest-centre search, which avoids pairwise point comparisons.
    """
    centres = materialize(compute_cluster_centres(points))
    augmented_centres = centres.selectExpr(
        "label", "concat(centre, array(sqrt(cost / size)))"
    )
    squared_distance = "aggregate(zip_with(point, centre, (x, c) -> (x - c) * (x - c)), 0D, (s, d) -> s + d)"
    members = lookup_join(points, centres, ["label"]).selectExpr(
        key,
        "array(bigint(label)) AS own",
        "concat(point, array(0D)) AS point",
        f"try_divide(size * {squared_distance} + cost, size - 1) AS inside",
    )
    matched = find_top_matches(
        members,
        augmented_centres,
        key=key,
        vector="point",
        width=width + 1,
        similarity=closeness,
        exclude="own",
    )
    silhouette = """
        CASE WHEN outside IS NULL THEN NULL
             WHEN inside IS NULL OR inside = outside THEN 0
             ELSE (outside - inside) / greatest(inside, outside) END"""
    cluster_metrics = materialize(
        matched.selectExpr(
            "int(own[0]) AS label", "inside", "-get(scores, 0) AS outside"
        )
        .groupBy("label")
        .agg(*exprs(f"avg({silhouette}) AS silhouette"))
        .join(centres, "label")
    )
    [(overall_silhouette,)] = cluster_metrics.selectExpr(
        "sum(size * silhouette) / sum(size)"
    ).collect()
    return cluster_metrics.selectExpr(
        *centres.columns,
        "silhouette",
        f"{nullable_double(overall_silhouette)} AS overall_silhouette",
    )
