"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablearn.plans.joins import salted_join
from tablearn.plans.lineage import cached, materialize


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map every connected non-root ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` has two columns of non-null nodes. The edge count never grows, the number of
    iterations is logarithmic in the longest path, and the edges of a high-degree node are spread
    across tasks.
    """
    src, dst = input_edges.columns
    edges = input_edges.where(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst), F.least(src, dst)
    )
    edges = materialize(edges.toDF("node", "parent").distinct())
    while True:
        with cached(_aggregate_parents(edges)) as node_stats:
            if node_stats.where("degree > 1").count() == 0:
                return edges.toDF("node", "root")
            with cached(_large_star(edges, node_stats)) as large_star_edges:
                edges = materialize(_small_star(large_star_edges).distinct())


def _aggregate_parents(edges: DataFrame) -> DataFrame:
    """Return the smallest parent (``least``) and the ``degree`` of each node that has a parent."""
    return (
        edges.union(edges.select("parent", F.lit(None)))
        .groupBy("node")
        .agg(F.min("parent").alias("least"), F.count("*").alias("degree"))
        .where("least IS NOT NULL")
    )


def _large_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    grandparents = node_stats.select(F.col("node").alias("parent"), "least")
    joined = salted_join(edges, grandparents, ["parent"], "left")
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach the node's other parents to it."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    other_parents = salted_join(edges, min_parents, ["node"]).where("parent != least")
    return min_parents.union(other_parents.select("parent", "least")).toDF(
        "node", "parent"
    )
