"""K-means clustering of competitors for each k from 2 to 8.

Feature vectors are [one-hot gender, age, height, weight, repetitions], unscaled. Genders are
indexed by descending frequency, and the least frequent is dropped from the encoding.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tablearn.cli import run_job
from tablearn.functions.sql import array_of, exprs, nullable_double
from tablearn.jobs.gym.competitors import IS_COMPLETE, MEASURE_VECTOR, MEASURES
from tablearn.operators import kmeans
from tablearn.operators.cluster_quality import assign_nearest_centres
from tablearn.operators.features import FeatureLayout, dense_indicators
from tablearn.plans.bounded import local_table
from tablearn.plans.lineage import cached, materialize
from tablearn.sources.outputs import JobFolder
from tablearn.sources.tables import DataLocation, read_table

CLUSTER_COUNTS = range(2, 9)
# Stop early once another iteration would reduce the cost by less than this fraction.
TOLERANCE = 1e-4


class _ClusterFit(NamedTuple):
    k: int
    clustering: kmeans.Clustering
    silhouette: float | None


def gym_cluster_sweep(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Cluster the competitors for each k from 2 to 8 to help choose the number of segments.

    Returns each cluster's ``size`` and ``centre`` with the ``cost`` and ``silhouette`` for its k,
    both based on squared distances. Rows with nulls are excluded and counted in ``row_counts``.
    """
    results = read_table(spark, data, "gym_results", keep_malformed=True)
    JobFolder(spark, "gym_cluster_sweep", output).publish(
        row_counts=IS_COMPLETE.counts(results)
    )
    _, fits = _sweep_cluster_counts(IS_COMPLETE.usable(results))
    records = (
        (k, cluster_id, size, centre, float(clustering.costs.sum()), silhouette)
        for k, clustering, silhouette in fits
        for cluster_id, (size, centre) in enumerate(
            zip(clustering.sizes, clustering.centres)
        )
    )
    schema = "k int, cluster int, size bigint, centre array<double>, cost double, silhouette double"
    return local_table(spark, records, schema)


def gym_best_segments(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Select k by silhouette score and assign each competitor to the nearest cluster.

    ``silhouettes`` lists the scores for k from 2 to 8. Ties are broken by the smallest k.
    """
    points, fits = _sweep_cluster_counts(
        IS_COMPLETE.usable(read_table(spark, data, "gym_results"))
    )
    if not fits:
        schema = "competitor_id bigint, k int, cluster int, silhouettes array<double>"
        return local_table(spark, [], schema)
    best_fit = max(
        fits, key=lambda fit: -1.0 if fit.silhouette is None else fit.silhouette
    )
    centres = best_fit.clustering.centres
    centres_df = local_table(
        spark, enumerate(centres), "cluster int, centre array<double>"
    )
    silhouettes_expr = array_of(nullable_double(fit.silhouette) for fit in fits)
    return assign_nearest_centres(
        points, centres_df, "competitor_id", centres.shape[1]
    ).selectExpr(
        "competitor_id",
        f"{best_fit.k} AS k",
        "cluster",
        f"{silhouettes_expr} AS silhouettes",
    )


def _sweep_cluster_counts(
    competitors: DataFrame,
) -> tuple[DataFrame, list[_ClusterFit]]:
    """Return the competitors' feature vectors and the k-means fit for each k."""
    layout = FeatureLayout.learn(competitors, MEASURES, ["gender"], drop_last=True)
    one_hot_expr = dense_indicators("gender", layout.block_sizes["gender"])
    point_expr = f"concat({one_hot_expr}, {MEASURE_VECTOR}) AS point"
    encoded = layout.encode(competitors)
    point_counts = encoded.groupBy("gender_index", *MEASURES).agg(
        *exprs("count(1) AS copies")
    )
    fits = []
    with cached(materialize(point_counts.selectExpr(point_expr, "copies"))) as points:
        if initial_centres := kmeans.init_centres(points, CLUSTER_COUNTS):
            clusterings = kmeans.fit(points, initial_centres, tolerance=TOLERANCE)
            silhouettes = kmeans.compute_silhouette_scores(points, clusterings)
            fits = list(map(_ClusterFit, CLUSTER_COUNTS, clusterings, silhouettes))
    return encoded.selectExpr("competitor_id", point_expr), fits


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the CLI. Accepts Parquet, or CSV with a header and an inferred schema."""
    run_job(gym_cluster_sweep, ["gym_results"], argv)


if __name__ == "__main__":
    main()
