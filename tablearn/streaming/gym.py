"""Streaming k-means segmentation of gym competitors, updated with each micro-batch of results."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tablearn.jobs.gym.standing_segments import INITIAL_CENTROIDS, build_measure_points
from tablearn.operators import kmeans
from tablearn.plans.batches import to_matrix
from tablearn.plans.bounded import local_table
from tablearn.sources.outputs import JobFolder
from tablearn.sources.tables import DataLocation, stream_table
from tablearn.streaming.runner import FIRST_VERSION, for_each_batch


def stream_gym_clusters(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Incrementally update the four competitor clusters in a single pass over the data.

    Each point is assigned to its nearest centroid on arrival and never reassigned. A centroid is
    the mean of its points. The ``centres`` table, written after each micro-batch, is the only state.
    """
    folder = JobFolder(spark, "stream_gym_clusters", output)
    centroids_table = folder.table("centres")

    def update_centroids(batch_df: DataFrame, version: int) -> None:
        centroids = INITIAL_CENTROIDS
        counts = np.zeros(len(INITIAL_CENTROIDS), dtype=np.int64)
        if version > FIRST_VERSION:
            previous = centroids_table.read(before=version).toArrow().sort_by("cluster")
            centroids = to_matrix(previous["centre"])
            counts = previous["n_absorbed"].to_numpy()
        [batch_stats] = kmeans.assign(build_measure_points(batch_df), [centroids])
        records = zip(
            range(len(centroids)),
            batch_stats.means_with(counts),
            counts + batch_stats.sizes,
        )
        centroids_df = local_table(
            spark, records, "cluster int, centre array<double>, n_absorbed bigint"
        )
        centroids_table.replace(centroids_df, version)

    for_each_batch(stream_table(spark, data, "gym_results"), folder, update_centroids)
    return centroids_table.read()
