"""K-means refinement of four predefined segments whose cluster ids are stable across runs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tablearn.functions.sql import exprs
from tablearn.jobs.gym.competitors import MEASURE_VECTOR, HAS_MEASURES, MEASURES
from tablearn.operators import kmeans
from tablearn.plans.bounded import local_table
from tablearn.plans.lineage import cached, materialize
from tablearn.sources.tables import DataLocation, read_table

# Initial centroids for segments 0 to 3: age, height, weight, repetitions.
INITIAL_CENTROIDS = np.array(
    [[20, 160, 60, 30], [40, 170, 60, 30], [20, 170, 70, 60], [40, 180, 110, 50]],
    dtype=float,
)


def build_measure_points(results: DataFrame) -> DataFrame:
    """Return distinct feature vectors and their counts for competitors with all four measures."""
    point_counts = (
        HAS_MEASURES.usable(results)
        .groupBy(*MEASURES)
        .agg(*exprs("count(1) AS copies"))
    )
    return point_counts.selectExpr(f"{MEASURE_VECTOR} AS point", "copies")


def gym_centres_refinement(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Refit the four predefined segments from their initial centroids, in up to 20 iterations.

    Returns each cluster's final ``centre``, ``size`` and ``cost``.
    """
    with cached(
        materialize(build_measure_points(read_table(spark, data, "gym_results")))
    ) as points:
        [fit] = kmeans.fit(points, [INITIAL_CENTROIDS])
    records = zip(range(len(fit.centres)), fit.centres, fit.sizes, fit.costs)
    schema = "cluster int, centre array<double>, size bigint, cost double"
    return local_table(spark, records, schema)
