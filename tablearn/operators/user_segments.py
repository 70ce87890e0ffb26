"""K-means clustering of users on the user-item rating matrix, which stays sparse throughout."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tablearn.functions.splits import SEED
from tablearn.operators.kmeans import MAX_ITERATIONS
from tablearn.operators.ratings import (
    merge_duplicate_ratings,
    get_rated_items,
    to_histories,
)
from tablearn.plans.batches import (
    flatten_lists,
    get_parent_indices,
    sum_over_batches,
    with_batch_columns,
)
from tablearn.plans.bounded import collect_bounded, local_table
from tablearn.plans.lineage import materialize
from tablearn.plans.ordering import repartition_deterministically

# Each centroid has one dimension per item, and MLlib holds all centroids in one process.
MAX_ITEMS = 2_000_000

_SEGMENT_METRICS_SCHEMA = "segment_size bigint, distance double"


def segment_users(ratings_df: DataFrame, k: int) -> DataFrame:
    """Return each user's k-means ``segment``, its size, and the squared ``distance`` to its centroid."""
    spark = ratings_df.sparkSession
    users_df = materialize(
        to_histories(merge_duplicate_ratings(ratings_df)).drop("counts")
    )
    items = np.sort(
        collect_bounded(get_rated_items(users_df), MAX_ITEMS, "items")[
            "item_id"
        ].to_numpy()
    )
    if not len(items):
        return local_table(
            spark, [], f"user_id bigint, segment int, {_SEGMENT_METRICS_SCHEMA}"
        )

    features_schema = StructType([StructField("features", VectorUDT())])
    repartitioned_df = repartition_deterministically(
        users_df, "user_id", users_df.selectExpr("sum(size(item_ids))").first()[0]
    )
    features_df = materialize(
        with_batch_columns(
            repartitioned_df, partial(_to_sparse_points, items), features_schema
        )
    )
    assignments_df = _fit(features_df, k).transform(features_df).drop("features")
    sums = sum_over_batches(
        assignments_df, partial(_segment_sums, items, k), (k, len(items) + 1)
    )
    sizes = sums[:, -1].round().astype(np.int64)
    compute_metrics = partial(
        _compute_segment_metrics,
        items,
        sizes,
        sums[:, :-1] / np.maximum(sizes, 1)[:, None],
    )
    return with_batch_columns(
        assignments_df,
        compute_metrics,
        _SEGMENT_METRICS_SCHEMA,
        drop=("item_ids", "ratings"),
    )


def _fit(features_df: DataFrame, k: int) -> KMeansModel:
    """Fit with random initialization first, since k-means|| gives heavy users singleton clusters."""
    estimator = KMeans(k=k, maxIter=MAX_ITERATIONS, seed=SEED, predictionCol="segment")
    model = estimator.setInitMode("random").fit(features_df)
    if len(model.clusterCenters()) == k:
        return model
    # Random initialization sampled duplicates; fall back to k-means||, which picks distinct centroids.
    return estimator.setInitMode("k-means||").fit(features_df)


def _entries(
    items: np.ndarray, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the batch's non-zero ratings in COO format: row indices, column indices and values."""
    values = flatten_lists(batch["ratings"])
    col_indices = np.searchsorted(items, flatten_lists(batch["item_ids"]))
    return (
        get_parent_indices(batch["item_ids"])[values != 0],
        col_indices[values != 0],
        values[values != 0],
    )


def _to_sparse_points(items: np.ndarray, batch: pa.RecordBatch) -> list[pa.Array]:
    row_indices, col_indices, values = _entries(items, batch)
    offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1)).astype(np.int32)
    fields = {
        "type": np.zeros(len(batch), dtype=np.int8),
        "size": np.full(len(batch), len(items), dtype=np.int32),
        "indices": pa.ListArray.from_arrays(offsets, col_indices.astype(np.int32)),
        "values": pa.ListArray.from_arrays(offsets, values),
    }
    return [pa.record_batch(fields).to_struct_array()]


def _segment_sums(items: np.ndarray, k: int, batch: pa.RecordBatch) -> np.ndarray:
    """Return one row per segment: the sum of its rating vectors, followed by its user count."""
    row_indices, col_indices, values = _entries(items, batch)
    segments = batch["segment"].to_numpy()
    sums = np.zeros((k, len(items) + 1))
    np.add.at(sums, (segments[row_indices], col_indices), values)
    sums[:, -1] = np.bincount(segments, minlength=k)
    return sums


def _compute_segment_metrics(
    items: np.ndarray, sizes: np.ndarray, means: np.ndarray, batch: pa.RecordBatch
) -> list[pa.Array]:
    row_indices, col_indices, values = _entries(items, batch)
    segments = batch["segment"].to_numpy()
    nonzero_terms = values * (values - 2 * means[segments[row_indices], col_indices])
    squared_distances = np.square(means).sum(axis=1)[segments] + np.bincount(
        row_indices, nonzero_terms, len(batch)
    )
    return [pa.array(sizes[segments]), pa.array(squared_distances.clip(min=0))]
