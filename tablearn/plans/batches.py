"""Matrix operations on Arrow batches, with Spark aggregating the per-partition results."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Maximum total number of partial sums to collect directly; more are first reduced in a shuffle.
MAX_UNREDUCED_SUMS = 2_000_000
CHUNK_SIZE = 8192
FAN_IN = 512


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``batch_fn`` to every batch and sum the results, which must all have the given shape.

    Input rows are not shuffled and each task emits one array, so key skew cannot cause stragglers.
    Many or large arrays are summed chunk by chunk in a tree aggregation.
    """
    size = math.prod(shape)
    n_chunks = size // CHUNK_SIZE + 1
    chunked_shape = (n_chunks, size // n_chunks + 1)
    schema = "chunk bigint, sums array<double>"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(chunked_shape)
        for batch in filter(len, batches):
            total.ravel()[:size] += batch_fn(batch).ravel()
        nonzero_chunks = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            {"chunk": nonzero_chunks, "sums": to_lists(total[nonzero_chunks])}
        )

    def merge_partial_sums(chunk_group: pa.Table) -> pa.Table:
        total = to_matrix(chunk_group["sums"]).sum(axis=0, keepdims=True)
        return pa.table({"chunk": chunk_group["chunk"][:1], "sums": to_lists(total)})

    sums_df = df.mapInArrow(sum_partition, schema)
    n_partials = df.rdd.getNumPartitions()
    while n_partials > 1 and size * n_partials > MAX_UNREDUCED_SUMS:
        n_partials = -(-n_partials // FAN_IN)
        keyed_df = sums_df.withColumn("branch", F.spark_partition_id() % n_partials)
        sums_df = keyed_df.groupBy("chunk", "branch").applyInArrow(
            merge_partial_sums, schema
        )
    table = sums_df.toArrow()
    totals = np.zeros(chunked_shape)
    for chunk, values in zip(table["chunk"].to_numpy(), to_matrix(table["sums"])):
        totals[chunk] += values
    return totals.ravel()[:size].reshape(shape)


def with_batch_columns(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Sequence[pa.Array]],
    columns: str | StructType,
    drop: Collection[str] = (),
) -> DataFrame:
    """Append the ``columns`` that ``batch_fn`` computes per batch, omitting input columns in ``drop``."""
    added_schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    passthrough_cols = [name for name in df.columns if name not in drop]
    output_cols = passthrough_cols + added_schema.names

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *batch_fn(batch)],
                names=output_cols,
            )

    return df.mapInArrow(
        append_columns,
        StructType(
            [df.schema[name] for name in passthrough_cols] + added_schema.fields
        ),
    )


def flatten_lists(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list array into a 1-D NumPy array."""
    return _combine_chunks(list_array).flatten().to_numpy(zero_copy_only=False)


def get_parent_indices(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the index of the parent list for each element of ``flatten_lists(list_array)``."""
    return _combine_chunks(list_array).value_parent_indices().to_numpy()


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return flatten_lists(list_array).reshape(
        len(list_array), -1 if len(list_array) else 0
    )


def to_lists(matrix: np.ndarray, mask: np.ndarray | None = None) -> pa.ListArray:
    """Convert matrix rows to Arrow lists, optionally keeping only entries where ``mask`` is true."""
    mask = np.ones(matrix.shape, dtype=bool) if mask is None else mask
    offsets = np.concatenate([[0], mask.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, matrix[mask])


def _combine_chunks(list_array: pa.Array | pa.ChunkedArray) -> pa.Array:
    return (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
