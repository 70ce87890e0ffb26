"""Helpers for running streams with the ``availableNow`` trigger, and shared stateful operations."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tablearn.sources.outputs import JobFolder

# Micro-batch versions start at 1 because version 0 is reserved for a table's initial state.
FIRST_VERSION = 1

State = Literal["none", "small", "growing"]

# Each shuffle partition gets its own state store, which is wasteful for a few hundred keys.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}
# Keep unbounded state on disk in RocksDB and checkpoint only the changelog to shared storage.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_GROWING_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add a lookup to every write.
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def for_each_batch(
    stream_df: DataFrame,
    folder: JobFolder,
    handler: Callable[[DataFrame, int], object],
    output_mode: str = "append",
    state: State = "none",
) -> None:
    """Call ``handler(batch_df, version)`` on each micro-batch of the available data.

    After a restart the last micro-batch is replayed with the same version, which a stored table
    applies only once. ``state`` gives the expected size of the streaming state and is used to
    configure the stream's session. Streams from ``stream_table`` have their own session.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, FIRST_VERSION + batch_id)

    _configure_state_store(stream_df.sparkSession, state)
    _run_available_now(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        folder,
    )


def append_to_files(
    stream_df: DataFrame, folder: JobFolder, table_name: str
) -> DataFrame:
    """Append all available data to a Parquet table exactly once, and return that table."""
    path = f"{folder.path}/{table_name}"
    _run_available_now(
        stream_df.writeStream.format("parquet").option("path", path), folder
    )
    return folder.spark.read.schema(stream_df.schema).parquet(path)


def deduplicate_stream(stream_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, with no watermark to expire state.

    Streaming ``dropDuplicates`` shuffles all rows for a key to one task, so exact duplicates are
    first dropped map-side, within each Arrow batch, to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(key_columns)
    )


def _run_available_now(writer: DataStreamWriter, folder: JobFolder) -> None:
    writer = writer.option("checkpointLocation", f"{folder.path}/progress")
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _configure_state_store(spark: SparkSession, state: State) -> None:
    """Tune the session for the state size, without overriding a configured state store provider."""
    settings = {}
    if state == "small":
        settings = _SMALL_STATE_CONF
    elif (
        state == "growing"
        and spark.conf.get(f"{_STATE_STORE_PREFIX}.providerClass", None) is None
    ):
        settings = _GROWING_STATE_CONF
    for key, value in settings.items():
        spark.conf.set(key, value)
