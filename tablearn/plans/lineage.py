"""Checkpointing and caching of intermediate results, tolerant of executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    It may be unset only in local mode, where a temporary directory is created instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablearn-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, preserving its partitioning."""
    spark = rows.sparkSession
    checkpoint_dir = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    # toDF assigns new expression IDs, so the result can be joined to ``rows`` without ambiguity.
    return rows.checkpoint().toDF(*rows.columns)


@contextmanager
def fixed_partitioning(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable adaptive query execution so that checkpoints keep their partitioning.

    Spark loses the partitioning of an adaptive plan at a checkpoint. DataFrames materialized in
    this context can be joined on their partition key without another shuffle. Repartition them
    with an explicit partition count.
    """
    was_adaptive = spark.conf.get(ADAPTIVE_SETTING).lower() == "true"
    if was_adaptive:
        spark.conf.set(ADAPTIVE_SETTING, "false")
    try:
        yield
    finally:
        if was_adaptive:
            spark.conf.set(ADAPTIVE_SETTING, "true")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame within the context. Blocks lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
