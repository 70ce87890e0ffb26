"""The output directory for a job's tables, models and progress."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablearn.plans.concurrent import run_concurrently
from tablearn.plans.lineage import get_shared_folder
from tablearn.sources.files import Location
from tablearn.sources.stored import SUCCESS_MARKER_GLOB, MergeRule, StoredTable

log = logging.getLogger(__name__)


class JobFolder:
    """A job's output directory: ``output``, or a new one under the session's shared directory.

    Pass the same ``output`` again to rerun or resume a job.
    """

    def __init__(self, spark: SparkSession, job_name: str, output: str | None = None):
        self.spark = spark
        self.path = str(
            output or f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
        ).rstrip("/")
        if not output:
            log.info("%s writes to %s", job_name, self.path)

    def table(self, name: str, merge: MergeRule | None = None) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        return StoredTable(self.spark, f"{self.path}/{name}", merge)

    def table_names(self) -> list[str]:
        """Return the sorted names of the tables with at least one committed write."""
        markers = Location(self.spark, self.path).find(f"*/{SUCCESS_MARKER_GLOB}")
        return sorted({marker.partition("/")[0] for marker in markers})

    def publish(
        self, **tables: DataFrame | Callable[[], DataFrame]
    ) -> dict[str, StoredTable]:
        """Overwrite the named tables concurrently. Expensive ones can be passed as callables."""

        def write_table(
            name: str, source: DataFrame | Callable[[], DataFrame]
        ) -> StoredTable:
            return self.table(name).replace(source() if callable(source) else source)

        writes = (partial(write_table, name, source) for name, source in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writes)))
