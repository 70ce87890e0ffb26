"""Versioned Parquet tables with atomic, idempotent writes.

Each write goes to a new subdirectory, ``<version>-<full|part>-<tag>``, and is committed only once
Spark has written its ``_SUCCESS`` marker. Readers use the latest snapshot (``full``) and the deltas
(``part``) after it, one write per version. Files are never modified or deleted. Concurrent writers
are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablearn.functions.sql import exprs, quoted
from tablearn.plans.joins import fits_broadcast
from tablearn.sources.files import Location, escape_glob

# Compact once there are this many deltas and together they are at least as large as the base, which
# keeps the total bytes rewritten proportional to the table size. Always compact at MAX_PARTS.
MIN_PARTS_TO_COMPACT = 8
MAX_PARTS = 256

SUCCESS_MARKER_GLOB = "[0-9]*-{full,part}-*/_SUCCESS"
_RULE_FILE = "_merge_rule.json"


@dataclass(frozen=True)
class MergeRule:
    """Defines how rows with the same key are merged into one, regardless of arrival order.

    The row with the highest ``latest_by`` is kept, with nulls ranked lowest. Columns listed in
    ``combined`` are instead aggregated over all rows with a function such as ``sum``. ``removed``
    names a boolean tombstone column: if it is true in the latest row, reads exclude the key.

    Rows are clustered by the key column named in ``clustered_by``, so reads that filter on it can
    skip non-matching row groups.
    """

    key: Sequence[str]
    latest_by: Sequence[str] = ()
    combined: Mapping[str, str] = field(default_factory=dict)
    removed: str | None = None
    clustered_by: str | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        """Merge rows by key. Unlike a window, aggregation reduces hot keys before the shuffle."""
        aggregates = [
            f"{agg_func}({quoted(name)}) AS {quoted(name)}"
            for name, agg_func in self.combined.items()
        ]
        value_cols = [
            name for name in df.columns if name not in (*self.key, *self.combined)
        ]
        if value_cols:
            sort_cols = [
                *self.latest_by,
                *(name for name in value_cols if name not in self.latest_by),
            ]
            aggregates.append(
                f"max(struct({', '.join(map(quoted, sort_cols))})) AS _latest"
            )
        columns = [
            f"_latest.{quoted(name)}" if name in value_cols else quoted(name)
            for name in df.columns
        ]
        return df.groupBy(*self.key).agg(*exprs(*aggregates)).selectExpr(*columns)

    def apply_changes(self, table: DataFrame, changes: DataFrame) -> DataFrame:
        """Merge changes into a table that has one row per key.

        If the changed keys are small enough to broadcast, unaffected rows are not shuffled.
        """
        # A hash collision only sends an extra row through the merge; the result is the same.
        key_hash = F.xxhash64(*self.key)
        changed_keys = changes.select(key_hash.alias("_changed"))
        if not fits_broadcast(changed_keys):
            return self.apply(table.union(changes))
        is_changed = key_hash == F.col("_changed")
        matched_df = table.join(F.broadcast(changed_keys), is_changed, "left_semi")
        unmatched_df = table.join(F.broadcast(changed_keys), is_changed, "left_anti")
        return unmatched_df.union(self.apply(matched_df.union(changes)))


class _Write(NamedTuple):
    version: int
    kind: str
    path: str


class StoredTable:
    """A versioned Parquet table stored at ``path``.

    The writer of a keyed table supplies a ``merge`` rule, which is persisted with the table for
    later readers. Keyed tables are merge-on-read: the cost of an upsert depends on its own size,
    not the table's, and reads apply the rule to any writes that have not been compacted yet.
    """

    def __init__(self, spark: SparkSession, path: str, merge: MergeRule | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._folder = Location(spark, self.path)
        self._merge = merge
        self._schema: StructType | None = None
        if merge and not self._folder.holds(_RULE_FILE):
            self._folder.add_text_file(_RULE_FILE, json.dumps(asdict(merge)))

    def exists(self) -> bool:
        """Return whether the table has any committed write."""
        return self._folder.holds(SUCCESS_MARKER_GLOB)

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> StoredTable:
        """Overwrite the table with ``df``. Partitioned tables do not support later appends."""
        return self._write(df, "full", version, partition_by)

    def append(self, df: DataFrame, version: int | None = None) -> StoredTable:
        """Append rows. For a keyed table, ``df`` must have at most one row per key.

        Appends are idempotent per version, so a batch can be replayed safely.
        """
        self._write(df, "part", version)
        base, *deltas = self._current()
        if len(deltas) >= MAX_PARTS or (
            len(deltas) >= MIN_PARTS_TO_COMPACT
            and self._bytes(deltas) >= self._bytes([base])
        ):
            self.compact()
        return self

    def upsert(self, df: DataFrame, version: int | None = None) -> StoredTable:
        """Upsert into a keyed table. ``df`` may have duplicate keys. Idempotent per version."""
        rule = self._rule()
        if rule is None:
            raise ValueError(f"{self.path} has no merge rule")
        return self.append(rule.apply(df), version)

    def compact(self) -> StoredTable:
        """Rewrite the table as a single snapshot that can be read without merging."""
        writes = self._current()
        if len(writes) < 2:
            return self
        df, rule = self._scan(writes), self._rule()
        return self.replace(rule.apply(df) if rule else df, writes[-1].version)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state before the given version was written."""
        writes = self._current(before)
        if not writes:
            raise FileNotFoundError(f"no finished write under {self.path}")
        base, *deltas = writes
        if not (rule := self._rule()):
            return self._scan(writes)
        df = self._scan([base])
        df = rule.apply_changes(df, self._scan(deltas)) if deltas else df
        return df.where(~df[rule.removed]).drop(rule.removed) if rule.removed else df

    def superseded(self) -> list[str]:
        """Return write paths that a retention job can delete, as no read or replay needs them."""
        retained = self._current()
        if retained:
            retained += self._current(before=retained[-1].version)
        return [write.path for write in self._finished() if write not in retained]

    def _scan(self, writes: list[_Write]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*(escape_glob(write.path) for write in writes))

    def _rule(self) -> MergeRule | None:
        if self._merge is None and self._folder.holds(_RULE_FILE):
            self._merge = MergeRule(
                **json.loads(self._folder.read_text_file(_RULE_FILE))
            )
        return self._merge

    def _write(
        self,
        df: DataFrame,
        kind: str,
        version: int | None,
        partition_by: Sequence[str] = (),
    ) -> StoredTable:
        if version is None:
            version = max((write.version for write in self._finished()), default=-1) + 1
        if df.isLocal():
            df = df.coalesce(1)
        elif (rule := self._rule()) and rule.clustered_by:
            df = df.hint("rebalance", rule.clustered_by).sortWithinPartitions(
                rule.clustered_by
            )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        path = f"{self.path}/{version:010d}-{kind}-{uuid.uuid4().hex[:12]}"
        writer.parquet(path, partitionBy=list(partition_by) or None)
        self._schema = df.schema
        return self

    def _finished(self) -> list[_Write]:
        writes = []
        for marker in self._folder.find(SUCCESS_MARKER_GLOB):
            dir_name = marker.partition("/")[0]
            version, kind, _ = dir_name.split("-")
            writes.append(_Write(int(version), kind, f"{self.path}/{dir_name}"))
        return sorted(writes)

    def _current(self, before: int | None = None) -> list[_Write]:
        current: list[_Write] = []
        for write in self._finished():
            if before is not None and write.version >= before:
                break
            # "full" sorts first within a version, so a compacted snapshot supersedes its delta.
            if current and write.version == current[-1].version:
                continue
            if write.kind == "full":
                current.clear()
            current.append(write)
        return current

    def _bytes(self, writes: list[_Write]) -> int:
        return sum(Location(self.spark, write.path).size() for write in writes)
