"""File listing and small-file I/O on the session's file system: local, HDFS or an object store."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def fingerprint(df: DataFrame) -> str:
    """Return a short hash that changes when an input file is added, removed or rewritten."""
    paths = [escape_glob(unquote(uri)) for uri in df.inputFiles()]
    files = df.sparkSession.read.format("binaryFile").load(paths)
    digest = files.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]
    return digest or "0"


class Location:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(self.path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._root)

    def is_folder(self) -> bool:
        """Return whether the path is a directory."""
        return self._system.isDirectory(self._root)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._system.getContentSummary(self._root).getLength()

    def holds(self, pattern: str) -> bool:
        """Return whether any path under the directory matches the glob pattern."""
        return bool(self._glob(pattern))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match the glob pattern, relative to the directory."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._glob(pattern))
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def add_text_file(self, name: str, text: str) -> None:
        """Atomically create a small text file in the directory."""
        temp_path = self._to_path(f"{self.path}/_{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._to_path(f"{self.path}/{name}")):
            raise OSError(f"could not create {self.path}/{name}")

    def read_text_file(self, name: str) -> str:
        """Read a small text file from the directory."""
        stream = self._system.open(self._to_path(f"{self.path}/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _glob(self, pattern: str) -> Sequence:
        return (
            self._system.globStatus(
                self._to_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or ()
        )
