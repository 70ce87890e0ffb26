"""Read and parse records from web archives (WARC, ISO 28500)."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablearn.llm.corpus import let

BATCH_BYTES = 16 << 20

_BLANK_LINE = "\r\n\r\n"
# Spark splits gzipped archives into rows on this delimiter. It can also occur inside a record.
_RECORD_DELIMITER = "\nWARC/"
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:\s*(\d+)")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives into one row per record, with ``path`` and binary ``record``.

    Archives named ``*.gz`` can be any size: a single task streams each in batches of records.
    Other archives are loaded fully into memory and must be under 2 GB. A corrupt archive raises an
    error naming the file instead of returning partial results.
    """

    def split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["path"].to_pylist(), batch["piece"])
        )
        for file_path, file_rows in groupby(rows, itemgetter(0)):
            archive = io.BufferedReader(
                _ReassembledStream(chunk.as_buffer() for _, chunk in file_rows)
            )
            for records in _batch_records(_iter_records(file_path, archive)):
                yield pa.record_batch(
                    {"path": [file_path] * len(records), "record": records}
                )

    path_col = F.col("_metadata.file_path").alias("path")
    is_streamed = F.col("_metadata.file_name").endswith(".gz")
    streamed = spark.read.text(path, lineSep=_RECORD_DELIMITER).where(is_streamed)
    whole_files = spark.read.format("binaryFile").load(path).where(~is_streamed)
    chunks = streamed.select(path_col, F.col("value").cast("binary").alias("piece"))
    chunks = chunks.union(whole_files.select(path_col, "content"))
    return chunks.mapInArrow(split_records, "path string, record binary")


def parse_record(record: Column) -> Column:
    """Parse a record into a struct of ``warc``, ``status``, ``http`` and ``payload``.

    ``warc`` and ``http`` hold the headers as arrays of ``name`` and ``value``. The HTTP status and
    payload are null without a complete HTTP header block. The payload is also null if it is
    shorter than the declared length. Malformed records never raise an error.
    """

    def build_struct(raw: Column, sections: Column, warc_headers: Column) -> Column:
        warc_head = F.get(sections, 0)
        http_head = F.get(sections, 1)
        status = F.regexp_extract(http_head, r"^HTTP/\S+ (\d{3})", 1).try_cast("int")
        start = F.length(warc_head) + F.length(http_head) + 2 * len(_BLANK_LINE)
        content_length = (
            header(warc_headers, "Content-Length").try_cast("int").cast("long")
        )
        end = F.length(warc_head) + len(_BLANK_LINE) + content_length
        is_complete = status.isNotNull() & end.between(start, F.length(raw))
        payload = F.substring(raw, start + 1, (end - start).cast("int"))
        return F.struct(
            warc_headers.alias("warc"),
            status.alias("status"),
            F.coalesce(
                F.when(status.isNotNull(), _parse_headers(http_head)), F.array()
            ).alias("http"),
            F.when(is_complete, payload).alias("payload"),
        )

    def parse(raw: Column) -> Column:
        # Latin-1 maps each byte to one character, so character offsets equal byte offsets.
        sections = F.split(F.decode(raw, "ISO-8859-1"), _BLANK_LINE, 3)
        return let(
            sections,
            lambda s: let(
                _parse_headers(s[0]), lambda headers: build_struct(raw, s, headers)
            ),
        )

    return let(record.cast("binary"), parse)


def header(headers: Column, name: str) -> Column:
    """Return the value of the first header matching ``name`` (case-insensitive), or null."""
    matches = F.filter(headers, lambda field: F.lower(field["name"]) == name.lower())
    return F.get(matches, 0)["value"]


def _parse_headers(header_block: Column) -> Column:
    """Parse the fields after the first line of a header block, unfolding continuation lines."""

    def parse_field(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        value = F.btrim(F.substr(line, F.length(name) + 2), F.lit(" \t"))
        return F.struct(name.alias("name"), value.alias("value"))

    lines = F.split(F.regexp_replace(header_block, r"\r\n[ \t]+", " "), "\r\n")
    return F.transform(
        F.filter(lines, lambda line, i: (i > 0) & line.contains(":")), parse_field
    )


class _ReassembledStream(io.RawIOBase):
    """A stream over an archive's chunks that reinserts ``_RECORD_DELIMITER`` between them."""

    def __init__(self, chunks: Iterator[pa.Buffer]):
        self._pieces = chunks
        self._unread = memoryview(next(chunks)).cast("B")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if not self._unread and (chunk := next(self._pieces, None)) is not None:
            self._unread = memoryview(_RECORD_DELIMITER.encode() + chunk.to_pybytes())
        size = min(len(buffer), len(self._unread))
        buffer[:size], self._unread = self._unread[:size], self._unread[size:]
        return size


def _iter_records(file_path: str, archive: io.BufferedReader) -> Iterator[bytes]:
    is_gzip = archive.peek(2).startswith(b"\x1f\x8b")
    stream = gzip.GzipFile(fileobj=archive) if is_gzip else archive
    try:
        for first_line in filter(bytes.strip, stream):
            header_block = first_line
            while (line := stream.readline()).strip():
                header_block += line
            length_match = _CONTENT_LENGTH.search(header_block)
            if not (header_block.startswith(b"WARC/") and length_match):
                raise EOFError("a record has no WARC header")
            content_block = stream.read(int(length_match[1]))
            if len(content_block) < int(length_match[1]):
                raise EOFError("the last record is cut short")
            yield header_block + b"\r\n" + content_block
    except (EOFError, OSError, zlib.error) as error:
        raise ValueError(f"{file_path} is damaged: {error}") from error


def _batch_records(records: Iterator[bytes]) -> Iterator[list[bytes]]:
    batch, n_bytes = [], 0
    for record in records:
        batch.append(record)
        n_bytes += len(record)
        if n_bytes >= BATCH_BYTES:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch
