"""Removing runs of lines that the corpus repeats, such as menus, footers and copied sections.

A text is cut after every line at which a rolling hash of the last lines' hashes is lower than at
both neighbours. Such cuts depend on nearby lines alone, so the inside of a repeated passage is cut
alike wherever it stands, and they are never adjacent, so chunks have two lines or more (three on
average). Where one line repeats, the hash stays level, and the cuts fall after every second line.
Blank lines count for none of this and go with the line before them, so a text is cut at the same
paragraphs however they are spaced. Only built-in functions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablearn.llm.corpus import (
    document_key,
    let,
    pack_documents,
    subarray,
    unpack_documents,
)
from tablearn.plans.joins import salted_join
from tablearn.plans.lineage import materialize


def remove_repeated_chunks(docs: DataFrame, window_lines: int = 2) -> DataFrame:
    """The documents with only the first copy of each multi-line chunk left in ``text``.

    Adds ``n_lines`` (before the removal) and ``n_removed_lines``. Lines end at a line feed, and
    chunks are copies only if all their bytes agree. The first copy is that in the smallest
    ``doc_id`` (null last, equal ids by a hash of their text), and there the topmost.

    No row is dropped: a text that loses all its lines becomes empty. Null and empty texts have no
    lines and stay as they are, as do one-line texts. Blank lines do not make a chunk multi-line.
    Repeated rows count as one document and each get its result.
    """
    # The key comes first, or the whole text would be hashed again for each of its chunks.
    chunks = docs.select(document_key().alias("key"), "text").select(
        "key",
        F.posexplode(split_line_chunks(F.col("text"), window_lines)).alias(
            "place", "lines"
        ),
    )
    chunk = F.array_join("lines", "\n")
    is_multi_line = F.size(F.filter("lines", _is_non_blank)) > 1
    origin = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key", "place")
    # The bytes are compared only where the hashes tie. Each task first reduces its own copies of a
    # chunk to one, so a chunk that every document holds makes no task large.
    first_copies = chunks.groupBy(
        F.xxhash64("lines"), chunk.alias("chunk"), F.when(~is_multi_line, origin)
    ).agg(F.min(origin).alias("origin"))
    in_order = F.sort_array(F.collect_list(F.struct("place", "chunk")))
    rebuilt = (
        F.array_join(in_order["chunk"], "\n").alias("kept"),
        F.sum(_count_lines(F.col("chunk"))).alias("n_kept"),
    )

    text = F.col("row.text")
    without_text = pack_documents(docs).select(
        "key",
        F.col("row").withField("text", F.left(text, F.lit(0))).alias("row"),
        F.when(text != "", _count_lines(_strip_trailing_newline(text)))
        .otherwise(0)
        .alias("n_lines"),
        F.when(text.endswith("\n"), "\n").otherwise("").alias("ending"),
    )
    kept = first_copies.select("origin.key", "origin.place", "chunk")
    return unpack_documents(
        salted_join(materialize(without_text), kept, ["key"], "left", merge=rebuilt),
        text=F.coalesce(F.concat("kept", "ending"), text),
        n_lines=F.col("n_lines"),
        n_removed_lines=F.col("n_lines") - F.coalesce("n_kept", F.lit(0)),
    )


def split_line_chunks(text: Column, window_lines: int = 2) -> Column:
    """The text as an array of chunks, each an array of lines; null if it is null or empty.

    Each chunk holds two non-blank lines or more, except that a text with fewer is one chunk. Blank
    lines at the top of a text belong to its first chunk.
    """
    if not 1 <= window_lines <= 64:
        raise ValueError("window_lines must be between 1 and 64")

    def cut(lines: Column) -> Column:
        filled = F.filter(
            F.transform(lines, lambda _, i: i), lambda i: _is_non_blank(lines[i])
        )
        ends = let(
            filled, lambda bound: _chunk_ends_with_blanks(lines, bound, window_lines)
        )
        return let(ends, lambda bound: _slice_chunks(lines, bound))

    return F.when(text != "", let(F.split(_strip_trailing_newline(text), "\n"), cut))


def _chunk_ends_with_blanks(lines: Column, filled: Column, window_lines: int) -> Column:
    """Chunk ends chosen among the lines at the places ``filled``, each moved past blank lines."""
    hashes = F.transform(filled, lambda place: F.xxhash64(lines[place]))
    rolled = let(hashes, lambda bound: _rolling_hashes(bound, window_lines))
    ends = let(rolled, _chunk_ends)
    return F.transform(ends, lambda end: F.coalesce(F.get(filled, end), F.size(lines)))


def _rolling_hashes(hashes: Column, window_lines: int) -> Column:
    """A cyclic polynomial: the xor of the last lines' hashes, each rotated by its age."""

    def rotated(i: Column, age: int) -> Column:
        value = F.coalesce(F.get(hashes, i - age), F.lit(0))
        return F.shiftleft(value, age).bitwiseOR(F.shiftrightunsigned(value, 64 - age))

    def roll(own: Column, i: Column) -> Column:
        return reduce(
            lambda h, age: h.bitwiseXOR(rotated(i, age)), range(1, window_lines), own
        )

    return F.transform(hashes, roll)


def _chunk_ends(rolled: Column) -> Column:
    """The number of lines up to each cut and up to the end. No cut leaves a lone line."""
    n_lines = F.size(rolled)

    def is_end(end: Column) -> Column:
        before, here, after = (F.get(rolled, end - back) for back in (2, 1, 0))
        is_level = (here == before) & (here == after)
        is_cut = (here < F.least(before, after)) | (is_level & (end % 2 == 0))
        return (end == n_lines) | (end.between(2, n_lines - 2) & is_cut)

    return F.filter(F.sequence(F.lit(0), n_lines), is_end)


def _slice_chunks(lines: Column, ends: Column) -> Column:
    def chunk(end: Column, i: Column) -> Column:
        return subarray(lines, F.coalesce(F.get(ends, i - 1), F.lit(0)), end)

    return F.transform(ends, chunk)


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"\S")


def _strip_trailing_newline(text: Column) -> Column:
    """The text without the line feed that ends its last line."""
    return F.when(text.endswith("\n"), F.left(text, F.length(text) - 1)).otherwise(text)


def _count_lines(body: Column) -> Column:
    return F.size(F.split(body, "\n")).cast("long")
