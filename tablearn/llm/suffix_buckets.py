"""Map and reduce sides of the suffix shuffle: range partitioning and per-bucket sorting."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablearn.llm.arrays import flatten_bytes, run_start_mask, slice_by_size
from tablearn.llm.multikey_sort import multikey_quicksort
from tablearn.llm.suffixes import LOCATION_DTYPE, Suffixes, Windows

BLOCK_SCHEMA = "bucket int, n_rows int, places binary, n_bytes int, contexts binary"
SPAN_SCHEMA = "doc bigint, variant bigint, start int, end int, boundary int"
# ``boundary`` is ``REPEATED`` if the span is known to occur in an earlier document. Otherwise it
# identifies the splitter that the span's windows equal; these still need a cross-bucket comparison.
REPEATED = -1

# Per-task memory budgets for the contexts of one text chunk and for the output buffer.
STRETCH_BYTES = 32 << 20
BUFFER_BYTES = 24 << 20

_SPAN_DTYPE = np.dtype(
    [
        ("doc", "i8"),
        ("variant", "i8"),
        ("start", "i4"),
        ("end", "i4"),
        ("boundary", "i4"),
    ]
)
_BLOCK_ARROW_SCHEMA = pa.schema(
    zip(
        ("bucket", "n_rows", "places", "n_bytes", "contexts"),
        (pa.int32(), pa.int32(), pa.binary(), pa.int32(), pa.binary()),
    )
)


class Splitters:
    """Sorted bucket boundaries. Each is a minimizer or, where ``is_hot``, a window's sort key."""

    def __init__(self, windows: Windows, keys: np.ndarray, is_hot: np.ndarray):
        self.windows = windows
        self._keys = keys
        self._is_hot = is_hot
        self._leads = keys.astype(f"S{windows.lead}")

    def route(self, suffixes: Suffixes) -> _RoutedBatch:
        """Assign suffixes to buckets. Windows that equal a splitter are returned as spans."""
        buckets, is_hot = _assign_buckets(self._leads, suffixes.around_lead())
        is_hot[is_hot] = self._is_hot[buckets[is_hot] - 1]
        hot_windows = suffixes[is_hot].single_windows()
        hot_buckets, on_boundary = _assign_buckets(self._keys, hot_windows.sort_keys())
        return _RoutedBatch(
            Suffixes.concatenate([suffixes[~is_hot], hot_windows[~on_boundary]]),
            np.append(buckets[~is_hot], hot_buckets[~on_boundary]),
            _merge_spans(hot_windows.places[on_boundary], hot_buckets[on_boundary]),
        )


class _RoutedBatch(NamedTuple):
    suffixes: Suffixes
    buckets: np.ndarray
    spans: np.ndarray


def partition_suffixes(
    batches: Iterable[pa.RecordBatch], splitters: Splitters, buckets_per_group: int = 1
) -> Iterator[pa.RecordBatch]:
    """Convert ``doc``, ``variant`` and ``text`` rows to compressed suffix blocks per bucket group.

    Spans that need no sorting are emitted in separate blocks with negative bucket ids.
    """

    def route(suffixes: Suffixes) -> _RoutedBatch:
        is_repeat = _has_earlier_copy(suffixes)
        remaining, buckets, spans = splitters.route(suffixes[~is_repeat])
        repeats = _merge_spans(suffixes.places[is_repeat])
        return _RoutedBatch(
            remaining, buckets // buckets_per_group, np.append(spans, repeats)
        )

    return _buffer_blocks(map(route, _iter_suffix_batches(batches, splitters.windows)))


def split_group_blocks(
    batches: Iterable[pa.RecordBatch], splitters: Splitters
) -> Iterator[pa.RecordBatch]:
    """Split bucket-group blocks into per-bucket blocks."""

    def route_batches() -> Iterator[_RoutedBatch]:
        for batch in filter(len, batches):
            sizes = batch["n_rows"].to_numpy() * 2 * splitters.windows.length
            for rows in slice_by_size(sizes, BUFFER_BYTES // 2):
                suffixes, spans = _unpack_blocks(
                    pa.table(batch[rows]), splitters.windows
                )
                yield splitters.route(suffixes)._replace(spans=spans)

    return _buffer_blocks(route_batches())


def find_repeats_in_bucket(blocks: pa.Table, windows: Windows) -> pa.Table:
    """Return the spans of one bucket's windows that also occur in an earlier document."""
    suffixes, spans = _unpack_blocks(blocks, windows)
    spans = _find_repeats(suffixes) if len(suffixes) else spans
    return pa.table(
        {name: np.ascontiguousarray(spans[name]) for name in _SPAN_DTYPE.names}
    )


def as_binary(strings: np.ndarray) -> pa.Array:
    """Convert the rows of a byte matrix to an Arrow fixed-size binary array."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(strings))]
    return pa.Array.from_buffers(pa.binary(strings.shape[1]), len(strings), buffers)


def _iter_suffix_batches(
    batches: Iterable[pa.RecordBatch], windows: Windows
) -> Iterator[Suffixes]:
    """Yield the suffixes of all texts in batches of bounded size, regardless of text length."""
    chunk_size = STRETCH_BYTES // (windows.length + windows.reach)
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        locations = np.zeros(len(batch), dtype=LOCATION_DTYPE)
        locations["doc"], locations["variant"] = (
            batch["doc"].to_numpy(),
            batch["variant"].to_numpy(),
        )
        for start in range(0, len(data) - windows.length + 1, chunk_size):
            chunk = data[start : start + chunk_size + windows.length - 1]
            yield Suffixes.of(windows, chunk, offsets - start, locations)


def _has_earlier_copy(suffixes: Suffixes) -> np.ndarray:
    """Flag repeats of earlier documents map-side, keeping frequent copies out of the shuffle."""
    group = as_binary(suffixes.sort_keys()).dictionary_encode().indices.to_numpy()
    return _is_after_first(np.ascontiguousarray(suffixes.places["doc"]), group)


def _is_after_first(doc_ids: np.ndarray, group: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(len(doc_ids) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group, doc_ids)
    return doc_ids > min_doc_ids[group]


def _assign_buckets(
    splitters: np.ndarray, strings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each string's bucket and whether the string equals that bucket's lower bound."""
    keys = _as_scalars(strings)
    buckets = np.searchsorted(splitters, keys, side="right")
    on_boundary = buckets > 0
    on_boundary[on_boundary] = splitters[buckets[on_boundary] - 1] == keys[on_boundary]
    return buckets, on_boundary


def _as_scalars(strings: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel()


def _find_repeats(suffixes: Suffixes) -> np.ndarray:
    """Sort suffixes to find exact duplicates, then sort the windows of those that partly match."""
    windows = suffixes.windows
    order, is_run_start = multikey_quicksort(suffixes.sort_keys())
    is_repeat = _is_after_first(suffixes.places["doc"][order], is_run_start.cumsum())
    repeats = [suffixes.places.take(order[is_repeat])]

    suffixes = _filter_candidate_suffixes(suffixes[order[~is_repeat]])
    locations = suffixes.places
    right = locations["size"] - locations["left"] - windows.lead
    for before in range(windows.reach + 1):
        after = windows.reach - before
        rows = np.flatnonzero((locations["left"] >= before) & (right >= after))
        order, is_run_start = multikey_quicksort(
            suffixes.around_lead(before, after)[rows]
        )
        rows = rows[order]
        matches = locations.take(
            rows[_is_after_first(locations["doc"][rows], is_run_start.cumsum())]
        )
        matches["start"] += matches["left"] - before
        matches["size"] = windows.length
        repeats.append(matches)
    return _merge_spans(np.concatenate(repeats))


def _filter_candidate_suffixes(suffixes: Suffixes) -> Suffixes:
    """Filter sorted suffixes to those matching another for half of ``reach`` on at least one side.

    Any two suffixes that share a window meet this condition.
    """

    def has_equal_neighbour(strings: np.ndarray) -> np.ndarray:
        return _duplicate_mask(run_start_mask(_as_scalars(strings)))

    half_reach = suffixes.windows.reach // 2
    suffixes = suffixes[has_equal_neighbour(suffixes.around_lead())]
    has_match = has_equal_neighbour(suffixes.around_lead(after=half_reach))
    order, is_run_start = multikey_quicksort(suffixes.around_lead(before=half_reach))
    has_match[order[_duplicate_mask(is_run_start)]] = True
    return suffixes[has_match]


def _duplicate_mask(is_run_start: np.ndarray) -> np.ndarray:
    return ~(is_run_start & np.roll(is_run_start, -1))


def _merge_spans(
    locations: np.ndarray, boundary: np.ndarray | int = REPEATED
) -> np.ndarray:
    """Convert locations to spans, merging overlapping or adjacent ones per text and boundary."""
    spans = np.empty(len(locations), dtype=_SPAN_DTYPE)
    for name in ("doc", "variant", "start"):
        spans[name] = locations[name]
    spans["end"], spans["boundary"] = locations["start"] + locations["size"], boundary
    group_keys = ("boundary", "variant", "doc")
    spans = spans.take(np.lexsort([spans[name] for name in ("start", *group_keys)]))
    is_run_start = run_start_mask(*(spans[name] for name in group_keys))
    is_run_start[1:] |= spans["start"][1:] > spans["end"][:-1]
    merged = spans[is_run_start]
    merged["end"] = np.maximum.reduceat(spans["end"], np.flatnonzero(is_run_start))
    return merged


def _buffer_blocks(parts: Iterable[_RoutedBatch]) -> Iterator[pa.RecordBatch]:
    buffered, n_bytes = [], 0
    for part in parts:
        buffered.append(part)
        n_bytes += part.suffixes.contexts.nbytes + part.spans.nbytes
        if n_bytes >= BUFFER_BYTES:
            yield _pack_blocks(buffered)
            buffered, n_bytes = [], 0
    if buffered:
        yield _pack_blocks(buffered)


def _pack_blocks(batches: list[_RoutedBatch]) -> pa.RecordBatch:
    codec = pa.Codec("zstd")

    def encode_block(bucket: int, rows: np.ndarray, data: np.ndarray) -> dict:
        # Byte-shuffle for better compression: the byte planes of small integers are mostly zeros.
        byte_planes = rows.view(np.uint8).reshape(len(rows), -1).T.tobytes()
        locations, contexts = (
            codec.compress(part, asbytes=True) for part in (byte_planes, data)
        )
        return dict(
            zip(
                _BLOCK_ARROW_SCHEMA.names,
                (bucket, len(rows), locations, len(data), contexts),
            )
        )

    parts, buckets, spans = zip(*batches)
    buckets, spans = np.concatenate(buckets), np.concatenate(spans)
    order = np.argsort(buckets, kind="stable")
    suffixes, buckets = Suffixes.concatenate(parts)[order], buckets[order]
    data = suffixes.used_bytes()
    offsets = np.append(0, np.cumsum(suffixes.places["size"]))
    blocks = [
        encode_block(
            int(buckets[lo]), suffixes.places[lo:hi], data[offsets[lo] : offsets[hi]]
        )
        for lo, hi in pairwise([*np.flatnonzero(run_start_mask(buckets)), len(buckets)])
    ]
    if len(spans):
        blocks.append(
            encode_block(-1 - hash(spans[0].item()) % (1 << 30), spans, data[:0])
        )
    return pa.RecordBatch.from_pylist(blocks, _BLOCK_ARROW_SCHEMA)


def _unpack_blocks(blocks: pa.Table, windows: Windows) -> tuple[Suffixes, np.ndarray]:
    has_spans = blocks["bucket"].to_numpy() < 0
    spans = _unpack_rows(blocks.filter(has_spans), _SPAN_DTYPE)
    blocks = blocks.filter(~has_spans)
    data = b"".join(_decompress(blocks["contexts"], blocks["n_bytes"].to_numpy()))
    locations = _unpack_rows(blocks, LOCATION_DTYPE)
    return Suffixes.from_bytes(windows, locations, np.frombuffer(data, np.uint8)), spans


def _unpack_rows(blocks: pa.Table, dtype: np.dtype) -> np.ndarray:
    if not len(blocks):
        return np.empty(0, dtype)
    byte_planes = _decompress(
        blocks["places"], blocks["n_rows"].to_numpy() * dtype.itemsize
    )
    columns = np.hstack([plane.reshape(dtype.itemsize, -1) for plane in byte_planes])
    return np.ascontiguousarray(columns.T).view(dtype).ravel()


def _decompress(values: pa.ChunkedArray, sizes: np.ndarray) -> list[np.ndarray]:
    codec = pa.Codec("zstd")
    return [
        np.frombuffer(codec.decompress(value.as_buffer(), size, asbytes=True), np.uint8)
        for value, size in zip(values, sizes.tolist())
    ]
