"""Vectorized steps that several operators take inside their tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
# 2^64 divided by the golden ratio: an odd multiplier that spreads every bit over the higher ones.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the ``len(texts) + 1`` offsets that delimit them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The characters of all texts in a row, and how many each text has."""
    characters = flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(characters, np.uint32), pc.utf8_length(texts).to_numpy()


def slice_by_size(sizes: np.ndarray, total: int) -> list[slice]:
    """Consecutive rows whose sizes add up to about ``total``. No rows make one empty slice."""
    starts = np.flatnonzero(run_start_mask(start_offsets(sizes) // total))
    return [
        slice(*bounds) for bounds in pairwise([0, *starts[1:].tolist(), len(sizes)])
    ]


def iter_chunk_slices(texts: pa.Array, n_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive rows of about ``n_bytes`` of text each, which bounds a task's working memory."""
    yield from slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), n_bytes)
    release_memory()


def release_memory() -> None:
    """Hand freed memory back to the system. Workers outlive their tasks, and would sit on it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each position but the last seven, the next eight bytes as one little-endian number."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit numbers."""
    spread = values * HASH_MULTIPLIER
    return (spread ^ (spread >> np.uint64(32))) * HASH_MULTIPLIER


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each part starts if parts of these sizes are laid end to end."""
    return np.cumsum(sizes, dtype=np.int64) - sizes


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for every pair, one after the other."""
    return np.repeat(starts - start_offsets(sizes), sizes) + np.arange(sizes.sum())


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """The values cut into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before in any of the columns. The first row does."""
    starts = np.zeros(len(columns[0]), dtype=bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by a non-null key anew, so that no group spans two of them."""
    held = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*held, batch])
        keys = batch[key].to_numpy()
        last_group = np.searchsorted(keys, keys[-1])
        if last_group:
            yield batch[:last_group]
        held = [batch[last_group:]]
    yield from held
