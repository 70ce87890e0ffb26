"""Multikey quicksort (Bentley and Sedgewick, 1997) of byte strings, eight bytes at a time."""

from __future__ import annotations

import numpy as np

from tablearn.llm.arrays import start_offsets, concat_ranges


def multikey_quicksort(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix's row sort order and a mask of each distinct string's first sorted row.

    Each unsorted partition is split three ways around a pivot key. Only the equal partition advances
    to the next key, so common prefixes are read once. Each step is vectorized across all partitions.
    """
    keys = _keys(strings)
    n_rows, n_keys = keys.shape
    order = np.empty(n_rows, dtype=np.int64)
    is_run_start = np.zeros(n_rows, dtype=bool)
    rng = np.random.default_rng(0)
    rows, start, size, depth = (
        np.arange(n_rows),
        np.array([0]),
        np.array([n_rows]),
        np.array([0]),
    )
    while len(rows):
        offsets = start_offsets(size)
        key = keys.take(rows * n_keys + np.repeat(depth, size))
        pivot = np.repeat(key[offsets + rng.integers(size)], size)
        masks = (key < pivot, key == pivot, key > pivot)
        rows = np.concatenate([rows.compress(mask) for mask in masks])
        split_sizes = np.stack(
            [np.add.reduceat(mask, offsets, dtype=np.int64) for mask in masks]
        )
        nonempty = np.flatnonzero(split_sizes)
        start = (start + split_sizes.cumsum(axis=0) - split_sizes).take(nonempty)
        size = split_sizes.take(nonempty)
        depth = np.stack([depth, depth + 1, depth]).take(nonempty)

        done = (size == 1) | (depth == n_keys)
        if done.any():
            is_sorted = np.repeat(done, size)
            order[concat_ranges(start[done], size[done])] = rows[is_sorted]
            is_run_start[start[done]] = True
            rows, start, size, depth = (
                rows[~is_sorted],
                start[~done],
                size[~done],
                depth[~done],
            )
    return order, is_run_start


def _keys(strings: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(strings), -(-strings.shape[1] // 8) * 8), dtype=np.uint8)
    padded[:, : strings.shape[1]] = strings
    return padded.view(">u8").astype(np.uint64)
