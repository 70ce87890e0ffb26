"""A sparse, minimizer-sampled set of suffixes that covers every substring of a given length.

Each such substring is a *window*. Its *minimizer* (``lead``) is its lowest-hashing substring of a
third of its length, and its *anchor* is the minimizer's position. Equal windows have the same
anchor, and adjacent windows usually share one. So only suffixes that start at anchors are sorted,
each with its *context*: the surrounding bytes that its windows cover. For 50-byte windows this
keeps one suffix in 18 without missing any repeats.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tablearn.llm.arrays import (
    HASH_MULTIPLIER,
    sliding_uint64,
    concat_ranges,
    run_start_mask,
    mix64,
)

# A range of ``size`` bytes at offset ``start`` in the text identified by ``doc`` and ``variant``.
# ``left`` is the anchor's offset within the range.
LOCATION_DTYPE = np.dtype(
    [("doc", "i8"), ("variant", "i8"), ("start", "i4"), ("size", "i4"), ("left", "i2")]
)

_POSITION_BITS = np.uint64((1 << 32) - 1)


@dataclass(frozen=True)
class Windows:
    """Parameters for sliding windows of ``length`` bytes."""

    length: int

    def __post_init__(self):
        if not 24 <= self.length <= 1000:
            raise ValueError("the length must be between 24 and 1000 bytes")

    @property
    def lead(self) -> int:
        """Minimizer length. Every window has at least this many bytes starting at its anchor."""
        return self.length // 3

    @property
    def reach(self) -> int:
        """Maximum number of bytes a window can extend to either side of its minimizer."""
        return self.length - self.lead

    def anchors(self, data: np.ndarray) -> np.ndarray:
        """Return the anchor position of every window in ``data``. Hash ties go to the leftmost."""
        words = sliding_uint64(data)
        n_positions = len(data) - self.lead + 1
        min_hashes = mix64(
            words[:n_positions] * HASH_MULTIPLIER + words[self.lead - 8 :]
        )
        min_hashes = (min_hashes & ~_POSITION_BITS) | np.arange(
            n_positions, dtype=np.uint64
        )
        covered = 1
        while covered <= self.reach:
            step = min(covered, self.reach + 1 - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        return (min_hashes & _POSITION_BITS).view(np.int64)

    def used_columns(self, locations: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes in each context that belong to one of its windows."""
        columns = np.arange(self.length + self.reach, dtype=np.uint16)
        start_columns = (self.reach - locations["left"]).astype(np.uint16)
        return (
            columns - start_columns[:, None]
            < locations["size"].astype(np.uint16)[:, None]
        )


@dataclass(frozen=True)
class Suffixes:
    """Suffix locations and their contexts, which are zero-padded byte rows aligned at the anchor."""

    windows: Windows
    places: np.ndarray
    contexts: np.ndarray

    @classmethod
    def of(
        cls,
        windows: Windows,
        data: np.ndarray,
        offsets: np.ndarray,
        text_locations: np.ndarray,
    ) -> Suffixes:
        """Build the suffixes for all windows that lie within ``data`` and within a single text.

        ``offsets`` delimit the texts and may lie outside ``data``. ``text_locations`` holds one
        ``LOCATION_DTYPE`` record per text.
        """
        anchors = windows.anchors(data)
        clipped = np.clip(offsets, 0, len(anchors))
        start_limits = np.clip(
            offsets[1:] - windows.length + 1, clipped[:-1], clipped[1:]
        )
        is_boundary = np.append(run_start_mask(anchors), True)
        is_boundary[clipped] = is_boundary[start_limits] = True
        bounds = np.flatnonzero(is_boundary)
        text_idx = np.searchsorted(offsets, bounds[:-1], side="right") - 1
        is_valid = bounds[:-1] < start_limits[text_idx]
        starts = bounds[:-1][is_valid]
        n_windows = np.diff(bounds)[is_valid]
        text_idx = text_idx[is_valid]

        locations = text_locations.take(text_idx)
        locations["start"] = starts - offsets[text_idx]
        locations["size"] = n_windows + windows.length - 1
        locations["left"] = anchors[starts] - starts
        contexts = sliding_window_view(
            np.pad(data, windows.reach), windows.length + windows.reach
        )
        return cls(
            windows,
            locations,
            contexts[anchors[starts]] * windows.used_columns(locations),
        )

    @classmethod
    def from_bytes(
        cls, windows: Windows, locations: np.ndarray, data: np.ndarray
    ) -> Suffixes:
        """Rebuild suffixes from the output of ``used_bytes``."""
        mask = windows.used_columns(locations)
        contexts = np.zeros(mask.shape, dtype=np.uint8)
        contexts[mask] = data
        return cls(windows, locations, contexts)

    @classmethod
    def concatenate(cls, parts: Sequence[Suffixes]) -> Suffixes:
        """Concatenate the suffixes of all parts, preserving order."""
        locations = np.concatenate([part.places for part in parts])
        return cls(
            parts[0].windows,
            locations,
            np.concatenate([part.contexts for part in parts]),
        )

    def __len__(self) -> int:
        return len(self.places)

    def __getitem__(self, rows: np.ndarray) -> Suffixes:
        rows = np.flatnonzero(rows) if rows.dtype == bool else rows
        return Suffixes(
            self.windows, self.places.take(rows), self.contexts.take(rows, axis=0)
        )

    def used_bytes(self) -> np.ndarray:
        """Return the contexts as a flat byte array with padding removed."""
        return self.contexts[self.windows.used_columns(self.places)]

    def around_lead(self, before: int = 0, after: int = 0) -> np.ndarray:
        """Return each minimizer with ``before`` preceding and ``after`` following bytes."""
        return self.contexts[
            :, self.windows.reach - before : self.windows.length + after
        ]

    def single_windows(self) -> Suffixes:
        """Explode each suffix into one row per window that it covers."""
        n_windows = self.places["size"] - self.windows.length + 1
        exploded = self[np.repeat(np.arange(len(self)), n_windows)]
        offsets = concat_ranges(np.zeros_like(n_windows), n_windows)
        exploded.places["start"] += offsets
        exploded.places["left"] -= offsets
        exploded.places["size"] = self.windows.length
        exploded.contexts[:] *= self.windows.used_columns(exploded.places)
        return exploded

    def sort_keys(self) -> np.ndarray:
        """Build keys from each suffix, its left context and extent. Equal keys mean equal windows."""
        reach = self.windows.reach
        extent = np.column_stack([self.places["left"], self.places["size"]]).astype(
            np.uint16
        )
        return np.hstack(
            [self.contexts[:, reach:], self.contexts[:, :reach], extent.view("u1")]
        )
