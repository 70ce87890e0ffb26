"""Banded Smith-Waterman local alignment of one pattern against a batch of sequences."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 3, 1, 1

# Each DP cell packs its best path's score, match count and start into one integer, high bits first.
# Taking the maximum over cells therefore propagates all three, so no traceback is needed.
_MATCHES, _SCORE = 1 << 20, 1 << 40
MAX_LENGTH = _MATCHES // 2


class Alignments(NamedTuple):
    """The best alignment per sequence: its score, match count, and first and last position."""

    score: np.ndarray
    n_matched: np.ndarray
    first: np.ndarray
    last: np.ndarray


def align(pattern: np.ndarray, sequences: np.ndarray) -> Alignments:
    """Align the pattern with each row. The band width is the row length minus the pattern length.

    Item ``i`` of the pattern can only align with positions ``i`` through ``i`` plus that width.
    """
    band = np.arange(sequences.shape[1] - len(pattern) + 1)
    gap_penalties = band * GAP * _SCORE
    cells = np.zeros((len(sequences), len(band)), dtype=np.int64)
    best, last = np.zeros((2, len(sequences)), dtype=np.int64)
    for i, item in enumerate(pattern):
        diagonal = np.where(cells >= _SCORE, cells, band + i)
        is_match = sequences[:, i : i + len(band)] == item
        candidates = diagonal + np.where(
            is_match, MATCH * _SCORE + _MATCHES, -MISMATCH * _SCORE
        )
        np.maximum(
            candidates[:, :-1], cells[:, 1:] - GAP * _SCORE, out=candidates[:, :-1]
        )
        cells = (
            np.maximum.accumulate(candidates + gap_penalties, axis=1) - gap_penalties
        )
        row_max = cells.max(axis=1)
        last = np.where(row_max > best, cells.argmax(axis=1) + i, last)
        best = np.maximum(best, row_max)
    return Alignments(best // _SCORE, best % _SCORE // _MATCHES, best % _MATCHES, last)
