"""Tokenize text into runs of digits, letters and non-ASCII characters, lowercasing only ASCII."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from tablearn.llm.arrays import (
    HASH_MULTIPLIER,
    sliding_uint64,
    flatten_bytes,
    concat_ranges,
    mix64,
)

# Maps word bytes to their lowercase form and separator bytes to zero.
_CASE_FOLD_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte) in string.digits + string.ascii_letters else 0
    for byte in range(256)
).lower()
_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


class TokenizedTexts:
    """The words in a batch of texts, indexed consecutively across the batch.

    Text ``t`` spans word indices ``edges[t]`` to ``edges[t + 1]`` (exclusive). ``hashes`` are
    computed from each word's length and its first and last eight bytes.
    """

    def __init__(self, texts: pa.Array):
        data, self._offsets = flatten_bytes(texts)
        self._folded = np.frombuffer(
            data.tobytes().translate(_CASE_FOLD_TABLE) + bytes(8), np.uint8
        )
        is_word_byte = self._folded != 0
        continues_word = np.append(False, is_word_byte[1:] & is_word_byte[:-1])
        continues_word[self._offsets] = False
        self._starts = np.flatnonzero(is_word_byte & ~continues_word)
        self._ends = np.flatnonzero(is_word_byte[:-1] & ~continues_word[1:]) + 1
        self.edges = np.searchsorted(self._starts, self._offsets)

        lengths = self._ends - self._starts
        windows = sliding_uint64(self._folded)
        masks = _PREFIX_MASKS.take(lengths, mode="clip")
        prefixes = windows[self._starts] & masks
        suffixes = windows[np.maximum(self._starts, self._ends - 8)] & masks
        self.hashes = mix64(mix64(prefixes) + suffixes) + lengths.view(np.uint64)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of each ``size``-word shingle within a single text."""
        n_shingles = max(len(self.hashes) - size + 1, 0)
        hashes = np.full(n_shingles, size, dtype=np.uint64)
        is_within_text = np.ones(len(self.hashes) + size, dtype=bool)
        for offset in range(size):
            hashes = (
                hashes * HASH_MULTIPLIER + self.hashes[offset : offset + n_shingles]
            )
        for offset in range(1, size):
            is_within_text[self.edges - offset] = False
        first_idx = np.flatnonzero(is_within_text[:n_shingles])
        return first_idx, mix64(hashes[first_idx])

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.edges, word_idx, side="right") - 1

    def byte_spans(
        self, first_idx: np.ndarray, last_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each inclusive word range, relative to its text."""
        text_offsets = self._offsets[self.text_of(first_idx)]
        return (
            self._starts[first_idx] - text_offsets,
            self._ends[last_idx] - text_offsets,
        )

    def spelled(self, word_idx: np.ndarray) -> pa.Array:
        """Return the case-folded bytes of the given words."""
        word_idx, inverse = np.unique(word_idx, return_inverse=True)
        lengths = self._ends[word_idx] - self._starts[word_idx]
        offsets = np.append(0, lengths.cumsum()).astype(np.int32)
        data = self._folded[concat_ranges(self._starts[word_idx], lengths)]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.binary(), len(word_idx), buffers).take(inverse)
