"""Detect license texts and notices in documents.

The templates' three-word shingles are winnowed (Schleimer et al., 2003) into an inverted index,
which is probed with every shingle of a document. Hits that imply a similar template start position
form a candidate, and a banded alignment at that position measures template coverage. Matching
ignores case, punctuation and line breaks. The index is small and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablearn.llm.alignment import MAX_LENGTH, align
from tablearn.llm.arrays import (
    to_list_array,
    iter_chunk_slices,
    concat_ranges,
    run_start_mask,
)
from tablearn.llm.license_templates import TEMPLATES, Template
from tablearn.llm.words import TokenizedTexts
from tablearn.plans.bounded import TooLarge

SHINGLE_SIZE = 3
# Winnowing selects a shingle from each window, so any six-word run shared with a template is a hit.
WINNOW_WINDOW_SIZE = 4
# Shorter templates must match every word, since a single word can distinguish two licenses.
MIN_WORDS_FOR_PARTIAL_MATCH = 20
# The alignment band extends a quarter of the template length each way, clamped to these bounds.
MIN_DRIFT, MAX_DRIFT = 1, 100
CELLS_PER_BATCH = 1_000_000

_PREFILTER_BITS = 20
_MATCH_DTYPE = np.dtype(
    [(name, "i8") for name in ("template", "score", "n_matched", "first", "last")]
)


def with_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Add a ``licenses`` array of matches ordered by position. Null texts have no matches.

    Each match has the template's ``license`` and ``kind``, its ``coverage`` (the fraction of
    template words matched in order) and the half-open UTF-8 byte span ``start`` to ``end``.
    Overlapping matches are resolved by highest score, then by completeness, then by template
    order.
    """
    index = TemplateIndex(templates, min_coverage)

    @F.arrow_udf(
        "array<struct<license:string,kind:string,coverage:double,start:long,end:long>>"
    )
    def detect_licenses(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [index.scan(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    return docs.withColumn("licenses", detect_licenses(F.col("text").cast("binary")))


class TemplateIndex:
    """Tokenized license templates with an inverted index from fingerprint to template position."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        words = TokenizedTexts(
            pa.array([template.text for template in templates], pa.string())
        )
        self._words = words.hashes
        self._edges = words.edges
        self._sizes = np.diff(words.edges)
        if len(self._words) > MAX_LENGTH:
            raise TooLarge(f"more than {MAX_LENGTH:,} words of license templates")
        if not templates or self._sizes.min() < SHINGLE_SIZE:
            raise ValueError(
                f"there must be templates, each of {SHINGLE_SIZE} words or more"
            )
        self._names = [pa.array(column) for column in zip(*templates)][:2]
        self._drifts = np.clip(self._sizes // 4, MIN_DRIFT, MAX_DRIFT)
        is_short = self._sizes < MIN_WORDS_FOR_PARTIAL_MATCH
        self._words_needed = self._sizes * np.where(is_short, 1, min_coverage)

        positions, hashes = words.shingles(SHINGLE_SIZE)
        by_template = np.split(
            np.arange(len(positions)), np.searchsorted(positions, words.edges[1:-1])
        )
        selected = np.concatenate(
            [idx[winnow(hashes[idx], WINNOW_WINDOW_SIZE)] for idx in by_template]
        )
        selected = selected[np.argsort(hashes[selected], kind="stable")]
        self._fingerprints = hashes[selected]
        self._owners = words.text_of(positions[selected])
        self._offsets = positions[selected] - self._edges[self._owners]
        # Require half the hits expected at min_coverage if missing words were randomly distributed.
        self._hits_needed = np.bincount(self._owners) * min_coverage**SHINGLE_SIZE / 2

    def scan(self, texts: pa.Array) -> pa.ListArray:
        """Return the license matches for each text."""
        words = TokenizedTexts(texts)
        match_batches = [np.empty(0, _MATCH_DTYPE)]
        for template_id, starts, text_ids in self._candidates(words):
            match_batches.append(self._align(words, template_id, starts, text_ids))
        matches = self._without_overlaps(
            np.concatenate(match_batches), len(words.hashes)
        )
        fields = (
            *(names.take(matches["template"]) for names in self._names),
            matches["n_matched"] / self._sizes[matches["template"]],
            *words.byte_spans(matches["first"], matches["last"]),
        )
        structs = pa.StructArray.from_arrays(
            fields, ["license", "kind", "coverage", "start", "end"]
        )
        return to_list_array(
            structs, np.bincount(words.text_of(matches["first"]), minlength=len(texts))
        )

    def _candidates(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield candidate batches as (template index, start word positions, text indices)."""
        positions, hashes = words.shingles(SHINGLE_SIZE)
        prefilter = np.zeros(1 << _PREFILTER_BITS, dtype=bool)
        shift = np.uint64(64 - _PREFILTER_BITS)
        prefilter[self._fingerprints >> shift] = True
        probes = np.flatnonzero(prefilter[hashes >> shift])
        low = np.searchsorted(self._fingerprints, hashes[probes], "left")
        high = np.searchsorted(self._fingerprints, hashes[probes], "right")
        postings = concat_ranges(low, high - low)
        hit_pos = np.repeat(positions[probes], high - low)

        hits = (
            hit_pos - self._offsets[postings],
            words.text_of(hit_pos),
            self._owners[postings],
        )
        starts, text_ids, template_ids = np.stack(hits)[:, np.lexsort(hits)]
        is_run_start = run_start_mask(template_ids, text_ids)
        is_run_start[1:] |= np.diff(starts) > self._drifts[template_ids[1:]]
        run_starts = np.flatnonzero(is_run_start)
        n_hits = np.diff(run_starts, append=len(starts))
        medians = (run_starts + n_hits // 2)[
            n_hits >= self._hits_needed[template_ids[run_starts]]
        ]
        for idx in np.unique(template_ids[medians]).tolist():
            anchors = medians[template_ids[medians] == idx]
            step = CELLS_PER_BATCH // self._sizes[idx]
            for batch in np.split(anchors, range(step, len(anchors), step)):
                yield idx, starts[batch], text_ids[batch]

    def _align(
        self,
        words: TokenizedTexts,
        template_id: int,
        starts: np.ndarray,
        text_ids: np.ndarray,
    ):
        pattern = self._words[self._edges[template_id] : self._edges[template_id + 1]]
        band_starts = starts - self._drifts[template_id]
        positions = band_starts[:, None] + np.arange(
            len(pattern) + 2 * self._drifts[template_id]
        )
        in_text = (positions >= words.edges[text_ids, None]) & (
            positions < words.edges[text_ids + 1, None]
        )
        aligned = align(pattern, words.hashes.take(positions, mode="clip") * in_text)
        matches = np.empty(len(starts), _MATCH_DTYPE)
        matches["template"], matches["score"], matches["n_matched"] = (
            template_id,
            *aligned[:2],
        )
        matches["first"], matches["last"] = (
            band_starts + aligned.first,
            band_starts + aligned.last,
        )
        return matches[aligned.n_matched >= self._words_needed[template_id]]

    def _without_overlaps(self, matches: np.ndarray, n_words: int) -> np.ndarray:
        template_ids = matches["template"]
        is_covered = np.zeros(n_words, dtype=bool)
        selected = []
        for idx in np.lexsort(
            (template_ids, self._sizes[template_ids], -matches["score"])
        ):
            span = is_covered[matches["first"][idx] : matches["last"][idx] + 1]
            if not span.any():
                span[:] = True
                selected.append(idx)
        return np.sort(matches[selected], order="first")


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window."""
    windows = sliding_window_view(hashes, min(window_size, len(hashes)))
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
