"""Naive reference implementations used to verify the corpus operators."""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Sequence

import xxhash

from tests.llm.support import null_last

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def remove_duplicate_substrings(
    rows: Sequence[tuple], min_length: int = 50
) -> list[tuple]:
    """Return the ``doc_id``, removed spans and remaining bytes for each document."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_rank = {}
    for doc_id, data in sorted(encoded, key=lambda row: null_last(row[0])):
        rank = null_last(doc_id)
        for start in range(len(data) - min_length + 1):
            first_rank.setdefault(data[start : start + min_length], rank)
    results = []
    for doc_id, data in encoded:
        mask, rank = bytearray(len(data)), null_last(doc_id)
        for start in range(len(data) - min_length + 1):
            if first_rank[data[start : start + min_length]] < rank:
                mask[start : start + min_length] = b"x" * min_length
        spans = [list(match.span()) for match in re.finditer(b"x+", mask)]
        results.append(
            (
                doc_id,
                spans,
                bytes(b for b, is_removed in zip(data, mask) if not is_removed),
            )
        )
    return results


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(
    fingerprints: Sequence[int], max_distance: int
) -> dict[int, int]:
    """Link fingerprints by Hamming distance and map each to the smallest in its component."""
    roots, unvisited = {}, set(fingerprints)
    for root in sorted(unvisited):
        frontier = {root} & unvisited
        while frontier:
            unvisited -= frontier
            roots |= dict.fromkeys(frontier, root)
            frontier = {
                b
                for a in frontier
                for b in unvisited
                if ((a ^ b) % 2**64).bit_count() <= max_distance
            }
    return roots


def find_near_duplicates(rows: Sequence[tuple]) -> list[tuple]:
    """Return the ``doc_id``, hex fingerprint, component id and component size for each document."""
    fingerprints = [fingerprint(text) for _, text in rows]
    roots = find_connected_components(fingerprints, 4)
    members = defaultdict(list)
    for (doc_id, _), simhash in zip(rows, fingerprints):
        members[roots[simhash]].append(doc_id)
    components = [members[roots[simhash]] for simhash in fingerprints]
    return [
        (doc_id, f"{simhash:016x}", min(component, key=null_last), len(component))
        for (doc_id, _), simhash, component in zip(rows, fingerprints, components)
    ]


def compute_contamination(
    rows: Sequence[tuple], items: Sequence[tuple], max_mismatches: int = 0
) -> list:
    """Return each document's ``doc_id``, word count, matched word count and benchmark item ids."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
        )

    ngrams = [
        (item_id, words[start : start + 10])
        for item_id, text in items
        if (words := tokenize(text))
        for start in range(max(len(words) - 9, 1))
    ]
    results = []
    for doc_id, text in rows:
        words, matched_positions, matched_ids = tokenize(text), set(), set()
        for item_id, ngram in ngrams:
            tolerance = min(max_mismatches, max(len(ngram) - 3, 0) // 3)
            for start in range(len(words) - len(ngram) + 1):
                candidate = words[start : start + len(ngram)]
                if (
                    candidate == ngram
                    or tolerance
                    and sum(map(str.__ne__, candidate, ngram)) <= tolerance
                ):
                    matched_positions.update(range(start, start + len(ngram)))
                    matched_ids.add(item_id)
        results.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_ids - {None}))
        )
    return results


def top_k_dot_products(
    queries: Sequence[tuple], vectors: Sequence[tuple], k: int
) -> list[tuple]:
    """Return the query id, rank, vector id and score for each query's top ``k`` matches."""

    def filter_valid(rows: Sequence[tuple]) -> list[tuple]:
        return [
            (i, tuple(v))
            for i, v in rows
            if i is not None and v is not None and None not in v
        ]

    def clamped_dot(a: tuple, b: tuple) -> int:
        return min(max(sum(map(int.__mul__, a, b)), -(2**63)), 2**63 - 1)

    results, candidates = [], filter_valid(vectors)
    for query_id, query in set(filter_valid(queries)):
        ranked = sorted(
            (-clamped_dot(query, vector), i)
            for i, vector in candidates
            if i != query_id
        )
        results += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], 1)
        ]
    return results
