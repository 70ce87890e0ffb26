"""Deterministic holdout splits based on the hash of a key.

Unlike ``randomSplit``, a hash-based split needs no sort, assigns all rows with the same key to the
same split, and is stable across repartitioning, task retries and added or removed rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate

from tablearn.functions.sql import case_when, literal

SEED = 1


def md5_bucket(key: str, word: int = 0) -> str:
    """Hash the key into a bucket from 0 to 9, reproducible in any tool that supports MD5.

    ``word`` selects one of the digest's four independent 32-bit words (eight hex digits each).
    """
    hex_digits = f"substr(md5(CAST({key} AS STRING)), {8 * word + 1}, 8)"
    return f"CAST(CAST(conv({hex_digits}, 16, 10) AS BIGINT) % 10 AS INT)"


def hash_uniform(key: str, seed: int = SEED) -> str:
    """Hash the key and seed to a deterministic, uniformly distributed number in (0, 1)."""
    return f"((shiftrightunsigned(xxhash64({seed}, {key}), 12) + 0.5D) / {literal(2.0**52)})"


def assign_split(key: str, fractions: Mapping[str, float], seed: int = SEED) -> str:
    """Assign the key to one of the named splits according to ``fractions``."""
    if min(fractions.values()) < 0 or not math.isclose(sum(fractions.values()), 1):
        raise ValueError(
            f"shares must be non-negative and sum to 1, got {dict(fractions)}"
        )
    *leading_splits, last_split = fractions
    branches = {}
    for split, cutoff in zip(leading_splits, accumulate(fractions.values())):
        branches.setdefault(
            f"{hash_uniform(key, seed)} < {literal(float(cutoff))}", literal(split)
        )
    return case_when(branches, otherwise=literal(last_split))
