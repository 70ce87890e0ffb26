"""A size-bounded Bloom filter, built with Spark, for prefiltering rows before a join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The filter has one 64-bit cell per value, within these bounds. Having more values than cells only
# raises the false positive rate.
MIN_CELL_BITS = 16
MAX_CELL_BITS = 23

# A hash's low bits select its cell, and the six bits at each of these offsets select a bit in it.
_SHIFTS = (34, 40, 46, 52, 58)


def build_bloom_filter(df: DataFrame, hash_col: str) -> np.ndarray:
    """Build a Bloom filter from a column of 64-bit hashes."""
    n_cells = 1 << min(max(df.count().bit_length(), MIN_CELL_BITS), MAX_CELL_BITS)
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))" for shift in _SHIFTS
    )
    cell_idx = F.col(hash_col).bitwiseAND(n_cells - 1).alias("cell")
    nonzero_cells = (
        df.groupBy(cell_idx).agg(F.bit_or(F.expr(bitmask_expr)).alias("bits")).toArrow()
    )
    cells = np.zeros(n_cells, dtype=np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells


def probe_bloom_filter(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the filter."""
    hashes = hashes.view(np.int64)
    cell_bits = cells.take(hashes & len(cells) - 1)
    indices = np.flatnonzero(cell_bits)
    for shift in _SHIFTS:
        indices = indices[
            cell_bits[indices] >> (hashes[indices] >> shift & 63) & 1 == 1
        ]
    return indices
