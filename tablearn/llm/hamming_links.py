"""Link 64-bit fingerprints within a Hamming distance threshold, using pivot distance tables.

The distances from each fingerprint to ``N_PIVOTS`` fixed pivots are precomputed. By the triangle
inequality, the difference between two fingerprints' distances to the same pivot is a lower bound on
their distance. Pairs are pruned by the tightest such bound, and only the rest are compared exactly.

The tables are built per *cell* (hash bucket). When split into ``max_bits + 1`` blocks, two linked
fingerprints must match on at least one block, so they share that block's cell. Oversized cells are
split recursively on the bits that still vary within them, bounding cell size without losing links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablearn.llm.arrays import mix64, rebatch_by_key
from tablearn.plans.joins import salted_join
from tablearn.plans.lineage import materialize

N_PIVOTS = 32
MAX_CELL_SIZE = 8192

_STEPS_PER_UNION = 32
_PIVOTS = mix64(np.arange(1, N_PIVOTS + 1, dtype=np.uint64))


def find_spanning_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Return edges ``a``, ``b`` spanning the connected components of the fingerprint graph.

    Two fingerprints are linked if their Hamming distance is at most ``max_bits``. The input must
    have a single column of distinct fingerprints. Each cell emits fewer edges than it has members,
    even if every pair in it is linked.
    """
    if not 0 <= max_bits <= 10:
        raise ValueError("max_bits must be between 0 and 10")

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "cell"):
            a, b = link_cells(
                batch["cell"].to_numpy(), batch["value"].to_numpy(), max_bits
            )
            yield pa.record_batch({"a": a, "b": b})

    members = reduce(DataFrame.union, _cells(fingerprints.toDF("value"), max_bits))
    by_cell = members.repartition("cell").sortWithinPartitions("cell")
    return by_cell.mapInArrow(link_partition, "a long, b long")


def link_cells(
    cells: np.ndarray, values: np.ndarray, max_bits: int
) -> tuple[np.ndarray, ...]:
    """Link values within cells and return each non-root value with its component's minimum."""
    # Sort larger cells first, so members ``step`` positions apart form contiguous slices.
    _, cell_idx, sizes = np.unique(cells, return_inverse=True, return_counts=True)
    order = np.lexsort((cell_idx, -sizes[cell_idx]))
    cell_idx = cell_idx[order].astype(np.int32)
    values = values[order]
    ends = np.searchsorted(-sizes[cell_idx], -np.arange(1, sizes.max()))
    pivot_distances = np.bitwise_count(
        _PIVOTS[:, None] ^ values.view(np.uint64)
    ).astype(np.int8)

    unique_values, node_ids = np.unique(values, return_inverse=True)
    roots, links = np.arange(len(unique_values)), []
    for step, end in enumerate(ends.tolist(), start=1):
        a, b = slice(0, end - step), slice(step, end)
        lower_bound = np.abs(pivot_distances[:, a] - pivot_distances[:, b]).max(axis=0)
        candidates = np.flatnonzero(
            (lower_bound <= max_bits) & (cell_idx[a] == cell_idx[b])
        )
        differing_bits = (values[candidates] ^ values[candidates + step]).view(
            np.uint64
        )
        linked = candidates[np.bitwise_count(differing_bits) <= max_bits]
        links.append((node_ids[linked], node_ids[linked + step]))
        if len(links) == _STEPS_PER_UNION or step == len(ends):
            roots = _union_components(roots, *np.hstack(links))
            links = []
    is_non_root = roots != np.arange(len(roots))
    return unique_values[is_non_root], unique_values[roots[is_non_root]]


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _cells(values: DataFrame, max_bits: int) -> Iterator[DataFrame]:
    """Yield the ``cell`` and ``value`` rows of cells within the size limit, per split depth."""
    # More than 2**max_bits distinct values vary in enough bits to give every block at least one.
    max_size = max(MAX_CELL_SIZE, 2**max_bits)
    masks = values.sparkSession.range(1).select(
        _split_mask(F.lit(-1).cast("long"), max_bits + 1)
    )
    members = values.withColumns({"cell": F.lit(0), "blocks": F.lit(masks.first()[0])})
    while True:
        cell_key = F.xxhash64(
            "cell", "block", F.col("value").bitwiseAND(F.col("block"))
        )
        per_block = members.withColumn("block", F.explode("blocks"))
        members = per_block.select(cell_key.alias("cell"), "value")
        varying_bits = F.bit_or("value").bitwiseXOR(F.bit_and("value"))
        oversized_cells = materialize(
            members.groupBy("cell")
            .agg(F.count("*").alias("size"), varying_bits.alias("varying"))
            .where(F.col("size") > max_size)
            .select("cell", _split_mask(F.col("varying"), max_bits + 1).alias("blocks"))
        )
        if oversized_cells.count() == 0:
            yield members
            return
        members = materialize(salted_join(members, oversized_cells, ["cell"], "left"))
        yield members.where("blocks IS NULL").drop("blocks")
        members = members.where("blocks IS NOT NULL")


def _split_mask(mask: Column, n_blocks: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across ``n_blocks`` masks."""

    def assign_bit(blocks: Column, bit: Column) -> Column:
        return F.array_append(F.slice(blocks, 2, n_blocks), blocks[0].bitwiseOR(bit))

    bits = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(bits, lambda bit: mask.bitwiseAND(bit) != 0)
    return F.aggregate(
        set_bits, F.array_repeat(F.lit(0).cast("long"), n_blocks), assign_bit
    )
