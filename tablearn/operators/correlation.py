"""Pearson correlations between numeric columns with gaps, all pairs from one scan.

Each task reduces its rows to one set of moments per pair, by matrix products. A ``corr`` aggregate
per pair would give the same numbers, but hundreds of them do not fit in generated code.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablearn.functions.sql import array_of, exprs, literal, quoted
from tablearn.functions.values import finite_or_null, zero_if_null, safe_divide

# Squares and products are summed about the task's own means.
_PARTIAL_MOMENTS_SCHEMA = """
    a int, b int, n bigint, mean_a double, mean_b double, squares_a double, squares_b double,
    products double, low_a double, low_b double, high_a double, high_b double"""


def compute_correlations(
    rows: DataFrame, columns: Sequence[str], gaps_as_zero: bool = False
) -> DataFrame:
    """``n_pairs`` and ``correlation`` for every ordered pair of ``column_a`` and ``column_b``.

    A gap is a null, NaN or infinite value. A pair uses the rows where neither column has one,
    unless gaps count as zeros. The correlation is null if either column is constant in those rows.
    """
    values = [finite_or_null(f"double({quoted(column)})") for column in columns]
    if gaps_as_zero:
        values = [zero_if_null(value) for value in values]
    numbers = rows.selectExpr(
        *(f"{value} AS value_{i}" for i, value in enumerate(values))
    )
    # A row of gaps counts for nothing, but makes sure that even an empty table reports every pair.
    padded = numbers.union(
        rows.sparkSession.sql(f"SELECT {', '.join(['NULL'] * len(columns))}")
    )
    names = array_of(map(literal, columns))
    return _merge_partial_moments(
        padded.mapInArrow(_compute_partial_moments, _PARTIAL_MOMENTS_SCHEMA)
    ).selectExpr(
        f"{names}[a] AS column_a",
        f"{names}[b] AS column_b",
        "n_pairs",
        "IF(abs(r) > 1, sign(r), r) AS correlation",
    )


def _merge_partial_moments(moments: DataFrame) -> DataFrame:
    """Move each task's moments to the pair's overall means, add them up and correlate."""

    def shift(mean: str) -> str:
        of_pair = "OVER (PARTITION BY a, b)"
        return f"{mean} - try_divide(sum(n * {mean}) {of_pair}, sum(n) {of_pair})"

    r = safe_divide(
        "sum(products + n * shift_a * shift_b)",
        "sqrt(sum(squares_a + n * pow(shift_a, 2))) * sqrt(sum(squares_b + n * pow(shift_b, 2)))",
    )
    both_vary = "min(low_a) < max(high_a) AND min(low_b) < max(high_b)"
    return (
        moments.selectExpr(
            "*", f"{shift('mean_a')} AS shift_a", f"{shift('mean_b')} AS shift_b"
        )
        .groupBy("a", "b")
        .agg(
            *exprs(
                "sum(n) AS n_pairs",
                f"IF({both_vary}, IF(a = b, 1D, {finite_or_null(r)}), NULL) AS r",
            )
        )
    )


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sums = None
    for batch in filter(len, batches):
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        sums = sums or _PairSums(values)
        sums.add(values)
    if sums:
        yield sums.to_batch()


class _PairSums:
    """Running sums over columns with NaN for a gap. Entry (a, b) is about a where b is known."""

    def __init__(self, first_values: np.ndarray):
        # Sums about a typical value keep their precision for columns far from zero.
        known = (column[~np.isnan(column)] for column in first_values)
        self._origin = np.array(
            [[np.median(column) if len(column) else 0.0] for column in known]
        )
        shape = len(first_values), len(first_values)
        self._n, self._totals, self._squares, self._products = np.zeros((4, *shape))
        self._low = np.full(shape, np.inf)
        self._high = np.full(shape, -np.inf)

    def add(self, values: np.ndarray) -> None:
        known = ~np.isnan(values)
        offsets = np.where(known, values - self._origin, 0.0)
        ones = known.astype(float)
        self._n += ones @ ones.T
        self._totals += offsets @ ones.T
        self._squares += np.square(offsets) @ ones.T
        self._products += offsets @ offsets.T
        # The extremes only tell whether a column varies, so they are followed only until it does.
        for a, b in zip(*np.nonzero(self._low >= self._high)):
            shared = values[a, known[a] & known[b]]
            self._low[a, b] = shared.min(initial=self._low[a, b])
            self._high[a, b] = shared.max(initial=self._high[a, b])

    def to_batch(self) -> pa.RecordBatch:
        shift = self._totals / np.maximum(self._n, 1)
        mean = self._origin + shift
        squares = (self._squares - self._n * np.square(shift)).clip(min=0)
        a, b = np.indices(self._n.shape, dtype=np.int32)
        matrices = {
            "a": a,
            "b": b,
            "n": self._n.astype(np.int64),
            "mean_a": mean,
            "mean_b": mean.T,
            "squares_a": squares,
            "squares_b": squares.T,
            "products": self._products - self._n * (shift * shift.T),
            "low_a": self._low,
            "low_b": self._low.T,
            "high_a": self._high,
            "high_b": self._high.T,
        }
        return pa.record_batch(
            {name: matrix.ravel() for name, matrix in matrices.items()}
        )
