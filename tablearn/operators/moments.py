"""Means and covariances of encoded features, computed in one aggregation without encoding rows.

A cell is a group of rows with the same category values, so its one-hot indicators are constant.
The per-cell moments of the numeric columns therefore determine the covariance of the full feature
vector, and hence every least-squares fit and its error on any union of cells.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablearn.functions.metrics import has_multiple_values
from tablearn.functions.sql import array_of, exprs, literal, quoted
from tablearn.operators.features import FeatureLayout
from tablearn.plans.batches import to_matrix
from tablearn.plans.bounded import collect_bounded

# The cell count is bounded by the product of the category and part cardinalities, at any row count.
MAX_CELLS = 250_000
# Sums of products lose precision when a column's mean is many standard deviations from zero. Above
# this threshold, the table is aggregated a second time with mean-centred columns.
MAX_DEVIATIONS_FROM_ZERO = 100


@dataclass(frozen=True)
class Moments:
    """Population moments of a layout's terms, followed by the label.

    The covariances of a constant variable are exactly 0.
    """

    n_rows: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def from_record(cls, record: Mapping) -> Moments:
        """Build moments from one result row of ``moment_aggregates``."""
        mean = np.array(record["mean"])
        covariance = from_upper_triangle(np.array(record["covariance"]), len(mean))
        return cls(record["n_rows"], mean, covariance)

    @property
    def deviation(self) -> np.ndarray:
        """Population standard deviations."""
        return np.sqrt(np.diag(self.covariance).clip(min=0))

    @property
    def correlation(self) -> np.ndarray:
        """Pearson correlations; NaN where either variable is constant."""
        stddev = np.where(self.deviation > 0, self.deviation, np.nan)
        return (self.covariance / np.outer(stddev, stddev)).clip(-1, 1)


def moment_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build single-pass aggregates for ``n_rows``, ``mean`` and ``covariance``.

    Intended for a small number of columns, which must not contain nulls.
    """
    values = [f"double({quoted(column)})" for column in columns]
    means = [
        f"IF({has_multiple_values(value)}, avg({value}), coalesce(min({value}), 0))"
        for value in values
    ]
    covariances = [
        f"IF({has_multiple_values(a)} AND {has_multiple_values(b)}, covar_pop({a}, {b}), 0)"
        for a, b in combinations_with_replacement(values, 2)
    ]
    return exprs(
        "count(1) AS n_rows",
        f"{array_of(means)} AS mean",
        f"{array_of(covariances)} AS covariance",
    )


def _cell_aggregates(columns: Sequence[str], copies: str | None) -> list[Column]:
    """Build the per-cell aggregates, with ``copies`` as an optional frequency weight column.

    Uses plain sums, like MLlib's own solver. Beyond five columns, ``moment_aggregates`` needs more
    aggregation buffers than codegen allows and is several times slower.
    """
    values = [f"double({quoted(column)})" for column in columns]
    products = [f"{a} * {b}" for a, b in combinations_with_replacement(values, 2)]
    weight_suffix = f" * {copies}" if copies else ""
    return exprs(
        f"sum({copies}) AS n_rows" if copies else "count(1) AS n_rows",
        f"{array_of(f'sum({value}{weight_suffix})' for value in values)} AS sums",
        f"{array_of(f'sum({product}{weight_suffix})' for product in products)} AS products",
        f"{array_of(f'min({value})' for value in values)} AS low",
        f"{array_of(f'max({value})' for value in values)} AS high",
    )


@dataclass(frozen=True)
class Cells:
    """Counts, sums and min/max values for each combination of ``part`` and category values.

    ``columns`` lists the numeric features followed by the label. ``origin`` is the offset
    subtracted from them before aggregation.
    """

    table: pa.Table
    columns: Sequence[str]
    origin: np.ndarray | float = 0.0

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        categories: Sequence[str],
        copies: str | None = None,
        far_from_zero: Collection[str] = (),
    ) -> Cells:
        """Aggregate ``df`` into cells. Requires a ``part`` column and no nulls in ``columns``.

        Columns known to be ``far_from_zero`` are shifted by one of their own values up front,
        which avoids the second scan.
        """

        def aggregate_shifted(origin: np.ndarray) -> Cells:
            offsets = zip(columns, origin.tolist())
            shifts = {
                c: F.expr(f"{quoted(c)} - {literal(offset)}")
                for c, offset in offsets
                if offset
            }
            keys = ["part", *map(quoted, categories)]
            cells_df = (
                df.withColumns(shifts)
                .groupBy(*keys)
                .agg(*_cell_aggregates(columns, copies))
            )
            casts = {name: F.expr(f"string({quoted(name)})") for name in categories}
            table = collect_bounded(
                cells_df.withColumns(casts), MAX_CELLS, "category combinations"
            )
            return cls(table, columns, origin)

        origin = np.zeros(len(columns))
        if far_from_zero and (
            first_row := df.select(*map(quoted, far_from_zero)).first()
        ):
            origin[[columns.index(name) for name in far_from_zero]] = first_row
        cells = aggregate_shifted(origin)
        new_origin = cells._better_origin()
        return cells if new_origin is None else aggregate_shifted(new_origin)

    def sizes(self, column: str) -> dict:
        """Return the row count for each non-null value of ``part`` or a categorical column."""
        sums = self.table.group_by(column).aggregate([("n_rows", "sum")]).drop_null()
        return dict(zip(sums[column].to_pylist(), sums["n_rows_sum"].to_pylist()))

    def value_counts(self, categories: Sequence[str]) -> Iterator[tuple[str, str, int]]:
        """Yield (column, value, row count) for every category value."""
        for column in categories:
            for value, n_rows in self.sizes(column).items():
                yield column, value, n_rows

    def where(self, column: str, values: Collection) -> Cells:
        """Filter to the cells whose ``column`` (``part`` or a category) is in ``values``."""
        value_set = pa.array(list(values), self.table[column].type)
        return replace(
            self, table=self.table.filter(pc.is_in(self.table[column], value_set))
        )

    def pool(self, layout: FeatureLayout) -> Moments:
        """Compute the pooled moments of all cells, as if their rows had been encoded.

        The layout may omit any of the aggregated numeric or categorical features.
        """
        n_dense = len(self.columns)
        n_slots = sum(layout.block_sizes.values())
        indices = [self.columns.index(name) for name in layout.numbers]
        indices += [*range(n_dense, n_dense + n_slots), n_dense - 1]
        counts = self.table["n_rows"].to_numpy()
        n_rows = int(counts.sum())
        if not n_rows:
            return Moments(
                0, np.zeros(len(indices)), np.zeros((len(indices), len(indices)))
            )

        sums = to_matrix(self.table["sums"])
        products = to_matrix(self.table["products"])
        gram = weighted_gram(
            sums.T / counts, self._slots(layout, n_slots), counts, n_slots
        )
        gram[:n_dense, :n_dense] = from_upper_triangle(products.sum(axis=0), n_dense)
        slot_counts = np.diag(gram)[n_dense:]
        mean = np.concatenate([sums.sum(axis=0), slot_counts]) / n_rows
        covariance = gram / n_rows - np.outer(mean, mean)

        low, high = self._extremes()
        has_variance = np.concatenate(
            [low < high, (slot_counts > 0) & (slot_counts < n_rows)]
        )
        covariance = np.where(np.outer(has_variance, has_variance), covariance, 0.0)
        mean[:n_dense] = self.origin + mean[:n_dense].clip(low, high)
        return Moments(n_rows, mean[indices], covariance[np.ix_(indices, indices)])

    def _better_origin(self) -> np.ndarray | None:
        """Return the means if any column needs recentring to preserve precision, else None."""
        if not self.table.num_rows:
            return None
        moments = self.pool(FeatureLayout(tuple(self.columns[:-1])))
        low, high = self._extremes()
        is_far = (
            np.abs(moments.mean - self.origin)
            > MAX_DEVIATIONS_FROM_ZERO * moments.deviation
        )
        return moments.mean if np.any(is_far & (low < high)) else None

    def _extremes(self) -> tuple[np.ndarray, np.ndarray]:
        return to_matrix(self.table["low"]).min(axis=0), to_matrix(
            self.table["high"]
        ).max(axis=0)

    def _slots(self, layout: FeatureLayout, n_slots: int) -> list[np.ndarray]:
        """Return each cell's one-hot index per categorical column, or ``n_slots`` for none."""
        slots, offset = [], 0
        for column, size in layout.block_sizes.items():
            values = pa.array(layout.categories[column][:size], self.table[column].type)
            index = pc.index_in(self.table[column], values).fill_null(n_slots - offset)
            slots.append(index.to_numpy().astype(np.int64) + offset)
            offset += size
        return slots


def weighted_gram(
    dense: np.ndarray, slots: Sequence[np.ndarray], weights: np.ndarray, n_slots: int
) -> np.ndarray:
    """Compute the weighted Gram matrix of dense features and one-hot indicators.

    ``dense`` has one row per variable. ``slots`` holds each observation's one-hot index per
    categorical column, or ``n_slots`` for none. The cost per observation does not depend on
    ``n_slots``.
    """
    n_dense, width = len(dense), n_slots + 1
    gram = np.zeros((n_dense + width, n_dense + width))
    weighted = dense * weights
    gram[:n_dense, :n_dense] = weighted @ dense.T
    for i, slot in enumerate(slots):
        gram[:n_dense, n_dense:] += [
            np.bincount(slot, values, width) for values in weighted
        ]
        for other_slot in slots[i:]:
            cooccurrence = np.bincount(
                slot * width + other_slot, weights, width * width
            )
            gram[n_dense:, n_dense:] += cooccurrence.reshape(width, width)
    upper = np.triu(gram[:-1, :-1])
    return upper + np.triu(upper, 1).T


def from_upper_triangle(entries: np.ndarray, size: int) -> np.ndarray:
    """Build symmetric matrices from upper triangles packed in row-major order on the last axis."""
    positions = np.empty((size, size), dtype=np.intp)
    rows, columns = np.triu_indices(size)
    positions[rows, columns] = positions[columns, rows] = np.arange(len(rows))
    return np.ascontiguousarray(entries).take(positions, axis=-1)
