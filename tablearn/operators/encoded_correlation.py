"""Pearson correlations of numeric columns and category indicators, without one-hot encoding rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablearn.functions.metrics import has_multiple_values
from tablearn.functions.sql import exprs, literal, nullable_double, quoted, stack
from tablearn.operators.features import FeatureLayout
from tablearn.operators.moments import Cells
from tablearn.plans.bounded import TooLarge
from tablearn.plans.lineage import materialize
from tablearn.plans.ordering import with_row_number

log = logging.getLogger(__name__)

# Maximum number of variables for which the correlation matrix is computed on the driver.
MAX_MATRIX_VARIABLES = 1000
PAIRS_PER_TASK = 250_000


def compute_encoded_correlations(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Return the ``correlation`` of each variable pair, or null if either variable is constant.

    Expects rows without nulls. The variables are the numeric columns plus one indicator per category
    value, named like ``country=US``. ``variable_a`` sorts before ``variable_b`` by code point.
    """
    try:
        return _correlate_from_cells(df, numeric_cols, categorical_cols)
    except TooLarge as exc:
        log.info("correlating by joins: %s", exc)
        return _correlate_by_joins(df, numeric_cols, categorical_cols)


def _correlate_from_cells(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    cells = Cells.measure(
        df.selectExpr("*", "0 AS part"), numeric_cols, categorical_cols
    )
    layout = FeatureLayout.from_counts(
        numeric_cols[:-1], categorical_cols, cells.value_counts(categorical_cols)
    )
    names = pa.array([*(term.name for term in layout.terms), numeric_cols[-1]])
    if len(names) > MAX_MATRIX_VARIABLES:
        raise TooLarge(f"more than {MAX_MATRIX_VARIABLES:,} variables")
    name_order = np.argsort(names.to_numpy(zero_copy_only=False))
    a, b = (name_order[indices] for indices in np.triu_indices(len(names), 1))
    pairs = {
        "variable_a": names.take(a),
        "variable_b": names.take(b),
        "correlation": pa.array(cells.pool(layout).correlation[a, b], from_pandas=True),
    }
    return df.sparkSession.createDataFrame(pa.table(pairs))


def _correlate_by_joins(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Correlate any number of variables using joins. Each row sets only one variable per column."""
    n_rows, *means = df.selectExpr(
        "count(1)", *(f"avg({quoted(n)})" for n in numeric_cols)
    ).first()
    variable_exprs = [
        (literal(name), f"({quoted(name)} - {nullable_double(mean)})")
        for name, mean in zip(numeric_cols, means)
    ]
    variable_exprs += [
        (f"concat({literal(f'{name}=')}, {quoted(name)})", "1D")
        for name in categorical_cols
    ]

    norm = f"sqrt(sum(x * x) - pow(sum(x), 2) / {n_rows})"
    norm = (
        f"IF({has_multiple_values('x')} OR count(1) < {n_rows}, {norm}, NULL) AS norm"
    )
    variables = (
        df.selectExpr(f"{stack(variable_exprs)} AS (variable, x)")
        .groupBy("variable")
        .agg(*exprs("sum(x) AS total", norm))
    )
    pair_exprs = [
        (f"least({a}, {b})", f"greatest({a}, {b})", f"{x} * {y}")
        for (a, x), (b, y) in combinations(variable_exprs, 2)
    ]
    products = (
        df.selectExpr(f"{stack(pair_exprs)} AS (variable_a, variable_b, product)")
        .groupBy("variable_a", "variable_b")
        .agg(*exprs("sum(product) AS product"))
    )
    centred_product = f"coalesce(product, 0) - total_a * total_b / {n_rows}"
    correlation = f"try_divide({centred_product}, norm_a * norm_b) AS correlation"
    return (
        _build_variable_pairs(variables)
        .join(products, ["variable_a", "variable_b"], "left")
        .selectExpr("variable_a", "variable_b", correlation)
    )


def _build_variable_pairs(variables: DataFrame) -> DataFrame:
    """Return one row per variable pair, with ``variable_a`` sorting before ``variable_b``."""
    numbered = materialize(with_row_number(variables, "position", ["variable"]))
    max_position = numbered.count() - 1
    a, b = (
        numbered.toDF(*(f"{name}_{side}" for name in numbered.columns)) for side in "ab"
    )
    later_positions = f"explode(sequence(position_a + 1, {max_position})) AS position_b"
    # Repartition before exploding: the input is small, so Spark would build all pairs in one task.
    repartitioned = a.where(f"position_a < {max_position}").repartition(
        max_position**2 // 2 // PAIRS_PER_TASK + 1
    )
    return repartitioned.selectExpr("*", later_positions).join(b, "position_b")
