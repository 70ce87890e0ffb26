"""Column-level data profiling. Each profile reads a column once and shuffles only aggregates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from tablearn.functions.metrics import sample_stddev, has_multiple_values
from tablearn.functions.sql import array_of, literal, quoted
from tablearn.functions.values import finite_or_null, is_finite

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
# Aggregating more columns than this at once exceeds the limits of whole-stage codegen.
COLUMNS_PER_SCAN = 7


def summarize(df: DataFrame) -> DataFrame:
    """Compute the count, mean, sample stddev, min and max of every numeric and string column.

    Min and max are returned as strings. Nulls, NaN and infinite values are skipped. String columns
    have a null mean and stddev.
    """

    def build_metrics(column: str, data_type: DataType) -> dict[str, str]:
        value = _null_if_non_finite(column, data_type)
        is_numeric = isinstance(data_type, NumericType)
        return {
            "n_values": f"count({value})",
            "mean": f"double(avg({value}))" if is_numeric else "double(NULL)",
            "stddev": sample_stddev(value) if is_numeric else "double(NULL)",
            "min_value": f"string(min({value}))",
            "max_value": f"string(max({value}))",
        }

    columns = [
        f.name for f in df.schema if isinstance(f.dataType, (NumericType, StringType))
    ]
    return _aggregate_per_column(df, columns, build_metrics)


def count_quality_issues(df: DataFrame) -> DataFrame:
    """Count the values per column that could break or distort a fit, and flag constant columns."""

    def build_metrics(column: str, data_type: DataType) -> dict[str, str]:
        def count_if(condition: str, *types: type) -> str:
            return f"count_if({condition})" if isinstance(data_type, types) else "0L"

        value = _null_if_non_finite(column, data_type)
        # String min/max values are copied for every row, so compare hashes instead.
        comparison_key = (
            _hash_or_null(value) if isinstance(data_type, StringType) else value
        )
        return {
            "n_rows": "count(1)",
            "n_null": f"count(1) - count({column})",
            "n_not_finite": count_if(f"NOT {is_finite(column)}", DoubleType, FloatType),
            "n_negative": count_if(f"{value} < 0", NumericType),
            "n_zero": count_if(f"{column} = 0", NumericType),
            "n_blank": count_if(f"trim({column}) = ''", StringType),
            "is_constant": f"({has_multiple_values(comparison_key)}) IS NOT TRUE",
        }

    return _aggregate_per_column(df, df.columns, build_metrics)


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return the exact count and approximate distinct count of valid values in each column."""

    def build_metrics(column: str, data_type: DataType) -> dict[str, str]:
        value = _null_if_non_finite(column, data_type)
        # HLL sketches support only a few types and skip empty strings, so hash the values first.
        sketch = f"hll_sketch_agg({_hash_or_null(value)}, {SKETCH_BITS})"
        return {
            "n_values": f"count({value})",
            "n_distinct": f"least(hll_sketch_estimate({sketch}), count({value}))",
        }

    return _aggregate_per_column(df, df.columns, build_metrics)


def approx_quantiles(value: str, probabilities: Sequence[float]) -> str:
    """Build a bounded-memory approximate quantile aggregate whose results occur in the data."""
    return f"percentile_approx({value}, {array_of(map(literal, probabilities))}, {QUANTILE_ACCURACY})"


def compute_bin_edges(df: DataFrame, columns: Sequence[str], n_bins: int) -> DataFrame:
    """Return equal-frequency bin edges as ``cut`` and ``value``. Columns must share one type."""
    probabilities = [cut / n_bins for cut in range(1, n_bins)]

    def build_metrics(column: str, _: DataType) -> dict[str, str]:
        return {
            "n_values": f"count({column})",
            "cuts": approx_quantiles(column, probabilities),
        }

    return (
        _aggregate_per_column(df, columns, build_metrics)
        .selectExpr("column_name", "n_values", "posexplode(cuts) AS (position, value)")
        .selectExpr("column_name", "position + 1 AS cut", "n_values", "value")
    )


def _null_if_non_finite(column: str, data_type: DataType) -> str:
    return (
        finite_or_null(column)
        if isinstance(data_type, (DoubleType, FloatType))
        else column
    )


def _hash_or_null(value: str) -> str:
    return f"IF({value} IS NULL, NULL, xxhash64({value}))"


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    metrics_fn: Callable[[str, DataType], dict[str, str]],
) -> DataFrame:
    """Return one row of metrics per column.

    Columns are aggregated in small groups. Strings are grouped separately because their min/max
    cannot use codegen. On Parquet this reads no more than one wide aggregation and is much faster.
    """

    def build_struct(name: str) -> str:
        fields = {"column_name": literal(name)} | metrics_fn(
            quoted(name), df.schema[name].dataType
        )
        arguments = ", ".join(
            f"{literal(key)}, {value}" for key, value in fields.items()
        )
        return f"named_struct({arguments})"

    string_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, StringType)
    ]
    other_cols = [name for name in columns if name not in string_cols]
    groups = [
        *batched(other_cols, COLUMNS_PER_SCAN),
        *batched(string_cols, COLUMNS_PER_SCAN),
    ]
    profiles = [
        df.selectExpr(f"inline({array_of(map(build_struct, group))})")
        for group in groups
    ]
    return reduce(DataFrame.union, profiles)
