"""Aggregate metrics that return null when undefined, instead of an error or floating-point noise.

The optional ``copies`` argument is a SQL expression giving each row's frequency weight.
"""

from __future__ import annotations


def has_multiple_values(value: str) -> str:
    """Check for at least two distinct values. Unlike testing for variance > 0, this is exact."""
    return f"min({value}) < max({value})"


def mean(value: str, copies: str | None = None) -> str:
    """Compute the mean. When weighted by ``copies``, the value must not be null."""
    return f"(sum({value} * {copies}) / sum({copies}))" if copies else f"avg({value})"


def variance(value: str, copies: str | None = None) -> str:
    """Compute the population variance, which is exactly 0 for constant input.

    When weighting by ``copies``, centre large values first to avoid losing precision.
    """
    variance_expr = f"var_pop({value})"
    if copies:
        variance_expr = f"{mean(f'pow({value}, 2)', copies)} - pow({mean(f'double({value})', copies)}, 2)"
    return f"IF({has_multiple_values(value)}, {variance_expr}, 0)"


def sample_stddev(value: str) -> str:
    """Compute the sample standard deviation: null for one value, exactly 0 for constant input."""
    return f"stddev_samp({value}) * int({has_multiple_values(value)})"


def mean_squared_error(label: str, prediction: str, copies: str | None = None) -> str:
    """Compute the mean squared error, using doubles to avoid integer overflow."""
    return mean(f"pow(double({label}) - double({prediction}), 2)", copies)


def rmse(label: str, prediction: str, copies: str | None = None) -> str:
    """Compute the root mean squared error."""
    return f"sqrt({mean_squared_error(label, prediction, copies)})"


def r2(label: str, prediction: str, copies: str | None = None) -> str:
    """Compute R-squared (1 - SSE/SST) about the group's mean label; null for a constant label."""
    mse = mean_squared_error(label, prediction, copies)
    return f"(1 - try_divide({mse}, {variance(label, copies)}))"


def accuracy(label: str, prediction: str, copies: str | None = None) -> str:
    """Compute the fraction of correct predictions."""
    return mean(f"int({label} = {prediction})", copies)


def correlation(x: str, y: str) -> str:
    """Compute the Pearson correlation of two non-null expressions; null if either is constant."""
    stddev_product = f"stddev_pop({x}) * stddev_pop({y})"
    pearson_r = f"try_divide(covar_pop({x}, {y}), {stddev_product})"
    return (
        f"IF({has_multiple_values(x)} AND {has_multiple_values(y)}, {pearson_r}, NULL)"
    )
