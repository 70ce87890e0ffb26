"""Scalar expressions for cleaning and labelling values. None of them raises on any input."""

from __future__ import annotations


def is_finite(value: str) -> str:
    """Check whether the value is finite: false for NaN and +/-Infinity, null for null."""
    return f"abs({value}) < double('Infinity')"


def finite_or_null(value: str) -> str:
    """Replace NaN and +/-Infinity with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def zero_if_null(value: str) -> str:
    """Replace null with 0, leaving NaN unchanged."""
    return f"coalesce({value}, 0)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning null when the denominator is 0."""
    return f"try_divide({numerator}, {denominator})"


def label_at_least(value: str, threshold: int) -> str:
    """Label values at or above the threshold as 1 and all others, including null, as 0."""
    return f"IF({value} >= {threshold}, 1, 0)"


def label_not_positive(value: str) -> str:
    """Label positive values as 0 and all others, including null, as 1."""
    return f"IF({value} > 0, 0, 1)"


def predicted(probability: str) -> str:
    """Convert a positive-class probability to a predicted label: 1 if above 0.5, else 0."""
    return f"int({probability} > 0.5D)"
