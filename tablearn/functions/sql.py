"""Helpers for safely embedding identifiers and Python values in Spark SQL strings."""

from __future__ import annotations

import datetime
import math
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

_PLAIN_TEXT = re.compile(r"[\w .=-]*", re.ASCII)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | int | bool | datetime.date | None) -> str:
    """Format a Python value as a SQL literal.

    Strings with special characters are hex-encoded, so escape settings and variable substitution
    cannot affect them.
    """
    if value is None:
        return "NULL"
    if isinstance(value, str):
        if _PLAIN_TEXT.fullmatch(value):
            return f"'{value}'"
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, datetime.date):
        return f"DATE'{value.isoformat()}'"
    return str(value)


def nullable_double(value: float | None) -> str:
    """Build a literal that is typed as a double even when the value is null."""
    return f"double({literal(value)})"


def array_of(elements: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(elements)})"


def stack(rows: Sequence[Sequence[str]]) -> str:
    """Build a ``stack`` generator that expands one row into the given rows of expressions."""
    return f"stack({len(rows)}, {', '.join(', '.join(row) for row in rows)})"


def case_when(branches: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a CASE expression that returns the value of the first matching condition."""
    cases = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches.items()
    )
    return f"CASE {cases} ELSE {otherwise} END" if branches else otherwise


def double_array(values: Iterable[float]) -> str:
    """Build a non-empty array of doubles from one string literal that Catalyst constant-folds."""
    text = ",".join(repr(float(value)) for value in values)
    return f"CAST(split('{text}', ',') AS ARRAY<DOUBLE>)"


def string_array(values: Iterable[str]) -> str:
    """Build an array that is typed as ``ARRAY<STRING>`` even when empty."""
    return f"CAST({array_of(map(literal, values))} AS ARRAY<STRING>)"


def is_in(expression: str, values: Iterable) -> str:
    """Build an IN predicate, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(literal(value) for value in values)
    return f"({expression}) IN ({in_list})" if in_list else "false"


def estimate_row_bytes(schema: StructType) -> str:
    """Estimate the size of a row's values in bytes."""
    field_sizes = (
        (
            "8"
            if isinstance(field.dataType, NumericType)
            else f"8 + coalesce(octet_length(string({quoted(field.name)})), 0)"
        )
        for field in schema
    )
    return " + ".join(["0L", *field_sizes])


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns for APIs that require them, such as ``agg``."""
    return [F.expr(expression) for expression in expressions]
