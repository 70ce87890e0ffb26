"""Validation, parsing and schema inference for raw CSV lines (see ``SCHEMAS["csv_lines"]``).

No step collects all lines of a file or folder into one group, so a huge file does not cause skew.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablearn.functions.csv import (
    count_fields,
    is_blank,
    is_valid_record,
    split_fields,
    try_cast_field,
)
from tablearn.functions.sql import case_when, exprs, literal, quoted
from tablearn.plans.joins import lookup_join
from tablearn.plans.lineage import materialize

LINE_COLUMNS = ("line_id", "folder", "file_name", "line_no", "raw_line")

# Candidate types in inference order, each mapped to all types that can represent its values.
_COMPATIBLE_TYPES = {
    "int": ("int", "bigint", "double"),
    "bigint": ("bigint", "double"),
    "double": ("double",),
    "boolean": ("boolean",),
    "date": ("date",),
    "timestamp_ntz": ("timestamp_ntz",),
}
_TYPE_BITS = {
    data_type: 1 << position for position, data_type in enumerate(_COMPATIBLE_TYPES)
}


def matches_file_pattern(pattern: str) -> str:
    """Build a SQL predicate matching the whole ``file_name`` to a pattern with ``*`` wildcards."""
    escaped = re.sub("([%_!])", r"!\1", pattern)
    return f"file_name LIKE {literal(escaped.replace('*', '%'))} ESCAPE '!'"


def parse_lines(
    lines: DataFrame, schema: Mapping[str, str], required: Collection[str] = ()
) -> DataFrame:
    """Parse fields into the schema's columns by position and add a ``reason`` column.

    ``reason`` is null for a valid line and otherwise names the first failed check.
    """
    fields = {name: f"get(fields, {position})" for position, name in enumerate(schema)}
    cast_exprs = [
        f"{try_cast_field(fields[name], data_type)} AS {quoted(name)}"
        for name, data_type in schema.items()
    ]
    error_conditions = {
        "blank": is_blank("raw_line"),
        "quoting": "fields IS NULL",
        "too_few_fields": f"size(fields) < {len(schema)}",
        "too_many_fields": f"size(fields) > {len(schema)}",
        "repeated_header": f"raw_line = {literal(','.join(schema))}",
    }
    for name in schema:
        error_conditions[f"invalid_{name}"] = (
            f"{quoted(name)} IS NULL AND {fields[name]} != ''"
        )
        if name in required:
            error_conditions[f"missing_{name}"] = f"{quoted(name)} IS NULL"
    return (
        lines.selectExpr(*LINE_COLUMNS, f"{split_fields('raw_line')} AS fields")
        .selectExpr("*", *cast_exprs)
        .selectExpr(
            *LINE_COLUMNS,
            *map(quoted, schema),
            f"{_first_error_reason(error_conditions)} AS reason",
        )
    )


def get_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return ``line_id`` and the typed columns of the lines accepted by ``parse_lines``."""
    return parsed.where("reason IS NULL").drop(*LINE_COLUMNS[1:], "reason")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw lines rejected by ``parse_lines``, with their ``reason``."""
    return parsed.where("reason IS NOT NULL").select(*LINE_COLUMNS, "reason")


def check_against_headers(lines: DataFrame) -> DataFrame:
    """Return lines that do not conform to their file's header, with ``reason`` and ``n_fields``.

    A file redelivered under the same name is validated against the header of its first delivery.
    """
    headers = (
        lines.where("line_no = 1")
        .groupBy("folder", "file_name")
        .agg(*exprs("min_by(raw_line, line_id) AS header"))
        .selectExpr("*", f"{count_fields('header')} AS n_expected")
    )
    error_conditions = {
        "blank": is_blank("raw_line"),
        "no_header": "n_expected IS NULL",
        "quoting": "n_fields IS NULL",
        "repeated_header": "raw_line = header",
        "too_few_fields": "n_fields < n_expected",
        "too_many_fields": "n_fields > n_expected",
    }
    data_lines = lines.where("line_no > 1").selectExpr(
        "*", f"{count_fields('raw_line')} AS n_fields"
    )
    return (
        lookup_join(data_lines, materialize(headers), ["folder", "file_name"], "left")
        .selectExpr(
            *LINE_COLUMNS,
            f"{_first_error_reason(error_conditions)} AS reason",
            "n_fields",
        )
        .where("reason IS NOT NULL")
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer the column name and narrowest data type for each folder and header position.

    Each value maps to a bitmask of compatible types, and the masks are intersected per column.
    """
    headers = (
        lines.where(f"line_no = 1 AND {is_valid_record('raw_line')}")
        .groupBy("folder")
        .agg(*exprs("min_by(raw_line, line_id) AS header"))
        .selectExpr("*", f"{split_fields('header')} AS names")
        .transform(materialize)
    )
    data_lines = lines.where("line_no > 1").select("folder", "raw_line")
    type_mask_cases = {"value = ''": "NULL"} | {
        f"{try_cast_field('value', data_type)} IS NOT NULL": literal(
            sum(_TYPE_BITS[t] for t in compatible_types)
        )
        for data_type, compatible_types in _COMPATIBLE_TYPES.items()
    }
    column_stats = (
        lookup_join(data_lines, headers, ["folder"])
        .where("raw_line != header")
        .selectExpr(
            "folder", "size(names) AS width", f"{split_fields('raw_line')} AS fields"
        )
        .selectExpr(
            "folder",
            "posexplode(IF(size(fields) = width, fields, NULL)) AS (slot, value)",
        )
        .groupBy("folder", "slot")
        .agg(
            *exprs(
                "count_if(value != '') AS n_values",
                "count_if(value = '') AS n_empty",
                f"bit_and({case_when(type_mask_cases, otherwise='0')}) AS fits",
            )
        )
    )
    narrowest_type = case_when(
        {
            f"(fits & {bit}) != 0": literal(data_type.removesuffix("_ntz"))
            for data_type, bit in _TYPE_BITS.items()
        },
        otherwise="'string'",
    )
    return (
        headers.select("folder", F.posexplode("names").alias("slot", "column_name"))
        .join(column_stats, ["folder", "slot"], "left")
        .selectExpr(
            "folder",
            "slot + 1 AS position",
            "column_name",
            f"{narrowest_type} AS inferred_type",
            "coalesce(n_values, 0) AS n_values",
            "coalesce(n_empty, 0) AS n_empty",
        )
    )


def _first_error_reason(error_conditions: Mapping[str, str]) -> str:
    return case_when(
        {condition: literal(reason) for reason, condition in error_conditions.items()}
    )
