"""Strict RFC 4180 validation of individual CSV lines.

``from_csv`` is permissive: it accepts unclosed quotes and parses ``+7`` as a number. Deciding which
lines to quarantine requires the stricter rules below.
"""

from __future__ import annotations

# Quantifiers are possessive, so a line of any length is matched without backtracking or recursion.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# Accepted format for each type. The cast validates exact ranges and calendar dates, but failed
# casts are slow, so these patterns reject clearly out-of-range integers up front.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "int": "-?0*(?:[0-9]{1,9}|1[0-9]{9}|2[01][0-9]{8})",
    "bigint": "-?0*[0-9]{1,19}",
    "double": r"-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?",
    "boolean": "(?i:true|false)",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def is_blank(line: str) -> str:
    """Check whether the line is null or empty."""
    return f"({line} IS NULL OR {line} = '')"


def is_valid_record(line: str) -> str:
    """Check whether the line is a single non-empty, correctly quoted record."""
    has_valid_quoting = (
        f"""NOT contains({line}, '"') OR {line} RLIKE r'{_RECORD_PATTERN}'"""
    )
    return f"(NOT {is_blank(line)} AND ({has_valid_quoting}))"


def count_fields(line: str) -> str:
    """Count the fields, including empty ones; null if the line is not a valid record."""
    without_quoted_text = f"""IF(contains({line}, '"'), regexp_replace({line}, r'"[^"]*+"', ''), {line})"""
    return f"IF({is_valid_record(line)}, size(split({without_quoted_text}, ',', -1)), NULL)"


def split_fields(line: str) -> str:
    """Split the line into unquoted, untrimmed fields; null if it is not a valid record."""
    raw_fields = f"regexp_extract_all(concat({line}, ','), r'({_FIELD_PATTERN}),', 1)"
    unquoted = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    return f"""
        CASE WHEN NOT {is_valid_record(line)} THEN NULL
             WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
             ELSE transform({raw_fields}, field -> IF(startswith(field, '"'), {unquoted}, field))
        END"""


def try_cast_field(field: str, data_type: str) -> str:
    """Cast the field to ``data_type``; null if it is empty or invalid for that type."""
    if data_type == "string":
        return f"IF({field} = '', NULL, {field})"
    has_valid_format = rf"{field} RLIKE r'\A{_TYPE_PATTERNS[data_type]}\z'"
    return f"IF({has_valid_format}, try_cast({field} AS {data_type}), NULL)"
