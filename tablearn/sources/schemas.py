"""Input table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

SCHEMAS: dict[str, dict[str, str]] = {
    "course_views": {
        "user_id": "bigint",
        "course_id": "bigint",
        "proportion_watched": "double",
        "viewed_at": "timestamp_ntz",
    },
    "course_requests": {"user_id": "bigint", "course_id": "bigint"},
    "courses": {"course_id": "bigint", "title": "string"},
    "chapter_views": {
        "user_id": "bigint",
        "observation_date": "date",
        "is_cancelled": "boolean",
        "payment_method_type": "string",
        "country": "string",
        "rebill_period_in_months": "int",
        "first_sub": "int",
        "age": "int",
        "all_time_views": "int",
        "last_month_views": "int",
        "next_month_views": "int",
    },
    "free_trials": {
        "trial_id": "bigint",
        "country": "string",
        "rebill_period": "int",
        "payments_made": "int",
        "chapter_access_count": "int",
        "seconds_watched": "int",
    },
    "country_groups": {"country": "string", "country_group": "string"},
    "house_sales": {
        "house_id": "bigint",
        "sale_date": "date",
        "price": "double",
        "bedrooms": "int",
        "bathrooms": "double",
        "sqft_living": "int",
        "sqft_lot": "int",
        "floors": "double",
        "waterfront": "int",
        "view_score": "int",
        "condition_score": "int",
        "grade": "int",
        "sqft_above": "int",
        "sqft_basement": "int",
        "yr_built": "int",
        "yr_renovated": "int",
        "zipcode": "int",
        "latitude": "double",
        "longitude": "double",
        "sqft_living15": "int",
        "sqft_lot15": "int",
    },
    "gym_results": {
        "competitor_id": "bigint",
        "gender": "string",
        "age": "int",
        "height": "int",
        "weight": "int",
        "no_of_reps": "int",
    },
    "csv_lines": {
        "line_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "line_no": "int",
        "raw_line": "string",
    },
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>", "label": "int"},
}

# Name of the column that flags rows from malformed CSV lines.
MALFORMED = "malformed"

# Additional source types accepted for each declared type.
_COMPATIBLE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "bigint", "float", "decimal"},
    "date": {"timestamp", "timestamp_ntz"},
    "timestamp_ntz": {"timestamp", "date"},
    "array<double>": {"array<float>"},
}


class InvalidInput(ValueError):
    """Raised when an input table is invalid, e.g. a column is missing or has the wrong type."""


class MissingTableError(InvalidInput):
    """Raised when an input table cannot be found."""


def enforce_schema(
    df: DataFrame, table: str, schema: Mapping[str, str] | None = None
) -> DataFrame:
    """Select the table's columns in schema order and cast them to their declared types.

    Raises ``InvalidInput`` listing every missing or incompatible column. Pass ``schema`` for a
    table that is not defined in ``SCHEMAS``.
    """
    expected = schema or SCHEMAS[table]
    actual = dict(df.dtypes)
    if list(actual.items()) == list(expected.items()):
        return df
    errors = []
    for name, data_type in expected.items():
        if name not in actual:
            errors.append(f"column {name} is missing")
        elif not _is_compatible_type(actual[name], data_type):
            errors.append(f"column {name} is {actual[name]}, not {data_type}")
    if errors:
        raise InvalidInput(f"{table}: {'; '.join(errors)}")
    casts = [
        f"CAST({name} AS {data_type}) AS {name}" for name, data_type in expected.items()
    ]
    return df.selectExpr(*casts)


def _is_compatible_type(actual: str, expected: str) -> bool:
    base_type = actual.partition("(")[0]
    return base_type in {expected, "void", *_COMPATIBLE_TYPES.get(expected, ())}
