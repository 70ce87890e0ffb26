"""CSV readers that return either a typed table or numbered raw lines for later validation."""

from __future__ import annotations

import fnmatch
import logging
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablearn.functions.csv import split_fields
from tablearn.functions.sql import exprs, literal
from tablearn.plans.joins import lookup_join
from tablearn.plans.lineage import materialize
from tablearn.plans.ordering import with_running_totals
from tablearn.sources.files import Location, escape_glob
from tablearn.sources.schemas import MALFORMED, SCHEMAS, InvalidInput

log = logging.getLogger(__name__)

# An ``if_absent`` expression that generates a unique ID for each row.
GENERATED_ID_EXPR = "monotonically_increasing_id()"

# Per-table overrides of the default "*.csv" file pattern.
_FILE_PATTERNS = {"chapter_views": "part-r-*.csv"}

# The property register's export uses abbreviated headers and compact dates.
_HEADER_ALIASES = {
    "house_sales": {
        "id": "house_id",
        "date": "sale_date",
        "view": "view_score",
        "condition": "condition_score",
        "lat": "latitude",
        "long": "longitude",
    }
}
_COMPACT_DATE = "^([0-9]{4})([0-9]{2})([0-9]{2})T[0-9]{6}"

# File names that Spark's readers silently skip.
_HIDDEN_FILE_GLOB = "[_.]*"


def file_pattern(table: str) -> str:
    """Return the glob pattern that matches the table's data files."""
    return _FILE_PATTERNS.get(table, "*.csv")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    **options: str,
) -> DataFrame:
    """Read a CSV file, directory or glob with headers. Without a schema, a scan infers types."""
    reader = spark.read.options(header=True, escape='"', enforceSchema=False, **options)
    return reader.csv(str(path), schema=schema, inferSchema=schema is None)


def read_csv_table(
    spark: SparkSession, path: str, table: str, if_absent: Mapping[str, str]
) -> DataFrame:
    """Read a CSV input table with inferred types, canonical column names and a ``MALFORMED`` flag.

    Header matching ignores case and underscores, so ``NoOfReps`` maps to ``no_of_reps``. Each
    column takes the type of the majority of its values. A line is flagged as malformed, and all its
    values set to null, if it has invalid quoting, the wrong number of fields or a value that cannot
    be cast to its column's type. ``if_absent`` provides default expressions for optional columns.
    """
    if (folder := Location(spark, path)).is_folder():
        _reject_hidden_files(
            folder, fnmatch.filter(folder.find(_HIDDEN_FILE_GLOB), file_pattern(table))
        )
        path = f"{escape_glob(path)}/{file_pattern(table)}"
    header = spark.read.csv(path, header=True, escape='"').columns
    known_headers = {
        _plain(name): name for name in SCHEMAS[table]
    } | _HEADER_ALIASES.get(table, {})
    header_names = {
        i: name for i, name in enumerate(map(_plain, header)) if name in known_headers
    }
    fields = {
        known_headers[name]: f"nullif(fields[{i}], '')"
        for i, name in header_names.items()
    }
    lines = _split_lines(spark, path, len(header), header_names)
    cast_exprs = _infer_cast_exprs(lines, table, fields)
    is_valid = _is_well_formed(fields, cast_exprs)
    df = lines.where("NOT is_header").selectExpr("*", f"{is_valid} AS is_sound")
    df = df.selectExpr(
        *(f"IF(is_sound, {expr}, NULL) AS {name}" for name, expr in cast_exprs.items()),
        f"NOT is_sound AS {MALFORMED}",
    )
    defaults = {name: expr for name, expr in if_absent.items() if name not in fields}
    df = df.withColumns({name: F.expr(expr) for name, expr in defaults.items()})
    # Generated IDs depend on the input splits, which can change as executors are added or removed.
    return materialize(df) if GENERATED_ID_EXPR in defaults.values() else df


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory recursively as a ``csv_lines`` table.

    A file's parent directory identifies its feed. ``line_id`` increases in delivery order: by
    modification time, then path, then line number. Lines are numbered from the line counts of the
    preceding blocks, so large files are still read in parallel. Raises ``InvalidInput``
    listing any hidden CSV files that Spark would skip.
    """
    folder = Location(spark, path)
    _reject_hidden_files(folder, _find_hidden_csv_files(folder))
    raw_df = spark.read.option("recursiveFileLookup", True).text(str(path))
    lines = materialize(
        raw_df.selectExpr(
            "_metadata.file_modification_time AS delivered_at",
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS serial",
            "value AS raw_line",
        )
    )
    blocks = lines.groupBy("delivered_at", "path", "block").agg(
        *exprs("count(1) AS n_lines", "max(serial) AS last_serial")
    )
    offsets = (
        with_running_totals(blocks, ["n_lines"], ["delivered_at", "path", "block"])
        .withColumn(
            "in_file",
            F.sum("n_lines").over(Window.partitionBy("path").orderBy("block")),
        )
        .withColumn(
            "steps", F.expr("split(url_decode(replace(path, '+', '%2B')), '/')")
        )
        .selectExpr(
            "path",
            "block",
            "element_at(steps, -2) AS folder",
            "element_at(steps, -1) AS file_name",
            "running_n_lines - last_serial AS to_line_id",
            "in_file - last_serial AS to_line_no",
        )
    )
    return lookup_join(lines, materialize(offsets), ["path", "block"]).selectExpr(
        "serial + to_line_id AS line_id",
        "folder",
        "file_name",
        "int(serial + to_line_no) AS line_no",
        "raw_line",
    )


def _plain(header: str) -> str:
    return header.replace("_", "").lower()


def _split_lines(
    spark: SparkSession, path: str, n_fields: int, header_names: Mapping[int, str]
) -> DataFrame:
    """Parse non-blank lines into ``file``, ``is_header`` and ``fields`` (null if malformed)."""
    lines = spark.read.text(path).where("trim(value) != ''")
    # Wrap the split in a generator so it runs once per line, however many filters use the fields.
    split_expr = f"explode(array({split_fields('value')})) AS parts"
    is_complete = f"array_size(parts) <=> {n_fields}"
    header_checks = (
        f"lower(replace(parts[{i}], '_')) = {literal(name)}"
        for i, name in header_names.items()
    )
    return lines.selectExpr("_metadata.file_path AS file", split_expr).selectExpr(
        "file",
        f"{' AND '.join([is_complete, *header_checks])} AS is_header",
        f"IF({is_complete}, parts, NULL) AS fields",
    )


def _infer_cast_exprs(
    lines: DataFrame, table: str, fields: Mapping[str, str]
) -> dict[str, str]:
    """Build a cast per field to the first type that fits most values: declared, double, string."""
    declared_casts = {
        name: _try_cast_field(field, SCHEMAS[table][name])
        for name, field in fields.items()
    }
    file_stats = lines.groupBy("file").agg(
        *exprs(
            "bool_or(is_header) AS has_header",
            f"count_if(NOT is_header AND NOT {_is_well_formed(fields, declared_casts)}) AS {MALFORMED}",
            *(
                f"{_cast_success_margin(declared_casts[name], field)} AS {name}"
                for name, field in fields.items()
            ),
        )
    )
    headerless_file, n_malformed, *margins = file_stats.selectExpr(
        "min(IF(has_header, NULL, file))",
        *(f"sum({name})" for name in (MALFORMED, *fields)),
    ).first()
    if headerless_file:
        raise InvalidInput(
            f"{table}: {headerless_file} does not have the header of the other files"
        )
    if n_malformed:
        log.warning("%s: %d lines are malformed", table, n_malformed)

    def infer_fallback_cast(field: str) -> str:
        as_double = _try_cast_field(field, "double")
        return (
            as_double
            if lines.selectExpr(_cast_success_margin(as_double, field)).first()[0] > 0
            else field
        )

    return {
        name: (
            declared_casts[name]
            if margin is None or margin > 0
            else infer_fallback_cast(field)
        )
        for (name, field), margin in zip(fields.items(), margins)
    }


def _cast_success_margin(cast_expr: str, field: str) -> str:
    """Build SQL counting successful minus failed casts of non-empty fields (null if none exist)."""
    return f"sum(IF({cast_expr} IS NULL, -1, 1)) FILTER (WHERE NOT is_header AND {field} IS NOT NULL)"


def _is_well_formed(fields: Mapping[str, str], cast_exprs: Mapping[str, str]) -> str:
    checks = (
        f"({field} IS NULL OR {cast_exprs[name]} IS NOT NULL)"
        for name, field in fields.items()
    )
    return f"({' AND '.join(['fields IS NOT NULL', *checks])})"


def _try_cast_field(field: str, data_type: str) -> str:
    """Build a SQL cast that returns null on failure. Integer types accept values like ``3.0``."""
    cast_expr = f"try_cast({field} AS {data_type})"
    if data_type in ("int", "bigint"):
        as_decimal = f"try_cast({field} AS DECIMAL(38, 18))"
        return f"coalesce({cast_expr}, IF({as_decimal} % 1 = 0, try_cast({as_decimal} AS {data_type}), NULL))"
    if data_type == "date":
        return (
            f"try_cast(regexp_replace({field}, '{_COMPACT_DATE}', '$1-$2-$3') AS DATE)"
        )
    return cast_expr


def _find_hidden_csv_files(folder: Location) -> Iterator[str]:
    """Yield CSV files at any depth that are hidden or are inside a hidden directory."""
    segments = ["*"]
    while folder.is_folder() and folder.holds("/".join(segments)):
        for i in range(len(segments)):
            hidden_segments = [*segments[:i], _HIDDEN_FILE_GLOB, *segments[i + 1 :]]
            yield from folder.find("/".join(hidden_segments) + ".csv")
        segments.append("*")


def _reject_hidden_files(folder: Location, names: Iterable[str]) -> None:
    if file_list := ", ".join(sorted(set(names))):
        raise InvalidInput(
            f"{folder.path}: names that start with _ or . cannot be read: {file_list}"
        )
