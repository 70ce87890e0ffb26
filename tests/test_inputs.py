"""Tests for reading and validating inputs from Parquet and real CSV files."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pytest

from tablearn.jobs.deliveries.loading import house_sales_merge
from tablearn.jobs.gym.reps_regression import gym_reps_regression
from tablearn.jobs.inputs.checks import (
    FEATURE_TABLES,
    column_cardinality_estimates,
    model_input_validation,
)
from tablearn.sources.csv_files import read_csv, read_csv_lines
from tablearn.sources.schemas import SCHEMAS, InvalidInput
from tablearn.sources.stored import StoredTable
from tablearn.sources.tables import read_table
from tests.samples import csv_line, sale
from tests.support import assert_rows, frame


def test_validation_reports_missing_columns_and_type_mismatches(spark, awkward, tables):
    for name in (*FEATURE_TABLES[:-1], "course_views"):
        tables.add(name, awkward.arrow(name))
    gym_results = awkward.arrow("gym_results")
    invalid_table = gym_results.drop_columns(["age", "height"]).append_column(
        "age", gym_results["gender"]
    )
    tables.add("gym_results", invalid_table)
    expected_error = "column age is string, not int; column height is missing"
    with pytest.raises(InvalidInput, match=expected_error):
        model_input_validation(spark, tables.path)
    with pytest.raises(InvalidInput, match="courses: not found"):
        read_table(spark, tables.path, "courses")


def test_narrower_types_and_extra_columns_are_accepted(spark, tables):
    columns = {"title": ["a"], "note": [1], "course_id": pa.array([7], "int16")}
    tables.add("courses", pa.table(columns))
    assert dict(read_table(spark, tables.path, "courses").dtypes) == SCHEMAS["courses"]


def test_reads_stored_table_and_plain_parquet_directory(spark, awkward, output):
    merged_df = house_sales_merge(spark, awkward.path, output).drop("action")
    assert_rows(
        read_table(spark, {"house_sales": f"{output}/sales"}, "house_sales"), merged_df
    )
    merged_df.write.parquet(f"{output}/house_sales")
    assert_rows(read_table(spark, output, "house_sales"), merged_df)


def test_csv_headers_are_case_insensitive_and_empty_columns_cast_to_schema(
    spark, tables
):
    csv_text = 'CompetitorID,Gender,Age,Height,Weight,NoOfReps\n1,"a,""b""",23,,88,55\n'
    (tables.folder / "gym_results.csv").write_text(csv_text)
    df = read_table(spark, tables.path, "gym_results")
    assert dict(df.dtypes) == SCHEMAS["gym_results"]
    assert_rows(df, [(1, 'a,"b"', 23, None, 88, 55)])


def test_csv_values_are_cast_only_when_lossless(spark, tables):
    csv_path = tables.folder / "gym_results.csv"
    header = ",".join(SCHEMAS["gym_results"])
    csv_path.write_text(f"{header}\n1,01,23.0,170,88,55\n")
    assert_rows(
        read_table(spark, tables.path, "gym_results"), [(1, "01", 23, 170, 88, 55)]
    )
    csv_path.write_text(f"{header}\n1,01,23.0,170,88,55\n2,02,23.5,170,88,55\n")
    with pytest.raises(InvalidInput, match="column age is double, not int"):
        read_table(spark, tables.path, "gym_results")


def test_malformed_csv_lines_are_counted_and_do_not_affect_model(
    spark, tmp_path, output
):
    header = ",".join(SCHEMAS["gym_results"])
    lines = [
        f"{n},{'MF'[n % 2]},{20 + n % 9},{160 + n},{60 + n % 7},{n % 11}"
        for n in range(30)
    ]
    # These malformed lines are synthetic test data.
    malformed_lines = [
        "90,M,30,1,80,75,50",
        "91,M,30,180",
        '92,"M,30,180,75,50',
        '93,M,30,180,75,"50',
    ]
    malformed_lines += ["94,M,thirty,180,75,50", "95,M,30.5,180,75,50"]
    (tmp_path / "clean.csv").write_text("\n".join([header, *lines]))
    (tmp_path / "dirty.csv").write_text(
        "\n".join([header, *malformed_lines, "", header, *lines, "96,,,,,"])
    )
    expected = gym_reps_regression(spark, {"gym_results": tmp_path / "clean.csv"})
    dirty_inputs = {"gym_results": tmp_path / "dirty.csv"}
    assert_rows(gym_reps_regression(spark, dirty_inputs, output), expected)
    counts = StoredTable(spark, f"{output}/row_counts").read()
    assert_rows(counts, [(None, 30), ("malformed", 6), ("gender", 1)])
    assert read_table(spark, dirty_inputs, "gym_results").count() == 31


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("course_id,title\n1,one\n3,three\n")
    (tmp_path / "b.csv").write_text("title,course_id\ntwo,2\n")
    with pytest.raises(
        InvalidInput, match="csv does not have the header of the other files"
    ):
        read_table(spark, {"courses": tmp_path}, "courses")


def test_hidden_csv_files_are_rejected_and_listed_in_error(spark, tmp_path):
    def write_files(*names: str) -> None:
        for name in names:
            (tmp_path / name).parent.mkdir(exist_ok=True)
            (tmp_path / name).write_text("course_id,title\n1,one\n")

    write_files("courses/a.csv", "courses/_SUCCESS")
    assert read_csv_lines(spark, str(tmp_path)).count() == 2
    write_files("courses/_b.csv", "courses/.c.csv", "_old/d.csv")
    with pytest.raises(
        InvalidInput, match=": _old/d.csv, courses/.c.csv, courses/_b.csv$"
    ):
        read_csv_lines(spark, str(tmp_path))
    with pytest.raises(InvalidInput, match=": .c.csv, _b.csv$"):
        read_table(spark, tmp_path, "courses")


def test_reads_house_sales_with_source_column_names_and_date_format(spark, tables):
    source_names = {
        "house_id": "id",
        "sale_date": "date",
        "view_score": "view",
        "latitude": "lat",
    }
    source_names |= {"condition_score": "condition", "longitude": "long"}
    header = ",".join(source_names.get(name, name) for name in SCHEMAS["house_sales"])
    line = csv_line(sale(1, sale_date="20141013T000000"))
    (tables.folder / "house_sales.csv").write_text(f"{header}\n{line}\n")
    assert read_table(spark, tables.path, "house_sales").first()[:2] == (
        1,
        dt.date(2014, 10, 13),
    )


def test_reads_csv_glob_with_explicit_or_inferred_schema(spark, tmp_path):
    for name, value in {
        "part-1.csv": "01",
        "part-2.csv": "02",
        "other.csv": "03",
    }.items():
        (tmp_path / name).write_text(f"code\n{value}\n")
    assert_rows(
        read_csv(spark, f"{tmp_path}/part-*.csv", "code string"), [("01",), ("02",)]
    )
    assert_rows(read_csv(spark, f"{tmp_path}/part-*.csv"), [(1,), (2,)])


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    long_file_lines = [f"line {n}" if n % 9 else "" for n in range(500)]
    files = {"z first+%.csv": long_file_lines, "a.csv": ["x", "y"]}
    (tmp_path / "feed").mkdir()
    for mtime, (name, lines) in enumerate(files.items(), start=1):
        (tmp_path / "feed" / name).write_text("\r\n".join(lines) + "\n")
        os.utime(tmp_path / "feed" / name, (mtime,) * 2)
    lines = [
        ("feed", name, *entry)
        for name in files
        for entry in enumerate(files[name], start=1)
    ]
    expected = [(line_id, *line) for line_id, line in enumerate(lines, start=1)]
    assert_rows(read_csv_lines(spark, str(tmp_path)), expected)


def test_cardinality_estimates_are_within_tolerance(spark, sample):
    estimates = frame(column_cardinality_estimates(spark, sample.path))
    assert len(estimates) == 44
    for table, column, n_values, n_distinct in estimates.itertuples(index=False):
        predicate = (
            f"isfinite({column})" if SCHEMAS[table][column] == "double" else "true"
        )
        query = f"SELECT count({column}), count(DISTINCT {column}) FROM {table} WHERE {predicate}"
        exact_count, exact_distinct = sample.frame(query).iloc[0]
        assert n_values == exact_count
        assert abs(n_distinct - exact_distinct) <= 0.05 * exact_distinct
