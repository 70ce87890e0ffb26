"""Tests for validating and loading incoming CSV lines. The malformed lines are synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from collections import defaultdict
from fnmatch import fnmatchcase
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablearn.functions.csv import count_fields, split_fields
from tablearn.jobs.deliveries.inspection import (
    csv_bad_line_quarantine,
    csv_schema_inference,
    delivery_acceptance_report,
)
from tablearn.jobs.deliveries.loading import chapter_view_files_load, house_sales_merge
from tablearn.plans.bounded import local_table
from tablearn.sources.schemas import SCHEMAS
from tablearn.sources.stored import StoredTable
from tests.samples import csv_line, build_csv_line_rows, observation, sale
from tests.support import assert_matches_sql, assert_rows, frame, read_stored_table


def parse_with_spark(spark, lines):
    df = local_table(spark, zip(lines), "line string")
    parsed = df.selectExpr("line", split_fields("line"), count_fields("line")).collect()
    assert all(count == (fields and len(fields)) for _, fields, count in parsed)
    return {line: fields for line, fields, _ in parsed}


def parse_reference(line):
    """Parse a CSV line into fields character by character, or return None if quoting is invalid."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (character == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += character
            state = "quoted" if state in ("quoted", "closed") else "bare"
    return None if state == "quoted" else fields


def is_valid_for_type(text, dtype):
    if dtype in ("int", "bigint"):
        bound = 2**31 if dtype == "int" else 2**63
        return bool(re.fullmatch("-?[0-9]+", text)) and -bound <= int(text) < bound
    if dtype in ("date", "timestamp_ntz"):
        date_format = "%Y-%m-%d" if dtype == "date" else "%Y-%m-%d %H:%M:%S"
        try:
            return dt.datetime.strptime(text, date_format).strftime(date_format) == text
        except ValueError:
            return False
    if dtype == "double":
        return bool(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text))
    return dtype == "string" or text.lower() in ("true", "false")


def get_expected_outcome(line, schema):
    if not line:
        return "blank"
    if (fields := parse_reference(line)) is None:
        return "quoting"
    if len(fields) != len(schema):
        return "too_few_fields" if len(fields) < len(schema) else "too_many_fields"
    if line == ",".join(schema):
        return "repeated_header"
    for text, (name, dtype) in zip(fields, schema.items()):
        if text and not is_valid_for_type(text, dtype):
            return f"invalid_{name}"
        if not text and name in ("house_id", "sale_date", "trial_id", "competitor_id"):
            return f"missing_{name}"
    return "accepted"


def test_acceptance_report_matches_reference_validation(spark, sample):
    line_ids = defaultdict(list)
    for line in sample.frame("FROM csv_lines WHERE line_no > 1").itertuples():
        pattern = "part-r-*.csv" if line.folder == "chapter_views" else "*.csv"
        if line.folder in SCHEMAS and fnmatchcase(line.file_name, pattern):
            outcome = get_expected_outcome(line.raw_line, SCHEMAS[line.folder])
            line_ids[line.folder, outcome].append(line.line_id)
    expected = [(*key, len(ids), min(ids)) for key, ids in line_ids.items()]
    assert_rows(delivery_acceptance_report(spark, sample.path), expected)


def test_parser_matches_reference_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a,"', repeat=length)
    ]
    assert parse_with_spark(spark, lines) == {
        line: parse_reference(line) for line in lines
    }


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.lists(st.text(), min_size=1), min_size=5),
    st.sampled_from([0, csv.QUOTE_ALL]),
)
def test_csv_records_round_trip(spark, records, quoting):
    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(record)
        return buffer.getvalue()

    expected = {to_csv_line(record): record for record in records}
    assert parse_with_spark(spark, list(expected)) == expected


def test_very_long_lines_are_parsed_without_truncation(spark):
    long_field = '"' + 'a""' * 200_000 + '"'
    many_fields = '"a",' * 200_000
    parsed = parse_with_spark(spark, [long_field, many_fields, long_field[:-1]])
    assert list(parsed.values()) == [['a"' * 200_000], ["a"] * 200_000 + [""], None]


def test_lines_are_loaded_or_quarantined_exactly_once_across_reruns(
    spark, awkward, output
):
    chapter_view_files_load(spark, awkward.path, output)
    loaded = frame(chapter_view_files_load(spark, awkward.path, output))
    quarantine = read_stored_table(spark, output, "quarantine")
    source = awkward.frame(
        "FROM csv_lines WHERE file_name GLOB 'part-r-*.csv' AND line_no > 1"
    )
    assert sorted([*loaded["line_id"], *quarantine["line_id"]]) == sorted(
        source["line_id"]
    )
    assert {"blank", "quoting", "repeated_header", "invalid_age"} < set(
        quarantine["reason"]
    )


def test_quarantined_text_is_unchanged(spark, awkward, output):
    csv_bad_line_quarantine(spark, awkward.path, output)
    quarantine = read_stored_table(spark, output, "quarantine")
    lines = awkward.frame("FROM csv_lines").set_index("line_id")["raw_line"]
    assert quarantine["raw_line"].tolist() == lines[quarantine["line_id"]].tolist()


def test_schema_inference_and_loading_on_raw_csv_files(spark, tmp_path, output):
    feed = tmp_path / "inbox" / "chapter_views"
    header = ",".join(SCHEMAS["chapter_views"])
    feed.mkdir(parents=True)
    (feed / "part-r-0.csv").write_text(
        f"{header}\n{csv_line(observation(2**40))}\nbroken\n"
    )
    (feed / "part-r-0.csv.tmp").write_text(
        f"{header}\n{csv_line(observation(5, age='old'))}\n"
    )
    data = {"csv_lines": str(feed.parent)}

    types = frame(csv_schema_inference(spark, data), "position")["inferred_type"]
    assert types[[0, 1, 2, 3, 7]].tolist() == [
        "bigint",
        "date",
        "boolean",
        "string",
        "int",
    ]
    assert frame(chapter_view_files_load(spark, data, output))["user_id"].tolist() == [
        2**40
    ]
    quarantine = read_stored_table(spark, output, "quarantine")[
        ["file_name", "line_no", "reason"]
    ]
    assert quarantine.to_numpy().tolist() == [["part-r-0.csv", 3, "too_few_fields"]]


def test_interrupted_merge_preserves_existing_sales_and_completes_on_rerun(
    spark, awkward, output, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "append", interrupt)
        house_sales_merge(spark, awkward.path, output)
    existing_sales = awkward.sql("SELECT DISTINCT * FROM house_sales")
    assert len(read_stored_table(spark, output, "sales")) == existing_sales.num_rows
    for _ in range(2):
        assert_matches_sql(spark, house_sales_merge, awkward, output)


def test_incremental_merge_upserts_into_stored_table(spark, tables, output):
    def upsert_sale(line_id, row):
        [(_, *line)] = build_csv_line_rows(
            [("house_sales", f"{line_id}.csv", ["", csv_line(row)])]
        )[1:]
        tables.add("csv_lines", [(line_id, *line)])
        return house_sales_merge(spark, tables.path, output).select(
            "house_id", "price", "action"
        )

    tables.add("house_sales", [sale(1, price=1.0)])
    assert_rows(
        upsert_sale(1, sale(2, price=2.0)), [(1, 1.0, "kept"), (2, 2.0, "inserted")]
    )
    assert_rows(
        upsert_sale(2, sale(1, price=None)),
        [(1, None, "updated"), (2, 2.0, "inserted")],
    )
