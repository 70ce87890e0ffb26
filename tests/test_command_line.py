"""Test that each end-to-end job has a CLI entry point that reads CSV and writes its result."""

from __future__ import annotations

import importlib
import re
import tomllib
from inspect import signature
from pathlib import Path

import pytest
from pyarrow import csv, parquet

from tablearn.__main__ import main
from tablearn.catalog import JOBS
from tablearn.sources.schemas import SCHEMAS
from tablearn.sources.stored import StoredTable
from tests.support import Tables, assert_rows, frame, read_stored_table

ROOT = Path(__file__).parents[1]
PROJECT = tomllib.loads((ROOT / "pyproject.toml").read_text())
SCRIPTS = {
    name: target
    for name, target in PROJECT["project"]["scripts"].items()
    if "-" in name
}
SEEDED_JOBS = [
    name for name, job in JOBS.items() if "seed" in signature(job).parameters
]


@pytest.fixture(scope="module")
def exports(small, tmp_path_factory) -> Path:
    """Export the smallest sample tables to CSV, splitting the observations into part files."""
    folder = tmp_path_factory.mktemp("exports")
    single_file_tables = "gym_results house_sales free_trials country_groups course_views course_requests"
    for name in single_file_tables.split():
        csv.write_csv(small.arrow(name), folder / f"{name}.csv")
    observations = small.arrow("chapter_views")
    parts_dir = folder / "chapter_views"
    parts_dir.mkdir()
    csv.write_csv(observations[:700], parts_dir / "part-r-00000.csv")
    csv.write_csv(observations[700:], parts_dir / "part-r-00001.csv")
    csv.write_csv(observations[:50], parts_dir / "part-m-00000.csv")
    parquet.write_table(small.arrow("csv_lines"), folder / "csv_lines.parquet")
    # Append one synthetic malformed line to each CSV table.
    for file in (*folder.glob("*.csv"), parts_dir / "part-r-00001.csv"):
        file.write_bytes(file.read_bytes() + b"1," * 30 + b"\n")
    return folder


@pytest.fixture(scope="module")
def twins(small, tmp_path_factory) -> Tables:
    """Build Parquet equivalents of the exports. Empty CSV fields read as null, even if quoted."""
    tables = Tables(tmp_path_factory.mktemp("twins"))
    for name, schema in SCHEMAS.items():
        columns = (
            f"nullif({c}, '') AS {c}" if schema[c] == "string" else c for c in schema
        )
        tables.add(name, small.sql(f"SELECT {', '.join(columns)} FROM {name}"))
    return tables


@pytest.mark.parametrize("script", SCRIPTS)
def test_entry_point_csv_result_matches_parquet(
    spark, twins, exports, output, capsys, script
):
    module, _, function = SCRIPTS[script].partition(":")
    getattr(importlib.import_module(module), function)(
        ["--data", str(exports), "--output", output]
    )
    assert f"result ({output}/result)" in capsys.readouterr().out
    parquet_result = JOBS[script.replace("-", "_")](spark, twins.path)
    assert_rows(
        StoredTable(spark, f"{output}/result").read(), parquet_result, tolerance=1e-6
    )
    counts = read_stored_table(spark, output, "row_counts").set_index("reject_reason")
    assert counts["n_rows"]["malformed"] == 1


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        ("next_month_views_regression", "chapter_views", "user_id"),
        ("trial_conversion_tree_and_forest", "free_trials", "trial_id"),
    ],
)
def test_exports_without_ids_are_split_by_row(
    spark, small, exports, tmp_path, output, job, table, key
):
    csv.write_csv(small.arrow(table).drop_columns(key), tmp_path / "anonymous.csv")
    paths = {
        table: tmp_path / "anonymous.csv",
        "country_groups": exports / "country_groups.csv",
    }
    flags = [f"--{name.replace('_', '-')}={path}" for name, path in paths.items()]
    main([job, *flags, "--output", output, "--show", "0"])
    result = read_stored_table(spark, output, "result")
    assert result[key].is_unique and 0.05 < (result["role"] == "holdout").mean() < 0.3


def test_accepts_job_specific_options(spark, small, output):
    main(
        [
            "rare_country_grouping",
            "--data",
            small.path,
            "--output",
            output,
            "--max-groups",
            "3",
        ]
    )
    assert read_stored_table(spark, output, "result")["country_group"].nunique() == 3


def test_accepts_view_and_request_exports_with_minimal_columns(spark, tmp_path, output):
    header = "userId,courseId,proportionWatched\n"
    (tmp_path / "course_views.csv").write_text(f"{header}1,20,0.5\n1,21,1\n2,21,0.25\n")
    (tmp_path / "course_requests.csv").write_text(f"{header}2,20,0.5\n3,21,0.5\n")
    main(
        [
            "course_pair_scores",
            "--data",
            str(tmp_path),
            "--output",
            output,
            "--keep-unknown",
        ]
    )
    assert read_stored_table(spark, output, "result", "user_id")[
        "score"
    ].isna().tolist() == [False, True]


def test_schema_error_lists_invalid_columns(spark, tmp_path, capsys):
    (tmp_path / "gym.csv").write_text(
        "competitor_id,gender,age,height,weight\n1,M,old,170,70\n"
    )
    with pytest.raises(SystemExit, match="2"):
        main(["gym_reps_regression", "--gym-results", str(tmp_path / "gym.csv")])
    assert (
        "column age is string, not int; column no_of_reps is missing"
        in capsys.readouterr().err
    )


@pytest.mark.parametrize(
    ("bound", "job", "complaint"),
    [
        (
            "user_segments.MAX_ITEMS",
            "viewer_taste_segments",
            "too large for this job: more than 0",
        ),
        (
            "logistic.MAX_PASSES",
            "inactivity_coefficients",
            "no model: logistic regression is not",
        ),
        ("elastic_net._MAX_STEPS", "views_penalty_path", "no model: the lasso is not"),
    ],
)
def test_exceeded_limit_exits_with_error_message(
    spark, small, monkeypatch, capsys, bound, job, complaint
):
    monkeypatch.setattr(f"tablearn.operators.{bound}", 0)
    with pytest.raises(SystemExit):
        main([job, "--data", small.path])
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize("job", SEEDED_JOBS)
def test_different_seed_changes_split(spark, awkward, output, job):
    main(
        [job, "--data", awkward.path, "--output", output, "--seed", "7", "--show", "0"]
    )
    baseline = JOBS[job](spark, awkward.path)
    key = baseline.columns[0]
    assert (
        read_stored_table(spark, output, "result", key)["role"]
        != frame(baseline, key)["role"]
    ).any()


def test_all_jobs_are_listed(capsys):
    main([])
    assert set(JOBS) < set(capsys.readouterr().out.splitlines())
    with pytest.raises(SystemExit, match="no job is called nonsense"):
        main(["nonsense"])


def test_all_jobs_are_documented():
    documented = re.findall(
        r"^\| \[`(\w+)`", (ROOT / "docs" / "jobs.md").read_text(), re.MULTILINE
    )
    assert sorted(documented) == sorted(JOBS)


def test_skip_result_omits_streaming_result_table(spark, small, output):
    main(
        [
            "stream_gym_clusters",
            "--data",
            small.path,
            "--output",
            output,
            "--skip-result",
        ]
    )
    assert {path.name for path in Path(output).iterdir()} == {"centres", "progress"}
