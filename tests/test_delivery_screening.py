from __future__ import annotations

import numpy as np
import pytest
from pytest import approx

from tablearn.jobs.gym.delivery_screening import gym_delivery_screening, main
from tablearn.sources.schemas import SCHEMAS
from tests import brute_force as brute
from tests.samples import build_csv_line_rows
from tests.support import frame, read_stored_table

HEADER = ",".join(SCHEMAS["gym_results"])
# Synthetic test cases: (CSV line, expected status, expected competitor_id).
LINES = [
    ("1,M,30,180,80,44", "accepted", 1),
    ("1,M,30,180,80,44", "accepted", 1),
    ('"2","F","25","165","60","35"', "accepted", 2),
    ("3,M,30,180,80,2147483647", "suspect", 3),
    ("4,M,30,180,80,-2147483648", "suspect", 4),
    ("5,M ,30,180,80,44", "unscorable", 5),
    (",M,30,180,80,44", "incomplete", None),
    ('6,"",30,180,80,44', "incomplete", 6),
    ("7,M,30,180,80,", "incomplete", 7),
    (",M,old,180,80,44", "malformed", None),
    ("8,M,+30,180,80,44", "malformed", None),
    ("8,M,30,180,80,2147483648", "malformed", None),
    ("8,M,30,180,80,44,1", "malformed", None),
    ('8,"M,30,180,80,44', "malformed", None),
    (HEADER, "malformed", None),
    ("", "malformed", None),
    (None, "malformed", None),
]


def test_z_scores_match_ols_on_full_design_matrix(spark, medium, output):
    result = frame(gym_delivery_screening(spark, medium.path, output), "line_id")
    train = medium.frame("SELECT * FROM gym_results WHERE COLUMNS(*) IS NOT NULL")
    terms = brute.term_names(
        train, ["age", "height", "weight"], ["gender"], drop_last=True
    )
    accepted = read_stored_table(spark, output, "accepted")
    x, x_new = (
        np.c_[np.ones(len(df)), brute.design_matrix(df, terms)]
        for df in (train, accepted)
    )
    weights, [squared_error], *_ = np.linalg.lstsq(
        x, train["no_of_reps"].to_numpy(float)
    )
    leverage = np.einsum("ij,jk,ik->i", x_new, np.linalg.inv(x.T @ x), x_new)
    standard_error = np.sqrt(squared_error / (len(x) - len(weights)) * (1 + leverage))
    assert len(accepted) and accepted["prediction"].to_numpy() == approx(
        x_new @ weights
    )
    residuals = accepted["no_of_reps"].to_numpy() - x_new @ weights
    assert accepted["z"].to_numpy() == approx(residuals / standard_error, abs=1e-8)

    assert ((result["z"].abs() > 3) == (result["status"] == "suspect")).all()
    input_lines = medium.frame(
        """SELECT line_id FROM csv_lines
           WHERE folder = 'gym_results' AND line_no > 1 AND file_name LIKE '%.csv' ORDER BY 1"""
    )
    assert result["line_id"].tolist() == input_lines["line_id"].tolist()


def test_each_line_gets_first_matching_status(spark, awkward, tables):
    files = [("gym_results", "a.csv", [HEADER, *(line for line, _, _ in LINES)])]
    files.append(("gym_results", "a.csv.tmp", [HEADER, LINES[0][0]]))
    tables.add("gym_results", awkward.arrow("gym_results")).add(
        "csv_lines", build_csv_line_rows(files)
    )
    rows = gym_delivery_screening(spark, tables.path).orderBy("line_id").collect()
    assert [(row.status, row.competitor_id) for row in rows] == [
        line[1:] for line in LINES
    ]
    for row in rows:
        is_scored = row.status in ("accepted", "suspect")
        assert (row.prediction is not None) == (row.z is not None) == is_scored


@pytest.mark.parametrize(
    "results",
    [
        [],
        [(n, "M", 20 + n, 170 + n * n, 60 + n**3, n % 3) for n in range(4)],
        [(n, "M", 30, 170 + n * n, 60 + n, n % 3) for n in range(9)],
        [(n, "M", 20 + n, 170 + n * n, 60 + 2 * n, n % 3) for n in range(9)],
        [(n, "M", 20 + n, 170 + n * n, 60 + n % 4, 3 * n) for n in range(9)],
    ],
    ids=["no rows", "too few rows", "constant", "collinear", "perfect fit"],
)
def test_model_without_standard_error_marks_lines_unscorable(spark, tables, results):
    lines = build_csv_line_rows([("gym_results", "a.csv", [HEADER, LINES[0][0]])])
    tables.add("gym_results", results).add("csv_lines", lines)
    assert gym_delivery_screening(spark, tables.path).first()[1:] == (
        1,
        "unscorable",
        None,
        None,
    )


def test_rerun_on_raw_csv_files_writes_each_line_once(spark, awkward, tmp_path, output):
    feed = tmp_path / "inbox" / "gym_results"
    feed.mkdir(parents=True)
    inputs = [
        f"--gym-results={awkward.path}/gym_results.parquet",
        f"--csv-lines={feed.parent}",
    ]
    for name in ("a.csv", "b.csv"):
        (feed / name).write_text(f"{HEADER}\n{LINES[0][0]}\n{LINES[3][0]}\n")
        main([*inputs, "--output", output, "--show", "0"])
    quarantine = read_stored_table(spark, output, "quarantine", "file_name")
    actual = quarantine[["file_name", "line_no", "status"]].to_numpy().tolist()
    assert actual == [["a.csv", 3, "suspect"], ["b.csv", 3, "suspect"]]
    assert len(read_stored_table(spark, output, "accepted")) == 2
