"""Tests that every job with a reference SQL query returns the same rows as that query."""

from __future__ import annotations

import pytest

from tablearn.catalog import JOBS, get_reference_sql
from tests.support import assert_matches_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_tables(spark, medium, name):
    assert_matches_sql(spark, JOBS[name], medium)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_case_rows(spark, awkward, name):
    assert_matches_sql(spark, JOBS[name], awkward)
