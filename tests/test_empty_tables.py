"""Test that jobs handle empty tables and their final plans have no cross joins or row-wise UDFs."""

from __future__ import annotations

import re

import pytest

from tablearn.catalog import JOBS
from tablearn.sources.schemas import SCHEMAS
from tests.support import Tables, get_executed_plan

# These jobs emit rows for every column, label, bin, centroid or setting, even on empty input.
FIXED_ROW_COUNTS = {
    "column_cardinality_estimates": 44,
    "course_model_tuning": 4,
    "course_ranking_quality": 2,
    "gym_centres_refinement": 4,
    "house_feature_contributions": 9,
    "house_field_study": 160,
    "house_learning_curve": 8,
    "house_pairwise_correlations": 361,
    "inactivity_baseline_rates": 2,
    "inactivity_calibration": 10,
    "inactivity_grid_scores": 21,
    "inactivity_model_promotion": 2,
    "model_input_validation": 48,
    "stream_gym_clusters": 4,
    "subscriber_column_summary": 9,
    "subscriber_encoded_correlations": 10,
    "trial_feature_importance": 4,
    "trial_repeated_holdouts": 5,
    "trial_tree_depth_tuning": 6,
    "views_grid_scores": 21,
}


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> Tables:
    tables = Tables(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        tables.add(name, [])
    return tables


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(spark, empty, name):
    result = JOBS[name](spark, empty.path)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_executed_plan(result)
    )
    assert len(result.collect()) == FIXED_ROW_COUNTS.get(name, 0)
