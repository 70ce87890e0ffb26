"""Tests for subscriber model promotion, score explanations and history features."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pytest import approx

from tablearn.jobs.subscribers.history_forecast import (
    HISTORY_FEATURES,
    views_forecast_from_history,
)
from tablearn.jobs.subscribers.inactivity_studies import inactivity_score_reasons
from tablearn.jobs.subscribers.model_promotion import inactivity_model_promotion
from tablearn.sources.schemas import InvalidInput
from tablearn.sources.stored import StoredTable
from tests import brute_force as brute
from tests.samples import NAN, day, observation
from tests.support import assert_rows, frame, read_stored_table
from tests.test_subscribers import (
    CATEGORICAL_FEATURES,
    INACTIVE_EXPR,
    KEY_COLUMNS,
    NUMERIC_FEATURES,
    VIEWS_EXPR,
    observations,
    terms,
)

PRIOR_RATINGS_SQL = """
    SELECT o.user_id, observation_date,
           count(*) FILTER (viewed_at >= observation_date - INTERVAL 30 DAY) AS n_recent,
           count(DISTINCT course_id) AS n_courses,
           coalesce(avg(100 * proportion_watched), 0) AS mean_rating
    FROM (SELECT DISTINCT user_id, observation_date FROM chapter_views) o
    LEFT JOIN course_views v ON v.user_id = o.user_id AND viewed_at < observation_date
        AND course_id IS NOT NULL AND proportion_watched BETWEEN 0 AND 1
    GROUP BY ALL"""


def compute_expected_score(metric, train, eval_rows, penalty, l1_ratio):
    model = brute.fit(train, terms(train), penalty, l1_ratio, logistic=True)
    label = eval_rows["label"].to_numpy()
    margin = brute.predict(model, eval_rows)
    score = (
        brute.auc(label, margin)
        if metric == "auc"
        else brute.r2(label, 1.0 * (margin > 0))
    )
    return approx(score, abs=0.005 + 3 / len(eval_rows))


def read_first_stored_row(spark, output, name):
    return StoredTable(spark, f"{output}/{name}").read().first()


def test_promotion_compares_tuned_challenger_with_deployed_model(spark, medium, output):
    rows = observations(medium, INACTIVE_EXPR)
    dates = rows["observation_date"]
    history = rows[dates < dt.date(2024, 10, 1)]
    test = rows[dates >= dt.date(2024, 10, 1)]
    train = history[history["is_train"]]
    validation = history[~history["is_train"]]
    decisions = inactivity_model_promotion(spark, medium.path, output).collect()
    scores_by_metric = read_stored_table(spark, output, "settings").groupby("metric")[
        "validation_score"
    ]
    assert (
        scores_by_metric.count().to_dict() == {"r2": 21, "auc": 21}
        and len(decisions) == 2
    )
    for row in decisions:
        metric = row.metric
        params = (row.penalty, row.mix)
        assert (row.n_validation, row.n_test) == (len(validation), len(test))
        assert row.validation_score == approx(scores_by_metric.max()[metric])
        assert row.validation_score == compute_expected_score(
            metric, train, validation, *params
        )
        assert row.challenger_score == compute_expected_score(
            metric, history, test, *params
        )
        pre_deployment_rows = rows[dates < dt.date(2024, 1, 1)]
        assert row.deployed_score == compute_expected_score(
            metric, pre_deployment_rows, test, 0.01, 0
        )
        assert row.promoted == (row.challenger_score > row.deployed_score)
        best_model_name = f"challenger_{metric}" if row.promoted else "deployed"
        assert read_first_stored_row(
            spark, output, f"in_use_{metric}"
        ) == read_first_stored_row(spark, output, best_model_name)


def test_active_model_is_replaced_only_on_promotion(spark, tables, output):
    # Simulate concept drift: active and inactive users swap labels after the first month.
    rows = [
        observation(
            user_id,
            month,
            age=user_id % 2,
            next_month_views=(user_id + (month > 0)) % 2,
        )
        for user_id in range(80)
        for month in range(5)
    ]
    tables.add("chapter_views", rows)

    def run_promotion(**overrides):
        defaults = {"metrics": ["auc"], "deployed_on": day(1), "test_from": day(124)}
        return inactivity_model_promotion(
            spark, tables.path, output, **defaults | overrides
        ).first()

    assert run_promotion().promoted
    promoted_model = read_first_stored_row(spark, output, "challenger_auc")
    empty_test_result = run_promotion(test_from=day(999))
    assert (
        empty_test_result.n_test,
        empty_test_result.challenger_score,
        empty_test_result.promoted,
    ) == (0, None, False)
    tied_result = run_promotion(deployed_model=f"{output}/in_use_auc")
    assert (
        tied_result.deployed_score == tied_result.challenger_score
        and not tied_result.promoted
    )
    assert read_first_stored_row(spark, output, "in_use_auc") == promoted_model
    for invalid_options in (
        {"metrics": ["f1"]},
        {"deployed_on": day(125)},
        {"deployed_model": output},
    ):
        with pytest.raises(InvalidInput):
            run_promotion(**invalid_options)


def test_feature_contributions_sum_to_margin(spark, sample):
    rows = observations(sample, INACTIVE_EXPR)
    train = rows[~rows["is_current"]]
    current = rows[rows["is_current"]].drop_duplicates(KEY_COLUMNS)
    term_names = terms(train)
    feature_names = np.array([*NUMERIC_FEATURES, *CATEGORICAL_FEATURES])
    model = brute.fit(train, term_names, 0.01, logistic=True)
    centred = brute.design_matrix(current, term_names) - brute.design_matrix(
        train, term_names
    ).mean(axis=0)
    term_feature_mask = np.array(
        [name.partition("=")[0] == feature_names for name in term_names]
    )

    result = frame(inactivity_score_reasons(spark, sample.path), "user_id")
    contributions = np.stack(result["contributions"])
    margin = result["margin"].to_numpy()
    assert (
        result[KEY_COLUMNS].to_numpy().tolist()
        == current[KEY_COLUMNS].to_numpy().tolist()
    )
    assert (
        brute.rms(
            contributions - (centred * model[term_names].to_numpy()) @ term_feature_mask
        )
        < 1e-3
    )
    assert result["base_margin"].to_numpy() == approx(
        brute.predict(model, train).mean(), abs=1e-3
    )
    assert result["base_margin"].to_numpy() + contributions.sum(axis=1) == approx(
        margin
    )
    assert result["probability"].to_numpy() == approx(brute.sigmoid(margin))
    expected_reasons = np.where(
        contributions.max(axis=1) > 0, feature_names[contributions.argmax(axis=1)], None
    )
    assert result["main_reason"].tolist() == expected_reasons.tolist()


def test_base_and_history_forecasts_match_reference(spark, sample, output):
    rows = observations(sample, VIEWS_EXPR).merge(
        sample.frame(PRIOR_RATINGS_SQL), "left", KEY_COLUMNS
    )
    train = rows[rows["is_train"]]
    result = frame(
        views_forecast_from_history(spark, sample.path, output), *KEY_COLUMNS
    )
    assert result["is_holdout"].tolist() == (~rows["is_train"]).tolist()
    for name in (*HISTORY_FEATURES, "label"):
        assert result[name].to_numpy() == approx(rows[name].to_numpy())

    scores = read_stored_table(spark, output, "scores").set_index(["model", "side"])[
        "rmse"
    ]
    for name, column, extra_features in (
        ("base", "base_prediction", ()),
        ("history", "prediction", HISTORY_FEATURES),
    ):
        expected = brute.predict(
            brute.fit(train, [*terms(train), *extra_features], 0.1), rows
        )
        assert result[column].to_numpy() == approx(expected, abs=1e-6)
        residuals = (rows["label"] - expected)[~rows["is_train"]]
        assert scores[name, "holdout"] == approx(brute.rms(residuals))


def test_history_features_respect_midnight_cutoff_with_salted_join(
    spark, tables, many_partitions, monkeypatch
):
    monkeypatch.setattr("tablearn.plans.joins.ROWS_PER_SALT", 3)
    cutoff = dt.datetime.combine(day(0), dt.time())
    microsecond = dt.timedelta(microseconds=1)
    window_start = cutoff - dt.timedelta(days=30)
    included_views = [(1, 1, 0.25, cutoff - microsecond)] * 2 + [
        (1, 1, 0.0, window_start)
    ]
    included_views.append((1, 2, 1.0, window_start - microsecond))
    excluded_views = [(1, 3, 1.0, cutoff), (1, 4, 1.0, None), (1, 5, NAN, window_start)]
    excluded_views += [
        (1, None, 1.0, window_start),
        (None, 1, 1.0, window_start),
        (2, 1, 1.0, cutoff),
    ]
    tables.add("course_views", included_views + excluded_views)
    tables.add("chapter_views", [observation(1)] * 5 + [observation(2)])
    tables.add("chapter_views", [observation(1)] * 5 + [observation(3)])
    actual = views_forecast_from_history(spark, tables.path).select(
        "user_id", *HISTORY_FEATURES
    )
    assert_rows(actual, [(1, 3, 2, 37.5)] * 10 + [(2, 0, 0, 0.0), (3, 0, 0, 0.0)])
