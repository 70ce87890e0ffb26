from __future__ import annotations

import datetime as dt
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tablearn.jobs.subscribers import inactivity_studies, views_studies
from tablearn.jobs.subscribers.inactivity_classifier import (
    subscriber_inactivity_classifier,
)
from tablearn.jobs.subscribers.observations import (
    DEPLOYED_ON,
    read_labelled_observations,
)
from tablearn.jobs.subscribers.preparation import subscriber_feature_drift
from tablearn.jobs.subscribers.views_regression import next_month_views_regression
from tablearn.operators import least_squares
from tablearn.operators.linear_model import LinearModel
from tablearn.sources.stored import StoredTable
from tablearn.streaming.subscribers import (
    stream_inactivity_scoring,
    stream_views_regression,
)
from tests import brute_force as brute
from tests.samples import observation
from tests.support import (
    assert_rows,
    assert_split_proportions,
    bucket,
    frame,
    read_stored_table,
)

KEY_COLUMNS = ["user_id", "observation_date"]
NUMERIC_FEATURES = ["age", "first_sub", "all_time_views", "last_month_views"]
CATEGORICAL_FEATURES = ["payment_method_type", "country", "rebill_period_in_months"]
PARAM_GRID = [(p, m) for p in (0.001, 0.01, 0.1, 0.3, 0.5, 0.7, 1) for m in (0, 0.5, 1)]

VIEWS_EXPR = "coalesce(next_month_views, 0)"
INACTIVE_EXPR = f"({VIEWS_EXPR} <= 0)::INTEGER"


def observations(tables, label_expr, filled=("age", *CATEGORICAL_FEATURES)):
    numeric_exprs = ", ".join(
        f"coalesce({name}, 0) AS {name}" for name in NUMERIC_FEATURES
    )
    rows = tables.frame(f"""SELECT * REPLACE ({numeric_exprs}), {label_expr} AS label
            FROM (SELECT *, max(observation_date) OVER (PARTITION BY user_id) = observation_date
                            AS is_current FROM chapter_views)
            WHERE NOT is_cancelled AND COLUMNS({list(filled)}) IS NOT NULL
            ORDER BY user_id, observation_date""")
    return rows.assign(is_train=rows["user_id"].map(bucket) < 9)


def terms(rows, drop_last=False):
    return brute.term_names(rows, NUMERIC_FEATURES, CATEGORICAL_FEATURES, drop_last)


def split_train_validation(rows):
    train = rows[rows["is_train"]]
    holdout = rows[~rows["is_train"]]
    return (
        train,
        holdout[
            np.all(
                [holdout[name].isin(train[name]) for name in CATEGORICAL_FEATURES],
                axis=0,
            )
        ],
    )


def predict_inactivity_probabilities(train, rows):
    return brute.sigmoid(
        brute.predict(brute.fit(train, terms(train), 0.01, logistic=True), rows)
    )


def test_views_regression_refits_with_best_params(spark, sample, output):
    rows = observations(sample, VIEWS_EXPR)
    scored = frame(
        next_month_views_regression(spark, sample.path, output), *KEY_COLUMNS
    )
    assert scored["label"].tolist() == rows["label"].tolist()
    assert_split_proportions(scored, "user_id", fit=0.81, validation=0.09, holdout=0.1)

    term_names = terms(rows, drop_last=True)
    fit_rows = rows[scored["role"] == "fit"]
    validation = rows[scored["role"] == "validation"]
    r2_by_params = {
        params: brute.r2(
            validation["label"],
            brute.predict(brute.fit(fit_rows, term_names, *params), validation),
        )
        for params in PARAM_GRID
    }
    [best_params] = set(zip(scored["penalty"], scored["mix"]))
    assert r2_by_params[best_params] == approx(max(r2_by_params.values()), abs=1e-4)
    is_train = scored["role"] != "holdout"
    expected = brute.predict(
        brute.fit(rows[is_train], term_names, *best_params), rows[is_train]
    )
    assert (
        brute.rms(scored["prediction"][is_train] - expected)
        < 1e-4 * rows["label"].std()
    )

    holdout = scored[~is_train]
    scores = read_stored_table(spark, output, "scores").set_index("side")
    assert scores["r2"]["holdout"] == approx(
        brute.r2(holdout["label"], holdout["prediction"])
    )
    assert (
        len(read_stored_table(spark, output, "watching_holdout"))
        == (holdout["label"] != 0).sum()
    )


def test_regularization_path_minimizes_objective_for_all_params(spark, sample):
    rows = observations(sample, VIEWS_EXPR)
    regularization_path = frame(
        views_studies.views_penalty_path(spark, sample.path)
    ).groupby(["penalty", "mix"])
    assert sorted(regularization_path.groups) == PARAM_GRID
    for params, group in regularization_path:
        coefficients = group.set_index("term")["coefficient"]
        expected = brute.fit(rows, terms(rows, drop_last=True), *params)
        assert set(coefficients.index) == set(expected.index)
        min_loss = brute.objective(expected, rows, *params)
        assert brute.objective(coefficients, rows, *params) <= min_loss * (1 + 1e-9)


def test_views_grid_scores(spark, sample):
    train, validation = split_train_validation(observations(sample, VIEWS_EXPR))
    actual = frame(
        views_studies.views_grid_scores(spark, sample.path), "penalty", "mix"
    )
    for row, params in zip(actual.itertuples(), PARAM_GRID, strict=True):
        prediction = brute.predict(brute.fit(train, terms(train), *params), validation)
        assert row[1:5] == (*params, len(train), len(validation))
        assert row.rmse == approx(brute.rms(validation["label"] - prediction), rel=5e-3)
        assert row.r2 == approx(1 - row.rmse**2 / np.var(validation["label"]))
    assert actual["rmse"][actual["is_best"]].item() == actual["rmse"].min()


def test_grid_search_resumes_with_remaining_params(spark, tables, output, monkeypatch):
    tables.add("chapter_views", map(observation, range(100)))
    expected = views_studies.views_grid_scores(spark, tables.path)
    attempted_params = []
    original_fit = least_squares.fit

    def fit_with_interruption(moments, layout, settings):
        attempted_params.extend(settings)
        if len(attempted_params) == 6:
            raise InterruptedError
        return original_fit(moments, layout, settings)

    monkeypatch.setattr(least_squares, "fit", fit_with_interruption)
    with pytest.raises(InterruptedError):
        views_studies.views_grid_scores(spark, tables.path, output)
    assert len(list(Path(output).glob("scores-*/*.json"))) == 5
    assert_rows(views_studies.views_grid_scores(spark, tables.path, output), expected)
    assert attempted_params[6:] == PARAM_GRID[5:]

    tables.add("chapter_views", map(observation, range(100, 120)))
    views_studies.views_grid_scores(spark, tables.path, output)
    assert attempted_params[22:] == PARAM_GRID


def test_watching_subscriber_forecasts(spark, sample):
    rows = observations(sample, VIEWS_EXPR)
    train = rows[rows["is_train"]]
    active_holdout = rows[~rows["is_train"] & (rows["label"] != 0)]
    actual = frame(
        views_studies.watching_subscriber_forecasts(spark, sample.path), *KEY_COLUMNS
    )
    assert actual["label"].tolist() == active_holdout["label"].tolist()
    expected = brute.predict(brute.fit(train, terms(train), 0.1), active_holdout)
    assert actual["prediction"].to_numpy() == approx(expected)


def test_monthly_backtest(spark, sample):
    rows = observations(sample, VIEWS_EXPR)
    month = rows["observation_date"].map(lambda day: day.replace(day=1))
    actual = frame(
        views_studies.views_monthly_backtest(spark, sample.path), "month_start"
    )
    for row, month_start in zip(
        actual.itertuples(), sorted(set(month))[1:], strict=True
    ):
        train = rows[month < month_start]
        test = rows[month == month_start]
        prediction = brute.predict(brute.fit(train, terms(train), 0.1), test)
        assert row[1:4] == (month_start, len(train), len(test))
        expected = brute.rms(test["label"] - prediction), brute.r2(
            test["label"], prediction
        )
        assert (row.rmse, row.r2) == approx(expected, nan_ok=True)


def test_streaming_regression_matches_batch_fit(spark, sample):
    rows = observations(sample, VIEWS_EXPR, filled=["age"])
    expected = brute.fit(rows, NUMERIC_FEATURES, 0.1)
    prediction = brute.predict(expected, rows)
    actual = frame(stream_views_regression(spark, sample.path)).set_index("term")
    assert actual["coefficient"].to_dict() == approx(expected.to_dict())
    expected_metrics = (
        len(rows),
        brute.r2(rows["label"], prediction),
        brute.rms(rows["label"] - prediction),
    )
    assert actual.loc["age", ["n_rows", "r2", "rmse"]].tolist() == approx(
        expected_metrics
    )


def test_classifier_refits_with_most_accurate_params(spark, sample, output):
    rows = observations(sample, INACTIVE_EXPR)
    scored = frame(
        subscriber_inactivity_classifier(spark, sample.path, output), *KEY_COLUMNS
    )
    assert scored["label"].tolist() == rows["label"].tolist()
    assert_split_proportions(scored, "user_id", fit=0.81, validation=0.09, holdout=0.1)

    def predict_margins(params, train_mask, eval_mask):
        coefficients = brute.fit(
            rows[train_mask], terms(rows, True), *params, logistic=True
        )
        return brute.predict(coefficients, rows[eval_mask])

    is_fit = scored["role"] == "fit"
    is_validation = scored["role"] == "validation"
    validation_labels = rows["label"][is_validation]
    accuracy_by_params = {
        params: np.mean(
            (predict_margins(params, is_fit, is_validation) > 0) == validation_labels
        )
        for params in PARAM_GRID
    }
    [best_params] = set(zip(scored["penalty"], scored["mix"]))
    assert accuracy_by_params[best_params] == approx(
        max(accuracy_by_params.values()), abs=0.002
    )
    is_train = is_fit | is_validation
    expected = brute.sigmoid(predict_margins(best_params, is_train, is_train))
    assert brute.rms(scored["probability"][is_train] - expected) < 1e-4
    assert (scored["prediction"] == (scored["probability"] > 0.5)).all()

    holdout = scored[~is_train]
    rates = (
        read_stored_table(spark, output, "rates")
        .set_index(["side", "label"])
        .loc["holdout", 1]
    )
    assert rates["accuracy"] == approx(
        np.mean(holdout["label"] == holdout["prediction"])
    )
    recall = holdout["prediction"][holdout["label"] == 1].mean()
    assert rates["positive_correctness"] == approx(recall)
    confusion = read_stored_table(
        spark, output, "confusion", "label", "prediction"
    ).query("side == 'holdout'")
    assert (
        confusion["n_rows"].tolist()
        == holdout.groupby(["label", "prediction"]).size().tolist()
    )


@pytest.mark.parametrize(
    "job", [next_month_views_regression, subscriber_inactivity_classifier]
)
def test_stored_best_model_reproduces_job_predictions(spark, awkward, output, job):
    scored = job(spark, awkward.path, output)
    model = LinearModel.from_table(StoredTable(spark, f"{output}/model").read())
    rescored = model.transform(read_labelled_observations(spark, awkward.path))
    assert_rows(
        rescored.select(*KEY_COLUMNS, "prediction"),
        scored.select(*KEY_COLUMNS, "prediction"),
    )


def test_inactivity_coefficients_minimize_objective(spark, sample):
    rows = observations(sample, INACTIVE_EXPR)
    actual = frame(
        inactivity_studies.inactivity_coefficients(spark, sample.path)
    ).set_index("term")
    expected = brute.fit(rows, terms(rows, drop_last=True), 0.01, 0.5, logistic=True)
    assert set(actual.index) == set(expected.index)
    actual_loss = brute.objective(actual["coefficient"], rows, 0.01, 0.5, logistic=True)
    min_loss = brute.objective(expected, rows, 0.01, 0.5, logistic=True)
    assert actual_loss == approx(min_loss)
    is_correct = (brute.predict(actual["coefficient"], rows) > 0) == rows["label"]
    assert actual["accuracy"].to_numpy() == approx(is_correct.mean())


def test_inactivity_grid_scores(spark, sample):
    train, validation = split_train_validation(observations(sample, INACTIVE_EXPR))
    label = validation["label"].to_numpy()
    actual = frame(
        inactivity_studies.inactivity_grid_scores(spark, sample.path), "penalty", "mix"
    )
    for row, params in zip(actual.itertuples(), PARAM_GRID, strict=True):
        margin = brute.predict(
            brute.fit(train, terms(train), *params, logistic=True), validation
        )
        assert row[1:4] == (*params, len(validation))
        expected = np.mean((margin > 0) == label), brute.auc(label, margin)
        assert (row.accuracy, row.auc) == approx(expected, abs=0.002)


def test_calibration_bins(spark, sample):
    rows = observations(sample, INACTIVE_EXPR)
    holdout = rows[~rows["is_train"]]
    probability = pd.Series(
        predict_inactivity_probabilities(rows[rows["is_train"]], holdout)
    )
    bin_ids = np.minimum((10 * probability).astype(int), 9)
    actual = frame(
        inactivity_studies.inactivity_calibration(spark, sample.path), "band"
    )
    assert set(actual["n_holdout"]) == {len(holdout)}
    assert actual["n_rows"].tolist() == np.bincount(bin_ids, minlength=10).tolist()
    assert (
        actual["n_inactive"].tolist()
        == np.bincount(bin_ids, holdout["label"], 10).tolist()
    )
    expected_means = probability.groupby(bin_ids).mean().reindex(range(10))
    assert actual["mean_probability"].tolist() == approx(
        expected_means.tolist(), abs=1e-4, nan_ok=True
    )


def test_cumulative_gains_and_lift_by_holdout_decile(spark, sample):
    rows = observations(sample, INACTIVE_EXPR)
    holdout = rows[~rows["is_train"]]
    probability = predict_inactivity_probabilities(rows[rows["is_train"]], holdout)
    rank = pd.Series(probability, holdout.index).rank(method="max", ascending=False)
    deciles = (
        holdout["label"].groupby(np.ceil(10 * rank / len(holdout))).agg(["size", "sum"])
    )
    cumulative_gain = deciles["sum"].cumsum() / holdout["label"].sum()

    actual = frame(inactivity_studies.inactivity_gains(spark, sample.path), "band")
    assert actual["band"].tolist() == deciles.index.tolist()
    assert (
        actual[["n_rows", "n_inactive"]].to_numpy().tolist()
        == deciles.to_numpy().tolist()
    )
    assert actual["captured"].tolist() == approx(cumulative_gain.tolist())
    assert actual["lift"].tolist() == approx(
        list(cumulative_gain * len(holdout) / deciles["size"].cumsum())
    )


def test_at_risk_subscribers_are_ranked_by_model_trained_on_history(spark, sample):
    rows = observations(sample, INACTIVE_EXPR)
    current = rows[rows["is_current"]].drop_duplicates("user_id")
    actual = frame(
        inactivity_studies.at_risk_subscribers(spark, sample.path), "user_id"
    )
    assert (
        actual[KEY_COLUMNS].to_numpy().tolist()
        == current[KEY_COLUMNS].to_numpy().tolist()
    )
    expected = predict_inactivity_probabilities(rows[~rows["is_current"]], current)
    assert actual["probability"].to_numpy() == approx(expected, abs=1e-4)
    ranked = actual.sort_values(["probability", "user_id"], ascending=[False, True])
    assert ranked["risk_rank"].tolist() == list(range(1, len(actual) + 1))


def test_streaming_scores_use_model_trained_before_deployment(spark, sample):
    rows = observations(sample, INACTIVE_EXPR)
    is_post_deployment = rows["observation_date"].map(lambda day: day.year >= 2024)
    actual = frame(stream_inactivity_scoring(spark, sample.path), *KEY_COLUMNS)
    expected = predict_inactivity_probabilities(
        rows[~is_post_deployment], rows[is_post_deployment]
    )
    assert actual["probability"].to_numpy() == approx(expected, abs=1e-4)
    assert (actual["prediction"] == (actual["probability"] > 0.5)).all()


@pytest.mark.parametrize(("views", "label"), [(None, 1), (4, 0)])
def test_classifier_trained_on_single_class_predicts_that_class(
    spark, tables, views, label
):
    tables.add(
        "chapter_views",
        [observation(user_id, next_month_views=views) for user_id in range(40)],
    )
    scored = frame(subscriber_inactivity_classifier(spark, tables.path))
    assert scored["probability"].to_numpy() == approx(label)
    assert set(scored["prediction"]) == {label}


def test_feature_drift_matches_hand_computed_values(spark, tables):
    def build_monthly_observations(
        month_offset: int, countries: str, ages: list[int]
    ) -> list[dict]:
        day = DEPLOYED_ON + dt.timedelta(days=31 * month_offset)
        return [
            observation(user_id, observation_date=day, country=country, age=age)
            for user_id, (country, age) in enumerate(zip(countries, ages))
        ]

    tables.add(
        "chapter_views",
        build_monthly_observations(-1, "aaab", [0, 2, 3, 4])
        + build_monthly_observations(0, "abbc", [3, 7, 7, 4]),
    )
    drift = frame(subscriber_feature_drift(spark, tables.path)).set_index("feature")
    metrics = drift[["n_rows", "shift", "unseen_share"]]
    # The shares of "b" and "c" each rise by 0.25; the share of ages 4-7 rises from 0.25 to 0.75.
    assert metrics.loc["country"].tolist() == [4, 0.5, 0.25]
    assert metrics.loc["age"].tolist() == [4, 0.5, 0]
