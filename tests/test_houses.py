from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pytest import approx

from tablearn.jobs.houses import diagnostics, preparation, price_studies
from tablearn.jobs.houses.profile import house_price_quantiles
from tablearn.jobs.houses.raw_row_model import (
    house_price_raw_row_model,
    load_price_model,
)
from tablearn.jobs.houses.sales import IS_TRAINABLE
from tablearn.jobs.houses.tuned_regression import house_price_tuned_regression
from tablearn.sources.tables import read_table
from tests import brute_force as brute
from tests.samples import sale
from tests.support import (
    Tables,
    assert_rows,
    assert_split_proportions,
    bucket,
    frame,
    read_stored_table,
)

KEY_COLUMNS = ["house_id", "sale_date"]
NUMERIC_FEATURES = [
    "bedrooms",
    "bathrooms",
    "sqft_living",
    "sqft_above_percent",
    "floors",
    "waterfront",
]
CATEGORICAL_FEATURES = ["condition_score", "zipcode", "grade"]


def sales(tables, priced=True):
    finite_predicate = " AND ".join(
        f"isfinite({name})" for name in NUMERIC_FEATURES + CATEGORICAL_FEATURES
    )
    sales_pdf = tables.frame(
        f"""SELECT *, price AS label, sqft_above / nullif(sqft_living, 0) AS sqft_above_percent
            FROM house_sales WHERE {finite_predicate} AND coalesce(isfinite(price), false) = {priced}
            ORDER BY house_id, sale_date"""
    )
    return sales_pdf.assign(bucket=sales_pdf["house_id"].map(bucket))


def fit_ridge(train, penalty=0.1):
    return brute.fit(
        train, brute.term_names(train, NUMERIC_FEATURES, CATEGORICAL_FEATURES), penalty
    )


def has_unseen_category(sales_pdf, train):
    return [
        any(row[c] not in set(train[c]) for c in CATEGORICAL_FEATURES)
        for _, row in sales_pdf.iterrows()
    ]


def errors(label, prediction):
    return approx(
        [brute.rms(label - prediction), brute.r2(label, prediction)], nan_ok=True
    )


def test_tuned_regression_scores_all_splits_with_one_near_optimal_model(
    spark, sample, output
):
    sales_pdf = sales(sample)
    scored = frame(
        house_price_tuned_regression(spark, sample.path, output), *KEY_COLUMNS
    )
    assert scored["label"].tolist() == sales_pdf["label"].tolist()
    assert_split_proportions(scored, "house_id", fit=0.64, validation=0.16, holdout=0.2)

    coefficients = read_stored_table(spark, output, "coefficients").set_index("term")[
        "coefficient"
    ]
    assert set(coefficients.index[1:]) == set(
        brute.term_names(sales_pdf, NUMERIC_FEATURES, CATEGORICAL_FEATURES, True)
    )
    assert scored["prediction"].to_numpy() == approx(
        brute.predict(coefficients, sales_pdf)
    )
    for _, split in scored.groupby(scored["role"] == "holdout"):
        assert split[["rmse", "r2"]].iloc[0].tolist() == errors(
            split["label"], split["prediction"]
        )
    train = sales_pdf[scored["role"] != "holdout"]
    ols_rmse = brute.rms(train["label"] - brute.predict(fit_ridge(train, 0), train))
    assert scored["rmse"][train.index[0]] == approx(ols_rmse, rel=1e-4)

    grid_results = read_stored_table(spark, output, "settings")
    [best_result] = grid_results[grid_results["is_best"]].itertuples()
    assert len(grid_results) == 9 and best_result.r2 == approx(
        grid_results["r2"].max(), abs=1e-10
    )
    assert set(zip(scored["penalty"], scored["mix"])) == {
        (best_result.penalty, best_result.mix)
    }


def test_raw_row_model_fits_on_training_split_only(spark, sample, output):
    sales_pdf = sales(sample)
    scored = frame(house_price_raw_row_model(spark, sample.path, output), *KEY_COLUMNS)
    assert_split_proportions(scored, "house_id", train=0.8, holdout=0.2)
    train = sales_pdf[scored["role"] == "train"]
    assert scored["unseen"].tolist() == has_unseen_category(sales_pdf, train)

    coefficients = read_stored_table(spark, output, "coefficients").set_index("term")[
        "coefficient"
    ]
    assert set(coefficients.index[1:]) == set(
        brute.term_names(train, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    )
    assert scored["prediction"].to_numpy() == approx(
        brute.predict(coefficients, sales_pdf)
    )
    ols_rmse = brute.rms(train["label"] - brute.predict(fit_ridge(train, 0), train))
    assert read_stored_table(spark, output, "scores", "role")["rmse"][1] == approx(
        ols_rmse, rel=1e-4
    )


def test_holdout_rows_do_not_leak_into_training(spark, tmp_path):
    baseline_tables = Tables(tmp_path / "before").add(
        "house_sales", map(sale, range(200))
    )
    for job, overrides in [
        (house_price_tuned_regression, {"price": 9e9}),
        (house_price_raw_row_model, {"price": 9e9, "zipcode": 4, "bedrooms": 900}),
    ]:
        baseline = frame(job(spark, baseline_tables.path), *KEY_COLUMNS)
        is_holdout = baseline["role"] == "holdout"
        modified_sales = (
            sale(n, **(overrides if is_holdout[n] else {})) for n in range(200)
        )
        modified_tables = Tables(tmp_path / job.__name__).add(
            "house_sales", modified_sales
        )
        actual = frame(job(spark, modified_tables.path), *KEY_COLUMNS)
        expected = baseline["prediction"][~is_holdout].tolist()
        assert actual["prediction"][~is_holdout].tolist() == approx(expected)


def test_saved_raw_row_model_reproduces_job_predictions(spark, awkward, output):
    columns = [*KEY_COLUMNS, "prediction", "unseen"]
    scored = house_price_raw_row_model(spark, awkward.path, output).select(columns)
    raw_df = IS_TRAINABLE.usable(read_table(spark, awkward.path, "house_sales"))
    loaded_model = load_price_model(spark, output)
    loaded_model.save(f"{output}/exported")
    for model in (loaded_model, PipelineModel.load(f"{output}/exported")):
        assert_rows(model.transform(raw_df).select(columns), scored)


def test_report_contains_ridge_coefficients_and_split_metrics(spark, sample):
    sales_pdf = sales(sample)
    train = sales_pdf[sales_pdf["bucket"] < 8]
    holdout = sales_pdf[sales_pdf["bucket"] >= 8]
    expected = fit_ridge(train)
    report = frame(
        price_studies.house_price_model_report(spark, sample.path)
    ).set_index("term")
    assert report["coefficient"].to_dict() == approx(expected.to_dict(), rel=1e-7)
    for name, split in {"train": train, "holdout": holdout}.items():
        actual = report.loc["intercept", [f"{name}_rmse", f"{name}_r2"]].tolist()
        assert actual == errors(split["label"], brute.predict(expected, split))


def test_errors_by_zipcode(spark, sample):
    sales_pdf = sales(sample)
    train = sales_pdf[sales_pdf["bucket"] < 8]
    holdout = sales_pdf[sales_pdf["bucket"] >= 8]
    holdout = holdout.assign(prediction=brute.predict(fit_ridge(train), holdout))
    actual = frame(price_studies.house_error_by_zipcode(spark, sample.path), "zipcode")
    for row, (zipcode, group) in zip(
        actual.itertuples(), holdout.groupby("zipcode"), strict=True
    ):
        assert row[1:4] == (zipcode, (train["zipcode"] == zipcode).sum(), len(group))
        assert row.bias == approx((group["prediction"] - group["label"]).mean())
        assert [row.rmse, row.r2] == errors(group["label"], group["prediction"])


def test_cross_validation(spark, sample):
    sales_pdf = sales(sample)
    actual = frame(price_studies.house_cross_validation(spark, sample.path), "fold")
    for row, (fold, test) in zip(
        actual.itertuples(), sales_pdf.groupby(sales_pdf["bucket"] % 5), strict=True
    ):
        train = sales_pdf.drop(test.index)
        assert row[1:4] == (fold, len(train), len(test))
        assert [row.rmse, row.r2] == errors(
            test["label"], brute.predict(fit_ridge(train), test)
        )


def test_single_fold_has_null_metrics(spark, tables):
    tables.add("house_sales", [sale(1)])
    actual = price_studies.house_cross_validation(spark, tables.path)
    assert_rows(actual, [(bucket(1) % 5, 0, 1, None, None)])


def test_models_per_zipcode(spark, sample):
    features = ["sqft_living", "bedrooms", "bathrooms", "floors"]
    finite_predicate = " AND ".join(
        f"isfinite({name})" for name in ["zipcode", "price", *features]
    )
    sales_pdf = sample.frame(
        f"SELECT *, price AS label FROM house_sales WHERE {finite_predicate}"
    )
    zipcode_groups = [
        (zipcode, group)
        for zipcode, group in sales_pdf.groupby("zipcode")
        if len(group) >= 20
    ]
    actual = frame(
        price_studies.house_models_per_zipcode(spark, sample.path), "zipcode"
    )
    for row, (zipcode, group) in zip(actual.itertuples(), zipcode_groups, strict=True):
        expected = brute.fit(group, features)
        assert row[1:8] == approx((zipcode, len(group), *expected))
        assert [row.rmse, row.r2] == errors(
            group["label"], brute.predict(expected, group)
        )


def test_valuation_of_unpriced_sales(spark, sample, output):
    train = sales(sample)
    unpriced = sales(sample, priced=False).drop_duplicates(KEY_COLUMNS)
    valuations_df = price_studies.unpriced_house_valuation(spark, sample.path, output)
    actual = frame(valuations_df, *KEY_COLUMNS)
    assert actual["house_id"].tolist() == unpriced["house_id"].tolist()
    assert actual["valuation"].to_numpy() == approx(
        brute.predict(fit_ridge(train), unpriced)
    )
    assert actual["unseen"].tolist() == has_unseen_category(unpriced, train)

    raw_unpriced_df = read_table(spark, sample.path, "house_sales").where(
        "(price < 1e300) IS NOT TRUE"
    )
    assert_rows(
        price_studies.predict_unpriced_sales(raw_unpriced_df, f"{output}/model"),
        valuations_df,
    )


def test_quartiles_are_observed_prices_within_rank_tolerance(spark, sample):
    sales_pdf = sample.frame(
        "FROM house_sales WHERE zipcode IS NOT NULL AND isfinite(price)"
    )
    actual = frame(house_price_quantiles(spark, sample.path), "zipcode")
    prices_by_zipcode = sales_pdf.groupby("zipcode")["price"]
    for row, (zipcode, prices) in zip(
        actual.itertuples(), prices_by_zipcode, strict=True
    ):
        assert (row.zipcode, row.n_sales) == (zipcode, len(prices))
        assert (row.min_price, row.max_price) == (prices.min(), prices.max())
        for quantile, value in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75)]:
            assert value in set(prices)
            assert (
                np.mean(prices < value) - 0.01
                <= quantile
                <= np.mean(prices <= value) + 0.01
            )


def test_training_and_rejected_rows_are_written_to_separate_tables(
    spark, awkward, output
):
    n_rows = preparation.house_training_table(spark, awkward.path, output).count()
    training = read_stored_table(spark, output, "training")
    rejected = read_stored_table(spark, output, "rejected")
    assert len(training) == len(sales(awkward)) == n_rows - len(rejected)
    assert training.notna().all(axis=None) and rejected["reject_reason"].notna().all()


def test_keyed_split_writes_full_rows_partitioned_by_role(spark, awkward, output):
    roles = frame(preparation.house_keyed_split(spark, awkward.path, output))["role"]
    for role, n_rows in roles.value_counts().items():
        [partition_dir] = Path(output).glob(f"sales/*/role={role}")
        partition_df = spark.read.parquet(str(partition_dir))
        assert partition_df.count() == n_rows and "sqft_lot15" in partition_df.columns


def test_every_feature_vector_slot_is_named(spark, awkward, output):
    vectors = frame(preparation.house_feature_vectors(spark, awkward.path, output))
    slot_names = read_stored_table(spark, output, "slot_names", "slot")
    assert slot_names["slot"].tolist() == list(range(vectors["vector_size"][0]))
    assert slot_names["name"].tolist() == brute.term_names(
        sales(awkward), NUMERIC_FEATURES, CATEGORICAL_FEATURES, True
    )


# A per-zipcode running mean near 2e9 is only accurate to 2e-7, so that fit loses a digit of precision.
@pytest.mark.parametrize(("per_zipcode", "tolerance"), [(False, 1e-6), (True, 1e-5)])
def test_coefficients_are_stable_under_large_feature_offset(
    spark, tmp_path, per_zipcode, tolerance
):
    def fit_coefficients(offset):
        rows = (sale(n, bedrooms=offset + n % 5) for n in range(200))
        tables = Tables(tmp_path / str(offset)).add("house_sales", rows)
        if per_zipcode:
            return price_studies.house_models_per_zipcode(spark, tables.path).drop(
                "intercept"
            )
        report = price_studies.house_price_model_report(spark, tables.path)
        return report.where("term != 'intercept'")

    assert_rows(fit_coefficients(2_000_000_000), fit_coefficients(0), tolerance)


def test_contributions_match_leave_one_feature_out_refits(spark, sample):
    sales_pdf = sales(sample)
    train = sales_pdf[sales_pdf["bucket"] < 8]
    holdout = sales_pdf[sales_pdf["bucket"] >= 8]
    full_model_r2 = brute.r2(holdout["label"], brute.predict(fit_ridge(train), holdout))
    actual = frame(diagnostics.house_feature_contributions(spark, sample.path))
    assert actual["feature"].tolist() == NUMERIC_FEATURES + CATEGORICAL_FEATURES
    for row in actual.itertuples():
        terms = brute.term_names(train, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
        remaining_terms = [
            term for term in terms if term.partition("=")[0] != row.feature
        ]
        prediction = brute.predict(brute.fit(train, remaining_terms, 0.1), holdout)
        assert [row.rmse, row.r2] == errors(holdout["label"], prediction)
        assert row.r2_lost == approx(full_model_r2 - row.r2, abs=1e-9)


def test_learning_curve(spark, sample):
    sales_pdf = sales(sample)
    holdout = sales_pdf[sales_pdf["bucket"] >= 8]
    actual = frame(diagnostics.house_learning_curve(spark, sample.path), "train_share")
    for row, n_buckets in zip(actual.itertuples(), range(1, 9), strict=True):
        train = sales_pdf[sales_pdf["bucket"] < n_buckets]
        model = fit_ridge(train)
        assert (row.train_share, row.n_train) == (n_buckets / 10, len(train))
        train_rmse = brute.rms(train["label"] - brute.predict(model, train))
        assert row.train_rmse == approx(train_rmse, abs=1e-5 * sales_pdf["label"].std())
        expected = errors(holdout["label"], brute.predict(model, holdout))
        assert [row.holdout_rmse, row.holdout_r2] == expected


def test_interval_margins_are_quantiles_of_the_calibration_errors(spark, sample):
    sales_pdf = sales(sample)
    model = fit_ridge(sales_pdf[sales_pdf["bucket"] < 6])
    calibration = sales_pdf[sales_pdf["bucket"].isin([6, 7])]
    holdout = sales_pdf[sales_pdf["bucket"] >= 8]
    abs_errors = abs(calibration["label"] - brute.predict(model, calibration))

    actual = frame(diagnostics.house_price_intervals(spark, sample.path), *KEY_COLUMNS)
    assert actual["prediction"].to_numpy() == approx(brute.predict(model, holdout))
    assert actual["covered"].equals(
        actual["label"].between(actual["low"], actual["high"])
    )
    for grade, margin in (actual["high"] - actual["prediction"]).groupby(
        actual["grade"]
    ):
        grade_errors = abs_errors[calibration["grade"] == grade]
        calibration_errors = grade_errors if len(grade_errors) >= 50 else abs_errors
        assert margin.to_numpy() == approx(
            np.quantile(calibration_errors, 0.9, method="inverted_cdf")
        )


def test_intervals_have_90_percent_holdout_coverage(spark, medium):
    actual = frame(diagnostics.house_price_intervals(spark, medium.path))
    assert actual["covered"].mean() == approx(0.9, abs=0.04)
