from __future__ import annotations

import hashlib
from unittest.mock import patch

from pytest import approx

from tablearn.jobs.houses.feature_selection import house_feature_selection
from tablearn.operators import moments
from tests import brute_force as brute
from tests.samples import INF, NAN, sale
from tests.support import assert_rows, bucket, frame, read_stored_table

CATEGORICAL_FEATURES = {"condition_score", "zipcode", "grade"}


def test_forward_selection_matches_brute_force_refits(spark, medium, output):
    sales_pdf = medium.frame("""SELECT * EXCLUDE (sale_date, price), price AS label,
                  sqft_above / sqft_living AS sqft_above_percent
           FROM house_sales
           WHERE isfinite(COLUMNS(* EXCLUDE sale_date)::DOUBLE) AND sqft_living != 0""")
    inner_split_hash = sales_pdf["house_id"].map(
        lambda key: int(hashlib.md5(b"%d" % key).hexdigest()[8:16], 16)
    )
    is_holdout = sales_pdf["house_id"].map(bucket) >= 8
    is_fit = inner_split_hash % 10 < 8
    fit_pdf = sales_pdf[~is_holdout & is_fit]
    validation_pdf = sales_pdf[~is_holdout & ~is_fit]

    def fit_model(features):
        return brute.fit(
            fit_pdf,
            brute.term_names(
                fit_pdf,
                features - CATEGORICAL_FEATURES,
                features & CATEGORICAL_FEATURES,
            ),
            0.1,
        )

    def compute_r2(features, eval_pdf):
        return brute.r2(
            eval_pdf["label"].to_numpy(), brute.predict(fit_model(features), eval_pdf)
        )

    selected, scores = [], []
    while remaining := set(sales_pdf) - {"house_id", "label", *selected}:
        candidate_r2 = {
            name: compute_r2({*selected, name}, validation_pdf) for name in remaining
        }
        selected.append(
            min(
                name
                for name in candidate_r2
                if candidate_r2[name] >= max(candidate_r2.values()) - 1e-6
            )
        )
        scores.append(
            (
                candidate_r2[selected[-1]],
                compute_r2(set(selected), sales_pdf[is_holdout]),
            )
        )
    cutoff_index = next(
        n for n, (score, _) in enumerate(scores) if score >= max(scores)[0] - 0.001
    )
    expected = [
        (n + 1, name, *scores[n], n <= cutoff_index) for n, name in enumerate(selected)
    ]
    assert len(expected) == 19
    assert_rows(house_feature_selection(spark, medium.path, output), expected, 1e-7)

    coefficients = read_stored_table(spark, output, "coefficients").set_index("term")[
        "coefficient"
    ]
    assert coefficients.to_dict() == approx(
        fit_model(set(selected[: cutoff_index + 1])).to_dict(), rel=1e-4
    )


def test_breaks_feature_ties_by_name_and_counts_rejected_sales(spark, tables, output):
    constant_fields = {
        name: value for name, value in sale(0).items() if name != "house_id"
    }
    sales = [
        sale(n, **constant_fields | {"yr_built": 1900 + n, "price": 1000.0 * n})
        for n in range(90)
    ]
    sales += [sale(90, price=INF), sale(91, latitude=NAN), sale(92, sqft_living=0)]
    steps = frame(
        house_feature_selection(spark, tables.add("house_sales", sales).path, output)
    )
    first_feature, *other_features = steps["feature"]
    assert first_feature == "yr_built" and other_features == sorted(other_features)
    assert steps["selected"].tolist() == [True] + [False] * 18
    rejected_counts = (
        read_stored_table(spark, output, "row_counts")
        .dropna()
        .set_index("reject_reason")["n_rows"]
    )
    assert rejected_counts.to_dict() == {
        "label": 1,
        "latitude": 1,
        "sqft_above_percent": 1,
    }


def test_all_candidate_models_share_one_aggregation(spark, small):
    with patch.object(
        moments, "collect_bounded", wraps=moments.collect_bounded
    ) as collect_spy:
        assert house_feature_selection(spark, small.path).count() == 19
    assert collect_spy.call_count == 1


def test_constant_price_returns_no_selection_steps(spark, tables):
    tables.add("house_sales", [sale(n, price=5.0) for n in range(60)])
    assert house_feature_selection(spark, tables.path).isEmpty()
