from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tablearn.jobs.courses import campaigns
from tablearn.jobs.courses.model import course_model_tuning
from tablearn.jobs.courses.recommendations import course_recs_unwatched
from tablearn.operators.audiences import get_top_users
from tablearn.operators.factor_model import FactorModel
from tablearn.sources.schemas import InvalidInput
from tests import brute_force as brute
from tests.support import assert_rows, frame, read_stored_table
from tests.test_courses import RATINGS_SQL


def test_audiences_are_top_scoring_non_viewers_under_tuned_model(spark, sample, output):
    result = frame(
        campaigns.course_campaign_audiences(spark, sample.path, output), "course_id"
    )
    penalty = course_model_tuning(spark, sample.path).where("is_best").first().penalty
    ratings = sample.frame(RATINGS_SQL)
    assert result["course_id"].tolist() == sorted(set(ratings["course_id"]))
    courses = pd.DataFrame(
        np.stack(result["factors"]).astype(float), result["course_id"]
    )
    users = brute.solve_factors(ratings, "user_id", courses, penalty)
    next_courses = brute.solve_factors(ratings, "course_id", users, penalty)
    next_users = brute.solve_factors(ratings, "user_id", next_courses, penalty)
    loss = brute.factor_loss(ratings, users, courses, penalty)
    assert brute.factor_loss(ratings, next_users, next_courses, penalty) > 0.85 * loss

    scores = users @ courses.T
    viewers = ratings.groupby("course_id")["user_id"].unique()
    for course in result.itertuples():
        candidates = scores[course.course_id].drop(viewers[course.course_id])
        assert course.n_candidates == len(candidates)
        assert course.scores == approx(candidates.nlargest(100).to_numpy(), abs=1e-3)
        assert course.scores == approx(
            candidates[pd.unique(course.user_ids)].to_numpy(), abs=1e-3
        )

    published = (
        read_stored_table(spark, output, f"{side}_factors")
        for side in ("user", "course")
    )
    assert all(set(table["penalty"]) == {penalty} for table in (result, *published))
    assert len(read_stored_table(spark, output, "errors")) == 4
    assert course_recs_unwatched(spark, sample.path, model=output).count()


@pytest.mark.parametrize(
    "max_numbers", [1000, 14], ids=["sent to the tasks", "in blocks"]
)
def test_ties_and_fully_watched_items(spark, many_partitions, monkeypatch, max_numbers):
    monkeypatch.setattr(
        "tablearn.operators.audiences.MAX_NUMBERS_PER_TASK", max_numbers
    )
    monkeypatch.setattr("tablearn.operators.matching.ROWS_PER_SHARD", 30)
    monkeypatch.setattr("tablearn.operators.audiences.MAX_MERGED_USERS", 10)
    users = [
        (u, [1, 2] if u > -98 else [1], [u % 7.0, u % 3.0]) for u in range(-100, 100)
    ]
    items = [
        (1, [1.0, 1.0]),
        (2, [1.0, 0.0]),
        (3, [-1.0, -2.0]),
        (4, [0.0, 0.0]),
        (5, [2.0, 1.0]),
    ]
    model = FactorModel(
        spark.createDataFrame(users, ["user_id", "item_ids", "factors"]).repartition(7),
        spark.createDataFrame(items, ["item_id", "factors"]),
        rank=2,
    )
    expected = []
    for item, factors in items:
        ranked = sorted(
            (-np.dot(vec, factors), u) for u, seen, vec in users if item not in seen
        )
        top = ranked[:5]
        expected.append(
            (
                item,
                len(ranked),
                [u for _, u in top],
                [-neg_score for neg_score, _ in top],
            )
        )
    assert_rows(get_top_users(model, 5), expected)


def test_penalties_and_audience_size_are_configurable(spark, awkward, output):
    options = ["--penalties", "2", "5", "--audience-size", "2", "--show", "0"]
    campaigns.main(["--data", awkward.path, "--output", output, *options])
    assert read_stored_table(spark, output, "errors", "penalty")[
        "penalty"
    ].tolist() == [2, 5]
    assert read_stored_table(spark, output, "result")["user_ids"].map(len).max() == 2
    with pytest.raises(InvalidInput, match="positive"):
        campaigns.course_campaign_audiences(spark, awkward.path, penalties=[0])
