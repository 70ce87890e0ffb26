from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tablearn.jobs.courses import recommendations, watch_table
from tablearn.jobs.courses.model import (
    course_model_factors,
    course_model_tuning,
    course_ranking_quality,
)
from tablearn.jobs.courses.recommender import course_recommender
from tablearn.jobs.courses.retention import retention_recommendations
from tablearn.jobs.subscribers.inactivity_studies import at_risk_subscribers
from tablearn.sources.outputs import JobFolder
from tests import brute_force as brute
from tests.support import Tables, assert_rows, bucket, frame, read_stored_table

RATINGS_SQL = """
    SELECT user_id, course_id, 100 * proportion_watched AS rating FROM course_views
    WHERE user_id IS NOT NULL AND course_id IS NOT NULL AND proportion_watched BETWEEN 0 AND 1"""


@dataclass
class PublishedModel:
    """A published model and the ratings it was trained on."""

    tables: Tables
    folder: str
    ratings: pd.DataFrame
    factors: pd.DataFrame

    def __post_init__(self):
        self.users, self.courses = (
            pd.DataFrame(np.stack(rows["factors"]).astype(float), rows["id"])
            for rows in (
                self.factors.query(f"side == '{side}'") for side in ("user", "course")
            )
        )
        self.scores = self.users @ self.courses.T
        self.own = (
            self.ratings.groupby(["user_id", "course_id"])["rating"].mean().unstack()
        )

    def look_up(self, matrix: pd.DataFrame, pairs: pd.DataFrame) -> np.ndarray:
        rows = matrix.index.get_indexer(pairs["user_id"])
        return matrix.to_numpy()[rows, matrix.columns.get_indexer(pairs["course_id"])]

    def assert_scores(self, pairs: pd.DataFrame) -> None:
        np.testing.assert_allclose(
            pairs["score"], self.look_up(self.scores, pairs), atol=1e-3
        )

    def assert_best_five(
        self, actual: pd.DataFrame, users=None, unwatched=False
    ) -> None:
        scores = (
            self.scores.where(self.own.isna().to_numpy()) if unwatched else self.scores
        )
        user_scores = scores if users is None else scores[scores.index.isin(users)]
        top_scores = -np.sort(-user_scores.to_numpy(), axis=1)[:, :5]
        rows, positions = np.nonzero(~np.isnan(top_scores))
        actual = actual.sort_values(["user_id", "rank"])
        assert actual["user_id"].tolist() == user_scores.index[rows].tolist()
        assert actual["rank"].tolist() == (positions + 1).tolist()
        assert not actual.duplicated(["user_id", "course_id"]).any()
        np.testing.assert_allclose(
            actual["score"], top_scores[rows, positions], atol=1e-3
        )
        np.testing.assert_allclose(
            actual["score"], self.look_up(scores, actual), atol=1e-3
        )


@pytest.fixture(scope="module")
def published(spark, sample, tmp_path_factory) -> PublishedModel:
    folder = str(tmp_path_factory.mktemp("model"))
    factors = frame(course_model_factors(spark, sample.path, folder), "id")
    return PublishedModel(sample, folder, sample.frame(RATINGS_SQL), factors)


def get_requested_users(tables):
    return tables.frame(
        "SELECT user_id FROM course_requests WHERE user_id IS NOT NULL"
    )["user_id"]


def test_factors_minimise_the_loss(published):
    ratings = published.ratings
    users = published.users
    courses = published.courses
    for side in ("user", "course"):
        actual = published.factors.query(f"side == '{side}'").set_index("id")[
            "n_ratings"
        ]
        assert actual.to_dict() == ratings[f"{side}_id"].value_counts().to_dict()
    loss = brute.factor_loss(ratings, users, courses)
    assert users.shape[1] == courses.shape[1] == 10
    optimal_users = brute.solve_factors(ratings, "user_id", courses)
    assert loss == approx(brute.factor_loss(ratings, optimal_users, courses))

    next_courses = brute.solve_factors(ratings, "course_id", users)
    next_users = brute.solve_factors(ratings, "user_id", next_courses)
    assert brute.factor_loss(ratings, next_users, next_courses) > 0.85 * loss
    course_means = ratings.groupby("course_id")["rating"].transform("mean")
    baseline_residuals = ratings["rating"] - course_means
    assert (
        brute.factor_loss(ratings, users, courses, 0)
        < np.square(baseline_residuals).sum()
    )


def test_recommender_covers_all_users_and_requests(spark, published, output):
    actual = frame(course_recommender(spark, published.tables.path, output))
    published.assert_best_five(actual)
    np.testing.assert_allclose(
        actual["own_rating"], published.look_up(published.own, actual)
    )

    requested = get_requested_users(published.tables)
    published.assert_best_five(
        read_stored_table(spark, output, "request_recommendations"), requested
    )
    pairs = read_stored_table(spark, output, "request_scores")
    published.assert_scores(pairs)
    assert len(read_stored_table(spark, output, "example_users")) == 5
    assert len(read_stored_table(spark, output, "watch_table")) == len(published.users)
    counts = read_stored_table(spark, output, "row_counts")
    assert counts[counts["reject_reason"].isna()]["n_rows"].item() == len(
        published.ratings
    )


def test_pair_scores_keep_duplicates_and_drop_unknown_ids(spark, published):
    known_pairs = published.tables.frame(
        f"""WITH ratings AS ({RATINGS_SQL}) SELECT user_id, course_id FROM course_requests
            WHERE user_id IN (SELECT user_id FROM ratings)
              AND course_id IN (SELECT course_id FROM ratings) ORDER BY ALL"""
    )
    scored = recommendations.course_pair_scores(
        spark, published.tables.path, published.folder
    )
    actual = frame(scored, "user_id", "course_id")
    assert actual[["user_id", "course_id"]].equals(known_pairs)
    published.assert_scores(actual)
    np.testing.assert_allclose(
        actual["own_rating"], published.look_up(published.own, actual)
    )


def test_requested_user_recommendations_match_with_or_without_stored_model(
    spark, published
):
    job = recommendations.course_recs_for_requested_users
    path = published.tables.path
    stored_model_recs = job(spark, path, published.folder)
    published.assert_best_five(
        frame(stored_model_recs), get_requested_users(published.tables)
    )
    assert_rows(job(spark, path), stored_model_recs, tolerance=1e-6)


def test_unwatched_recommendations_exclude_all_watched_courses(spark, published):
    actual = recommendations.course_recs_unwatched(
        spark, published.tables.path, published.folder
    )
    published.assert_best_five(frame(actual), unwatched=True)


def test_recommendations_include_watch_history(spark, published):
    job = recommendations.course_recs_with_history
    actual = frame(job(spark, published.tables.path, published.folder), "user_id")
    for row, (user_id, ratings) in zip(
        actual.itertuples(), published.own.iterrows(), strict=True
    ):
        assert dict(zip(row.watched, row.watched_ratings)) == approx(
            ratings.dropna().to_dict()
        )
        assert row.watched.tolist() == sorted(row.watched)
        assert (
            row.recommended.tolist()
            == published.scores.loc[user_id].nlargest(5).index.tolist()
        )
        assert row.n_already_watched == len(set(row.watched) & set(row.recommended))


def test_coverage_counts_every_catalogue_course(spark, published):
    job = recommendations.course_recs_coverage
    # A user whose ratings are all 0 gets the same score for every course; ties go to the lowest id.
    order = np.argsort(-published.scores.to_numpy(), kind="stable")
    top_ids = published.scores.columns.to_numpy()[order[:, :5]]
    viewers = published.own.count().to_dict()
    rec_counts = Counter(top_ids.ravel().tolist())
    top1_counts = Counter(top_ids[:, 0].tolist())
    expected = [
        (course, title, viewers.get(course, 0), rec_counts[course], top1_counts[course])
        for course, title in zip(
            *published.tables.arrow("courses").to_pydict().values()
        )
    ]
    assert_rows(job(spark, published.tables.path, published.folder), expected)


def test_retention_covers_all_at_risk_users(spark, published):
    path = published.tables.path
    at_risk = set(
        frame(at_risk_subscribers(spark, path)).query("probability > 0.5")["user_id"]
    )
    actual = frame(
        retention_recommendations(spark, path, published.folder), "user_id", "rank"
    )
    published.assert_best_five(
        actual.query("source == 'personal'"), at_risk, unwatched=True
    )

    cold_start_users = at_risk - set(published.users.index)
    popular = published.own.count().nlargest(5).index.tolist()
    fallback_recs = (
        actual.query("source == 'popular'").groupby("user_id")["course_id"].agg(list)
    )
    assert cold_start_users and fallback_recs.to_dict() == dict.fromkeys(
        cold_start_users, popular
    )


def test_tuning_matches_reference_implementation(spark, medium):
    ratings = medium.frame(RATINGS_SQL)
    is_train = np.array(
        [bucket(f"{u}:{c}") < 8 for u, c, _ in ratings.itertuples(index=False)]
    )
    train = ratings[is_train]
    rest = ratings[~is_train]
    test = rest[
        rest["user_id"].isin(train["user_id"])
        & rest["course_id"].isin(train["course_id"])
    ]
    baseline = brute.rms(test["rating"] - train["rating"].mean())

    actual = frame(course_model_tuning(spark, medium.path), "penalty")
    assert actual["penalty"].tolist() == [0.1, 1, 3, 10]
    assert actual["rmse"][actual["is_best"]].item() == actual["rmse"].min()
    initial_factors = np.random.default_rng(3).normal(
        size=(train["user_id"].nunique(), 10)
    )
    initial_factors /= np.linalg.norm(initial_factors, axis=1, keepdims=True)
    for row in actual.itertuples():
        users = pd.DataFrame(initial_factors, train["user_id"].unique())
        for _ in range(10):
            courses = brute.solve_factors(train, "course_id", users, row.penalty)
            users = brute.solve_factors(train, "user_id", courses, row.penalty)
        reference_rmse = np.sqrt(brute.factor_loss(test, users, courses, 0) / len(test))
        assert row.rmse == approx(
            reference_rmse, rel=0.4 if row.penalty == 0.1 else 0.15
        )
        assert row[2:5] == approx((len(test), len(rest) - len(test), baseline))


def test_tuning_reports_rmse_of_model_fitted_on_training_split(spark, awkward, tables):
    ratings = awkward.frame(RATINGS_SQL)
    is_train = np.array(
        [bucket(f"{u}:{c}") < 8 for u, c, _ in ratings.itertuples(index=False)]
    )
    train = ratings[is_train]
    rest = ratings[~is_train]
    tables.add(
        "course_views", ((u, c, r / 100) for u, c, r in train.itertuples(index=False))
    )
    model = PublishedModel(
        tables, "", train, frame(course_model_factors(spark, tables.path), "id")
    )
    test = rest[
        rest["user_id"].isin(train["user_id"])
        & rest["course_id"].isin(train["course_id"])
    ]

    actual = frame(course_model_tuning(spark, awkward.path), "penalty").iloc[0]
    assert (actual["n_scored"], actual["n_dropped"]) == (
        len(test),
        len(rest) - len(test),
    )
    errors = test["rating"] - model.look_up(model.scores, test)
    assert actual["rmse"] == approx(brute.rms(errors), rel=1e-5)


def test_ranking_quality_counts_hits_among_held_out_courses(spark, sample, tables):
    ratings = sample.frame(RATINGS_SQL)
    is_train = np.array(
        [bucket(f"{u}:{c}") < 8 for u, c, _ in ratings.itertuples(index=False)]
    )
    watched = ratings[is_train].groupby("user_id")["course_id"].agg(set)
    held_out = ratings[~is_train].groupby("user_id")["course_id"].agg(set)
    held_out = held_out[held_out.index.isin(watched.index)]

    views = (
        (u, c, r / 100, None) for u, c, r in ratings[is_train].itertuples(index=False)
    )
    personal = recommendations.course_recs_unwatched(
        spark, tables.add("course_views", views).path
    )
    viewer_counts = Counter(course for courses in watched for course in courses)
    popular = sorted(viewer_counts, key=lambda course: (-viewer_counts[course], course))
    recs_by_method = {
        "factors": frame(personal).groupby("user_id")["course_id"].agg(set).to_dict(),
        "popularity": {
            u: [c for c in popular if c not in ids][:5] for u, ids in watched.items()
        },
    }
    actual = frame(course_ranking_quality(spark, sample.path)).set_index("method")
    for method, recs in recs_by_method.items():
        hits = np.array(
            [len(ids.intersection(recs.get(u, ()))) for u, ids in held_out.items()]
        )
        expected = (
            len(hits),
            np.mean(hits > 0),
            hits.mean() / 5,
            np.mean(hits / held_out.map(len)),
        )
        assert actual.loc[method].tolist() == approx(expected)


def test_pivot_table_contains_summed_ratings(spark, sample, output):
    watch_table.course_watch_pivot(spark, sample.path, output)
    expected = (
        sample.frame(RATINGS_SQL)
        .groupby(["user_id", "course_id"])["rating"]
        .sum()
        .unstack()
    )
    wide = read_stored_table(spark, output, "watch_table", "user_id").set_index(
        "user_id"
    )
    assert wide.columns.tolist() == [str(course) for course in expected.columns]
    np.testing.assert_allclose(wide, expected)


def test_pivot_of_over_1000_courses_writes_one_table_overwritten_on_rerun(
    spark, tmp_path, output
):
    for n_courses in (1203, 3):
        views = [
            (course % 7, course, course / 2000, None) for course in range(n_courses)
        ]
        tables = Tables(tmp_path / str(n_courses)).add("course_views", views)
        watch_table.course_watch_pivot(spark, tables.path, output)
        wide = read_stored_table(spark, output, "watch_table", "user_id").set_index(
            "user_id"
        )
        assert wide.columns.tolist() == list(map(str, range(n_courses)))
        assert wide.count().max() == 1 and wide.sum().tolist() == approx(
            np.arange(n_courses) / 20
        )
        assert JobFolder(spark, "", output).table_names() == ["watch_table"]


@pytest.mark.parametrize(
    "job", [course_recommender, recommendations.course_pair_scores]
)
def test_higher_penalty_shrinks_scores(spark, small, job):
    default, shrunk = (
        frame(job(spark, small.path, **opts)) for opts in ({}, {"penalty": 30.0})
    )
    assert shrunk["score"].mean() < 0.8 * default["score"].mean()


def test_taste_segments_assign_users_to_nearest_centroid(spark, sample):
    mean_ratings = (
        sample.frame(RATINGS_SQL).groupby(["user_id", "course_id"])["rating"].mean()
    )
    points = mean_ratings.unstack(fill_value=0).to_numpy()
    actual = frame(watch_table.viewer_taste_segments(spark, sample.path), "user_id")
    segments = actual["segment"].to_numpy()
    assert 2 <= len(set(segments)) and set(segments) <= set(range(8))
    assert actual["segment_size"].tolist() == np.bincount(segments)[segments].tolist()
    centroids = brute.cluster_means(
        points, segments, np.full((8, points.shape[1]), np.inf)
    )
    distances = brute.distances(points, centroids)
    assigned_distances = distances[np.arange(len(points)), segments]
    np.testing.assert_allclose(actual["distance"], assigned_distances, atol=1e-6)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.95


def test_single_outlier_among_identical_viewers_gets_own_segment(spark, tables):
    tables.add("course_views", [(user_id, 1, 0.5, None) for user_id in range(300)])
    actual = frame(watch_table.viewer_taste_segments(spark, tables.path))
    assert set(actual["segment_size"]) == {300}
    tables.add("course_views", [(300, 2, 0.5, None)])
    actual = frame(watch_table.viewer_taste_segments(spark, tables.path))
    assert set(actual["segment_size"]) == {1, 300} and set(actual["distance"]) == {0}


def test_audience_estimates_are_within_tolerance(spark, sample):
    exact = sample.frame(
        """SELECT course_id, period, count(*) AS n_views, count(DISTINCT user_id) AS viewers
           FROM (SELECT *, unnest(['all', year(viewed_at) || '-Q' || quarter(viewed_at)]) AS period
                 FROM course_views)
           WHERE user_id IS NOT NULL AND course_id IS NOT NULL AND period IS NOT NULL
           GROUP BY ALL ORDER BY ALL"""
    )
    actual = frame(
        watch_table.course_audience_estimates(spark, sample.path), "course_id", "period"
    )
    assert actual.drop(columns="viewers").equals(exact.drop(columns="viewers"))
    tolerance = np.maximum(0.05 * exact["viewers"], 2)
    assert (abs(actual["viewers"] - exact["viewers"]) <= tolerance).all()
