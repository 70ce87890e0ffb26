"""Evaluate factor models on held-out ratings using prediction error and ranking metrics.

``is_train`` is always a predicate on ``user_id`` and ``item_id``, so all ratings for a user-item
pair fall in the same split.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame

from tablearn.functions.metrics import mean
from tablearn.functions.sql import exprs, literal, nullable_double
from tablearn.operators.factor_model import FactorModel, dot_product
from tablearn.operators.factorization import PENALTY, RANK, factorize, fit_factor_models
from tablearn.operators.ratings import merge_duplicate_ratings, to_cells, to_histories
from tablearn.plans.bounded import local_table
from tablearn.plans.joins import lookup_join
from tablearn.plans.lineage import materialize

_HOLDOUT_ERRORS_SCHEMA = """
    penalty double, n_scored bigint, n_dropped bigint, baseline_rmse double, rmse double,
    is_best boolean"""


def compute_holdout_errors(
    ratings: DataFrame, is_train: str, penalties: Sequence[float]
) -> DataFrame:
    """Compute the holdout RMSE for each penalty and for a baseline that predicts the training mean.

    A held-out rating is scored only if its user and item both appear in the training set. Models
    for all penalties share the same passes over the data.
    """
    rating_stats = materialize(
        ratings.groupBy("user_id", "item_id")
        .agg(
            *exprs(
                "count(1) AS n_ratings",
                "avg(rating) AS rating",
                "var_pop(rating) AS spread",
            )
        )
        .selectExpr("*", f"{is_train} AS is_train")
    )
    n_held_out, mean_rating = rating_stats.selectExpr(
        "coalesce(sum(IF(is_train, 0, n_ratings)), 0)",
        "try_divide(sum(IF(is_train, n_ratings * rating, 0)), sum(IF(is_train, n_ratings, 0)))",
    ).first()
    models = fit_factor_models(_histories_with_holdout(rating_stats), penalties)
    held_out = _union_with_index(
        [
            model.users.selectExpr("factors AS taste", "inline(held_out)")
            for model in models
        ]
    )
    items = _union_with_index(
        [model.items.select("item_id", "factors") for model in models]
    )

    def rmse(prediction: str) -> str:
        squared_error = f"(spread + pow(rating - {prediction}, 2))"
        return f"sqrt({mean(squared_error, copies='n_ratings')})"

    predictions = nullable_double(mean_rating), dot_product("taste", "factors", RANK)
    errors = (
        lookup_join(held_out, items, ["model", "item_id"])
        .groupBy("model")
        .agg(*exprs("sum(n_ratings)", *map(rmse, predictions)))
    )
    metrics_by_model = {idx: metrics for idx, *metrics in errors.collect()}
    best_idx = min(
        sorted(metrics_by_model), key=lambda idx: metrics_by_model[idx][-1], default=0
    )
    records = []
    for idx, penalty in enumerate(penalties):
        n_scored, baseline_rmse, model_rmse = metrics_by_model.get(idx, (0, None, None))
        records.append(
            (
                penalty,
                n_scored,
                n_held_out - n_scored,
                baseline_rmse,
                model_rmse,
                idx == best_idx,
            )
        )
    return local_table(ratings.sparkSession, records, _HOLDOUT_ERRORS_SCHEMA)


def evaluate_ranking(
    ratings: DataFrame, is_train: str, count: int, penalty: float = PENALTY
) -> DataFrame:
    """Compute holdout hit rate, precision and recall over each user's top ``count`` unrated items.

    Returns one row per ``method``: 'factors' and 'popularity', a baseline that recommends the items
    rated by the most users. Only users with ratings in both splits are evaluated.
    """
    deduplicated = merge_duplicate_ratings(ratings).selectExpr(
        "*", f"{is_train} AS is_train"
    )
    histories = _histories_with_holdout(deduplicated)
    # The popularity baseline is a rank-1 model in which every user has the same factor.
    ratings_by_item = to_cells(histories).groupBy("item_id")
    popularity_model = FactorModel(
        users=histories.selectExpr("*", "array(1D) AS factors"),
        items=ratings_by_item.agg(*exprs("array(double(count(1))) AS factors")),
        rank=1,
    )

    def evaluate_model(method: str, model: FactorModel) -> DataFrame:
        eval_model = replace(model, users=model.users.where("size(held_out) > 0"))
        hits = eval_model.top_items(count, unrated_only=True).selectExpr(
            "size(array_intersect(matches, held_out.item_id)) AS n_hits",
            "size(held_out) AS n_held_out",
        )
        return hits.selectExpr(
            f"{literal(method)} AS method",
            "count(1) AS n_users",
            "avg(int(n_hits > 0)) AS hit_rate",
            f"avg(n_hits / {count}) AS precision",
            "avg(n_hits / n_held_out) AS recall",
        )

    factor_model = factorize(histories, penalty)
    return evaluate_model("factors", factor_model).union(
        evaluate_model("popularity", popularity_model)
    )


def _histories_with_holdout(ratings: DataFrame) -> DataFrame:
    """Build training histories that include each user's ``held_out`` ratings, to avoid a join."""
    fields = ", ".join(
        name for name in ratings.columns if name not in ("user_id", "is_train")
    )
    held_out = f"collect_list(struct({fields})) FILTER (WHERE NOT is_train) AS held_out"
    return materialize(
        to_histories(ratings, "is_train", held_out).where("size(item_ids) > 0")
    )


def _union_with_index(dfs: Sequence[DataFrame]) -> DataFrame:
    indexed_dfs = (df.selectExpr("*", f"{idx} AS model") for idx, df in enumerate(dfs))
    return reduce(DataFrame.union, indexed_dfs)
