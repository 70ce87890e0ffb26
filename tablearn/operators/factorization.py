"""Alternating least squares (ALS) on explicit ratings, supporting 64-bit ids and skewed items.

The loss matches MLlib's: the sum over all ratings of (rating - u.v)^2 + penalty * (|u|^2 + |v|^2).
However, MLlib's estimator only accepts 32-bit ids and gathers all ratings of an item in one task,
which fails when a single item has a third of the ratings. Here ratings stay partitioned by user.
Each task solves for its own users' factors and computes partial sums of each item's normal
equations, so only those small partial sums are exchanged.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablearn.functions.splits import SEED, hash_uniform
from tablearn.functions.sql import array_of, exprs
from tablearn.operators.factor_model import FactorModel
from tablearn.operators.normal_equations import (
    RatingBatch,
    equation_row_length,
    solve_normal_equations,
)
from tablearn.operators.ratings import get_rated_items, to_cells
from tablearn.plans.batches import (
    flatten_lists,
    sum_over_batches,
    to_lists,
    to_matrix,
    with_batch_columns,
)
from tablearn.plans.bounded import TooLarge, collect_bounded
from tablearn.plans.joins import salted_join
from tablearn.plans.lineage import cached, materialize

log = logging.getLogger(__name__)

RANK = 10
ITERATIONS = 10
PENALTY = 0.1
# Item factors are broadcast to every task up to this many items. Above it, a join is used.
MAX_BROADCAST_ITEMS = 50_000

_RATING_COLUMNS = ("item_ids", "counts", "ratings")
_RATING_AND_FACTOR_COLUMNS = (*_RATING_COLUMNS, "factors")


def factorize(
    histories: DataFrame, penalty: float = PENALTY, **options: int
) -> FactorModel:
    """Fit a single ALS model; see ``fit_factor_models``."""
    return fit_factor_models(histories, [penalty], **options)[0]


def fit_factor_models(
    histories: DataFrame,
    penalties: Sequence[float],
    rank: int = RANK,
    iterations: int = ITERATIONS,
    seed: int = SEED,
) -> list[FactorModel]:
    """Fit one ALS model per penalty, sharing passes over the materialized histories.

    User factors are initialised to unit vectors derived from the user id, so the same ratings
    always give the same model. Each iteration solves for the item factors, then the user factors.
    """
    if min(penalties) <= 0:
        raise ValueError(f"penalties must be positive, got {list(penalties)}")
    with cached(histories.select("user_id", *_RATING_COLUMNS)) as ratings:
        start = ratings.selectExpr(
            "*", f"{random_factors('user_id', rank, seed)} AS factors"
        )
        try:
            items = collect_bounded(
                get_rated_items(ratings), MAX_BROADCAST_ITEMS, "items"
            )
        except TooLarge as exc:
            log.info("alternating by joins: %s", exc)
            run_als = partial(_run_als_by_joins, histories, start, rank, iterations)
            return [run_als(penalty) for penalty in penalties]
        item_ids = np.sort(items["item_id"].to_numpy())
        return _run_als_map_side(
            histories, start, rank, iterations, item_ids, penalties
        )


def random_factors(key: str, rank: int = RANK, seed: int = SEED) -> str:
    """Return SQL for a pseudo-random unit vector that depends only on the key and seed."""
    components = [
        f"({hash_uniform(f'{key}, {axis}', seed)} - 0.5D)" for axis in range(rank)
    ]
    norm = f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)})"
    return f"zip_with({array_of(components)}, array_repeat({norm}, {rank}), (x, norm) -> x / norm)"


def item_equations(users: DataFrame, rank: int = RANK) -> DataFrame:
    """Compute each item's normal ``equations`` from user histories with a ``factors`` column."""
    return _sum_partial_equations(
        _compute_partial_equations(users.select(*_RATING_AND_FACTOR_COLUMNS)), rank
    )


def update_item_equations(
    items: DataFrame, old_users: DataFrame, new_users: DataFrame, rank: int = RANK
) -> DataFrame:
    """Update item ``equations`` incrementally: subtract ``old_users`` and add ``new_users``."""
    retractions = old_users.withColumn("counts", F.expr("transform(counts, n -> -n)"))
    deltas = _compute_partial_equations(
        retractions.select(*_RATING_AND_FACTOR_COLUMNS).union(
            new_users.select(*_RATING_AND_FACTOR_COLUMNS)
        )
    )
    return _sum_partial_equations(
        deltas.union(items.select("item_id", "equations")), rank
    )


def solve_items(equations: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Add ``n_ratings`` and the ``factors`` that solve each row's ``equations``."""

    def solve_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = to_matrix(batch["equations"])
        return [
            _get_rating_counts(rows),
            to_lists(solve_normal_equations(rows, penalty)),
        ]

    return with_batch_columns(
        equations, solve_batch, "n_ratings bigint, factors array<double>"
    )


def solve_users(
    histories: DataFrame, items: DataFrame, penalty: float = PENALTY, rank: int = RANK
) -> DataFrame:
    """Add each user's optimal ``factors``, given factors for every item in the histories."""
    items = items.select("item_id", "factors")
    try:
        item_table = collect_bounded(items, MAX_BROADCAST_ITEMS, "items").sort_by(
            "item_id"
        )
    except TooLarge:
        return _solve_users_by_joins(histories, items, penalty, rank)
    item_ids = item_table["item_id"].to_numpy()
    item_factors = to_matrix(item_table["factors"])
    return _solve_users_map_side(histories, item_ids, item_factors, penalty)


def _run_als_map_side(
    histories: DataFrame,
    start: DataFrame,
    rank: int,
    iterations: int,
    item_ids: np.ndarray,
    penalties: Sequence[float],
) -> list[FactorModel]:
    """Run ALS with one pass per iteration, without shuffling ratings or storing user factors."""

    def compute_initial_equations(batch: pa.RecordBatch) -> np.ndarray:
        return RatingBatch(batch, item_ids).item_equations(to_matrix(batch["factors"]))

    def compute_next_equations(
        item_factors: list[np.ndarray], batch: pa.RecordBatch
    ) -> np.ndarray:
        rating_batch = RatingBatch(batch, item_ids)
        partial_equations = []
        for factors, penalty in zip(item_factors, penalties):
            user_factors = solve_normal_equations(
                rating_batch.user_equations(factors), penalty
            )
            partial_equations.append(rating_batch.item_equations(user_factors))
        return np.array(partial_equations)

    ratings = start.select(*_RATING_COLUMNS)
    initial_equations = sum_over_batches(
        start, compute_initial_equations, (len(item_ids), equation_row_length(rank))
    )
    item_factors = [
        solve_normal_equations(initial_equations, penalty) for penalty in penalties
    ]
    for _ in range(iterations - 1 if len(item_ids) else 0):
        aggregate_batch = partial(compute_next_equations, item_factors)
        equations = sum_over_batches(
            ratings, aggregate_batch, (len(penalties), *initial_equations.shape)
        )
        item_factors = [
            solve_normal_equations(eqs, penalty)
            for eqs, penalty in zip(equations, penalties)
        ]

    models = []
    for factors, penalty in zip(item_factors, penalties):
        users = _solve_users_map_side(histories, item_ids, factors, penalty)
        items = {
            "item_id": item_ids,
            "n_ratings": _get_rating_counts(initial_equations),
            "factors": to_lists(factors),
        }
        models.append(
            FactorModel(
                users, start.sparkSession.createDataFrame(pa.table(items)), rank
            )
        )
    return models


def _run_als_by_joins(
    histories: DataFrame, start: DataFrame, rank: int, iterations: int, penalty: float
) -> FactorModel:
    """Run ALS with item factors in a DataFrame, which scales to any number of items."""
    users = start
    for _ in range(iterations):
        items = materialize(
            solve_items(item_equations(users, rank), penalty).drop("equations")
        )
        users = _solve_users_by_joins(histories, items.drop("n_ratings"), penalty, rank)
    return FactorModel(users, items, rank)


def _solve_users_map_side(
    histories: DataFrame, item_ids: np.ndarray, item_factors: np.ndarray, penalty: float
) -> DataFrame:
    def solve_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            to_lists(
                solve_normal_equations(
                    RatingBatch(batch, item_ids).user_equations(item_factors), penalty
                )
            )
        ]

    return with_batch_columns(histories, solve_batch, "factors array<double>")


def _solve_users_by_joins(
    histories: DataFrame, items: DataFrame, penalty: float, rank: int
) -> DataFrame:
    # Swap users and items to reuse the item solver: each rating becomes a one-user item history.
    transposed = salted_join(to_cells(histories), items, ["item_id"]).selectExpr(
        "array(user_id) AS item_ids",
        "array(n_ratings) AS counts",
        "array(rating) AS ratings",
        "factors",
    )
    user_factors = solve_items(item_equations(transposed, rank), penalty)
    return histories.join(
        user_factors.selectExpr("item_id AS user_id", "factors"), "user_id"
    )


def _compute_partial_equations(users: DataFrame) -> DataFrame:
    """Compute partial normal equations for each item rated in each batch of users."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            item_ids = np.unique(flatten_lists(batch["item_ids"]))
            equations = RatingBatch(batch, item_ids).item_equations(
                to_matrix(batch["factors"])
            )
            yield pa.record_batch(
                {"item_id": item_ids, "equations": to_lists(equations)}
            )

    return users.mapInArrow(process_batches, "item_id bigint, equations array<double>")


def _sum_partial_equations(partial_equations: DataFrame, rank: int) -> DataFrame:
    sum_exprs = (f"sum(equations[{i}])" for i in range(equation_row_length(rank)))
    return partial_equations.groupBy("item_id").agg(
        *exprs(f"{array_of(sum_exprs)} AS equations")
    )


def _get_rating_counts(equations: np.ndarray) -> pa.Array:
    return pa.array(equations[:, -1].round().astype(np.int64))
