"""Build and solve alternating least squares (ALS) normal equations for a batch of user histories.

The equations for a user or item are packed into one row: the upper triangle of the sum of ff', the
sum of rating * f, and the rating count. Here f is each rating's item factors when solving for a
user, and vice versa. Rows for the same item from different batches can be summed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from tablearn.operators.moments import from_upper_triangle
from tablearn.plans.batches import flatten_lists, get_parent_indices


def equation_row_length(rank: int) -> int:
    """Return the length of one packed row of normal equations."""
    return (rank + 1) * (rank + 2) // 2


class RatingBatch:
    """Ratings from a batch of histories, with items indexed by position in the sorted ``ids``."""

    def __init__(self, histories: pa.RecordBatch, ids: np.ndarray):
        self._n_users = len(histories)
        self._n_items = len(ids)
        self._users = get_parent_indices(histories["item_ids"])
        self._items = np.searchsorted(ids, flatten_lists(histories["item_ids"]))
        self._counts = flatten_lists(histories["counts"]).astype(float)
        self._ratings = flatten_lists(histories["ratings"])

    def user_equations(self, item_factors: np.ndarray) -> np.ndarray:
        """Return one row of normal equations per user in the batch."""
        return self._equations(
            self._users, self._n_users, item_factors.T.take(self._items, 1)
        )

    def item_equations(self, user_factors: np.ndarray) -> np.ndarray:
        """Return this batch's partial normal equations, one row per item in ``ids``."""
        return self._equations(
            self._items, self._n_items, user_factors.T.take(self._users, 1)
        )

    def _equations(
        self, group_ids: np.ndarray, n_groups: int, factors: np.ndarray
    ) -> np.ndarray:
        def group_sum(values: np.ndarray) -> np.ndarray:
            return np.bincount(group_ids, values, n_groups)

        weighted = factors * self._counts
        products = [
            group_sum(weighted[i] * factors[j])
            for i, j in zip(*np.triu_indices(len(factors)))
        ]
        rhs = [group_sum(factor * self._ratings) for factor in weighted]
        return np.array([*products, *rhs, group_sum(self._counts)]).T


def solve_normal_equations(equations: np.ndarray, penalty: float) -> np.ndarray:
    """Solve each row for its factors. ``penalty`` must be positive and scales with rating count."""
    rank = math.isqrt(2 * equations.shape[1]) - 1
    products, rhs, n_ratings = np.split(equations, [-rank - 1, -1], axis=1)
    gram = from_upper_triangle(products, rank)
    gram[:, range(rank), range(rank)] += penalty * n_ratings
    return np.linalg.solve(gram, rhs[:, :, None])[:, :, 0]
