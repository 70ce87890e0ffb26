"""A fitted factor model for recommending items and scoring user-item pairs."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tablearn.operators.matching import find_top_matches, dot_products
from tablearn.operators.ratings import own_rating
from tablearn.plans.joins import lookup_join, salted_join
from tablearn.plans.lineage import materialize


@dataclass(frozen=True)
class FactorModel:
    """``users`` holds rating histories and ``factors``; ``items`` holds ``n_ratings`` and ``factors``."""

    users: DataFrame
    items: DataFrame
    rank: int

    def materialized(self) -> FactorModel:
        """Return a copy with ``users`` materialized, to avoid recomputing their factors on reuse."""
        return replace(self, users=materialize(self.users))

    def for_users(self, requested_users: DataFrame) -> FactorModel:
        """Return a copy filtered to ``requested_users``, ignoring unknown and duplicate ids."""
        user_ids = requested_users.select("user_id").distinct()
        return replace(
            self, users=lookup_join(self.users, user_ids, ["user_id"], "left_semi")
        )

    def top_items(self, count: int, unrated_only: bool = False) -> DataFrame:
        """Return the rating histories with each user's top items as ``matches`` and ``scores``."""
        return find_top_matches(
            self.users,
            self.items.select("item_id", "factors"),
            key="user_id",
            vector="factors",
            width=self.rank,
            similarity=dot_products,
            count=count,
            exclude="item_ids" if unrated_only else None,
        )

    def recommend(self, count: int, unrated_only: bool = False) -> DataFrame:
        """Return each user's top items as rows of ``rank``, ``item_id``, ``score`` and ``own_rating``."""
        ranked = explode_matches(self.top_items(count, unrated_only))
        return ranked.selectExpr(
            "user_id",
            "rank",
            "item_id",
            "score",
            f"{own_rating('item_id')} AS own_rating",
        )

    def score(self, pairs: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add ``own_rating`` and ``score`` to rows of ``user_id`` and ``item_id``.

        Pairs with an unknown user or item are dropped, or get a null score if ``keep_unknown`` is set.
        """
        how = "left" if keep_unknown else "inner"
        requested_users = self.for_users(pairs).users
        users = requested_users.selectExpr(
            "user_id", "item_ids", "ratings", "factors AS taste"
        )
        with_users = salted_join(pairs, users, ["user_id"], how)
        items = self.items.select("item_id", "factors")
        return lookup_join(with_users, items, ["item_id"], how).selectExpr(
            *pairs.columns,
            f"{own_rating('item_id')} AS own_rating",
            f"{dot_product('taste', 'factors', self.rank)} AS score",
        )


def explode_matches(df: DataFrame) -> DataFrame:
    """Explode ``matches`` and ``scores`` into ``rank`` (1-based), ``item_id`` and ``score``."""
    return df.selectExpr("*", "posexplode(matches) AS (place, item_id)").selectExpr(
        "* EXCEPT (matches, scores, place)",
        "place + 1 AS rank",
        "scores[place] AS score",
    )


def dot_product(left: str, right: str, width: int) -> str:
    """Build a SQL dot product of two arrays, unrolled so that it stays in whole-stage codegen."""
    products = (f"{left}[{i}] * {right}[{i}]" for i in range(width))
    return f"({' + '.join(products)})"
