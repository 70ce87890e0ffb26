"""Point-in-time features from a user's earlier ratings, without leaking future data.

Rows are never joined to individual ratings. The ratings and lookup dates are unioned and aggregated
by user and day, and a window sums the preceding days. Even the most active user therefore costs at
most one row per item and day, and the window holds one row per day. Larger tables increase the
number of window tasks rather than their size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from tablearn.functions.sql import exprs, quoted
from tablearn.functions.values import zero_if_null, safe_divide
from tablearn.plans.joins import salted_join

FEATURES = ("n_recent", "n_items", "mean_rating")
ENTRIES_PER_TASK = 500_000


def with_prior_ratings(
    df: DataFrame, date_col: str, ratings_df: DataFrame, time_col: str, recent_days: int
) -> DataFrame:
    """Add features per ``user_id`` from ratings with ``time_col`` before the row's ``date_col``.

    ``n_recent`` counts ratings in the previous ``recent_days`` days. ``n_items`` (distinct items)
    and ``mean_rating`` cover all earlier days. Ratings must have both ids, and those without a
    timestamp are ignored. Rows with no earlier ratings, a null user or a null date get zeros.

    Both inputs are counted first, so materialize either one if it is expensive to compute.
    """
    keyed_df = df.selectExpr("*", f"bigint(unix_date({quoted(date_col)})) AS _day")
    events_df = ratings_df.selectExpr(
        "user_id",
        f"bigint(unix_date(date({quoted(time_col)}))) AS _day",
        "item_id",
        "rating",
    )
    # Lookup dates are represented as rows with a null item_id.
    union_df = events_df.unionByName(
        keyed_df.select("user_id", "_day"), allowMissingColumns=True
    )
    union_df = union_df.where("user_id IS NOT NULL AND _day IS NOT NULL")
    # By default, Spark sizes partitions by compressed bytes. Each task would then hold millions of
    # these narrow rows in two sorts and two hash tables at once.
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(math.ceil(union_df.count() / ENTRIES_PER_TASK), n_cores)
    daily_df = (
        union_df.groupBy("user_id", "item_id", "_day")
        .agg(*exprs("count(rating) AS n_ratings", "sum(rating) AS total"))
        .repartition(n_partitions, "user_id")
        .selectExpr("*", "min(_day) OVER (PARTITION BY user_id, item_id) AS first_day")
        .groupBy("user_id", "_day")
        .agg(
            *exprs(
                "sum(n_ratings) AS n_ratings",
                "sum(total) AS total",
                "count_if(item_id IS NOT NULL AND _day = first_day) AS n_new_items",
                "bool_or(item_id IS NULL) AS is_asked",
            )
        )
    )

    def sum_preceding(column: str, lookback_days: int | str = "UNBOUNDED") -> str:
        frame = f"RANGE BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING"
        return f"sum({column}) OVER (PARTITION BY user_id ORDER BY _day {frame})"

    features_df = daily_df.selectExpr(
        "*",
        f"{sum_preceding('n_ratings', recent_days)} AS n_recent",
        f"{sum_preceding('n_new_items')} AS n_items",
        f"{safe_divide(sum_preceding('total'), sum_preceding('n_ratings'))} AS mean_rating",
    )
    lookup_df = features_df.where("is_asked AND n_items > 0").select(
        "user_id", "_day", *FEATURES
    )
    return salted_join(keyed_df, lookup_df, ["user_id", "_day"], "left").selectExpr(
        *map(quoted, df.columns),
        *(f"{zero_if_null(name)} AS {name}" for name in FEATURES),
    )
