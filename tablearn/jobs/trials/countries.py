"""Group trial countries to reduce cardinality for decision tree models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablearn.functions.sql import exprs
from tablearn.jobs.trials.trials import read_trials
from tablearn.operators.features import index_categories
from tablearn.operators.grouping import group_rare_values
from tablearn.sources.tables import DataLocation, read_table


def trial_country_grouping(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each trial's country group and label.

    Also registers the SQL function ``group_country`` in the session.
    """
    return read_trials(spark, data).select(
        "trial_id", "country", "country_group", "label"
    )


def trial_country_index_lookup(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Build a lookup table from country index to country group and conversion rate."""
    trials_df = read_trials(spark, data)
    indexed = index_categories(trials_df, trials_df, ["country_group"])
    counts_df = indexed.rows.groupBy("country_group_index").agg(
        *exprs("count(1) AS n_trials", "sum(label) AS n_converted")
    )
    return indexed.decode(counts_df, "country_group").selectExpr(
        "country_group_index AS country_index",
        "country_group",
        "n_trials",
        "n_converted",
        "n_converted / n_trials AS conversion_rate",
    )


def rare_country_grouping(
    spark: SparkSession, data: DataLocation, max_groups: int = 32
) -> DataFrame:
    """Keep the most frequent countries and group the rest as 'OTHER'."""
    trials_df = read_table(spark, data, "free_trials")
    grouped_df = group_rare_values(trials_df, "country", "country_group", max_groups)
    return grouped_df.selectExpr(
        "trial_id", "country_group", "country_group_index AS group_index"
    )
