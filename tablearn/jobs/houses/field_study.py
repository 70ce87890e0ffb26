"""Exploratory analysis of house sales fields to guide feature selection for the price model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablearn.cli import run_job
from tablearn.functions.sql import is_in
from tablearn.operators.correlation import compute_correlations
from tablearn.operators.profile import summarize
from tablearn.operators.screening import WELL_FORMED_VALIDATOR
from tablearn.sources.outputs import JobFolder
from tablearn.sources.schemas import MALFORMED
from tablearn.sources.tables import DataLocation, read_table

SHORTLIST_COLUMNS = (
    "price bedrooms bathrooms sqft_living floors sqft_above sqft_basement".split()
)
CANDIDATE_COLUMNS = (
    *SHORTLIST_COLUMNS,
    "sqft_lot",
    "yr_built",
    "sqft_living15",
    "sqft_lot15",
)


def house_field_study(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Compute summary statistics and correlate candidate features with price and each other.

    ``statistic`` is count, mean, stddev, min or max for each numeric field, corr_price for each
    candidate, and corr_matrix for each pair on the shortlist. Summaries ignore missing values,
    while correlations impute them as 0; ``house_pairwise_correlations`` excludes them instead. For
    CSV input, writes ``row_counts`` with the number of malformed lines, the only rows dropped.
    """
    sales = read_table(spark, data, "house_sales", keep_malformed=True)
    if MALFORMED in sales.columns:
        JobFolder(spark, "house_field_study", output).publish(
            row_counts=WELL_FORMED_VALIDATOR.counts(sales)
        )
        sales = WELL_FORMED_VALIDATOR.usable(sales).drop(MALFORMED)
    summaries = summarize(sales).selectExpr(
        """stack(5, 'count', double(n_values), 'mean', mean, 'stddev', stddev,
                 'min', double(min_value), 'max', double(max_value)) AS (statistic, value)""",
        "column_name",
        "'' AS other_column",
    )
    is_shortlisted = f"{is_in('column_a', SHORTLIST_COLUMNS)} AND {is_in('column_b', SHORTLIST_COLUMNS)}"
    statistic_exprs = f"IF({is_shortlisted}, 'corr_matrix', NULL), IF(column_b = 'price', 'corr_price', NULL)"
    correlations = compute_correlations(
        sales, CANDIDATE_COLUMNS, gaps_as_zero=True
    ).selectExpr(
        f"explode(array_compact(array({statistic_exprs}))) AS statistic",
        "correlation AS value",
        "column_a AS column_name",
        "column_b AS other_column",
    )
    return summaries.union(correlations).select(
        "statistic", "column_name", "other_column", "value"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the CLI. Accepts Parquet, or CSV with a header and an inferred schema."""
    run_job(house_field_study, ["house_sales"], argv)


if __name__ == "__main__":
    main()
