"""Pairwise correlations and price quantiles for house sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablearn.functions.sql import exprs
from tablearn.jobs.houses.sales import HAS_PRICE
from tablearn.operators.correlation import compute_correlations
from tablearn.operators.profile import approx_quantiles
from tablearn.sources.tables import DataLocation, read_table


def house_pairwise_correlations(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Correlate all numeric house fields using pairwise-complete observations."""
    sales = read_table(spark, data, "house_sales").drop("house_id", "sale_date")
    return compute_correlations(sales, sales.columns)


def house_price_quantiles(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each zipcode's price range and approximate quartiles, as a long tail skews the mean."""
    priced_sales = HAS_PRICE.usable(read_table(spark, data, "house_sales")).where(
        "zipcode IS NOT NULL"
    )
    quartiles = approx_quantiles("price", (0.25, 0.5, 0.75))
    return priced_sales.groupBy("zipcode").agg(
        *exprs(
            "count(1) AS n_sales",
            "min(price) AS min_price",
            f"{quartiles}[0] AS p25",
            f"{quartiles}[1] AS p50",
            f"{quartiles}[2] AS p75",
            "max(price) AS max_price",
        )
    )
