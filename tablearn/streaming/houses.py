"""Streaming summary statistics for house sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablearn.functions import metrics
from tablearn.functions.sql import exprs
from tablearn.jobs.houses.sales import HAS_PRICE
from tablearn.sources.outputs import JobFolder
from tablearn.sources.tables import DataLocation, stream_table
from tablearn.streaming.runner import deduplicate_stream, for_each_batch


def stream_house_profile(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Maintain monthly price statistics and the size-price correlation for drift monitoring.

    Sales are deduplicated without a watermark. Results are written to the ``months`` table.
    """
    priced_df = HAS_PRICE.usable(stream_table(spark, data, "house_sales"))
    sales_df = priced_df.where("sqft_living IS NOT NULL")
    key_columns = ["house_id", "sale_date"]
    profile_df = (
        deduplicate_stream(
            sales_df.select(*key_columns, "price", "sqft_living"), key_columns
        )
        .groupBy(*exprs("trunc(sale_date, 'month') AS month_start"))
        .agg(
            *exprs(
                "count(1) AS n_sales",
                "avg(price) AS mean_price",
                f"{metrics.sample_stddev('price')} AS stddev_price",
                "min(price) AS min_price",
                "max(price) AS max_price",
                f"{metrics.correlation('sqft_living', 'price')} AS size_correlation",
            )
        )
    )
    folder = JobFolder(spark, "stream_house_profile", output)
    months_table = folder.table("months")
    for_each_batch(
        profile_df, folder, months_table.replace, "complete", state="growing"
    )
    return months_table.read()
