"""Jobs that load delivered CSV lines into their feed's target table.

Both jobs read the ``csv_lines`` table, whose path may also point to a directory of raw files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablearn.functions.values import finite_or_null
from tablearn.jobs.deliveries.feeds import SALE_KEY, parse_feed
from tablearn.operators.csv_checks import get_rejected_lines, get_valid_lines
from tablearn.plans.concurrent import run_concurrently
from tablearn.plans.lineage import cached
from tablearn.sources.outputs import JobFolder
from tablearn.sources.schemas import SCHEMAS
from tablearn.sources.stored import MergeRule
from tablearn.sources.tables import DataLocation, read_table

# Rows copied from house_sales have a null line_id, so any delivered line takes precedence.
SALES_MERGE_RULE = MergeRule(
    SALE_KEY, latest_by=["line_id"], combined={"registered": "bool_or"}
)
MERGE_ACTION = "CASE WHEN line_id IS NULL THEN 'kept' WHEN registered THEN 'updated' ELSE 'inserted' END"


def chapter_view_files_load(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Load all part-r-*.csv subscriber exports into one typed table, setting bad lines aside.

    Every line ends up in either ``observations`` or ``quarantine``. A rerun replaces both.
    """
    folder = JobFolder(spark, "chapter_view_files_load", output)
    with cached(
        parse_feed(read_table(spark, data, "csv_lines"), "chapter_views")
    ) as parsed:
        tables = folder.publish(
            observations=get_valid_lines(parsed), quarantine=get_rejected_lines(parsed)
        )
    return tables["observations"].read()


def house_sales_merge(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected house sales from delivered files.

    The first run initializes the ``sales`` table from ``house_sales``. Every run upserts the valid
    lines into it and writes the invalid ones to ``quarantine``. The latest line for a sale replaces
    its entire row, so the merge is idempotent. ``action`` is 'kept', 'updated' or 'inserted'.
    """
    folder = JobFolder(spark, "house_sales_merge", output)
    sales_table = folder.table("sales", merge=SALES_MERGE_RULE)

    def init_sales_table() -> None:
        if not sales_table.exists():
            initial_sales = read_table(spark, data, "house_sales").dropDuplicates(
                list(SALE_KEY)
            )
            sales_table.replace(
                _select_merge_columns(
                    initial_sales, line_id="bigint(NULL)", registered=True
                )
            )

    with cached(
        parse_feed(read_table(spark, data, "csv_lines"), "house_sales")
    ) as parsed:
        run_concurrently(
            spark,
            init_sales_table,
            lambda: folder.publish(quarantine=get_rejected_lines(parsed)),
        )
        sales_table.upsert(
            _select_merge_columns(
                get_valid_lines(parsed), line_id="line_id", registered=False
            )
        )
    return sales_table.read().selectExpr(
        *SCHEMAS["house_sales"], f"{MERGE_ACTION} AS action"
    )


def _select_merge_columns(df: DataFrame, line_id: str, registered: bool) -> DataFrame:
    columns = (
        f"{finite_or_null(name)} AS {name}" if dtype == "double" else name
        for name, dtype in SCHEMAS["house_sales"].items()
    )
    return df.selectExpr(
        *columns, f"{line_id} AS line_id", f"{registered} AS registered"
    )
