"""Column-level profiling of model inputs: data quality, cardinality and category labels."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tablearn.functions.sql import literal
from tablearn.jobs.houses import sales
from tablearn.jobs.subscribers import observations
from tablearn.operators.features import count_values, rank_values
from tablearn.operators.profile import count_quality_issues, estimate_cardinalities
from tablearn.sources.outputs import JobFolder
from tablearn.sources.tables import DataLocation, read_tables

FEATURE_TABLES = ("house_sales", "chapter_views", "free_trials", "gym_results")


def model_input_validation(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count the values in each input column that would break or distort model training.

    A missing column or type mismatch raises an error that names the column.
    """
    tables = read_tables(spark, data, *FEATURE_TABLES, "course_views")
    return _union_findings(
        {table_name: count_quality_issues(df) for table_name, df in tables.items()}
    )


def column_cardinality_estimates(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Estimate the cardinality of each input column to identify candidate categorical features."""
    tables = read_tables(spark, data, *FEATURE_TABLES)
    return _union_findings(
        {table_name: estimate_cardinalities(df) for table_name, df in tables.items()}
    )


def category_index_labels(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Index each categorical feature by descending frequency and write the mappings to ``labels``.

    Subscriber categories are counted over active observations only.
    """
    tables = read_tables(spark, data, "house_sales", "chapter_views", "gym_results")
    active_df = observations.IS_ACTIVE.usable(tables["chapter_views"])
    counts_by_table = {
        "house_sales": count_values(tables["house_sales"], sales.DESIGN.categories),
        "chapter_views": count_values(active_df, observations.CATEGORICAL_FEATURES),
        "gym_results": count_values(tables["gym_results"], ["gender"]),
    }
    labels_df = rank_values(
        _union_findings(counts_by_table), by=["table_name", "column_name"]
    ).select("table_name", "column_name", "value", "category_index", "n_rows")
    return (
        JobFolder(spark, "category_index_labels", output)
        .table("labels")
        .replace(labels_df)
        .read()
    )


def _union_findings(findings_by_table: Mapping[str, DataFrame]) -> DataFrame:
    tagged_dfs = [
        df.selectExpr(f"{literal(table_name)} AS table_name", "*")
        for table_name, df in findings_by_table.items()
    ]
    return reduce(DataFrame.union, tagged_dfs)
