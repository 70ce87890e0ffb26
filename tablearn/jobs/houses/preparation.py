"""Preprocessing of house sales for modelling in this package or an external tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablearn.jobs.houses.sales import (
    BUCKET,
    DESIGN,
    INNER_BUCKET,
    MODEL_COLUMNS,
    TUNING_SPLIT,
    IS_TRAINABLE,
    select_training_rows,
)
from tablearn.operators.features import index_categories, slot_names, sparse_vector
from tablearn.sources.outputs import JobFolder
from tablearn.sources.tables import DataLocation, read_table


def house_training_table(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Select each sale's label and features, and reject rows that are invalid for training.

    ``reject_reason`` names the first invalid column. Writes valid rows to ``training`` and the
    rest, with their reason, to ``rejected``. Returns the union of both.
    """
    sales = read_table(spark, data, "house_sales")
    tables = JobFolder(spark, "house_training_table", output).publish(
        training=select_training_rows(sales),
        rejected=IS_TRAINABLE.rejected(sales).selectExpr(
            *MODEL_COLUMNS, "reject_reason"
        ),
    )
    training = tables["training"].read()
    rejected = tables["rejected"].read()
    return training.unionByName(rejected, allowMissingColumns=True)


def house_keyed_split(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Split sales 80/20 into training and holdout, and training 80/20 into fit and validation.

    Both splits use the MD5 hash of the house id, so they are reproducible across runs and tools.
    Writes the full rows to ``sales``, partitioned by ``role``.
    """
    split_sales = read_table(spark, data, "house_sales").selectExpr(
        "*",
        f"{BUCKET} AS bucket",
        f"{INNER_BUCKET} AS inner_bucket",
        f"{TUNING_SPLIT} AS role",
    )
    sales_table = JobFolder(spark, "house_keyed_split", output).table("sales")
    sales_table.replace(split_sales, partition_by=["role"])
    return sales_table.read().select(
        "house_id", "sale_date", "bucket", "inner_bucket", "role"
    )


def house_feature_vectors(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Return each valid sale's label and a sparse vector of its numeric and one-hot features.

    The encoding drops each column's least frequent category. Writes ``vectors`` and ``slot_names``.
    """
    training = select_training_rows(read_table(spark, data, "house_sales"))
    indexed = index_categories(training, training, DESIGN.categories)
    block_sizes = {
        column: max(n_values - 1, 0) for column, n_values in indexed.sizes.items()
    }
    size, indices, values = sparse_vector(DESIGN.numbers, block_sizes)
    vectors = indexed.rows.selectExpr(
        "house_id",
        "sale_date",
        "label",
        f"{size} AS vector_size",
        f"{indices} AS slots",
        f"{values} AS slot_values",
    )
    tables = JobFolder(spark, "house_feature_vectors", output).publish(
        vectors=vectors,
        slot_names=slot_names(DESIGN.numbers, block_sizes, indexed.labels),
    )
    return tables["vectors"].read()
