"""End-to-end ML pipeline for raw sales: preprocessing, encoding and tuned price regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession

from tablearn.cli import run_job
from tablearn.functions.splits import SEED, assign_split
from tablearn.jobs.houses.sales import (
    ABOVE_GROUND_RATIO,
    DESIGN,
    PARAM_GRID,
    IS_TRAINABLE,
)
from tablearn.operators.evaluation import regression_metrics
from tablearn.operators.stages import Tuner, pipeline_from_table, pipeline_to_table
from tablearn.sources.outputs import JobFolder
from tablearn.sources.stored import StoredTable
from tablearn.sources.tables import DataLocation, read_table

SPLIT_FRACTIONS = {"train": 0.8, "holdout": 0.2}


def build_price_pipeline(seed: int = SEED + 1) -> Pipeline:
    """Build an unfitted pipeline for predicting prices from raw ``house_sales`` rows."""
    feature_sql = f"SELECT *, price AS label, {ABOVE_GROUND_RATIO} AS sqft_above_percent FROM __THIS__"
    tuner = Tuner(DESIGN, PARAM_GRID, key="house_id", seed=seed)
    return Pipeline(stages=[SQLTransformer(statement=feature_sql), tuner])


def load_price_model(spark: SparkSession, output: str) -> PipelineModel:
    """Load the pipeline model last saved to ``output``, for scoring raw sales."""
    return pipeline_from_table(StoredTable(spark, f"{output}/model").read())


def house_price_raw_row_model(
    spark: SparkSession, data: DataLocation, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Split the data, fit encoding and tuned regression as one pipeline, and score the raw sales.

    No holdout data leaks into the model, including its category encoding; ``unseen`` flags rows
    with a category not seen in training. Writes ``row_counts``, the full pipeline ``model`` for
    ``load_price_model``, its ``coefficients`` with the selected hyperparameters, and its
    ``scores``. A different ``seed`` produces a different split.
    """
    sales = read_table(spark, data, "house_sales", keep_malformed=True)
    split_expr = assign_split("house_id", SPLIT_FRACTIONS, seed)
    valid_sales = IS_TRAINABLE.usable(sales).selectExpr("*", f"{split_expr} AS role")
    pipeline_model = build_price_pipeline(seed + 1).fit(
        valid_sales.where("role = 'train'")
    )
    scored = pipeline_model.transform(valid_sales)
    best_model = pipeline_model.stages[-1].best
    JobFolder(spark, "house_price_raw_row_model", output).publish(
        row_counts=IS_TRAINABLE.counts(sales),
        model=pipeline_to_table(spark, pipeline_model),
        coefficients=best_model.coefficients(spark, **best_model.setting._asdict()),
        scores=scored.groupBy("role").agg(*regression_metrics()),
    )
    return scored.selectExpr(
        "house_id",
        "sale_date",
        "label",
        "role",
        "unseen",
        "prediction",
        *best_model.setting.columns,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the CLI. Accepts Parquet, or CSV with a header and an inferred schema."""
    run_job(house_price_raw_row_model, ["house_sales"], argv)


if __name__ == "__main__":
    main()
