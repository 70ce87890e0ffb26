"""Elastic net house price regression with hyperparameter tuning and holdout evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablearn.cli import run_job
from tablearn.functions.splits import SEED, assign_split
from tablearn.functions.sql import nullable_double
from tablearn.jobs.houses.sales import (
    DESIGN,
    PARAM_GRID,
    IS_TRAINABLE,
    select_training_rows,
)
from tablearn.operators.training import Trainer, build_metrics_table
from tablearn.sources.outputs import JobFolder
from tablearn.sources.tables import DataLocation, read_table

SPLIT_FRACTIONS = {"fit": 0.64, "validation": 0.16, "holdout": 0.2}


def house_price_tuned_regression(
    spark: SparkSession, data: DataLocation, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Tune a regularised price regression over a nine-point grid, then score every valid sale.

    Categories are indexed on all valid sales. The model with the best validation r2 is refitted on
    all non-holdout rows. ``r2`` and ``rmse`` contain the holdout metrics for holdout rows and the
    training metrics for all other rows. Writes ``row_counts``, ``settings``, ``model``,
    ``coefficients`` and ``scores``. ``seed`` controls the split.
    """
    sales_df = read_table(spark, data, "house_sales", keep_malformed=True)
    split_expr = assign_split("house_id", SPLIT_FRACTIONS, seed)
    features_df = select_training_rows(sales_df).selectExpr(
        "*", f"{split_expr} AS role"
    )
    trainer = Trainer.of(features_df, DESIGN, "role")
    tuning_result = trainer.tune(
        PARAM_GRID, trainer.layout(drop_last=True), "fit", "validation"
    )
    model = tuning_result.model
    train_metrics = trainer.score(model, ["fit", "validation"])
    holdout_metrics = trainer.score(model, ["holdout"])
    JobFolder(spark, "house_price_tuned_regression", output).publish(
        row_counts=IS_TRAINABLE.counts(sales_df),
        settings=tuning_result.table(spark),
        model=model.to_table(spark),
        coefficients=model.coefficients(spark),
        scores=build_metrics_table(spark, train=train_metrics, holdout=holdout_metrics),
    )

    def build_metric_expr(metric: str) -> str:
        holdout_sql, train_sql = (
            nullable_double(getattr(metrics, metric))
            for metrics in (holdout_metrics, train_metrics)
        )
        return f"IF(role = 'holdout', {holdout_sql}, {train_sql}) AS {metric}"

    return model.transform(features_df).selectExpr(
        "house_id",
        "sale_date",
        "label",
        "role",
        "prediction",
        *model.setting.columns,
        build_metric_expr("r2"),
        build_metric_expr("rmse"),
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the CLI. Accepts Parquet, or CSV with a header and an inferred schema."""
    run_job(house_price_tuned_regression, ["house_sales"], argv)


if __name__ == "__main__":
    main()
