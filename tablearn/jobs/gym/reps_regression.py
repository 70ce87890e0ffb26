"""Least-squares regression of repetitions on age, height, weight and gender."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablearn.cli import run_job
from tablearn.jobs.gym.competitors import IS_COMPLETE
from tablearn.operators.linear_model import LinearModel, ElasticNetParams
from tablearn.operators.training import ModelSpec, Trainer
from tablearn.sources.outputs import JobFolder
from tablearn.sources.tables import DataLocation, read_table

DESIGN = ModelSpec(("age", "height", "weight"), ("gender",), label="no_of_reps")


def gym_reps_regression(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Regress repetitions on age, height, weight and gender, and score each competitor.

    Rows with nulls are excluded. Returns ``label`` and the fitted ``prediction`` for the rest,
    and writes ``row_counts`` and ``coefficients``.
    """
    results = read_table(spark, data, "gym_results", keep_malformed=True)
    competitors = IS_COMPLETE.usable(results)
    model, coefficients = _fit(competitors)
    JobFolder(spark, "gym_reps_regression", output).publish(
        row_counts=IS_COMPLETE.counts(results), coefficients=coefficients
    )
    scored = model.transform(competitors)
    return scored.selectExpr(
        "competitor_id", "double(no_of_reps) AS label", "prediction"
    )


def gym_reps_coefficients(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the repetitions model's named coefficients with its training r2 and RMSE.

    The least frequent gender is the reference category and has no coefficient.
    """
    _, coefficients = _fit(IS_COMPLETE.usable(read_table(spark, data, "gym_results")))
    return coefficients


def _fit(competitors: DataFrame) -> tuple[LinearModel, DataFrame]:
    trainer = Trainer.of(competitors, DESIGN)
    model = trainer.fit(ElasticNetParams(), drop_last=True)
    n_rows, rmse, r2 = trainer.score(model)
    return model, model.coefficients(
        competitors.sparkSession, n_rows=n_rows, r2=r2, rmse=rmse
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the CLI. Accepts Parquet, or CSV with a header and an inferred schema."""
    run_job(gym_reps_regression, ["gym_results"], argv)


if __name__ == "__main__":
    main()
