"""Ridge price model diagnostics: feature ablation, learning curve and prediction intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablearn.functions.sql import exprs, nullable_double
from tablearn.jobs.houses.sales import (
    BUCKET,
    DESIGN,
    RIDGE,
    HOLDOUT_SPLIT,
    read_training_rows,
)
from tablearn.operators.features import FeatureLayout
from tablearn.operators.linear_model import ModelMetrics
from tablearn.operators.profile import approx_quantiles
from tablearn.operators.training import Trainer
from tablearn.plans.bounded import local_table
from tablearn.plans.joins import lookup_join
from tablearn.plans.lineage import materialize
from tablearn.sources.tables import DataLocation

TRAINING_BUCKETS = 8
# Grades with fewer calibration sales than this fall back to the global margin.
MIN_SALES_FOR_MARGIN = 50


def house_feature_contributions(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute drop-column feature importance for the price model on the holdout set.

    Unlike correlation with price, this measures what a feature adds given all the others.
    ``r2_lost`` is the decrease from the full model's r2. All refits share a single scan.
    """
    trainer = Trainer.of(read_training_rows(spark, data), DESIGN, HOLDOUT_SPLIT)

    def fit_and_evaluate(layout: FeatureLayout) -> ModelMetrics:
        [model] = trainer.fit_each([RIDGE], layout, ["train"])
        return trainer.score(model, ["holdout"])

    full_layout = trainer.layout(["train"])
    full_r2 = fit_and_evaluate(full_layout).r2
    records = []
    for feature in (*DESIGN.numbers, *DESIGN.categories):
        n_holdout, rmse, r2 = fit_and_evaluate(full_layout.without(feature))
        records.append(
            (feature, n_holdout, rmse, r2, None if r2 is None else full_r2 - r2)
        )
    schema = "feature string, n_holdout bigint, rmse double, r2 double, r2_lost double"
    return local_table(spark, records, schema)


def house_learning_curve(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the price model's learning curve over 10% to 80% of the houses in a single scan.

    More data helps while ``holdout_rmse`` decreases with ``train_share``; once it converges to
    ``train_rmse``, only better features will. Every model uses the same 20% holdout set.
    """
    trainer = Trainer.of(
        read_training_rows(spark, data),
        DESIGN,
        part=f"least({BUCKET}, {TRAINING_BUCKETS})",
    )
    records = []
    for n_buckets in range(1, TRAINING_BUCKETS + 1):
        model = trainer.fit(RIDGE, range(n_buckets))
        train = trainer.score(model, range(n_buckets))
        holdout = trainer.score(model, [TRAINING_BUCKETS])
        records.append(
            (n_buckets / 10, train.n_rows, train.rmse, holdout.rmse, holdout.r2)
        )
    schema = """train_share double, n_train bigint, train_rmse double, holdout_rmse double,
                holdout_r2 double"""
    return local_table(spark, records, schema)


def house_price_intervals(
    spark: SparkSession, data: DataLocation, coverage: float = 0.9
) -> DataFrame:
    """Compute split conformal prediction intervals for holdout sales at the target ``coverage``.

    Trains on 60% of the houses and calibrates on another 20%. Margins are computed per grade
    because errors are larger for high-grade houses. The remaining 20% are returned with ``low``
    and ``high`` bounds; ``covered`` indicates whether the actual price is within the interval.
    """
    split_expr = (
        f"IF({BUCKET} < 6, 'train', IF({BUCKET} < 8, 'calibration', 'holdout')) AS role"
    )
    sales = read_training_rows(spark, data).selectExpr("*", split_expr)
    scored = (
        Trainer.of(sales.where("role = 'train'"), DESIGN).fit(RIDGE).transform(sales)
    )

    margin_expr = (
        f"{approx_quantiles('abs(label - prediction)', [coverage])}[0] AS margin"
    )
    margins = materialize(
        scored.where("role = 'calibration'")
        .rollup("grade")
        .agg(*exprs("count(1) AS n", margin_expr))
    )
    global_margin = margins.where("grade IS NULL").selectExpr("max(margin)").first()[0]
    grade_margins = margins.where(f"n >= {MIN_SALES_FOR_MARGIN}")
    return (
        lookup_join(scored.where("role = 'holdout'"), grade_margins, ["grade"], "left")
        .selectExpr(
            "* EXCEPT (margin)",
            f"coalesce(margin, {nullable_double(global_margin)}) AS margin",
        )
        .selectExpr(
            "house_id",
            "sale_date",
            "grade",
            "label",
            "prediction",
            "prediction - margin AS low",
            "prediction + margin AS high",
            "abs(label - prediction) <= margin AS covered",
        )
    )
