"""Price model coefficients, error analysis, cross-validation and batch scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablearn.functions import metrics
from tablearn.functions.sql import exprs
from tablearn.functions.values import is_finite
from tablearn.jobs.houses.sales import (
    BUCKET,
    DESIGN,
    HAS_FEATURES,
    MODEL_COLUMNS,
    RIDGE,
    HOLDOUT_SPLIT,
    read_training_rows,
    select_training_rows,
)
from tablearn.operators.least_squares import fit_per_group
from tablearn.operators.linear_model import LinearModel
from tablearn.operators.training import Trainer
from tablearn.plans.bounded import local_table
from tablearn.sources.outputs import JobFolder
from tablearn.sources.stored import StoredTable
from tablearn.sources.tables import DataLocation, read_table

FOLD = f"{BUCKET} % 5"
LOCAL_FEATURES = ("sqft_living", "bedrooms", "bathrooms", "floors")


def house_price_model_report(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the ridge price model's coefficients with its training and holdout metrics."""
    trainer = Trainer.of(read_training_rows(spark, data), DESIGN, HOLDOUT_SPLIT)
    model = trainer.fit(RIDGE, ["train"])
    train = trainer.score(model, ["train"])
    holdout = trainer.score(model, ["holdout"])
    return model.coefficients(
        spark,
        train_r2=train.r2,
        train_rmse=train.rmse,
        holdout_r2=holdout.r2,
        holdout_rmse=holdout.rmse,
    )


def house_error_by_zipcode(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute the ridge price model's holdout error and bias per zipcode.

    ``bias`` is the mean of prediction minus price. Zipcodes without holdout sales are omitted.
    """
    sales = read_training_rows(spark, data).selectExpr("*", f"{HOLDOUT_SPLIT} AS side")
    model = Trainer.of(sales, DESIGN, "side").fit(RIDGE, ["train"])
    holdout_price_expr = "IF(side = 'holdout', label, NULL) AS price"
    return (
        model.transform(sales)
        .selectExpr("zipcode", "prediction", holdout_price_expr)
        .groupBy("zipcode")
        .agg(
            *exprs(
                "count(1) - count(price) AS n_train",
                "count(price) AS n_holdout",
                "avg(prediction - price) AS bias",
                f"{metrics.rmse('price', 'prediction')} AS rmse",
                f"{metrics.r2('price', 'prediction')} AS r2",
            )
        )
        .where("n_holdout > 0")
    )


def house_cross_validation(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Run five-fold cross-validation of the ridge price model to show how metrics vary by split.

    Each fold's model and category encoding are fitted on the other four. All folds share one scan.
    """
    trainer = Trainer.of(read_training_rows(spark, data), DESIGN, FOLD)
    records = []
    for fold in sorted(trainer.sizes):
        model = trainer.fit(RIDGE, trainer.sizes.keys() - {fold})
        records.append((fold, model.n_rows, *trainer.score(model, [fold])))
    schema = "fold int, n_train bigint, n_test bigint, rmse double, r2 double"
    return local_table(spark, records, schema)


def house_models_per_zipcode(
    spark: SparkSession, data: DataLocation, min_sales: int = 20
) -> DataFrame:
    """Fit a least-squares price model per zipcode to compare area and room coefficients."""
    all_finite = " AND ".join(
        is_finite(f"double({name})") for name in ("price", *LOCAL_FEATURES)
    )
    sales = read_table(spark, data, "house_sales").where(
        f"zipcode IS NOT NULL AND {all_finite}"
    )
    coefficients = (
        f"weights[{i}] AS coef_{name}" for i, name in enumerate(LOCAL_FEATURES)
    )
    models = fit_per_group(sales, ["zipcode"], LOCAL_FEATURES, "price", min_sales)
    return models.selectExpr(
        "zipcode", "n_rows", "intercept", *coefficients, "r2", "rmse"
    )


def unpriced_house_valuation(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Train and save a ridge price ``model``, then load it to score the sales without a price."""
    sales = read_table(spark, data, "house_sales")
    model_path = f"{JobFolder(spark, 'unpriced_house_valuation', output).path}/model"
    save_price_model(sales, model_path)
    return predict_unpriced_sales(sales, model_path)


def save_price_model(sales: DataFrame, model_path: str) -> None:
    """Train on all priced sales and save the model with its category encoding."""
    model = Trainer.of(select_training_rows(sales), DESIGN).fit(RIDGE)
    StoredTable(sales.sparkSession, model_path).replace(
        model.to_table(sales.sparkSession)
    )


def predict_unpriced_sales(sales: DataFrame, model_path: str) -> DataFrame:
    """Predict each distinct unpriced sale's ``valuation`` using only raw rows and a saved model."""
    model = LinearModel.from_table(StoredTable(sales.sparkSession, model_path).read())
    unpriced = (
        HAS_FEATURES.usable(sales).selectExpr(*MODEL_COLUMNS).where("label IS NULL")
    )
    scored = model.transform(unpriced.dropDuplicates(["house_id", "sale_date"]))
    return scored.selectExpr(
        "house_id", "sale_date", "prediction AS valuation", "unseen"
    )
