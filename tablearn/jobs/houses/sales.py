"""Feature definitions, validation rules and data splits for the house price models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablearn.functions.splits import md5_bucket
from tablearn.functions.values import finite_or_null, is_finite, safe_divide
from tablearn.operators.linear_model import ElasticNetParams, build_param_grid
from tablearn.operators.screening import RowValidator
from tablearn.operators.training import ModelSpec
from tablearn.sources.tables import DataLocation, read_table

DESIGN = ModelSpec(
    numbers=(
        "bedrooms",
        "bathrooms",
        "sqft_living",
        "sqft_above_percent",
        "floors",
        "waterfront",
    ),
    categories=("condition_score", "zipcode", "grade"),
)
PARAM_GRID = build_param_grid(penalties=(0.01, 0.1, 0.5), mixes=(0, 0.5, 1))
# Default hyperparameters for jobs that skip tuning.
RIDGE = ElasticNetParams(penalty=0.1)

# Share of the living area above ground. This is a fraction, although the column name says percent.
ABOVE_GROUND_RATIO = safe_divide("sqft_above", "sqft_living")

# Split by house to prevent repeat sales from leaking between the training and test sets.
BUCKET = md5_bucket("house_id")
HOLDOUT_SPLIT = f"IF({BUCKET} < 8, 'train', 'holdout')"
INNER_BUCKET = md5_bucket("house_id", word=1)
TUNING_SPLIT = (
    f"IF({BUCKET} >= 8, 'holdout', IF({INNER_BUCKET} >= 8, 'validation', 'fit'))"
)

# Validation rules for raw sales, keyed by the model column each rule applies to.
HAS_PRICE = RowValidator({"label": is_finite("price")})
HAS_FEATURES = RowValidator(
    {
        "bedrooms": "bedrooms IS NOT NULL",
        "bathrooms": is_finite("bathrooms"),
        "sqft_living": "sqft_living IS NOT NULL",
        "sqft_above_percent": "sqft_above IS NOT NULL AND sqft_living != 0",
        "floors": is_finite("floors"),
    }
) & RowValidator.filled("waterfront", *DESIGN.categories)
IS_TRAINABLE = HAS_PRICE & HAS_FEATURES

MODEL_COLUMNS = (
    "house_id",
    "sale_date",
    f"{finite_or_null('price')} AS label",
    "bedrooms",
    f"{finite_or_null('bathrooms')} AS bathrooms",
    "sqft_living",
    f"{ABOVE_GROUND_RATIO} AS sqft_above_percent",
    f"{finite_or_null('floors')} AS floors",
    "waterfront",
    *DESIGN.categories,
)


def select_training_rows(sales_df: DataFrame) -> DataFrame:
    """Filter to sales with a valid price and features, and select the model columns."""
    return IS_TRAINABLE.usable(sales_df).selectExpr(*MODEL_COLUMNS)


def read_training_rows(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Read the ``house_sales`` table and apply ``select_training_rows``."""
    return select_training_rows(read_table(spark, data, "house_sales"))
