"""Forward feature selection for the price model over all house sales fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablearn.cli import run_job
from tablearn.functions.values import is_finite
from tablearn.jobs.deliveries.feeds import SALE_KEY
from tablearn.jobs.houses.sales import (
    ABOVE_GROUND_RATIO,
    DESIGN,
    HAS_PRICE,
    RIDGE,
    TUNING_SPLIT,
)
from tablearn.operators.screening import RowValidator
from tablearn.operators.selection import (
    find_first_within_tolerance,
    run_forward_selection,
)
from tablearn.operators.training import ModelSpec, Trainer
from tablearn.plans.bounded import local_table
from tablearn.sources.outputs import JobFolder
from tablearn.sources.schemas import SCHEMAS, InvalidInput
from tablearn.sources.tables import DataLocation, read_table

# Maximum acceptable loss in validation r2 in exchange for fewer features.
TOLERANCE = 0.001

_FIELDS = [name for name in SCHEMAS["house_sales"] if name not in (*SALE_KEY, "price")]
CANDIDATE_DESIGN = ModelSpec(
    numbers=(
        *(name for name in _FIELDS if name not in DESIGN.categories),
        "sqft_above_percent",
    ),
    categories=DESIGN.categories,
    label="price",
    far_from_zero=("yr_built", "latitude", "longitude"),
)
IS_COMPLETE = HAS_PRICE & RowValidator(
    {name: is_finite(f"double({name})") for name in _FIELDS}
)
IS_COMPLETE &= RowValidator({"sqft_above_percent": "sqft_living != 0"})

_STEPS_SCHEMA = "step int, feature string, validation_r2 double, holdout_r2 double, selected boolean"


def house_feature_selection(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Select the price model's features from all fields using greedy forward selection.

    Each step adds the feature that gives a ridge model the highest validation r2. Steps are
    ``selected`` up to and including the first within ``tolerance`` of the best; the holdout set
    does not affect selection. Returns no steps if validation r2 is undefined. Sales with missing
    values are excluded. Writes ``row_counts``, the selected ``model`` and its ``coefficients``.
    """
    if not tolerance >= 0:
        raise InvalidInput(f"the tolerance must be 0 or more, not {tolerance}")
    sales = read_table(spark, data, "house_sales", keep_malformed=True)
    valid_sales = IS_COMPLETE.usable(sales).selectExpr(
        "*", f"{ABOVE_GROUND_RATIO} AS sqft_above_percent"
    )
    trainer = Trainer.of(valid_sales, CANDIDATE_DESIGN, TUNING_SPLIT)
    steps = run_forward_selection(trainer, RIDGE, "fit", "validation")
    n_selected = find_first_within_tolerance(steps, tolerance) + 1 if steps else 0
    model = steps[n_selected - 1].model if steps else trainer.fit(RIDGE, parts=[])
    JobFolder(spark, "house_feature_selection", output).publish(
        row_counts=IS_COMPLETE.counts(sales),
        model=model.to_table(spark),
        coefficients=model.coefficients(spark),
    )
    records = (
        (
            step,
            feature,
            r2,
            trainer.score(step_model, ["holdout"]).r2,
            step <= n_selected,
        )
        for step, (feature, step_model, r2) in enumerate(steps, start=1)
    )
    return local_table(spark, records, _STEPS_SCHEMA)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the CLI. Accepts Parquet, or CSV with a header and an inferred schema."""
    run_job(house_feature_selection, ["house_sales"], argv)


if __name__ == "__main__":
    main()
