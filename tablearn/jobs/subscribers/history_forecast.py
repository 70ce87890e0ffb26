"""Evaluate whether course viewing history improves the forecast of next month's views."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tablearn.cli import run_job
from tablearn.jobs.courses.views import (
    VALID_RATING,
    views_to_ratings,
    rename_items_to_courses,
)
from tablearn.jobs.subscribers.observations import (
    HOLDOUT_SPLIT,
    VALID_OBSERVATION,
    VIEWS_DESIGN,
    VIEWS_RIDGE,
    label_observations,
)
from tablearn.operators.prior_ratings import with_prior_ratings
from tablearn.operators.screening import RowValidator
from tablearn.operators.training import Trainer
from tablearn.plans.bounded import local_table
from tablearn.plans.lineage import materialize
from tablearn.sources.outputs import JobFolder
from tablearn.sources.schemas import InvalidInput
from tablearn.sources.tables import DataLocation, read_table

RECENT_DAYS = 30
HISTORY_FEATURES = ("n_recent", "n_courses", "mean_rating")
HISTORY_DESIGN = replace(
    VIEWS_DESIGN, numbers=(*VIEWS_DESIGN.numbers, *HISTORY_FEATURES)
)
VALID_DATED_RATING = VALID_RATING & RowValidator.filled("viewed_at")

_SCORES_SCHEMA = "model string, side string, n_rows bigint, rmse double, r2 double"


def views_forecast_from_history(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    recent_days: int = RECENT_DAYS,
) -> DataFrame:
    """Compare views forecasts with and without course history features.

    Adds three point-in-time features to each valid observation: the user's rating count in the last
    ``recent_days`` (``n_recent``), the number of courses rated so far (``n_courses``) and their
    ``mean_rating``. Views on or after the observation date are excluded. Two ridge models are
    trained on 90% of users: ``base_prediction`` uses the standard features, and ``prediction`` adds
    the history features. Writes ``row_counts`` for the observations, ``view_counts`` for the views,
    and the ``scores`` and ``coefficients`` of the 'base' and 'history' models.
    """
    if recent_days < 1:
        raise InvalidInput(f"the recent days must be 1 or more, not {recent_days}")
    observations_df = read_table(spark, data, "chapter_views", keep_malformed=True)
    views_df = read_table(spark, data, "course_views", keep_malformed=True)
    enriched_df = with_prior_ratings(
        label_observations(observations_df),
        "observation_date",
        views_to_ratings(views_df),
        "viewed_at",
        recent_days,
    )
    features_df = materialize(
        rename_items_to_courses(enriched_df).selectExpr("*", f"{HOLDOUT_SPLIT} AS side")
    )

    trainer = Trainer.of(features_df, HISTORY_DESIGN, "side")
    layout = trainer.layout(["train"])
    [base_model] = trainer.fit_each(
        [VIEWS_RIDGE], replace(layout, numbers=VIEWS_DESIGN.numbers), ["train"]
    )
    [history_model] = trainer.fit_each([VIEWS_RIDGE], layout, ["train"])
    models = {"base": base_model, "history": history_model}
    scores = [
        (name, split, *trainer.score(model, [split]))
        for name, model in models.items()
        for split in ("train", "holdout")
    ]
    coefficients = (
        (name, *named_weight)
        for name, model in models.items()
        for named_weight in model.named_weights
    )
    JobFolder(spark, "views_forecast_from_history", output).publish(
        row_counts=VALID_OBSERVATION.counts(observations_df),
        view_counts=VALID_DATED_RATING.counts(views_df),
        scores=local_table(spark, scores, _SCORES_SCHEMA),
        coefficients=local_table(
            spark, coefficients, "model string, term string, coefficient double"
        ),
    )
    base_predictions_df = base_model.transform(features_df).withColumnRenamed(
        "prediction", "base_prediction"
    )
    return history_model.transform(base_predictions_df).selectExpr(
        "user_id",
        "observation_date",
        "side = 'holdout' AS is_holdout",
        *HISTORY_FEATURES,
        "double(views_label) AS label",
        "base_prediction",
        "prediction",
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the CLI. Accepts Parquet, or CSV with a header and an inferred schema."""
    run_job(views_forecast_from_history, ["chapter_views", "course_views"], argv)


if __name__ == "__main__":
    main()
