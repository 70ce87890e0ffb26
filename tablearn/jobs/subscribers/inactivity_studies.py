"""Evaluation, explainability and subscriber risk ranking for the inactivity classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablearn.functions import metrics
from tablearn.functions.sql import exprs
from tablearn.jobs.subscribers.observations import (
    FEATURE_COLUMNS,
    PARAM_GRID,
    INACTIVE_LABEL,
    INACTIVITY_DESIGN,
    INACTIVITY_RIDGE,
    HOLDOUT_SPLIT,
    VALID_OBSERVATION,
    read_labelled_observations,
    predict_inactivity_baseline,
)
from tablearn.operators.evaluation import (
    compute_confusion_counts,
    summarize_roc_curve,
    gains,
    compute_rates_by_label,
    compute_roc_curve,
)
from tablearn.operators.linear_model import ElasticNetParams, transform_each
from tablearn.operators.reasons import with_feature_contributions
from tablearn.operators.training import Trainer
from tablearn.plans.bounded import local_table
from tablearn.plans.joins import salted_join
from tablearn.plans.lineage import materialize
from tablearn.plans.ordering import with_row_number
from tablearn.sources.tables import DataLocation, read_table

ELASTIC_NET = ElasticNetParams(penalty=0.01, mix=0.5)
LABEL = INACTIVITY_DESIGN.label
N_BINS = 10


def inactivity_baseline_rates(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute per-label confusion counts and rates for a baseline where inactivity persists."""
    predictions_df = predict_inactivity_baseline(
        read_table(spark, data, "chapter_views")
    )
    return compute_rates_by_label(compute_confusion_counts(predictions_df))


def inactivity_coefficients(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the inactivity model's coefficients (log odds per unit) and training accuracy."""
    trainer = Trainer.of(read_labelled_observations(spark, data), INACTIVITY_DESIGN)
    model = trainer.fit(ELASTIC_NET, drop_last=True)
    predictions_df = model.transform(trainer.rows())
    [accuracy] = predictions_df.selectExpr(
        metrics.accuracy(LABEL, "prediction", "copies")
    ).first()
    return model.coefficients(spark, accuracy=accuracy)


def inactivity_grid_scores(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute validation accuracy and exact ROC AUC across the classifier's 21-point grid.

    Validation excludes rows with a category unseen in training.
    """
    trainer = Trainer.of(
        read_labelled_observations(spark, data), INACTIVITY_DESIGN, HOLDOUT_SPLIT
    )
    models = trainer.fit_each(PARAM_GRID, trainer.layout(["train"]), ["train"])
    validation_df = trainer.rows(["holdout"]).withColumnRenamed(LABEL, "label")
    predictions_df = transform_each(models, validation_df).where("NOT unseen")
    roc_df = compute_roc_curve(
        predictions_df, "probability", by=["model"], copies="copies"
    )
    scores_by_model = {
        model_index: scores
        for model_index, *scores in summarize_roc_curve(roc_df, by=["model"]).collect()
    }
    records = (
        (*params, *scores_by_model.get(i, (0, None, None)))
        for i, params in enumerate(PARAM_GRID)
    )
    schema = (
        "penalty double, mix double, n_validation bigint, accuracy double, auc double"
    )
    return local_table(spark, records, schema)


def inactivity_calibration(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compare predicted and observed inactivity on the holdout set in ten probability bins."""
    bins_df = (
        _score_holdout(spark, data)
        .groupBy(*exprs(f"least(floor({N_BINS} * probability), {N_BINS - 1})"))
        .agg(
            *exprs(
                "sum(copies)",
                "sum(copies * label)",
                metrics.mean("probability", "copies"),
            )
        )
    )
    stats_by_bin = {bin_index: stats for bin_index, *stats in bins_df.collect()}
    n_holdout = sum(n_rows for n_rows, _, _ in stats_by_bin.values())
    records = (
        (bin_index, n_holdout, *stats_by_bin.get(bin_index, (0, 0, None)))
        for bin_index in range(N_BINS)
    )
    schema = "band int, n_holdout bigint, n_rows bigint, n_inactive bigint, mean_probability double"
    return local_table(spark, records, schema)


def inactivity_gains(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute cumulative gains and lift by holdout risk decile to estimate campaign reach.

    Band 1 is the highest-risk decile, and ``threshold`` is the minimum probability in a decile.
    ``captured`` is the cumulative share of inactive observations, and ``lift`` is the gain relative
    to random targeting.
    """
    roc_df = compute_roc_curve(
        _score_holdout(spark, data), "probability", copies="copies"
    )
    return gains(roc_df, N_BINS).withColumnRenamed("n_positive", "n_inactive")


def at_risk_subscribers(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Rank all current subscribers by their probability of being inactive next month."""
    risk_df = predict_inactivity_risk(read_table(spark, data, "chapter_views"))
    return with_row_number(
        risk_df, "risk_rank", [F.desc("probability"), "user_id"], start=1
    )


def inactivity_score_reasons(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Explain each current subscriber's risk score with per-feature contributions.

    Uses the same model as ``at_risk_subscribers``. ``margin`` is the log odds of inactivity. It
    equals the mean training margin, ``base_margin``, plus the ``contributions`` of age, first_sub,
    all_time_views, last_month_views, payment_method_type, country and rebill_period_in_months.
    ``main_reason`` is the feature with the largest positive contribution, or null if there is none.
    """
    trainer, latest_df = _split_history_and_latest(
        read_table(spark, data, "chapter_views")
    )
    model = trainer.fit(INACTIVITY_RIDGE)
    predictions_df = model.transform(latest_df.dropDuplicates(["user_id"]))
    return with_feature_contributions(
        predictions_df, model, trainer.rows(), "copies"
    ).select(
        "user_id",
        "observation_date",
        "margin",
        "probability",
        "base_margin",
        "contributions",
        "main_reason",
    )


def predict_inactivity_risk(observations_df: DataFrame) -> DataFrame:
    """Predict the inactivity ``probability`` for each user whose latest observation is valid.

    The model is trained only on earlier observations to prevent label leakage from the scored rows.
    """
    trainer, latest_df = _split_history_and_latest(observations_df)
    predictions_df = trainer.fit(INACTIVITY_RIDGE).transform(latest_df)
    return predictions_df.select(
        "user_id", "observation_date", "probability"
    ).dropDuplicates(["user_id"])


def _split_history_and_latest(observations_df: DataFrame) -> tuple[Trainer, DataFrame]:
    """Return a trainer for valid rows before each user's latest date, and the valid rows on it."""
    latest_dates_df = observations_df.groupBy("user_id").agg(
        *exprs("max(observation_date) AS latest_date")
    )
    valid_df = VALID_OBSERVATION.usable(observations_df).selectExpr(
        *FEATURE_COLUMNS, INACTIVE_LABEL
    )
    joined_df = materialize(salted_join(valid_df, latest_dates_df, ["user_id"]))
    trainer = Trainer.of(
        joined_df.where("observation_date < latest_date"), INACTIVITY_DESIGN
    )
    return trainer, joined_df.where("observation_date = latest_date")


def _score_holdout(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return distinct holdout rows with their ``copies``, ``label`` and ridge ``probability``."""
    trainer = Trainer.of(
        read_labelled_observations(spark, data), INACTIVITY_DESIGN, HOLDOUT_SPLIT
    )
    model = trainer.fit(INACTIVITY_RIDGE, ["train"])
    return model.transform(trainer.rows(["holdout"])).withColumnRenamed(LABEL, "label")
