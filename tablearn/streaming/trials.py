"""Streaming ingestion and scoring of the free trials feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablearn.jobs.deliveries.feeds import parse_feed
from tablearn.jobs.trials.trials import (
    COUNTRY_GROUP,
    LABEL,
    NUMERIC_FEATURES,
    VALID_TRIAL,
    fit_conversion_forest,
    read_trials,
    register_country_grouping,
)
from tablearn.operators.csv_checks import get_rejected_lines, get_valid_lines
from tablearn.operators.trees import TreeModel
from tablearn.plans.lineage import cached
from tablearn.sources.outputs import JobFolder
from tablearn.sources.stored import MergeRule
from tablearn.sources.tables import DataLocation, stream_table
from tablearn.streaming.runner import for_each_batch

TRIAL_MERGE_RULE = MergeRule(key=["trial_id"], latest_by=["line_id"])


def stream_trial_files_ingest(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Validate and cast trial CSV lines, add country groups and labels, and upsert the results.

    The ``trials`` table keeps the row with the highest ``line_id`` per trial, regardless of arrival
    order. Invalid lines are appended to ``quarantine`` with their rejection reason.
    """
    folder = JobFolder(spark, "stream_trial_files_ingest", output)
    trials_table = folder.table("trials", merge=TRIAL_MERGE_RULE)
    quarantine_table = folder.table("quarantine")
    register_country_grouping(spark, data)

    def ingest_batch(batch_df: DataFrame, version: int) -> None:
        with cached(batch_df) as parsed_df:
            trials_table.upsert(_as_trials(parsed_df), version)
            quarantine_table.append(get_rejected_lines(parsed_df), version)

    for_each_batch(_stream_parsed_lines(spark, data), folder, ingest_batch)
    return trials_table.read()


def stream_trial_conversion_scoring(
    spark: SparkSession, data: DataLocation, output: str | None = None
) -> DataFrame:
    """Predict each incoming trial's conversion probability with a saved random forest.

    The first run trains the ``model`` on ``free_trials``. In ``scores``, a corrected trial overwrites
    its previous score, and a trial with a missing feature gets a null score. Invalid lines are
    skipped here; ``stream_trial_files_ingest`` quarantines them.
    """
    folder = JobFolder(spark, "stream_trial_conversion_scoring", output)
    model_table = folder.table("model")
    scores_table = folder.table("scores", merge=TRIAL_MERGE_RULE)
    if not model_table.exists():
        model_table.replace(
            fit_conversion_forest(read_trials(spark, data)).to_table(spark, folder.path)
        )
    forest = TreeModel.from_table(model_table.read())
    register_country_grouping(spark, data)

    def score_batch(batch_df: DataFrame, version: int) -> None:
        with cached(_as_trials(batch_df)) as trials_df:
            scored_df = forest.transform(VALID_TRIAL.usable(trials_df))
            updates_df = scored_df.unionByName(
                VALID_TRIAL.rejected(trials_df), allowMissingColumns=True
            )
            scores_table.upsert(
                updates_df.select("trial_id", "line_id", "probability", "prediction"),
                version,
            )

    for_each_batch(_stream_parsed_lines(spark, data), folder, score_batch)
    return scores_table.read()


def _stream_parsed_lines(spark: SparkSession, data: DataLocation) -> DataFrame:
    return parse_feed(stream_table(spark, data, "csv_lines"), "free_trials")


def _as_trials(parsed_df: DataFrame) -> DataFrame:
    return get_valid_lines(parsed_df).selectExpr(
        "trial_id", "line_id", COUNTRY_GROUP, *NUMERIC_FEATURES, LABEL
    )
