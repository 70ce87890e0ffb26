"""Champion/challenger promotion of the inactivity classifier using an out-of-time test set."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablearn.cli import run_job
from tablearn.functions.sql import literal
from tablearn.jobs.subscribers.observations import (
    ANONYMOUS_USERS,
    DEPLOYED_ON,
    PARAM_GRID,
    INACTIVITY_DESIGN,
    INACTIVITY_RIDGE,
    HOLDOUT_SPLIT,
    VALID_OBSERVATION,
    label_observations,
)
from tablearn.operators.linear_model import LinearModel, ElasticNetParams
from tablearn.operators.training import Parts, Trainer
from tablearn.plans.bounded import local_table
from tablearn.plans.concurrent import run_concurrently
from tablearn.sources.outputs import JobFolder
from tablearn.sources.schemas import InvalidInput
from tablearn.sources.stored import StoredTable
from tablearn.sources.tables import DataLocation, read_table

METRICS = ("r2", "auc")
TEST_START_DATE = datetime.date(2024, 10, 1)

# Historical rows are split by user (train/holdout) and by date (before/after deployment).
_FIT_SPLITS = ("train before", "train after")
_VALIDATION_SPLITS = ("holdout before", "holdout after")
_PRE_DEPLOYMENT_SPLITS = ("train before", "holdout before")

_SETTINGS_SCHEMA = "metric string, penalty double, mix double, validation_score double, is_best boolean"
_DECISIONS_SCHEMA = """
    metric string, n_validation bigint, n_test bigint, penalty double, mix double,
    validation_score double, deployed_score double, challenger_score double, promoted boolean"""


def inactivity_model_promotion(
    spark: SparkSession,
    data: DataLocation,
    output: str | None = None,
    metrics: Sequence[str] = METRICS,
    deployed_on: datetime.date = DEPLOYED_ON,
    test_from: datetime.date = TEST_START_DATE,
    deployed_model: str | None = None,
) -> DataFrame:
    """Retune the inactivity classifier and promote it if it outperforms the deployed model.

    Observations on or after ``test_from`` are reserved for testing. For each of the ``metrics``
    ('r2' of the 0/1 predictions, 'auc' of the probabilities), a 21-point grid is validated on 10%
    of users, and the best candidate is refitted on all pre-test observations as the challenger. The
    deployed model is trained on observations before ``deployed_on``, unless ``deployed_model``
    points to a saved model, such as a previous run's in-use model. A tie or an undefined score
    results in no promotion.

    Returns one row per metric. Writes ``row_counts``, ``settings`` with validation scores, and the
    models ``deployed``, ``challenger_<metric>`` and ``in_use_<metric>``. The in-use model is
    initialised from the deployed model and is only overwritten by a promoted challenger.
    """
    metrics = list(dict.fromkeys(metrics))
    if not metrics or not set(metrics) <= set(METRICS):
        raise InvalidInput(
            f"the metrics must be among {', '.join(METRICS)}, not {metrics}"
        )
    if not deployed_model and deployed_on > test_from:
        raise InvalidInput(
            f"a model deployed on {deployed_on} has learned from the test months"
        )
    loaded_model = (
        _load_model(StoredTable(spark, deployed_model)) if deployed_model else None
    )
    observations_df = read_table(
        spark, data, "chapter_views", ANONYMOUS_USERS, keep_malformed=True
    )
    history, test = _split_history_and_test(
        label_observations(observations_df), deployed_on, test_from
    )

    champion, validation_scores = run_concurrently(
        spark,
        lambda: loaded_model or history.fit(INACTIVITY_RIDGE, _PRE_DEPLOYMENT_SPLITS),
        partial(_evaluate_grid, history, metrics),
    )
    best_params = {
        metric: _select_best_setting(scores)
        for metric, scores in validation_scores.items()
    }
    challengers = history.fit_each(list(best_params.values()), history.layout())
    folder = JobFolder(spark, "inactivity_model_promotion", output)
    grid_records = (
        (metric, *params, score, params == best_params[metric])
        for metric, scores in validation_scores.items()
        for params, score in scores.items()
    )
    folder.publish(
        row_counts=VALID_OBSERVATION.counts(observations_df),
        settings=local_table(spark, grid_records, _SETTINGS_SCHEMA),
        deployed=champion.to_table(spark),
        **{
            f"challenger_{m}": model.to_table(spark)
            for m, model in zip(metrics, challengers)
        },
    )

    split_sizes = sum(history.sizes.get(split, 0) for split in _VALIDATION_SPLITS), sum(
        test.sizes.values()
    )
    decisions = run_concurrently(
        spark, *(partial(_evaluate_and_promote, folder, test, m) for m in metrics)
    )
    records = (
        (metric, *split_sizes, *params, validation_scores[metric][params], *decision)
        for (metric, params), decision in zip(best_params.items(), decisions)
    )
    return local_table(spark, records, _DECISIONS_SCHEMA)


def _split_history_and_test(
    df: DataFrame, deployed_on: datetime.date, test_from: datetime.date
) -> list[Trainer]:
    """Build separate trainers for the historical and test periods to prevent data leakage."""
    is_test = f"observation_date >= {literal(test_from)}"
    split_expr = f"concat({HOLDOUT_SPLIT}, IF(observation_date < {literal(deployed_on)}, ' before', ' after'))"
    return run_concurrently(
        df.sparkSession,
        partial(
            Trainer.of,
            df.where(f"({is_test}) IS NOT TRUE"),
            INACTIVITY_DESIGN,
            split_expr,
        ),
        partial(Trainer.of, df.where(is_test), INACTIVITY_DESIGN),
    )


def _evaluate_grid(
    history: Trainer, metrics: Sequence[str]
) -> dict[str, dict[ElasticNetParams, float | None]]:
    """Fit each grid candidate once and return its validation score for every metric."""
    models = history.fit_each(PARAM_GRID, history.layout(_FIT_SPLITS), _FIT_SPLITS)
    return {
        m: dict(zip(PARAM_GRID, _score_models(history, models, m, _VALIDATION_SPLITS)))
        for m in metrics
    }


def _select_best_setting(
    scores: dict[ElasticNetParams, float | None],
) -> ElasticNetParams:
    non_null_scores = {
        params: round(score, 11)
        for params, score in scores.items()
        if score is not None
    }
    return max(non_null_scores, key=non_null_scores.get, default=INACTIVITY_RIDGE)


def _evaluate_and_promote(
    folder: JobFolder, test: Trainer, metric: str
) -> tuple[float | None, float | None, bool]:
    """Evaluate both saved models on the test set and promote the challenger if it scores higher."""
    champion_table = folder.table("deployed")
    challenger_table = folder.table(f"challenger_{metric}")
    [champion_score], [challenger_score] = (
        _score_models(test, [_load_model(table)], metric)
        for table in (champion_table, challenger_table)
    )
    # Round so that floating-point summation error cannot break a tie between equivalent models.
    champion_score, challenger_score = (
        None if score is None else round(score, 11)
        for score in (champion_score, challenger_score)
    )
    promoted = (
        None not in (champion_score, challenger_score)
        and challenger_score > champion_score
    )
    in_use_table = folder.table(f"in_use_{metric}")
    if promoted or not in_use_table.exists():
        in_use_table.replace((challenger_table if promoted else champion_table).read())
    return champion_score, challenger_score, promoted


def _score_models(
    trainer: Trainer, models: Sequence[LinearModel], metric: str, splits: Parts = None
) -> list[float | None]:
    if not models[0].n_rows:
        return [None] * len(models)
    if metric == "auc":
        return trainer.areas_under_curve(models, splits)
    return [score.r2 for score in trainer.score_each(models, splits)]


def _load_model(table: StoredTable) -> LinearModel:
    if not table.exists():
        raise InvalidInput(f"no model is stored at {table.path}")
    return LinearModel.from_table(table.read())


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the CLI. Accepts Parquet, or CSV with a header and an inferred schema."""
    run_job(inactivity_model_promotion, ["chapter_views"], argv)


if __name__ == "__main__":
    main()
