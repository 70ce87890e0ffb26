"""Fit, tune and evaluate linear and logistic models on subsets of a table.

Every row belongs to a subset, or ``part``, such as a split, a fold or a month. A trainer computes
the moments of all parts in one aggregation, so a grid search, cross-validation or backtest of
least-squares models costs a single scan. For high-cardinality categorical features, it falls back
to fitting each model separately with MLlib.
"""

from __future__ import annotations

import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from tablearn.functions import metrics
from tablearn.functions.sql import exprs, literal, is_in, quoted
from tablearn.operators import least_squares, logistic
from tablearn.operators.evaluation import summarize_roc_curve, compute_roc_curve
from tablearn.operators.features import FeatureLayout
from tablearn.operators.linear_model import (
    LinearModel,
    NotConverged,
    ModelMetrics,
    ElasticNetParams,
    transform_each,
)
from tablearn.operators.moments import Cells
from tablearn.plans.bounded import TooLarge, local_table
from tablearn.plans.concurrent import run_concurrently
from tablearn.plans.lineage import cached, materialize
from tablearn.sources.schemas import InvalidInput

log = logging.getLogger(__name__)

# Maximum total number of category levels for which dense feature-by-feature matrices are used.
MAX_DENSE_VALUES = {"linear": 2000, "logistic": 500}
MAX_WIDE_ITERATIONS = 500

Parts = Collection | None


@dataclass(frozen=True)
class ModelSpec:
    """A model's feature columns, label column and family.

    The label and numeric features must be finite and non-null. The column names ``part`` and
    ``copies`` are reserved by the trainers. Listing columns whose mean is large relative to their
    spread (e.g. a city's latitudes) in ``far_from_zero`` saves a scan without affecting the model.
    """

    numbers: tuple[str, ...]
    categories: tuple[str, ...] = ()
    label: str = "label"
    logistic: bool = False
    far_from_zero: tuple[str, ...] = ()


class TuningResult(NamedTuple):
    """The refitted best model of a grid search, and every candidate's validation metrics."""

    model: LinearModel
    scores: dict[ElasticNetParams, ModelMetrics]
    areas: dict[ElasticNetParams, float | None]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate with an ``is_best`` flag. ``auc`` is null unless tuned by AUC."""
        records = (
            (*params, *score, self.areas.get(params), params == self.model.setting)
            for params, score in self.scores.items()
        )
        metrics_schema = "n_rows bigint, rmse double, r2 double, auc double"
        return local_table(
            spark,
            records,
            f"penalty double, mix double, {metrics_schema}, is_best boolean",
        )


class Trainer(ABC):
    """Fits and evaluates models of one spec on one table. ``parts=None`` always means all rows."""

    # Weight column. Set only for deduplicated rows, since unweighted variance is more precise.
    _copies: str | None = None

    def __init__(self, df: DataFrame, spec: ModelSpec):
        self.design = spec
        self._rows = df

    @staticmethod
    def of(df: DataFrame, spec: ModelSpec, part: str = "0") -> Trainer:
        """Create a trainer suited to the data; ``part`` is a low-cardinality SQL expression."""
        columns = [*spec.numbers, *spec.categories, spec.label]
        df = df.selectExpr(f"{part} AS part", *map(quoted, columns), "1L AS copies")
        try:
            return (LogisticTrainer if spec.logistic else LeastSquaresTrainer)(df, spec)
        except TooLarge as error:
            log.info("fitting with MLlib: %s", error)
            return WideTrainer(df, spec)

    @property
    @abstractmethod
    def sizes(self) -> dict:
        """The row count of each non-empty part."""

    @abstractmethod
    def layout(self, parts: Parts = None, drop_last: bool = False) -> FeatureLayout:
        """Learn the feature layout from the given parts."""

    @abstractmethod
    def fit_each(
        self,
        param_grid: Sequence[ElasticNetParams],
        layout: FeatureLayout,
        parts: Parts = None,
    ) -> list[LinearModel]:
        """Fit one model per entry in ``param_grid``."""

    def fit(
        self, params: ElasticNetParams, parts: Parts = None, drop_last: bool = False
    ) -> LinearModel:
        """Fit a single model, learning its category levels from the same parts."""
        return self.fit_each([params], self.layout(parts, drop_last), parts)[0]

    def rows(self, parts: Parts = None) -> DataFrame:
        """Return the parts' rows: ``part``, the spec's columns and the frequency weight ``copies``."""
        return self._rows if parts is None else self._rows.where(is_in("part", parts))

    def score_each(
        self,
        models: Sequence[LinearModel],
        parts: Parts = None,
        seen_only: bool = False,
    ) -> list[ModelMetrics]:
        """Evaluate models that share a layout, optionally excluding rows with unseen categories."""
        label_col = quoted(self.design.label)
        predictions_df = transform_each(models, self.rows(parts))
        if seen_only:
            predictions_df = predictions_df.where("NOT unseen")
        metric_exprs = (
            metric(label_col, "prediction", self._copies)
            for metric in (metrics.rmse, metrics.r2)
        )
        metrics_df = predictions_df.groupBy("model").agg(
            *exprs("sum(copies)", *metric_exprs)
        )
        scores = [ModelMetrics(0)] * len(models)
        for index, n_rows, rmse, r2 in metrics_df.collect():
            scores[index] = (
                ModelMetrics(n_rows, rmse, r2)
                if models[index].n_rows
                else ModelMetrics(n_rows)
            )
        return scores

    def score(
        self, model: LinearModel, parts: Parts = None, seen_only: bool = False
    ) -> ModelMetrics:
        """Evaluate a single model."""
        return self.score_each([model], parts, seen_only)[0]

    def areas_under_curve(
        self, models: Sequence[LinearModel], parts: Parts = None
    ) -> list[float | None]:
        """Return each classifier's exact ROC AUC, or None if either class is missing."""
        predictions_df = transform_each(models, self.rows(parts)).selectExpr(
            "model",
            "probability",
            "copies",
            f"int({quoted(self.design.label)}) AS label",
        )
        roc_df = compute_roc_curve(
            predictions_df, "probability", by=["model"], copies="copies"
        )
        auc_by_model = dict(
            summarize_roc_curve(roc_df, by=["model"]).select("model", "auc").collect()
        )
        return [auc_by_model.get(index) for index in range(len(models))]

    def tune(
        self,
        param_grid: Sequence[ElasticNetParams],
        layout: FeatureLayout,
        train_part: str,
        validation_part: str,
        metric: str = "r2",
    ) -> TuningResult:
        """Fit the grid on ``train_part``, select the best on ``validation_part``, and refit on both.

        ``metric`` is 'r2', which ranks models like RMSE and accuracy, or 'auc' for classifiers.
        """
        if metric not in (("r2", "auc") if self.design.logistic else ("r2",)):
            raise InvalidInput(f"this model cannot be tuned by {metric}")
        models = self.fit_each(param_grid, layout, [train_part])
        scores = dict(zip(param_grid, self.score_each(models, [validation_part])))
        best_params, auc_by_params = select_best_params(scores), {}
        if metric == "auc":
            auc_by_params = dict(
                zip(param_grid, self.areas_under_curve(models, [validation_part]))
            )
            best_params = max(
                auc_by_params, key=lambda params: round(auc_by_params[params] or 0, 11)
            )
        [model] = self.fit_each([best_params], layout, [train_part, validation_part])
        return TuningResult(model, scores, auc_by_params)


class _CellTrainer(Trainer):
    """Precomputes per-part moments. Raises ``TooLarge`` if they would not fit in memory."""

    def __init__(self, df: DataFrame, spec: ModelSpec):
        super().__init__(df, spec)
        numeric_cols = [*spec.numbers, spec.label]
        self._all_cells = Cells.measure(
            df, numeric_cols, spec.categories, self._copies, spec.far_from_zero
        )
        max_levels = MAX_DENSE_VALUES["logistic" if spec.logistic else "linear"]
        if (
            sum(len(self._all_cells.sizes(column)) for column in spec.categories)
            > max_levels
        ):
            raise TooLarge(f"more than {max_levels:,} category values")

    @cached_property
    def sizes(self) -> dict:
        return self._all_cells.sizes("part")

    def layout(self, parts: Parts = None, drop_last: bool = False) -> FeatureLayout:
        numeric_cols = self.design.numbers
        categorical_cols = self.design.categories
        counts = self._cells(parts).value_counts(categorical_cols)
        return FeatureLayout.from_counts(
            numeric_cols, categorical_cols, counts, drop_last
        )

    def _cells(self, parts: Parts) -> Cells:
        return (
            self._all_cells if parts is None else self._all_cells.where("part", parts)
        )


class LeastSquaresTrainer(_CellTrainer):
    """Fits and evaluates models from precomputed moments, without rescanning the data."""

    def fit_each(
        self,
        param_grid: Sequence[ElasticNetParams],
        layout: FeatureLayout,
        parts: Parts = None,
    ) -> list[LinearModel]:
        return least_squares.fit(self._cells(parts).pool(layout), layout, param_grid)

    def score_each(
        self,
        models: Sequence[LinearModel],
        parts: Parts = None,
        seen_only: bool = False,
    ) -> list[ModelMetrics]:
        layout = models[0].layout
        cells = self._cells(parts)
        if seen_only:
            for column, levels in layout.categories.items():
                cells = cells.where(column, levels)
        moments = cells.pool(layout)
        return [least_squares.score(model, moments) for model in models]


class LogisticTrainer(_CellTrainer):
    """Deduplicates the table into weighted rows in one scan, then fits and evaluates on those."""

    _copies = "copies"

    def __init__(self, df: DataFrame, spec: ModelSpec):
        grouped = df.groupBy(*(quoted(name) for name in df.columns if name != "copies"))
        super().__init__(materialize(grouped.agg(*exprs("count(1) AS copies"))), spec)

    def fit_each(
        self,
        param_grid: Sequence[ElasticNetParams],
        layout: FeatureLayout,
        parts: Parts = None,
    ) -> list[LinearModel]:
        moments = self._cells(parts).pool(layout)
        return logistic.fit(
            self.rows(parts), self.design.label, moments, layout, param_grid
        )


class WideTrainer(Trainer):
    """Fits on sparse vectors with MLlib, whose solvers need no feature-by-feature matrix."""

    @cached_property
    def sizes(self) -> dict:
        return dict(self.rows().groupBy("part").count().collect())

    def layout(self, parts: Parts = None, drop_last: bool = False) -> FeatureLayout:
        numeric_cols = self.design.numbers
        categorical_cols = self.design.categories
        return FeatureLayout.learn(
            self.rows(parts), numeric_cols, categorical_cols, drop_last
        )

    def fit_each(
        self,
        param_grid: Sequence[ElasticNetParams],
        layout: FeatureLayout,
        parts: Parts = None,
    ) -> list[LinearModel]:
        n_rows = sum(
            size for part, size in self.sizes.items() if parts is None or part in parts
        )
        if not n_rows:
            zeros = (0.0,) * len(layout.terms)
            is_logistic = self.design.logistic
            return [
                LinearModel(layout, params, 0, 0.0, zeros, is_logistic)
                for params in param_grid
            ]
        # Center regression labels, since MLlib loses precision when they are far from zero.
        df = self.rows(parts)
        label_col = quoted(self.design.label)
        label_offset = (
            0.0
            if self.design.logistic
            else df.selectExpr(f"avg({label_col})").first()[0]
        )
        centered_label = f"{label_col} - ({literal(label_offset)}) AS label"
        features_df = layout.vectorize(df).selectExpr(centered_label, "features")
        fit_tasks = [
            partial(self._fit_one, features_df, n_rows, layout, params)
            for params in param_grid
        ]
        with cached(features_df):
            models = run_concurrently(features_df.sparkSession, *fit_tasks)
        return [
            replace(model, intercept=model.intercept + label_offset) for model in models
        ]

    def _fit_one(
        self,
        features_df: DataFrame,
        n_rows: int,
        layout: FeatureLayout,
        params: ElasticNetParams,
    ) -> LinearModel:
        is_logistic = self.design.logistic
        estimator_cls = LogisticRegression if is_logistic else LinearRegression
        reg_param, l1_ratio = (
            _rescale_for_sample_stddev(params, n_rows) if is_logistic else params
        )
        estimator = estimator_cls(regParam=reg_param, elasticNetParam=l1_ratio)
        mllib_model = estimator.setParams(maxIter=MAX_WIDE_ITERATIONS, tol=1e-9).fit(
            features_df
        )
        if mllib_model.summary.totalIterations >= MAX_WIDE_ITERATIONS:
            *_, previous_loss, final_loss = mllib_model.summary.objectiveHistory
            if previous_loss - final_loss > logistic.TOLERANCE * final_loss:
                raise NotConverged(
                    f"MLlib is still improving after {MAX_WIDE_ITERATIONS} passes"
                )
        weights = tuple(mllib_model.coefficients.toArray().tolist())
        return LinearModel(
            layout, params, n_rows, mllib_model.intercept, weights, is_logistic
        )


def build_metrics_table(spark: SparkSession, **scores: ModelMetrics) -> DataFrame:
    """Return one row of metrics per split, with the split name in ``side``."""
    records = ((split_name, *score) for split_name, score in scores.items())
    return local_table(
        spark, records, "side string, n_rows bigint, rmse double, r2 double"
    )


def select_best_params(
    scores: dict[ElasticNetParams, ModelMetrics],
) -> ElasticNetParams:
    """Return the hyperparameters with the highest r2, or the lowest RMSE if r2 is undefined.

    Scores that differ only by floating-point error are tied, and the first is selected.
    """

    def get_ranking_score(params: ElasticNetParams) -> float:
        _, rmse, r2 = scores[params]
        if rmse is None:
            return -math.inf
        return round(-rmse if r2 is None else r2, 11)

    return max(scores, key=get_ranking_score)


def _rescale_for_sample_stddev(
    params: ElasticNetParams, n_rows: int
) -> ElasticNetParams:
    """Return the equivalent penalty for MLlib's logistic regression, which scales by sample stddev."""
    variance_ratio = (n_rows - 1) / n_rows
    l1_penalty = params.penalty * params.mix * math.sqrt(variance_ratio)
    l2_penalty = params.penalty * (1 - params.mix) * variance_ratio
    return ElasticNetParams(
        l1_penalty + l2_penalty,
        l1_penalty / (l1_penalty + l2_penalty) if l1_penalty else 0.0,
    )
