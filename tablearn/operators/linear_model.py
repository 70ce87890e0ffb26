"""Fitted linear and logistic models: scoring raw rows, reporting, saving and loading."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablearn.functions.sql import array_of, double_array, literal, quoted
from tablearn.functions.values import predicted
from tablearn.operators.features import (
    LAYOUT_SCHEMA,
    FeatureLayout,
    hot_slots,
    index_of,
)
from tablearn.plans.bounded import local_table

_MODEL_SCHEMA = f"""{LAYOUT_SCHEMA}, penalty double, mix double, n_rows bigint, intercept double,
    weights array<double>, logistic boolean"""


class NotConverged(ArithmeticError):
    """Raised when a solver reaches its iteration limit without converging to a reliable model."""


class ElasticNetParams(NamedTuple):
    """An elastic-net penalty on standardised coefficients; ``mix`` is the L1 ratio."""

    penalty: float = 0.0
    mix: float = 0.0

    @property
    def columns(self) -> list[str]:
        """SQL expressions for ``penalty`` and ``mix`` as literal columns."""
        return [
            f"{literal(float(value))} AS {name}"
            for name, value in self._asdict().items()
        ]


class ModelMetrics(NamedTuple):
    """A model's evaluation metrics on a dataset; undefined metrics are None."""

    n_rows: int
    rmse: float | None = None
    r2: float | None = None


def build_param_grid(
    penalties: Iterable[float], mixes: Iterable[float]
) -> tuple[ElasticNetParams, ...]:
    """Return every combination of penalty and mix."""
    return tuple(
        ElasticNetParams(float(penalty), float(mix))
        for penalty, mix in product(penalties, mixes)
    )


@dataclass(frozen=True)
class LinearModel:
    """A fitted intercept and one weight per layout term, on the original feature scale."""

    layout: FeatureLayout
    setting: ElasticNetParams
    n_rows: int
    intercept: float
    weights: tuple[float, ...]
    logistic: bool = False

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``unseen``, plus ``margin`` and ``probability`` if logistic.

        The margin is the log odds. Unseen categorical values contribute 0.
        """
        return _apply_model(self, df, f"{_parameters(self)} AS _parameters")

    def with_effects(self, df: DataFrame) -> DataFrame:
        """Add ``effects``: each column's additive contribution, numeric before categorical."""
        return (
            self.layout.encode(df)
            .selectExpr("*", f"{_parameters(self)} AS _parameters")
            .withColumn("effects", F.expr(array_of(_contribution_exprs(self))))
            .drop("_parameters", *map(index_of, self.layout.categories))
        )

    @property
    def named_weights(self) -> list[tuple[str, float]]:
        """(name, weight) pairs for the intercept and each term; empty if trained on no rows."""
        names = ["intercept", *(term.name for term in self.layout.terms)]
        return list(zip(names, (self.intercept, *self.weights))) if self.n_rows else []

    def coefficients(
        self, spark: SparkSession, **fit_stats: int | float | None
    ) -> DataFrame:
        """Return ``term`` and ``coefficient`` rows, with ``fit_stats`` as constant columns."""
        stat_fields = (
            f"{k} {'bigint' if isinstance(v, int) else 'double'}"
            for k, v in fit_stats.items()
        )
        records = ((*entry, *fit_stats.values()) for entry in self.named_weights)
        return local_table(
            spark, records, ", ".join(["term string, coefficient double", *stat_fields])
        )

    def to_record(self) -> dict:
        """Serialize the model and its feature layout to a dict."""
        return {
            **self.layout.to_record(),
            **self.setting._asdict(),
            "n_rows": self.n_rows,
            "intercept": self.intercept,
            "weights": list(self.weights),
            "logistic": self.logistic,
        }

    @classmethod
    def from_record(cls, record: Mapping) -> LinearModel:
        """Deserialize a model from the output of ``to_record``."""
        return cls(
            FeatureLayout.from_record(record),
            ElasticNetParams(record["penalty"], record["mix"]),
            record["n_rows"],
            record["intercept"],
            tuple(record["weights"]),
            record["logistic"],
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame for storage."""
        return local_table(spark, [self.to_record().values()], _MODEL_SCHEMA)

    @classmethod
    def from_table(cls, model_df: DataFrame) -> LinearModel:
        """Deserialize a model from the output of ``to_table``."""
        return cls.from_record(model_df.first().asDict(recursive=True))


def transform_each(models: Sequence[LinearModel], df: DataFrame) -> DataFrame:
    """Score every row with each model, adding the model's index as ``model``.

    All models must share the same layout and type (linear or logistic).
    """
    parameters_expr = (
        f"posexplode({array_of(map(_parameters, models))}) AS (model, _parameters)"
    )
    return _apply_model(models[0], df, parameters_expr)


def _parameters(model: LinearModel) -> str:
    """Return a SQL array of the weights, a 0 for values without an indicator, and the intercept."""
    return double_array([*model.weights, 0.0, model.intercept])


def _contribution_exprs(model: LinearModel) -> list[str]:
    """Return SQL for each input column's contribution, given encoded rows with ``_parameters``."""
    layout = model.layout
    slots = hot_slots(
        layout.block_sizes, first=len(layout.numbers), none=len(model.weights)
    )
    numeric_terms = [
        f"_parameters[{slot}] * {quoted(name)}"
        for slot, name in enumerate(layout.numbers)
    ]
    return [*numeric_terms, *(f"_parameters[{slot}]" for slot in slots)]


def _apply_model(model: LinearModel, df: DataFrame, parameters_expr: str) -> DataFrame:
    """Score rows using the model's formula and the ``_parameters`` from ``parameters_expr``."""
    layout = model.layout
    terms = [f"_parameters[{len(model.weights) + 1}]", *_contribution_exprs(model)]
    margin = f"({' + '.join(terms)})"

    outputs = {"prediction": margin}
    if model.logistic:
        probability = f"1 / (1 + exp(-{margin}))"
        outputs = {"margin": margin, "probability": probability}
        outputs["prediction"] = predicted(probability)
    outputs["unseen"] = layout.unseen
    return (
        layout.encode(df)
        .selectExpr("*", parameters_expr)
        .withColumns({name: F.expr(expr) for name, expr in outputs.items()})
        .drop("_parameters", *map(index_of, layout.categories))
    )
