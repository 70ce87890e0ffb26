"""Encoding and tuning as one ``pyspark.ml`` stage, so that a fitted Pipeline accepts raw rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession

from tablearn.functions.splits import SEED, assign_split
from tablearn.functions.sql import string_array
from tablearn.operators.linear_model import LinearModel, ElasticNetParams
from tablearn.operators.training import ModelSpec, Trainer


class TunedModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """The best model and its category encoding. Supports standard ML pipeline persistence."""

    record = Param(Params._dummy(), "record", "the fitted model as plain values")

    @classmethod
    def of(cls, model: LinearModel) -> TunedModel:
        """Wrap a fitted model in a pipeline stage."""
        stage = cls()
        stage.set(stage.record, model.to_record())
        return stage

    @property
    def best(self) -> LinearModel:
        """The fitted model, with its coefficients and selected hyperparameters."""
        return LinearModel.from_record(self.getOrDefault(self.record))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.best.transform(dataset)


class Tuner(Estimator):
    """Learns the category encoding, runs a grid search on held-out keys, and refits the best model.

    The default seed differs from that of ``assign_split``, so that the validation split is
    independent of any upstream holdout split.
    """

    def __init__(
        self,
        spec: ModelSpec,
        settings: Sequence[ElasticNetParams],
        key: str,
        validation_fraction: float = 0.2,
        seed: int = SEED + 1,
    ):
        super().__init__()
        self.design = spec
        self.settings = settings
        split_fractions = {
            "fit": 1 - validation_fraction,
            "validation": validation_fraction,
        }
        self.role = assign_split(key, split_fractions, seed)

    def _fit(self, dataset: DataFrame) -> TunedModel:
        trainer = Trainer.of(dataset, self.design, self.role)
        result = trainer.tune(self.settings, trainer.layout(), "fit", "validation")
        return TunedModel.of(result.model)


def pipeline_to_table(spark: SparkSession, pipeline_model: PipelineModel) -> DataFrame:
    """Serialize a pipeline of SQL stages followed by a tuned model to a single-row DataFrame."""
    *sql_stages, tuned_model = pipeline_model.stages
    statements = string_array(stage.getStatement() for stage in sql_stages)
    return tuned_model.best.to_table(spark).selectExpr(
        "*", f"{statements} AS statements"
    )


def pipeline_from_table(pipeline_df: DataFrame) -> PipelineModel:
    """Deserialize a pipeline from the output of ``pipeline_to_table``."""
    sql_stages = [
        SQLTransformer(statement=statement)
        for statement in pipeline_df.first().statements
    ]
    return PipelineModel(
        [*sql_stages, TunedModel.of(LinearModel.from_table(pipeline_df))]
    )
