"""Operator tests on synthetic data, compared against MLlib where it has an equivalent."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pytest import approx

from tablearn.functions.splits import assign_split
from tablearn.functions.sql import literal, quoted
from tablearn.operators import elastic_net, encoded_correlation, training
from tablearn.operators.correlation import compute_correlations
from tablearn.operators.evaluation import summarize_roc_curve, compute_roc_curve
from tablearn.operators.features import FeatureLayout, index_categories
from tablearn.operators.linear_model import ElasticNetParams, build_param_grid
from tablearn.operators.training import ModelSpec, Trainer
from tests.samples import EDGE_CASE_STRINGS
from tests.support import assert_rows, assert_split_proportions, frame

DESIGN = ModelSpec(
    numbers=("quantity", "discount"), categories=("region", "size"), label="margin"
)


@pytest.fixture(scope="module")
def orders(spark):
    return (
        spark.range(0, 600, 1, 3)
        .selectExpr(
            "id AS order_id",
            "pmod(hash(id), 20) AS quantity",
            "pmod(hash(id, 1), 10) / 20 AS discount",
            "array('north', 'south', 'west')[int(id % 3)] AS region",
            "array(2, 10, 10, 30)[pmod(hash(id, 2), 4)] AS size",
        )
        .selectExpr(
            "*",
            "3 * quantity - 9 * discount + length(region) + sin(order_id) AS margin",
        )
    )


@pytest.fixture(scope="module")
def mllib_vectors(orders):
    index_columns = ["region_code", "size_code"]
    one_hot_columns = ["region_block", "size_block"]
    stages = [
        StringIndexer(inputCols=list(DESIGN.categories), outputCols=index_columns),
        OneHotEncoder(inputCols=index_columns, outputCols=one_hot_columns),
        VectorAssembler(
            inputCols=[*DESIGN.numbers, *one_hot_columns], outputCol="features"
        ),
    ]
    return Pipeline(stages=stages).fit(orders).transform(orders)


def test_feature_vectors_match_mllib(orders, mllib_vectors):
    layout = FeatureLayout.learn(
        orders, DESIGN.numbers, DESIGN.categories, drop_last=True
    )
    columns = "order_id", vector_to_array("features")
    assert_rows(
        layout.vectorize(orders).select(*columns), mllib_vectors.select(*columns)
    )


def test_category_index_decodes_to_original_value(orders):
    indexed = index_categories(
        orders, orders.where("region != 'west'"), DESIGN.categories
    )
    decoded = indexed.decode(indexed.rows.drop("region"), "region").select(
        "order_id", "region"
    )
    assert_rows(decoded, orders.selectExpr("order_id", "nullif(region, 'west')"))


@pytest.mark.parametrize(
    "setting", [ElasticNetParams(), *build_param_grid([0.5], [0, 0.5, 1])]
)
def test_elastic_net_matches_mllib_with_same_hyperparameters(
    orders, mllib_vectors, setting
):
    trainer = Trainer.of(orders, DESIGN)
    model = trainer.fit(setting, drop_last=True)
    expected = LinearRegression(
        labelCol="margin",
        regParam=setting.penalty,
        elasticNetParam=setting.mix,
        tol=1e-12,
    ).fit(mllib_vectors)
    assert model.weights == approx(expected.coefficients.toArray(), abs=1e-5)
    assert model.intercept == approx(expected.intercept, abs=1e-5)
    summary = expected.summary
    assert trainer.score(model) == approx(
        (600, summary.rootMeanSquaredError, summary.r2)
    )


def test_tuning_handles_special_characters_in_column_names(orders):
    renamed_df = orders.withColumnsRenamed(
        {"quantity": "no. of `items`", "region": "sales.region"}
    )
    spec = ModelSpec(("no. of `items`", "discount"), ("sales.region",), label="margin")
    split_expr = assign_split(
        "order_id", {"fit": 0.64, "validation": 0.16, "holdout": 0.2}
    )
    trainer = Trainer.of(renamed_df, spec, part=split_expr)
    tuning = trainer.tune(
        build_param_grid([5, 0.01], [0, 1]), trainer.layout(), "fit", "validation"
    )
    assert tuning.model.setting.penalty == 0.01
    assert trainer.score(tuning.model, ["holdout"]).r2 > 0.99
    assert tuning.model.transform(renamed_df).columns == [
        *renamed_df.columns,
        "prediction",
        "unseen",
    ]


def test_classifier_can_be_tuned_by_auc(orders):
    # The positive class is too rare to be predicted, so only ranking distinguishes the candidates.
    imbalanced_df = orders.selectExpr(
        "*", "int(margin > 28 AND order_id % 5 = 0) AS is_rare"
    )
    spec = ModelSpec(("quantity", "discount"), label="is_rare", logistic=True)
    trainer = Trainer.of(
        imbalanced_df, spec, assign_split("order_id", {"fit": 0.5, "validation": 0.5})
    )
    r2_tuning, auc_tuning = (
        trainer.tune(
            build_param_grid([5], [1, 0]), trainer.layout(), "fit", "validation", metric
        )
        for metric in ("r2", "auc")
    )
    assert (r2_tuning.model.setting.mix, auc_tuning.model.setting.mix) == (1, 0)
    assert (
        auc_tuning.areas[ElasticNetParams(5, 1)]
        == 0.5
        < auc_tuning.areas[ElasticNetParams(5, 0)]
    )
    scored = frame(auc_tuning.model.transform(imbalanced_df))
    assert scored["margin"].to_numpy() == approx(
        -np.log(1 / scored["probability"].to_numpy() - 1)
    )


@pytest.mark.parametrize("kind", training.MAX_DENSE_VALUES)
def test_lasso_above_dense_limit_satisfies_kkt_conditions(spark, kind):
    n_categories = training.MAX_DENSE_VALUES[kind] + 20
    rng = np.random.default_rng(0)
    penalty = 0.01
    category = np.arange(20 * n_categories) % n_categories
    x = rng.normal(size=20 * n_categories)
    label = x + rng.normal(size=n_categories)[category] + rng.normal(size=len(x))
    label = (label > 0) * 1.0 if kind == "logistic" else label + 1e9
    df = spark.createDataFrame(pa.table({"x": x, "value": category, "label": label}))
    trainer = Trainer.of(df, ModelSpec(("x",), ("value",), logistic=kind == "logistic"))
    assert isinstance(trainer, training.WideTrainer)
    model = trainer.fit(ElasticNetParams(penalty, mix=1.0))

    category_order = np.array(model.layout.categories["value"], int)
    weights = np.array(model.weights)
    margin = (
        model.intercept
        + weights[0] * x
        + weights[1:][np.argsort(category_order)][category]
    )
    residual = label - (1 / (1 + np.exp(-margin)) if kind == "logistic" else margin)
    scaled_residual_sums = (
        np.bincount(category, residual)[category_order] / (category == 0).std()
    )
    neg_gradient = np.append(residual @ x / x.std(), scaled_residual_sums) / len(x)
    assert (
        0.1 < np.mean(weights != 0) < 0.9
        and np.abs(neg_gradient).max() < 1.01 * penalty
    )
    assert neg_gradient[weights != 0] == approx(
        penalty * np.sign(weights[weights != 0]), rel=0.01
    )
    if kind == "linear":
        assert trainer.score(model).r2 == approx(
            1 - np.mean(residual**2) / label.var(), rel=1e-5
        )


def test_variable_pair_generation_is_distributed_across_tasks(spark):
    variables = spark.range(3000).selectExpr(
        "string(id) AS variable", "1D AS total", "1D AS norm"
    )
    pairs = encoded_correlation._build_variable_pairs(variables).selectExpr(
        "spark_partition_id() task"
    )
    pairs_per_task = frame(pairs.groupBy("task").count())["count"]
    assert (
        pairs_per_task.sum() == 3000 * 2999 / 2
        and pairs_per_task.max() < pairs_per_task.sum() / 6
    )


def test_auc_matches_mllib(orders):
    df = orders.selectExpr("discount", "int(margin > 28) AS label")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="discount", numBins=0)
    summary = summarize_roc_curve(compute_roc_curve(df, "discount")).first()
    assert summary.auc == approx(evaluator.evaluate(df))


def test_correlation_with_nulls_as_zero_matches_spark_stat_corr(
    orders, many_partitions
):
    df = orders.selectExpr("nullif(quantity, 7) AS quantity", "margin")
    actual = compute_correlations(df, df.columns, gaps_as_zero=True).where(
        "column_a < column_b"
    )
    assert actual.first().correlation == approx(df.stat.corr("quantity", "margin"))


def test_split_assignment_depends_only_on_key(spark):
    split_expr = f"{assign_split('id', {'a': 0.7, 'none': 0, 'b': 0.3})} AS role"
    splits_df = spark.range(4000).selectExpr("id", split_expr)
    assert_split_proportions(frame(splits_df), "id", a=0.7, none=0, b=0.3)
    assert_rows(
        spark.range(100).repartition(7).selectExpr("id", split_expr),
        splits_df.where("id < 100"),
    )
    with pytest.raises(ValueError, match="sum to 1"):
        assign_split("id", {"a": 0.7, "b": 0.7})


def test_sql_literals_and_quoted_identifiers_round_trip(spark):
    values = [*EDGE_CASE_STRINGS, "a\nb\0", -(2**63), 0.1, -5e-324, float("inf"), True]
    row = (
        spark.range(1)
        .selectExpr(*map(literal, values), f"id AS {quoted('a `b`.c')}")
        .first()
    )
    assert list(row) == [*values, 0] and row["a `b`.c"] == 0


@settings(deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 1000),
    n_rows=st.integers(5, 200),
    setting=st.sampled_from(build_param_grid([1e-7, 1e-3, 0.1, 2], [0, 0.5, 1])),
)
def test_elastic_net_satisfies_kkt_conditions_for_collinear_indicators(
    seed, n_rows, setting
):
    rng = np.random.default_rng(seed)
    x = np.hstack(
        [rng.normal(size=(n_rows, 3)), np.eye(30)[rng.integers(30, size=n_rows)]]
    )
    x = x[:, x.std(axis=0) > 0]
    corr_matrix = np.corrcoef(
        x.T, x @ rng.normal(size=x.shape[1]) + rng.normal(size=n_rows)
    )
    gram = corr_matrix[:-1, :-1]
    target = corr_matrix[:-1, -1]

    weights = elastic_net.minimise(gram, target, setting, np.zeros(len(target)))
    l1_penalty = setting.penalty * setting.mix
    neg_gradient = target - gram @ weights - (setting.penalty - l1_penalty) * weights
    assert neg_gradient[weights != 0] == approx(
        l1_penalty * np.sign(weights[weights != 0]), abs=1e-8
    )
    assert np.all(np.abs(neg_gradient[weights == 0]) <= l1_penalty + 1e-8)
