"""MLlib Gini trees and forests for a binary ``label``, with rules using column and category names."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablearn.functions.splits import SEED
from tablearn.functions.sql import array_of, literal
from tablearn.functions.values import predicted
from tablearn.operators.features import LAYOUT_SCHEMA, FeatureLayout
from tablearn.plans.bounded import local_table
from tablearn.plans.lineage import cached, get_shared_folder
from tablearn.plans.ordering import repartition_deterministically

# Candidate thresholds per feature. Well above MLlib's default of 32, to handle long-tailed features.
MAX_BINS = 256

# A split condition in MLlib's debug string: "feature 2 <= 3.5" or "feature 3 not in {0.0,4.0}".
_SPLIT_CONDITION_PATTERN = re.compile(
    r"feature (?P<feature>\d+)(?P<relation> (not )?in \{(?P<indexes>[\d.,]+)\})?"
)


class Node(NamedTuple):
    """A tree node. The root is node 1, and the children of node n are 2n (left) and 2n + 1.

    At an internal node, values <= ``threshold`` or categories in ``left_groups`` go to the left child.
    Counts refer to the training rows or, in a forest, to the tree's bootstrap sample.
    """

    tree: int
    node: int
    n_rows: int
    n_positive: int
    feature: str | None = None
    threshold: float | None = None
    left_groups: list[str] | None = None

    @property
    def rule(self) -> tuple:
        """The node's index and split condition."""
        return self.node, self.feature, self.threshold, self.left_groups

    @property
    def probability(self) -> float:
        """The fraction of rows with label 1."""
        return self.n_positive / max(self.n_rows, 1)

    @property
    def prediction(self) -> int:
        """The majority label, 0 on a tie."""
        return int(2 * self.n_positive > self.n_rows)

    def ancestor(self, depth: int) -> int:
        """Return the index of the ancestor at ``depth``, or of this node if it is no deeper."""
        node_depth = self.node.bit_length() - 1
        return self.node >> max(node_depth - depth, 0)


@dataclass(frozen=True)
class TreeModel:
    """A decision tree or random forest. ``fitted`` is None if the training set was empty."""

    layout: FeatureLayout
    fitted: DecisionTreeClassificationModel | RandomForestClassificationModel | None

    @property
    def features(self) -> list[str]:
        """The feature column names, in MLlib's feature index order."""
        return [*self.layout.numbers, *self.layout.categories]

    def with_probability(self, features_df: DataFrame, output_col: str) -> DataFrame:
        """Add the probability of label 1 to a DataFrame encoded by ``vectorize``."""
        if self.fitted is None:
            return features_df.withColumn(output_col, F.lit(None).cast("double"))
        predictions_df = self._transform(features_df, probabilityCol=output_col)
        return predictions_df.withColumn(
            output_col, vector_to_array(F.col(output_col))[1]
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` to unencoded rows."""
        predictions_df = self.with_probability(
            vectorize(rows, self.layout), "probability"
        )
        prediction = F.expr(predicted("probability")).alias("prediction")
        return predictions_df.select(*rows.columns, "probability", prediction)

    def with_predictions_by_depth(
        self, features_df: DataFrame, max_depth: int
    ) -> DataFrame:
        """Add the ``predictions`` of a single tree truncated at each depth from 1 to ``max_depth``.

        Truncating a greedy tree gives the shallower trees, so one fit and one pass cover all depths.
        """
        if self.fitted is None:
            return features_df.selectExpr(
                "*", f"array_repeat(int(NULL), {max_depth}) AS predictions"
            )
        nodes = {node.node: node for node in self.nodes(features_df.sparkSession)}

        def build_path_predictions(leaf: Node) -> str:
            path_nodes = (
                nodes[leaf.ancestor(depth)] for depth in range(1, max_depth + 1)
            )
            return array_of(literal(path_node.prediction) for path_node in path_nodes)

        predictions_by_leaf = array_of(
            build_path_predictions(node)
            for node in nodes.values()
            if node.feature is None
        )
        leaf_df = self._transform(features_df, leafCol="leaf")
        return leaf_df.selectExpr(
            "* EXCEPT (leaf)", f"{predictions_by_leaf}[int(leaf)] AS predictions"
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's importance as its fraction of the total impurity decrease."""
        if self.fitted is None:
            return dict.fromkeys(self.features, 0.0)
        return dict(
            zip(self.features, self.fitted.featureImportances.toArray().tolist())
        )

    def text(self) -> str:
        """Format the rules as nested if/else statements with feature and category names."""

        def decode_condition(match: re.Match) -> str:
            feature = self.features[int(match["feature"])]
            if not match["relation"]:
                return feature
            levels = self._groups(feature, match["indexes"].split(","))
            return feature + match["relation"].replace(
                match["indexes"], ", ".join(levels)
            )

        if self.fitted is None:
            return ""
        _, _, rules = self.fitted.toDebugString.partition("\n")
        return _SPLIT_CONDITION_PATTERN.sub(decode_condition, rules)

    def nodes(self, spark: SparkSession) -> list[Node]:
        """Return the nodes of every tree in preorder."""
        if self.fitted is None:
            return []
        # MLlib exposes node statistics only in the saved model.
        nodes_df = spark.read.parquet(
            f"{self._save(spark, get_shared_folder(spark))}/data"
        )
        fields = (
            ["treeID", "nodeData.*"]
            if "treeID" in nodes_df.columns
            else ["0 AS treeID", "*"]
        )
        rows_by_id = {
            (row.treeID, row.id): row for row in nodes_df.selectExpr(*fields).collect()
        }

        def traverse_preorder(row: Row, node_index: int) -> Iterator[Node]:
            yield self._node(row, node_index)
            if row.leftChild >= 0:
                yield from traverse_preorder(
                    rows_by_id[row.treeID, row.leftChild], 2 * node_index
                )
                yield from traverse_preorder(
                    rows_by_id[row.treeID, row.rightChild], 2 * node_index + 1
                )

        tree_ids = sorted({tree_id for tree_id, _ in rows_by_id})
        return [
            node
            for tree_id in tree_ids
            for node in traverse_preorder(rows_by_id[tree_id, 0], 1)
        ]

    def to_table(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Save the MLlib model under ``output_dir`` and return one row with its path and layout."""
        path = self._save(spark, output_dir) if self.fitted else None
        is_forest = isinstance(self.fitted, RandomForestClassificationModel)
        record = *self.layout.to_record().values(), path, is_forest
        return local_table(
            spark, [record], f"{LAYOUT_SCHEMA}, path string, is_forest boolean"
        )

    @classmethod
    def from_table(cls, model_df: DataFrame) -> TreeModel:
        """Load a model from the output of ``to_table``."""
        row = model_df.first()
        model_cls = (
            RandomForestClassificationModel
            if row.is_forest
            else DecisionTreeClassificationModel
        )
        mllib_model = (
            model_cls.read().session(model_df.sparkSession).load(row.path)
            if row.path
            else None
        )
        return cls(FeatureLayout.from_record(row), mllib_model)

    def _save(self, spark: SparkSession, output_dir: str) -> str:
        path = f"{output_dir}/trees-{uuid.uuid4().hex}"
        self.fitted.write().session(spark).save(path)
        return path

    def _transform(self, features_df: DataFrame, **output_cols: str) -> DataFrame:
        """Run MLlib's ``transform`` with only the given output columns enabled."""
        column_names = {
            "predictionCol": "",
            "rawPredictionCol": "",
            "probabilityCol": "",
        } | output_cols
        params = {
            self.fitted.getParam(param): name for param, name in column_names.items()
        }
        return self.fitted.transform(features_df, params)

    def _node(self, row: Row, node_index: int) -> Node:
        node = Node(
            row.treeID,
            node_index,
            round(sum(row.impurityStats)),
            round(row.impurityStats[1]),
        )
        if row.leftChild < 0:
            return node
        feature = self.features[row.split.featureIndex]
        split_values = row.split.leftCategoriesOrThreshold
        if feature in self.layout.categories:
            return node._replace(
                feature=feature, left_groups=self._groups(feature, split_values)
            )
        return node._replace(feature=feature, threshold=split_values[0])

    def _groups(self, feature: str, indexes: Sequence[float | str]) -> list[str]:
        selected_indexes = set(map(float, indexes))
        levels = self.layout.categories[feature]
        return sorted(
            level for index, level in enumerate(levels) if index in selected_indexes
        )


@dataclass(frozen=True)
class TreeTrainer:
    """Fits trees and forests to one cached set of training vectors."""

    layout: FeatureLayout
    vectors: DataFrame
    is_empty: bool

    def tree(self, depth: int) -> TreeModel:
        """Fit a greedy decision tree with the given maximum depth."""
        return self._fit(DecisionTreeClassifier(maxDepth=depth))

    def forest(self, depth: int, n_trees: int) -> TreeModel:
        """Fit a random forest on bootstrap samples, with sqrt(n_features) candidates per split."""
        return self._fit(
            RandomForestClassifier(
                maxDepth=depth, numTrees=n_trees, featureSubsetStrategy="sqrt"
            )
        )

    def _fit(
        self, estimator: DecisionTreeClassifier | RandomForestClassifier
    ) -> TreeModel:
        max_bins = max(
            [MAX_BINS, *(size + 1 for size in self.layout.block_sizes.values())]
        )
        estimator.setParams(maxBins=max_bins, seed=SEED)
        return TreeModel(
            self.layout, None if self.is_empty else estimator.fit(self.vectors)
        )


def vectorize(rows: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Add a ``features`` vector for trees, with raw numeric values and nominal category indexes."""
    return layout.vectorize(rows, one_hot=False)


@contextmanager
def tree_trainer(
    rows: DataFrame, numbers: Sequence[str], categories: Sequence[str], key: str
) -> Iterator[TreeTrainer]:
    """Yield a trainer that fits reproducible models on ``rows``, which must have a unique ``key``."""
    layout, n_rows = FeatureLayout.learn_and_count(rows, numbers, categories)
    # MLlib needs at least as many rows as category indexes, so drop the unseen index for tiny inputs.
    training_layout = replace(
        layout, drop_last=n_rows <= max(layout.block_sizes.values(), default=0)
    )
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": _n_classes(training_layout, n_rows)}
    }
    label = F.expr("double(label)").alias("label", metadata=label_metadata)
    features_df = vectorize(
        repartition_deterministically(rows, key, n_rows), training_layout
    ).select(label, "features")
    with cached(features_df):
        yield TreeTrainer(layout, features_df, is_empty=not n_rows)


def _n_classes(layout: FeatureLayout, n_rows: int) -> int:
    """Return the number of classes to declare in the label metadata; only 0 and 1 ever occur.

    With two classes, MLlib orders categories by positive count rather than positive rate, and so
    misses the best split when group sizes differ. Declaring a third makes it try every subset of
    categories, provided the subsets fit in its bins, whose number is capped at the row count.
    """
    max_cardinality = max(layout.block_sizes.values(), default=0) + 1
    return 3 if 2**max_cardinality <= min(MAX_BINS, n_rows) else 2
