from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pytest import approx

from tablearn.jobs.trials import tree_studies
from tablearn.jobs.trials.countries import trial_country_grouping
from tablearn.jobs.trials.thresholds import trial_split_candidates
from tablearn.jobs.trials.tree_and_forest import trial_conversion_tree_and_forest
from tablearn.jobs.trials.trials import (
    VALID_TRIAL,
    fit_conversion_forest,
    conversion_trainer,
    read_trials,
    register_country_grouping,
)
from tablearn.operators.trees import TreeModel
from tablearn.sources.schemas import MissingTableError
from tablearn.sources.stored import StoredTable
from tablearn.streaming.trials import stream_trial_conversion_scoring
from tests import brute_force as brute
from tests.samples import COUNTRY_GROUPS, build_csv_line_rows
from tests.support import (
    assert_rows,
    assert_split_proportions,
    bucket,
    frame,
    read_stored_table,
)

NUMERIC_FEATURES = ["rebill_period", "chapter_access_count", "seconds_watched"]
FEATURES = ["country_group", *NUMERIC_FEATURES]


def trials(tables):
    return tables.frame(
        f"""SELECT * REPLACE (coalesce(country_group, 'OTHER') AS country_group),
                   coalesce(payments_made >= 1, false)::INTEGER AS label
            FROM free_trials LEFT JOIN country_groups USING (country)
            WHERE COLUMNS({NUMERIC_FEATURES}) IS NOT NULL ORDER BY trial_id"""
    )


def route_rows_through_tree(nodes, trials_df):
    """Yield (node, node_mask, left_mask) for each node in the tree.

    node_mask selects the rows that reach the node. left_mask is the split condition
    evaluated on all rows, or None for a leaf.
    """
    pending_masks = {1: np.ones(len(trials_df), dtype=bool)}
    for node in nodes.sort_values("node").itertuples():
        node_mask = pending_masks.pop(node.node)
        left_mask = None
        if node.feature is not None:
            values = trials_df[node.feature]
            assert (node.left_groups is None) != np.isnan(node.threshold)
            is_numeric = node.left_groups is None
            left_mask = (
                values <= node.threshold
                if is_numeric
                else values.isin(node.left_groups)
            )
            left_mask = left_mask.to_numpy()
            pending_masks |= {
                2 * node.node: node_mask & left_mask,
                2 * node.node + 1: node_mask & ~left_mask,
            }
        yield node, node_mask, left_mask
    assert not pending_masks


def predict_forest_probabilities(spark, tables, trials_df):
    """Score trials in pandas using the exported rules of a forest trained on the given tables."""
    trees = frame(tree_studies.trial_forest_rules(spark, tables.path)).groupby("tree")
    return sum(
        node_mask * node.probability / len(trees)
        for _, nodes in trees
        for node, node_mask, left_mask in route_rows_through_tree(nodes, trials_df)
        if left_mask is None
    )


def compute_stump_accuracy(trials_df):
    return brute.greedy_tree_hits(trials_df, FEATURES, 1)[1] / len(trials_df)


def test_tree_and_forest_job_scores_trials_and_saves_artifacts(spark, sample, output):
    trials_df = trials(sample)
    scored = frame(
        trial_conversion_tree_and_forest(spark, sample.path, output), "trial_id"
    )
    common_columns = ["trial_id", "country_group", "label"]
    assert scored[common_columns].equals(trials_df[common_columns])
    assert_split_proportions(scored, "trial_id", train=0.8, holdout=0.2)

    is_train = scored["role"] == "train"
    for model in ("tree", "forest"):
        probability = scored[f"{model}_probability"]
        prediction = scored[f"{model}_prediction"]
        is_correct = prediction == scored["label"]
        assert (prediction == (probability > 0.5)).all()
        assert scored[f"{model}_accuracy"].to_numpy() == approx(
            is_correct[~is_train].mean()
        )
        assert (
            is_correct[is_train].mean()
            >= compute_stump_accuracy(trials_df[is_train]) - 0.03
        )
        assert (
            probability.groupby([trials_df[name] for name in FEATURES]).nunique().max()
            == 1
        )
        loaded_model = TreeModel.from_table(
            StoredTable(spark, f"{output}/{model}").read()
        )
        rescored = frame(
            loaded_model.transform(VALID_TRIAL.usable(read_trials(spark, sample.path))),
            "trial_id",
        )
        assert rescored["probability"].equals(probability)
    conversion_rates = scored[is_train].groupby("tree_probability")["label"].mean()
    assert len(conversion_rates) <= 8 and conversion_rates.tolist() == approx(
        conversion_rates.index.tolist()
    )

    indexes = read_stored_table(spark, output, "country_indexes", "category_index")
    assert indexes["value"][0] == trials_df["country_group"][is_train].mode()[0]
    rules = "\n".join(read_stored_table(spark, output, "forest_rules", "line")["rule"])
    assert (
        "Tree 19" in rules
        and "If (seconds_watched <= " in rules
        and "feature" not in rules
    )
    assert "country_group in {" in rules and "EUROPE" in rules
    assert (
        "Predict"
        in read_stored_table(spark, output, "tree_rules", "line")["rule"].iloc[-1]
    )


def test_predictions_are_independent_of_holdout_labels_and_partitioning(
    spark, small, tables, configure
):
    baseline = frame(trial_conversion_tree_and_forest(spark, small.path), "trial_id")
    holdout_ids = set(baseline["trial_id"][baseline["role"] == "holdout"])
    rows = [
        row | {"payments_made": 1} if row["trial_id"] in holdout_ids else row
        for row in reversed(small.arrow("free_trials").to_pylist())
    ]
    tables.add("free_trials", rows[::2]).add("free_trials", rows[1::2])
    tables.add("country_groups", small.arrow("country_groups"))
    configure({"spark.sql.shuffle.partitions": "3"})
    actual = frame(trial_conversion_tree_and_forest(spark, tables.path), "trial_id")
    columns = ["tree_probability", "forest_probability"]
    assert actual[columns].equals(baseline[columns])


def test_tree_rules_have_exact_counts_and_near_optimal_splits(spark, sample):
    trials_df = trials(sample)
    label = trials_df["label"].to_numpy()
    n_correct = 0
    nodes = frame(tree_studies.trial_tree_rules(spark, sample.path))
    for node, node_mask, left_mask in route_rows_through_tree(nodes, trials_df):
        assert node.node < 16
        assert (node.n_trials, node.n_converted) == (
            node_mask.sum(),
            label[node_mask].sum(),
        )
        assert node.prediction == int(label[node_mask].mean() > 0.5)
        if left_mask is None:
            n_correct += (label[node_mask] == node.prediction).sum()
        else:
            best_gain, _ = brute.best_split(trials_df[node_mask], FEATURES)
            assert (
                best_gain - brute.gini_gain(label[node_mask], left_mask[node_mask])
            ) * node_mask.mean() <= 0.01
    assert n_correct >= brute.greedy_tree_hits(trials_df, FEATURES, 3)[3] - 0.04 * len(
        trials_df
    )


def test_single_class_input_produces_single_leaf(spark, tables):
    tables.add("free_trials", [(n, "US", 1, 0, n, 10 * n) for n in range(5)])
    tables.add("country_groups", COUNTRY_GROUPS)
    assert_rows(
        tree_studies.trial_tree_rules(spark, tables.path),
        [(1, None, None, None, 5, 0, 0)],
    )


@pytest.mark.parametrize("n_trials", [1, 2, 3])
def test_tree_fits_with_one_trial_per_country_group(spark, tables, n_trials):
    rows = [(1, "US", 1, 1, 0, 0), (2, "GB", 1, 0, 0, 0), (3, "DE", 1, 0, 0, 0)][
        :n_trials
    ]
    tables.add("free_trials", rows).add("country_groups", COUNTRY_GROUPS)
    nodes = frame(tree_studies.trial_tree_rules(spark, tables.path))
    leaves = nodes[nodes["feature"].isna()]
    assert leaves["n_trials"].sum() == n_trials
    assert (leaves["n_converted"] == leaves["prediction"] * leaves["n_trials"]).all()


def test_exported_forest_scores_trials_without_spark(spark, sample):
    trials_df = trials(sample)
    trees = frame(tree_studies.trial_forest_rules(spark, sample.path)).groupby("tree")
    assert sorted(trees.groups) == list(range(20))
    probability_sums = sum(
        node_mask * node.probability
        for _, nodes in trees
        for node, node_mask, left_mask in route_rows_through_tree(nodes, trials_df)
        if left_mask is None
    )
    assert (
        np.mean((probability_sums / 20 > 0.5) == trials_df["label"])
        >= compute_stump_accuracy(trials_df) - 0.03
    )
    assert trees["probability"].first().nunique() > 10


def test_watch_time_ranks_first_when_it_determines_conversion(spark, awkward):
    ranking = frame(tree_studies.trial_feature_importance(spark, awkward.path), "rank")
    assert sorted(ranking["feature"]) == sorted(FEATURES)
    assert ranking["feature"][0] == "seconds_watched"
    assert ranking["importance"].sum() == approx(1)
    assert ranking["importance"].is_monotonic_decreasing


def test_feature_importance_is_mean_normalized_impurity_decrease(spark, awkward):
    nodes = pd.DataFrame(
        fit_conversion_forest(read_trials(spark, awkward.path)).nodes(spark)
    )
    nodes = nodes.set_index(["tree", "node"])
    impurity = nodes["n_positive"] * (1 - nodes["n_positive"] / nodes["n_rows"])
    splits = nodes.dropna(subset="feature")
    child_impurity = [
        impurity[tree, 2 * n] + impurity[tree, 2 * n + 1] for tree, n in splits.index
    ]
    gains = impurity[splits.index] - child_impurity
    importances = (
        (gains / gains.groupby("tree").transform("sum"))
        .groupby(splits["feature"])
        .sum()
    )
    actual = frame(
        tree_studies.trial_feature_importance(spark, awkward.path), "feature"
    )
    assert actual["importance"].tolist() == approx(
        (importances / importances.sum()).tolist()
    )


def test_depth_tuning_accuracy_is_close_to_exact_greedy_tree(spark, sample):
    trials_df = trials(sample)
    train_df = trials_df[trials_df["trial_id"].map(bucket) < 8]
    actual = frame(
        tree_studies.trial_tree_depth_tuning(spark, sample.path), "max_depth"
    )
    assert set(actual["n_train"]) == {len(train_df)}
    assert set(actual["n_validation"]) == {len(trials_df) - len(train_df)}
    expected = brute.greedy_tree_hits(train_df, FEATURES, 6)[1:] / len(train_df)
    assert actual["train_accuracy"].to_numpy() == approx(expected, abs=0.03)
    assert np.flatnonzero(actual["is_best"]).tolist() == [
        actual["validation_accuracy"].argmax()
    ]


def test_truncated_deep_tree_matches_shallow_tree_accuracy(spark, awkward, tables):
    trials_df = trials(awkward)
    raw_trials = awkward.arrow("free_trials")
    validation_df = trials_df[trials_df["trial_id"].map(bucket) >= 8]
    is_train = pa.array(bucket(n) < 8 for n in raw_trials["trial_id"].to_pylist())
    tables.add("free_trials", raw_trials.filter(is_train))
    tables.add("country_groups", COUNTRY_GROUPS)
    nodes = frame(tree_studies.trial_tree_rules(spark, tables.path, depth=3))
    n_correct = sum(
        (validation_df["label"][node_mask] == node.prediction).sum()
        for node, node_mask, left_mask in route_rows_through_tree(nodes, validation_df)
        if left_mask is None
    )
    actual = frame(
        tree_studies.trial_tree_depth_tuning(spark, awkward.path), "max_depth"
    )
    assert actual["validation_accuracy"][2] == approx(n_correct / len(validation_df))


def test_split_candidates_are_evenly_spaced_quantiles(spark, sample):
    trials_df = sample.frame("FROM free_trials")
    candidates = frame(trial_split_candidates(spark, sample.path), "feature", "cut")
    assert candidates["cut"].tolist() == list(range(1, 32)) * 3
    for candidate in candidates.itertuples():
        values = trials_df[candidate.feature].dropna()
        assert candidate.n_values == len(values) and candidate.value in set(values)
        fraction_below = np.mean(values < candidate.value)
        fraction_at_or_below = np.mean(values <= candidate.value)
        assert (
            fraction_below - 0.005 <= candidate.cut / 32 <= fraction_at_or_below + 0.005
        )


def test_country_grouping_is_callable_by_name(spark, awkward):
    register_country_grouping(spark, awkward.path)
    codes = "VALUES ('DE'), ('de'), (NULL) AS t(c)"
    query = f"SELECT group_country(c), count(1) FROM {codes} GROUP BY 1"
    assert_rows(spark.sql(query), [("EUROPE", 1), ("OTHER", 2)])
    assert (
        spark.range(1).select(F.call_function("group_country", F.lit("GB"))).first()[0]
        == "GB"
    )


def test_country_grouping_raises_when_lookup_table_is_missing(spark, small, tables):
    tables.add("free_trials", small.arrow("free_trials"))
    with pytest.raises(MissingTableError, match="country_groups"):
        trial_country_grouping(spark, tables.path)


def test_errors_by_country_match_forest_fitted_on_training_split(spark, sample, tables):
    raw_trials = sample.arrow("free_trials")
    trials_df = trials(sample)
    is_train = pa.array(bucket(n) < 8 for n in raw_trials["trial_id"].to_pylist())
    tables.add("free_trials", raw_trials.filter(is_train))
    tables.add("country_groups", sample.arrow("country_groups"))
    holdout_df = trials_df[trials_df["trial_id"].map(bucket) >= 8]
    holdout_df = holdout_df.assign(
        probability=predict_forest_probabilities(spark, tables, holdout_df)
    )

    actual = frame(
        tree_studies.trial_errors_by_country(spark, sample.path), "country_group"
    )
    for row, (group, group_df) in zip(
        actual.itertuples(), holdout_df.groupby("country_group"), strict=True
    ):
        label = group_df["label"]
        prediction = group_df["probability"] > 0.5
        assert row[1:3] == (group, len(group_df))
        assert row[3:5] == approx((label.mean(), group_df["probability"].mean()))
        indicators = [
            prediction == label,
            prediction[label == 1],
            prediction[label == 0],
        ]
        assert row[5:] == approx(
            [indicator.mean() for indicator in indicators], nan_ok=True
        )


def test_streaming_trials_are_scored_with_saved_forest(spark, small, tables, output):
    tables.add("country_groups", small.arrow("country_groups"))
    lines = [
        "header",
        "1,US,1,0,9,5000",
        "2,XX,6,0,0,0",
        "3,GB,1,0,2,60",
        "3,GB,1,0,2,",
    ]
    *initial_rows, correction = build_csv_line_rows([("free_trials", "a.csv", lines)])
    tables.add("free_trials", small.arrow("free_trials")).add("csv_lines", initial_rows)
    trials_df = pd.DataFrame(
        [("US", 1, 9, 5000), ("OTHER", 6, 0, 0), ("GB", 1, 2, 60)], None, FEATURES
    )
    expected = predict_forest_probabilities(spark, tables, trials_df).tolist()
    scores = frame(
        stream_trial_conversion_scoring(spark, tables.path, output), "trial_id"
    )
    assert scores["probability"].tolist() == approx(expected)

    tables.add("free_trials", [(-n, "US", 1, 0, 9, 5000) for n in range(1, 500)])
    tables.add("csv_lines", [correction, (99, *initial_rows[1][1:])])
    scores = frame(
        stream_trial_conversion_scoring(spark, tables.path, output), "trial_id"
    )
    assert scores["probability"].tolist() == approx(
        [*expected[:2], np.nan], nan_ok=True
    )


def test_categorical_split_groups_by_conversion_rate_regardless_of_size(spark):
    # Sorting by conversion count would interleave the groups with high and low conversion rates.
    groups = {"A": (100, 10), "B": (30, 27), "C": (500, 50), "D": (100, 90)}
    labels = [
        (name, int(n < n_converted))
        for name, (size, n_converted) in groups.items()
        for n in range(size)
    ]
    rows = [(trial_id, 1, 0, 0, *label) for trial_id, label in enumerate(labels)]
    train_df = spark.createDataFrame(
        rows, ["trial_id", *NUMERIC_FEATURES, "country_group", "label"]
    )
    with conversion_trainer(train_df) as trainer:
        tree = trainer.tree(depth=1)
    root, _, right_child = tree.nodes(spark)
    assert root.left_groups in (["A", "C"], ["B", "D"])
    unseen_group_df = tree.transform(train_df.withColumn("country_group", F.lit("E")))
    assert unseen_group_df.first().probability == approx(right_child.probability)
