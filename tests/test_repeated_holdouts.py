from __future__ import annotations

import math

from pytest import approx

from tablearn.jobs.trials.repeated_holdouts import trial_repeated_holdouts
from tablearn.jobs.trials.trials import VALID_TRIAL, read_trials
from tablearn.operators.trees import TreeModel
from tablearn.sources.stored import StoredTable
from tests import brute_force as brute
from tests.samples import COUNTRY_GROUPS
from tests.support import assert_rows, bucket, frame, read_stored_table
from tests.test_trials import FEATURES, trials


def count_exact_tree_correct(train, holdout, depth):
    """Count the holdout rows correctly classified by a greedy tree with exact splits."""
    splits = (
        {name: brute.best_split(train, [name]) for name in FEATURES} if depth else {}
    )
    best_feature = max(splits, key=lambda name: splits[name][0], default=None)
    if best_feature is None or (train_left_mask := splits[best_feature][1]) is None:
        return sum(holdout["label"] == (train["label"].mean() > 0.5))
    values = holdout[best_feature]
    left_values = train[best_feature][train_left_mask]
    holdout_left_mask = (
        values.isin(left_values)
        if best_feature == "country_group"
        else values <= left_values.max()
    )
    children = (train[train_left_mask], holdout[holdout_left_mask]), (
        train[~train_left_mask],
        holdout[~holdout_left_mask],
    )
    return sum(count_exact_tree_correct(*child, depth - 1) for child in children)


def test_stored_models_reproduce_per_seed_counts(spark, sample, output):
    result = frame(
        trial_repeated_holdouts(spark, sample.path, output, seeds=[2, -7, 2]), "seed"
    )
    rows = trials(sample)
    valid_df = VALID_TRIAL.usable(read_trials(spark, sample.path))

    def get_correct_mask(name):
        model = TreeModel.from_table(StoredTable(spark, f"{output}/{name}").read())
        return (
            frame(model.transform(valid_df), "trial_id")["prediction"] == rows["label"]
        )

    assert result["seed"].tolist() == [-7, 2]
    for seed, *actual in result.itertuples(index=False):
        is_holdout = rows["trial_id"].map(lambda key: bucket(f"{seed}:{key}") >= 8)
        tree_correct, forest_correct = (
            get_correct_mask(f"{name}_{seed}")[is_holdout]
            for name in ("tree", "forest")
        )
        counts = map(
            sum,
            (
                ~is_holdout,
                is_holdout,
                tree_correct & forest_correct,
                tree_correct & ~forest_correct,
                forest_correct & ~tree_correct,
            ),
        )
        assert actual == approx([*counts, tree_correct.mean(), forest_correct.mean()])
        reference_accuracy = count_exact_tree_correct(
            rows[~is_holdout], rows[is_holdout], 3
        ) / len(tree_correct)
        assert tree_correct.mean() == approx(
            reference_accuracy, abs=0.03 + 1 / math.sqrt(len(tree_correct))
        )
        assert forest_correct.mean() == approx(
            reference_accuracy, abs=0.05 + 1 / math.sqrt(len(tree_correct))
        )

    [forest_lead] = read_stored_table(spark, output, "forest_lead").itertuples()
    accuracy_diff = result["forest_accuracy"] - result["tree_accuracy"]
    assert (forest_lead.mean, forest_lead.deviation) == approx(
        (accuracy_diff.mean(), accuracy_diff.std())
    )
    rerun_df = trial_repeated_holdouts(spark, sample.path, seeds=[2])
    assert_rows(rerun_df, result[1:].itertuples(index=False))


def test_accuracy_is_null_when_train_or_holdout_is_empty(spark, tables):
    tables.add("free_trials", [(1, "US", 1, 1, 2, 30)]).add(
        "country_groups", COUNTRY_GROUPS
    )
    seeds = {bucket(f"{seed}:1") < 8: seed for seed in range(40)}
    expected = [
        (seeds[True], 1, 0, 0, 0, 0, None, None),
        (seeds[False], 0, 1, 0, 0, 0, None, None),
    ]
    assert_rows(
        trial_repeated_holdouts(spark, tables.path, seeds=list(seeds.values())),
        expected,
    )
