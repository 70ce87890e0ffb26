"""Greedy forward feature selection."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from tablearn.operators.linear_model import LinearModel, ElasticNetParams
from tablearn.operators.training import Trainer

# Candidates within this tolerance of the best r2 are tied; ties are broken by feature name.
TIE_TOLERANCE = 1e-6


class SelectionStep(NamedTuple):
    """The added feature, the model fitted on all features selected so far, and its validation r2."""

    feature: str
    model: LinearModel
    r2: float | None


def run_forward_selection(
    trainer: Trainer, params: ElasticNetParams, train_part: str, validation_part: str
) -> list[SelectionStep]:
    """Add all features one at a time, best validation r2 first. Return no steps if r2 is undefined.

    A categorical feature is added with all its levels at once. A least-squares trainer evaluates
    every candidate from the moments computed in its single scan.
    """
    layout = trainer.layout([train_part])
    remaining = sorted([*layout.numbers, *layout.categories])
    steps: list[SelectionStep] = []

    def evaluate_candidate(feature: str) -> SelectionStep:
        candidate_layout = layout.only([feature, *(step.feature for step in steps)])
        [model] = trainer.fit_each([params], candidate_layout, [train_part])
        return SelectionStep(feature, model, trainer.score(model, [validation_part]).r2)

    while remaining:
        candidates = [evaluate_candidate(feature) for feature in remaining]
        if any(step.r2 is None for step in candidates):
            return []
        steps.append(candidates[find_first_within_tolerance(candidates, TIE_TOLERANCE)])
        remaining.remove(steps[-1].feature)
    return steps


def find_first_within_tolerance(
    steps: Sequence[SelectionStep], tolerance: float
) -> int:
    """Return the index of the first step whose r2 is within ``tolerance`` of the best."""
    best_r2 = max(step.r2 for step in steps)
    return next(
        index for index, step in enumerate(steps) if best_r2 - step.r2 <= tolerance
    )
