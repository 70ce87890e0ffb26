"""Solve a linear model's elastic net problem locally, from statistics aggregated by Spark."""

from __future__ import annotations

import numpy as np

from tablearn.operators.linear_model import NotConverged, ElasticNetParams

# Values below this fraction of the largest variance are treated as rounding error.
NUMERICAL_TOLERANCE = 1e-12
# Negligible ridge penalty that keeps the lasso's linear systems solvable for collinear features.
_MIN_RIDGE = 1e-10
# At or above this ridge penalty, coefficients of collinear features are numerically stable.
_STABILIZING_RIDGE = 1e-5

_MAX_STEPS = 1000
_SWEEPS_PER_STEP = 4


def minimise(
    gram: np.ndarray,
    target: np.ndarray,
    params: ElasticNetParams,
    initial_coefs: np.ndarray,
) -> np.ndarray:
    """Return b minimising b'Gb/2 - target'b + penalty * (mix * |b|_1 + (1 - mix) * |b|^2 / 2)."""
    l1_penalty = params.penalty * params.mix
    l2_penalty = params.penalty * (1 - params.mix)
    if l1_penalty:
        return _solve_lasso(
            gram + max(l2_penalty, _MIN_RIDGE) * np.eye(len(gram)),
            target,
            l1_penalty,
            initial_coefs,
        )
    if l2_penalty >= _STABILIZING_RIDGE:
        return np.linalg.solve(gram + l2_penalty * np.eye(len(gram)), target)
    # Null-space components, which arise from collinear features, are left at 0.
    eigvals, eigvecs = np.linalg.eigh(gram)
    nonzero = eigvals > NUMERICAL_TOLERANCE * eigvals[-1]
    return eigvecs[:, nonzero] @ (
        target @ eigvecs[:, nonzero] / (eigvals[nonzero] + l2_penalty)
    )


def _solve_lasso(
    gram: np.ndarray, target: np.ndarray, l1_penalty: float, initial_coefs: np.ndarray
) -> np.ndarray:
    """Find the active set by coordinate descent, then solve a linear system for its coefficients.

    This reaches the exact optimum even for nearly collinear indicators, where coordinate descent
    alone converges slowly.
    """
    coefs = initial_coefs.copy()
    for _ in range(_MAX_STEPS):
        for _ in range(_SWEEPS_PER_STEP):
            for i, row in enumerate(gram):
                rho = target[i] - row @ coefs + row[i] * coefs[i]
                coefs[i] = (
                    max(rho - l1_penalty, 0.0) + min(rho + l1_penalty, 0.0)
                ) / row[i]
        _optimise_active_set(gram, target, l1_penalty, coefs)
        inactive_residuals = (target - gram @ coefs)[coefs == 0]
        if not np.any(np.abs(inactive_residuals) > l1_penalty + NUMERICAL_TOLERANCE):
            return coefs
    raise NotConverged(f"the lasso is not at its optimum after {_MAX_STEPS} steps")


def _optimise_active_set(
    gram: np.ndarray, target: np.ndarray, l1_penalty: float, coefs: np.ndarray
) -> None:
    """Optimise the non-zero coefficients in place, by feature-sign search (Lee et al., 2007)."""
    for _ in range(_MAX_STEPS):
        active = np.flatnonzero(coefs)
        current = coefs[active]
        active_gram = gram[np.ix_(active, active)]
        candidate = np.linalg.solve(
            active_gram, target[active] - l1_penalty * np.sign(current)
        )
        sign_flips = np.flatnonzero(candidate * current < 0)
        if not len(sign_flips):
            coefs[active] = candidate
            return
        # The candidate assumes fixed signs, so step to the zero crossing with the lowest objective.
        direction = candidate - current
        step_sizes = -current[sign_flips] / direction[sign_flips]
        slope = (active_gram @ current - target[active]) @ direction
        curvature = direction @ active_gram @ direction
        penalties = l1_penalty * np.abs(current + np.outer(step_sizes, direction)).sum(
            axis=1
        )
        best_idx = np.argmin(
            step_sizes * slope + step_sizes**2 * curvature / 2 + penalties
        )
        coefs[active] = current + step_sizes[best_idx] * direction
        coefs[active[sign_flips[best_idx]]] = 0.0
