"""Naive in-memory reference implementations used to verify the distributed models."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pandas as pd


def term_names(
    df: pd.DataFrame,
    numeric_columns: Sequence[str],
    categorical_columns: Sequence[str],
    drop_last: bool = False,
) -> list[str]:
    terms = list(numeric_columns)
    for column in categorical_columns:
        counts = Counter(df[column].astype(str))
        values = sorted(counts, key=lambda value: (-counts[value], value))
        terms += [
            f"{column}={value}" for value in (values[:-1] if drop_last else values)
        ]
    return terms


def design_matrix(df: pd.DataFrame, terms: Sequence[str]) -> np.ndarray:
    def encode_term(term: str) -> pd.Series:
        column, is_indicator, value = term.partition("=")
        return df[column].astype(str) == value if is_indicator else df[column]

    return np.column_stack([encode_term(term).to_numpy(float) for term in terms])


def predict(coefficients: pd.Series, df: pd.DataFrame) -> np.ndarray:
    weights = coefficients.drop("intercept")
    return (
        coefficients["intercept"]
        + design_matrix(df, weights.index) @ weights.to_numpy()
    )


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))


def rms(values) -> float:
    return float(np.sqrt(np.mean(np.square(values))))


def r2(labels, predictions) -> float:
    return (
        1 - rms(labels - predictions) ** 2 / np.var(labels)
        if np.ptp(labels)
        else np.nan
    )


def fit(
    df: pd.DataFrame,
    terms: Sequence[str],
    reg_param: float = 0.0,
    l1_ratio: float = 0.0,
    logistic: bool = False,
) -> pd.Series:
    """Return coefficients by term, using a direct solve for ridge and proximal gradient otherwise."""
    x = design_matrix(df, terms)
    y = df["label"].to_numpy(float)
    scale = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), np.inf)
    z = (x - x.mean(axis=0)) / scale
    l2_reg = reg_param * (1 - l1_ratio) / (1 if logistic else y.std())
    if logistic or l1_ratio:
        intercept, beta = _run_gradient_descent(
            z, y, reg_param * l1_ratio, l2_reg, logistic
        )
    else:
        augmented = np.vstack([z, np.sqrt(l2_reg * len(y)) * np.eye(len(terms))])
        intercept = y.mean()
        beta = np.linalg.lstsq(augmented, np.r_[y - y.mean(), np.zeros(len(terms))])[0]
    weights = beta / scale
    return pd.Series(
        [intercept - weights @ x.mean(axis=0), *weights], ["intercept", *terms]
    )


def objective(
    coefficients: pd.Series,
    df: pd.DataFrame,
    reg_param: float,
    l1_ratio: float,
    logistic: bool = False,
) -> float:
    weights = coefficients.drop("intercept")
    y = df["label"].to_numpy(float)
    beta = weights.to_numpy() * design_matrix(df, weights.index).std(axis=0)
    margin = predict(coefficients, df)
    loss = (
        np.mean(np.logaddexp(0, margin) - y * margin)
        if logistic
        else rms(y - margin) ** 2 / 2
    )
    l2_term = beta @ beta / (2 if logistic else 2 * y.std())
    return loss + reg_param * (l1_ratio * np.abs(beta).sum() + (1 - l1_ratio) * l2_term)


def _run_gradient_descent(
    z: np.ndarray, y: np.ndarray, l1_reg: float, l2_reg: float, logistic: bool
) -> tuple:
    z = np.column_stack([np.ones(len(y)), z])
    gram, zty = z.T @ z / len(y), z.T @ y / len(y)
    step_size = (4 if logistic else 1) / np.linalg.eigvalsh(gram)[-1]
    beta = lookahead = np.zeros(z.shape[1])
    momentum_steps = 0
    for _ in range(50_000):
        gradient = (
            z.T @ sigmoid(z @ lookahead) / len(y) if logistic else gram @ lookahead
        ) - zty
        next_beta = lookahead - step_size * gradient
        magnitudes = (np.abs(next_beta[1:]) - step_size * l1_reg).clip(min=0) / (
            1 + step_size * l2_reg
        )
        next_beta[1:] = np.sign(next_beta[1:]) * magnitudes
        if np.abs(next_beta - lookahead).max() < 1e-8 * y.std():
            break
        momentum_steps = (
            0
            if (lookahead - next_beta) @ (next_beta - beta) > 0
            else momentum_steps + 1
        )
        beta, lookahead = next_beta, next_beta + momentum_steps / (
            momentum_steps + 3
        ) * (next_beta - beta)
    return next_beta[0], next_beta[1:]


def auc(labels: np.ndarray, scores: np.ndarray) -> float:
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.mean((score_diffs > 0) + (score_diffs == 0) / 2))


def gini_gain(labels: np.ndarray, left_mask: np.ndarray) -> float:
    def impurity(node_labels: np.ndarray) -> float:
        return 2 * node_labels.sum() * (1 - node_labels.mean()) / len(labels)

    return impurity(labels) - impurity(labels[left_mask]) - impurity(labels[~left_mask])


def best_split(
    df: pd.DataFrame, features: Sequence[str]
) -> tuple[float, np.ndarray | None]:
    """Return the highest Gini gain and the row mask for that split's left child."""
    labels, best = df["label"].to_numpy(), (0.0, None)
    for feature in features:
        values = df[feature]
        if values.dtype == object:
            values = df.groupby(feature)["label"].transform("mean")
        values = values.to_numpy()
        for threshold in np.unique(values)[:-1]:
            if (gain := gini_gain(labels, values <= threshold)) > best[0]:
                best = gain, values <= threshold
    return best


def greedy_tree_hits(
    df: pd.DataFrame, features: Sequence[str], max_depth: int
) -> np.ndarray:
    """Count the exact greedy tree's correct predictions at each depth from 0 to ``max_depth``."""
    majority_count = max(df["label"].sum(), len(df) - df["label"].sum())
    left_mask = best_split(df, features)[1] if max_depth else None
    if left_mask is None:
        return np.full(max_depth + 1, majority_count)
    child_counts = (
        greedy_tree_hits(df[mask], features, max_depth - 1)
        for mask in (left_mask, ~left_mask)
    )
    return np.r_[majority_count, sum(child_counts)]


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.array(
        [np.square(points - centroid).sum(axis=1) for centroid in centroids]
    ).T


def cluster_means(
    points: np.ndarray, cluster_ids: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    clusters = (
        points[cluster_ids == cluster_id] for cluster_id in range(len(centroids))
    )
    return np.array(
        [
            members.mean(axis=0) if len(members) else old
            for members, old in zip(clusters, centroids)
        ]
    )


def silhouette(distance_matrix: np.ndarray, cluster_ids: np.ndarray) -> float:
    """Compute the mean silhouette coefficient from a pairwise distance matrix."""
    _, cluster_ids, sizes = np.unique(
        cluster_ids, return_inverse=True, return_counts=True
    )
    scores = []
    for cluster_id, sums in zip(
        cluster_ids, distance_matrix @ np.eye(len(sizes))[cluster_ids]
    ):
        a = sums[cluster_id] / max(sizes[cluster_id] - 1, 1)
        b = np.delete(sums / sizes, cluster_id).min()
        scores.append(0 if sizes[cluster_id] == 1 or a == b else (b - a) / max(a, b))
    return float(np.mean(scores))


def solve_factors(
    ratings: pd.DataFrame,
    id_column: str,
    fixed_factors: pd.DataFrame,
    reg_param: float = 0.1,
) -> pd.DataFrame:
    """Solve one ALS step for ``user_id`` or ``course_id``, given the fixed factors indexed by id."""
    x = fixed_factors.loc[
        ratings["course_id" if id_column == "user_id" else "user_id"]
    ].to_numpy()
    y, factors = ratings["rating"].to_numpy(), {}
    for key, indices in ratings.groupby(id_column).indices.items():
        gram = x[indices].T @ x[indices] + reg_param * len(indices) * np.eye(x.shape[1])
        factors[key] = np.linalg.solve(gram, x[indices].T @ y[indices])
    return pd.DataFrame.from_dict(factors, orient="index")


def factor_loss(
    ratings: pd.DataFrame,
    user_factors: pd.DataFrame,
    course_factors: pd.DataFrame,
    reg_param: float = 0.1,
) -> float:
    u = user_factors.loc[ratings["user_id"]].to_numpy()
    c = course_factors.loc[ratings["course_id"]].to_numpy()
    errors = ratings["rating"].to_numpy() - (u * c).sum(axis=1)
    return float(
        errors @ errors + reg_param * (np.square(u).sum() + np.square(c).sum())
    )
