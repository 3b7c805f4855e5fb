"""Gradient-boosted trees evaluated as a Spark SQL expression (Friedman, 2001, with Newton steps at the leaves).

The trees are fitted on a table that Spark has already aggregated to one row per distinct combination of features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_LEAF_L2_PENALTY = 1.0
_MIN_GAIN = 0.5


@dataclass(frozen=True)
class Split:
    """An internal tree node: rows with `feature` <= `limit` take the `low` branch. Leaves are plain floats."""

    feature: int
    limit: int
    low: Split | float
    high: Split | float


Tree = Split | float


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(margin / 2)) / 2


def fit_trees(
    features: np.ndarray,
    positives: np.ndarray,
    counts: np.ndarray,
    num_trees: int,
    depth: int,
    learning_rate: float,
) -> list[Tree]:
    """Fit trees whose outputs sum to the log odds. Each row of integer `features` represents `counts` examples."""
    trees, margin = [], np.zeros(len(features))
    for _ in range(num_trees):
        prob = sigmoid(margin)
        trees.append(
            _grow_tree(
                features,
                positives - counts * prob,
                counts * prob * (1 - prob),
                depth,
                learning_rate,
            )
        )
        margin += predict_margins(trees[-1:], features)
    return trees


def _grow_tree(
    features: np.ndarray,
    residual: np.ndarray,
    hess: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    def score_leaf(residual_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hess_sum + _LEAF_L2_PENALTY)

    best_split = None
    best_score = score_leaf(residual.sum(), hess.sum()) + _MIN_GAIN
    for feature in range(features.shape[1] if depth else 0):
        values, bins = np.unique(features[:, feature], return_inverse=True)
        low_residual = np.bincount(bins, residual).cumsum()[:-1]
        low_hess = np.bincount(bins, hess).cumsum()[:-1]
        scores = score_leaf(low_residual, low_hess) + score_leaf(
            residual.sum() - low_residual, hess.sum() - low_hess
        )
        if len(scores) and scores.max() > best_score:
            best_split = (feature, int(values[scores.argmax()]))
            best_score = scores.max()
    if best_split is None:
        return float(learning_rate * residual.sum() / (hess.sum() + _LEAF_L2_PENALTY))
    is_low = features[:, best_split[0]] <= best_split[1]
    branches = (
        _grow_tree(features[mask], residual[mask], hess[mask], depth - 1, learning_rate)
        for mask in (is_low, ~is_low)
    )
    return Split(*best_split, *branches)


def predict_margins(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Return the sum of the tree outputs for each row."""

    def predict_tree(tree: Tree) -> np.ndarray | float:
        if isinstance(tree, float):
            return tree
        return np.where(
            features[:, tree.feature] <= tree.limit,
            predict_tree(tree.low),
            predict_tree(tree.high),
        )

    return sum(map(predict_tree, trees), np.zeros(len(features)))


def margin_sql(trees: Sequence[Tree], features_expr: str) -> str:
    """Build a SQL expression that sums the tree outputs for an array of features."""

    def to_sql(tree: Tree) -> str:
        if isinstance(tree, float):
            return f"{tree!r}D"
        return f"IF({features_expr}[{tree.feature}] <= {tree.limit}, {to_sql(tree.low)}, {to_sql(tree.high)})"

    return " + ".join(map(to_sql, trees))


def fit_platt_scaling(
    margin: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate held-out margins (Platt, 1999), weakly regularized towards 1 and 0."""
    design = np.stack([margin, np.ones(len(margin))], axis=1)
    prior = np.array([1.0, 0.0])
    coef = prior.copy()
    for _ in range(100):
        prob = sigmoid(design @ coef)
        hess = design.T * (counts * prob * (1 - prob)) @ design + np.eye(2)
        step = np.linalg.solve(
            hess, design.T @ (positives - counts * prob) - (coef - prior)
        )
        coef += step / max(1, 4 * np.abs(step).max())
    return float(coef[0]), float(coef[1])
