"""Gradient-boosted trees on small non-negative integer features, compiled to one SQL expression.

Fitting needs only a bounded sample. The expression then scores inside Spark, even within arrays,
where no MLlib model can be applied.
"""

from typing import NamedTuple

import numpy as np

_LEAF_L2_PENALTY = 1.0


class Split(NamedTuple):
    feature: int
    limit: int
    up_to: "Tree"
    above: "Tree"


Tree = Split | float


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    count: int = 40,
    max_depth: int = 4,
    learning_rate: float = 0.4,
) -> list[Tree]:
    """Fit `count` trees whose outputs sum to the label's log-odds, one Newton step per tree."""
    trees, margins = [], np.zeros(len(labels))
    for _ in range(count):
        probs = sigmoid(margins)
        trees.append(
            _grow_tree(
                features, labels - probs, probs * (1 - probs), max_depth, learning_rate
            )
        )
        margins += predict_tree(trees[-1], features)
    return trees


def predict_tree(tree: Tree, features: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(features), tree)
    is_left = features[:, tree.feature] <= tree.limit
    return np.where(
        is_left, predict_tree(tree.up_to, features), predict_tree(tree.above, features)
    )


def tree_to_sql(tree: Tree, features: str) -> str:
    """Return a SQL expression that evaluates the tree on the SQL array `features`."""
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    branches = tree_to_sql(tree.up_to, features), tree_to_sql(tree.above, features)
    return f"if({features}[{tree.feature}] <= {tree.limit}, {', '.join(branches)})"


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to calibrated log-odds on held-out rows."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(design @ coefficients)
        hessian = (design.T * probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Tree:
    def leaf_score(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + _LEAF_L2_PENALTY)

    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_score = leaf_score(residual_sum, hessian_sum) + 1e-3
    best_split = None
    for feature, values in enumerate(features.T if max_depth else ()):
        left_sums = (
            np.bincount(values, residuals).cumsum(),
            np.bincount(values, hessians).cumsum(),
        )
        scores = leaf_score(*left_sums) + leaf_score(
            residual_sum - left_sums[0], hessian_sum - left_sums[1]
        )
        if scores.max(initial=0) > best_score:
            best_score = scores.max()
            best_split = (feature, int(scores.argmax()))
    if best_split is None:
        return float(learning_rate * residual_sum / (hessian_sum + _LEAF_L2_PENALTY))
    is_left = features[:, best_split[0]] <= best_split[1]
    left, right = (
        _grow_tree(
            features[mask],
            residuals[mask],
            hessians[mask],
            max_depth - 1,
            learning_rate,
        )
        for mask in (is_left, ~is_left)
    )
    return Split(*best_split, left, right)
