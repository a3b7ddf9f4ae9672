"""Small gradient-boosted trees that score rows as a SQL expression.

They are fitted on a bounded sample. Unlike an MLlib model, the expression can score array elements
in place, so candidates need not be exploded and regrouped.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_L2_PENALTY = 1.0
_MIN_GAIN = 1e-3
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class Split:
    """A tree node that sends feature values <= ``bound`` to ``low``. Floats are leaf weights."""

    feature: int
    bound: int
    low: Split | float
    high: Split | float


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf weights sum to the log-odds of the positive class."""

    trees: tuple[Split | float, ...]

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each row."""
        return sum(
            (_predict(tree, features) for tree in self.trees), np.zeros(len(features))
        )

    def sql(self, features_col: str) -> str:
        """Return a SQL expression that computes the log-odds from the named feature array."""
        return " + ".join(_tree_sql(tree, features_col) for tree in self.trees)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    max_depth: int = 4,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit trees by Newton boosting on logistic loss. Features must be small non-negative ints."""
    trees = []
    margins = np.zeros(len(labels))
    for _ in range(n_trees):
        probs = sigmoid(margins)
        trees.append(
            _grow_tree(
                features, labels - probs, probs * (1 - probs), max_depth, learning_rate
            )
        )
        margins += _predict(trees[-1], features)
    return BoostedTrees(tuple(trees))


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling (Platt, 1999) on held-out margins and return the slope and intercept."""
    n_positives = labels.sum()
    targets = np.where(
        labels,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ coefficients)
        hessian = (design.T * probs * (1 - probs)) @ design + np.eye(2)
        coefficients += np.linalg.solve(hessian, design.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Split | float:
    best = (
        _best_split(features, residuals, hessians)
        if max_depth and len(features)
        else None
    )
    if best is None:
        return float(learning_rate * residuals.sum() / (hessians.sum() + _L2_PENALTY))
    is_low = features[:, best[0]] <= best[1]
    low, high = (
        _grow_tree(
            features[mask],
            residuals[mask],
            hessians[mask],
            max_depth - 1,
            learning_rate,
        )
        for mask in (is_low, ~is_low)
    )
    return Split(*best, low, high)


def _best_split(
    features: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[int, int] | None:
    best, best_gain = None, _MIN_GAIN
    for feature, values in enumerate(features.T):
        cum_residuals = np.bincount(values, residuals).cumsum()
        cum_hessians = np.bincount(values, hessians).cumsum()
        low_scores = cum_residuals**2 / (cum_hessians + _L2_PENALTY)
        high_scores = (cum_residuals[-1] - cum_residuals) ** 2 / (
            cum_hessians[-1] - cum_hessians + _L2_PENALTY
        )
        gains = low_scores + high_scores - low_scores[-1]
        if gains.max() > best_gain:
            best = (feature, int(gains.argmax()))
            best_gain = gains.max()
    return best


def _predict(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    is_low = features[:, tree.feature] <= tree.bound
    return np.where(is_low, _predict(tree.low, features), _predict(tree.high, features))


def _tree_sql(tree: Split | float, features_col: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    low = _tree_sql(tree.low, features_col)
    high = _tree_sql(tree.high, features_col)
    return f"if({features_col}[{tree.feature}] <= {tree.bound}, {low}, {high})"
