"""A binary decision tree classifier that splits on Gini impurity (Breiman, Friedman, Olshen and Stone, 1984)."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """An internal node. Rows whose ``feature`` is at most ``threshold`` go to ``below``, the rest to ``above``."""

    feature: int
    threshold: float
    below: "Tree"
    above: "Tree"


# A leaf is represented by its predicted label.
Tree = Split | bool


def _find_best_split(
    features: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[int, float] | None:
    """Return the feature and threshold that minimise impurity. Ties go to the first feature and lowest threshold."""
    order = np.argsort(features.T, kind="stable")
    sorted_values = np.take_along_axis(features.T, order, 1)
    left_positives = np.cumsum(labels[order], axis=1)[:, :-1]
    left_sizes = np.arange(1, len(labels))
    impurity = sum(
        n_positive * (n - n_positive) / n
        for n_positive, n in (
            (left_positives, left_sizes),
            (labels.sum() - left_positives, left_sizes[::-1]),
        )
    )
    is_valid_split = (sorted_values[:, 1:] > sorted_values[:, :-1]) & (
        np.minimum(left_sizes, left_sizes[::-1]) >= min_leaf
    )
    if not is_valid_split.any():
        return None
    feature, split_index = np.unravel_index(
        np.where(is_valid_split, impurity, np.inf).argmin(), impurity.shape
    )
    return int(feature), float(
        sorted_values[feature, split_index : split_index + 2].mean()
    )


def _count_splits(tree: Tree) -> int:
    return (
        0
        if isinstance(tree, bool)
        else 1 + _count_splits(tree.below) + _count_splits(tree.above)
    )


def fit_tree(
    features: np.ndarray,
    labels: np.ndarray,
    max_depth: int,
    min_leaf: int,
    split_cost: float = 0,
) -> Tree:
    """Fit a tree to boolean ``labels``. Each leaf predicts its majority class, or true on a tie.

    A subtree is pruned unless it removes more than ``split_cost`` training errors per split.
    """
    majority = bool(2 * labels.sum() >= len(labels))
    if not max_depth or np.all(labels == majority):
        return majority
    if not (split := _find_best_split(features, labels, min_leaf)):
        return majority
    feature, threshold = split
    is_below = features[:, feature] <= threshold
    subsets = ((features[mask], labels[mask]) for mask in (is_below, ~is_below))
    subtree = Split(
        feature,
        threshold,
        *(fit_tree(*subset, max_depth - 1, min_leaf, split_cost) for subset in subsets),
    )
    error_reduction = np.count_nonzero(labels != majority) - np.count_nonzero(
        labels != predict(subtree, features)
    )
    return (
        subtree if error_reduction > split_cost * _count_splits(subtree) else majority
    )


def predict(tree: Tree, features: np.ndarray) -> np.ndarray:
    """Return the predicted label for each row."""
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    is_below = features[:, tree.feature] <= tree.threshold
    return np.where(
        is_below, predict(tree.below, features), predict(tree.above, features)
    )
