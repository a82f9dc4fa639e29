"""Gradient-boosted binary classifier with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class BoostingParams(NamedTuple):
    """Hyperparameters for gradient boosting."""

    n_trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    n_bins: int = 64
    l2: float = 1.0
    min_leaf_rows: int = 3


class Forest(NamedTuple):
    """A tree ensemble with the nodes of all trees stored in parallel arrays.

    A row goes to child `left`, or to `left + 1` if its `feature` exceeds the `threshold`. A leaf is
    its own left child and has an infinite threshold, so all rows take the same number of steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability, vectorized over all rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return _logistic(self.value[nodes].sum(axis=1))


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit trees to 0/1 `labels` by Newton steps on the logistic loss.

    The probability is non-decreasing in features with constraint 1 and non-increasing in those with
    constraint -1. A split on such a feature must order its child values accordingly, and their
    midpoint bounds both subtrees. With no training rows, every predicted probability is 0.5.
    """
    constraints = np.asarray(constraints)
    bin_edges = [_compute_bin_edges(column, params.n_bins) for column in features.T]
    bins = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, features.T)]
    )
    margin = np.zeros(len(features))
    nodes = []
    roots = []

    def grow_subtree(
        node: int, rows: np.ndarray, depth: int, low: float, high: float
    ) -> None:
        node_stats = grad_stats[:, rows]
        split = depth and _find_best_split(
            bins[rows], node_stats, constraints, low, high, params
        )
        if not split:
            gradient, hessian, _ = node_stats.sum(axis=1)
            leaf_value = params.learning_rate * np.clip(
                -gradient / (hessian + params.l2), low, high
            )
            margin[rows] += leaf_value
            nodes[node] = (0, np.inf, node, leaf_value)
            return
        feature, last_bin, midpoint = split
        left = len(nodes)
        goes_left = bins[rows, feature] <= last_bin
        nodes[node] = (feature, bin_edges[feature][last_bin], left, 0.0)
        nodes.extend([None, None])
        lower, upper = (
            ((low, midpoint), (midpoint, high))
            if constraints[feature]
            else [(low, high)] * 2
        )
        left_bounds, right_bounds = (
            (upper, lower) if constraints[feature] < 0 else (lower, upper)
        )
        grow_subtree(left, rows[goes_left], depth - 1, *left_bounds)
        grow_subtree(left + 1, rows[~goes_left], depth - 1, *right_bounds)

    for _ in range(params.n_trees):
        probability = _logistic(margin)
        grad_stats = np.stack(
            [
                probability - labels,
                probability * (1 - probability),
                np.ones(len(features)),
            ]
        )
        roots.append(len(nodes))
        nodes.append(None)
        grow_subtree(roots[-1], np.arange(len(features)), params.depth, -np.inf, np.inf)
    return Forest(*map(np.array, zip(*nodes)), np.array(roots), params.depth)


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return midpoints between adjacent values: half at quantiles, half in the widest gaps."""
    distinct = np.unique(values)
    gaps = np.diff(distinct)
    if len(gaps) >= n_bins:
        quantile_idx = np.linspace(0, len(gaps) - 1, n_bins // 2).astype(int)
        edge_idx = np.union1d(quantile_idx, np.argsort(gaps)[-(n_bins // 2 - 1) :])
        return distinct[edge_idx] + gaps[edge_idx] / 2
    return distinct[:-1] + gaps / 2


def _find_best_split(
    bins: np.ndarray,
    grad_stats: np.ndarray,
    constraints: np.ndarray,
    low: float,
    high: float,
    params: BoostingParams,
) -> tuple[int, int, float] | None:
    """Return the highest-gain valid split as (feature, last left bin, value midpoint), or None."""

    def compute_value_and_loss(gradient, hessian, _):
        value = np.clip(-gradient / (hessian + params.l2), low, high)
        return value, value * (gradient + value * (hessian + params.l2) / 2)

    shape = (len(constraints), params.n_bins)
    flat_bins = (bins + np.arange(shape[0]) * shape[1]).ravel()
    histograms = [
        np.bincount(flat_bins, np.repeat(stat, shape[0]), np.prod(shape))
        for stat in grad_stats
    ]
    left = np.reshape(histograms, (3, *shape)).cumsum(axis=2)
    right = left[:, :, -1:] - left
    left_value, left_loss = compute_value_and_loss(*left)
    right_value, right_loss = compute_value_and_loss(*right)
    is_valid = np.minimum(left[2], right[2]) >= params.min_leaf_rows
    is_valid &= constraints[:, None] * (right_value - left_value) >= 0
    gain = np.where(is_valid, left_loss[:, -1:] - left_loss - right_loss, 0)
    best = np.unravel_index(gain.argmax(), shape)
    return (
        (*best, (left_value[best] + right_value[best]) / 2)
        if gain[best] > 1e-6
        else None
    )
