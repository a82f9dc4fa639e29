"""A balanced, array-backed kd-tree with vectorized traversal for batches of points."""

from typing import NamedTuple

import numpy as np


class KdTree(NamedTuple):
    """A kd-tree where node i has children 2i + 1 and 2i + 2, and bounds `low[i]` to `high[i]`."""

    axis: np.ndarray
    low: np.ndarray
    high: np.ndarray
    depth: int

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf containing each point."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            axis, left = self.axis[nodes], 2 * nodes + 1
            nodes = left + (points[rows, axis] > self.high[left, axis])
        return nodes - len(self.axis)

    def leaves_near(
        self, points: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find all leaves within each point's squared search radius.

        Returns parallel arrays of point indices, leaf indices and squared point-to-leaf distances.
        """
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        sq_dists = np.zeros(len(points))
        for _ in range(self.depth):
            rows = np.repeat(rows, 2)
            nodes = (2 * nodes[:, None] + [1, 2]).ravel()
            nearest = np.clip(points[rows], self.low[nodes], self.high[nodes])
            sq_dists = np.square(points[rows] - nearest).sum(axis=1)
            in_radius = sq_dists <= sq_radii[rows]
            rows = rows[in_radius]
            nodes = nodes[in_radius]
            sq_dists = sq_dists[in_radius]
        return rows, nodes - len(self.axis), sq_dists


def build_kd_tree(points: np.ndarray, n_leaves: int) -> tuple[KdTree, list[np.ndarray]]:
    """Build a kd-tree and return it with the point indices assigned to each leaf.

    `n_leaves` is rounded up to a power of two. Each node splits its points in half along the axis
    of highest variance, so leaves stay balanced regardless of ties.
    """
    depth = (max(n_leaves, 1) - 1).bit_length()
    axis = np.zeros(2**depth - 1, np.int64)
    members = [np.arange(len(points))]
    high = np.full((2 * len(axis) + 1, points.shape[1]), np.inf)
    low = -high
    for node in range(len(axis)):
        indices = members[node]
        children = slice(2 * node + 1, 2 * node + 3)
        low[children], high[children] = low[node], high[node]
        if len(indices):
            axis[node] = split_axis = points[indices].var(axis=0).argmax()
            indices = indices[np.argsort(points[indices, split_axis], kind="stable")]
            median = points[indices[len(indices) // 2], split_axis]
            high[2 * node + 1, split_axis] = low[2 * node + 2, split_axis] = median
        members += [indices[: len(indices) // 2], indices[len(indices) // 2 :]]
    return KdTree(axis, low, high, depth), members[len(axis) :]
