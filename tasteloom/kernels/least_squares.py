"""Vectorized construction and solving of many small least-squares problems.

A problem in k unknowns is given by its normal equations, a k by k + 1 matrix `[gram | target]`.
"""

import itertools

import numpy as np

from tasteloom.kernels.arrays import splitmix64_hash
from tasteloom.kernels.sparse import CHUNK_CELLS, SparseRows

TOLERANCE = 1e-10

# After this many iterations, fall back to single-variable pivoting, which cannot cycle.
BULK_SWAPS = 8


def normal_equations(ratings: SparseRows, vectors: np.ndarray) -> np.ndarray:
    """Build each row's normal equations for predicting its values from its columns' vectors.

    The equations are additive: those of disjoint sets of entries sum to those of their union.
    """
    size = vectors.shape[1]
    padded = np.pad(vectors, [(0, 0), (0, 1)])
    equations = np.empty((len(ratings.lengths), size, size + 1))
    for row_indices, entry_indices in ratings.rows_by_length(size + 1):
        samples = padded.take(ratings.columns.take(entry_indices), axis=0)
        samples[:, :, size] = ratings.values.take(entry_indices)
        repeats = ratings.repeats.take(entry_indices)
        if (is_repeated := repeats > 1).any():
            samples[is_repeated] *= np.sqrt(repeats[is_repeated], dtype=np.float64)[
                :, None
            ]
        equations[row_indices] = samples[:, :, :size].transpose(0, 2, 1) @ samples
    return equations


def solve_ridge(
    equations: np.ndarray, penalties: np.ndarray, nonnegative: bool
) -> np.ndarray:
    """Solve each set of normal equations with its own L2 regularization penalty."""
    n_problems, size, _ = equations.shape
    solver = _solve_nonnegative if nonnegative else _solve
    solutions = np.empty((n_problems, size))
    batch_size = max(1, 2 * CHUNK_CELLS // size**2)
    for start in range(0, n_problems, batch_size):
        batch = slice(start, start + batch_size)
        systems = equations[batch].transpose(1, 2, 0).copy()
        systems[np.diag_indices(size)] += penalties[batch]
        solutions[batch] = solver(systems, np.ones(systems[:, 0].shape, dtype=bool)).T
    return solutions


def _solve(systems: np.ndarray, free: np.ndarray) -> np.ndarray:
    """Solve positive definite systems by Gaussian elimination, fixing non-`free` variables at 0.

    Problems are stacked along the last axis, so each step is one vectorized operation. For systems
    this small, that is several times faster than one LAPACK call per system.
    """
    size = len(systems)
    upper = np.empty_like(systems)
    inverse_pivots = np.empty(free.shape)
    for i in range(size):
        upper[i, i:] = systems[i, i:] - np.einsum(
            "kn,kjn->jn", upper[:i, i] * inverse_pivots[:i], upper[:i, i:]
        )
        inverse_pivots[i] = free[i] / upper[i, i]
    solution = np.empty(free.shape)
    for i in reversed(range(size)):
        known_terms = np.einsum("jn,jn->n", upper[i, i + 1 : size], solution[i + 1 :])
        solution[i] = (upper[i, size] - known_terms) * inverse_pivots[i]
    return solution


def _solve_nonnegative(systems: np.ndarray, free: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares exactly by block principal pivoting (Kim and Park, 2011).

    Partition the variables into a free set and an active set fixed at zero, solve, and swap
    infeasible variables between the sets until none remain.
    """
    solutions = np.empty(free.shape)
    unsolved = np.arange(free.shape[1])
    for iteration in itertools.count():
        gram, target = systems[:, :-1], systems[:, -1]
        candidate = _solve(systems, free)
        solutions[:, unsolved] = np.where(candidate > 0, candidate, 0.0)
        gradient = np.einsum("ijn,jn->in", gram, candidate) - target
        infeasible = (
            np.where(free, candidate, gradient / (1 + np.abs(target))) < -TOLERANCE
        )
        if iteration >= BULK_SWAPS:
            infeasible &= infeasible.cumsum(axis=0) == 1
        remaining = np.flatnonzero(infeasible.any(axis=0))
        if not len(remaining):
            return solutions
        unsolved = unsolved[remaining]
        free = (free ^ infeasible).take(remaining, axis=-1)
        systems = systems.take(remaining, axis=-1)


def seeded_vectors(ids: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Generate a positive unit vector per id, determined only by the id and the seed."""
    salts = np.random.default_rng(seed).integers(0, 2**64, size, dtype=np.uint64)
    vectors = splitmix64_hash(ids.astype(np.uint64)[:, None] + salts) + 0.5
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
