"""Per-task user and anime update steps of an alternating least squares (ALS) iteration.

Explicit ratings follow Zhou et al. (2008): a vector's regularization scales with its rating count.
Implicit feedback follows Hu, Koren and Volinsky (2008): every unobserved pair counts as 0, which
adds the Gram matrix of all the other side's factors to each problem. That matrix is passed as the
`overall` vector.

An anime's vector holds its rating count followed by either its factors or, before solving, the
upper triangle of its normal equations.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tasteloom.kernels.arrays import downcast_counts
from tasteloom.kernels.blocks import AnimeVectors, Block
from tasteloom.kernels.least_squares import (
    normal_equations,
    seeded_vectors,
    solve_ridge,
)
from tasteloom.kernels.sparse import SparseRows

# Maximum users or anime per batch, since normal equations use far more memory than ratings.
EQUATION_BATCH_SIZE = 4096


@dataclass(frozen=True)
class FactorSettings:
    """Hyperparameters of a matrix factorization model.

    Setting `confidence` trains on implicit feedback (list membership only): an observed pair gets
    that much more weight than an unobserved one, and factors may be negative.
    """

    n_factors: int = 10
    iterations: int = 10
    penalty: float = 0.1
    seed: int = 42
    confidence: float | None = None

    def __post_init__(self):
        if min(self.n_factors, self.iterations, self.penalty) <= 0:
            raise ValueError("n_factors, iterations and penalty must all be positive")


def solve_users(
    block: Block, anime: AnimeVectors | None, settings: FactorSettings
) -> np.ndarray:
    """Solve for the block's user factors, or initialize them if there are no anime factors yet."""
    if anime is None:
        return _init_user_factors(block, settings)
    anime_factors = anime.for_ids(block.anime_ids)[:, 1:]
    user_factors = np.empty((len(block.user_keys), settings.n_factors))
    for batch_indices, ratings in _iter_row_batches(block.by_user):
        equations = normal_equations(ratings, anime_factors)
        user_factors[batch_indices] = _solve(
            equations, rating_counts(ratings), anime.overall, settings
        )
    return user_factors


def anime_equations(
    block: Block, anime: AnimeVectors | None, settings: FactorSettings
) -> Iterator[AnimeVectors]:
    """Solve for the block's user factors and yield batches of partial anime normal equations."""
    user_factors = solve_users(block, anime, settings)
    rows, columns = triangle_indices(settings.n_factors)
    overall = None
    if settings.confidence:
        overall = np.append(
            0, np.pad(user_factors.T @ user_factors, [(0, 0), (0, 1)])[rows, columns]
        )
    for batch_indices, ratings in _iter_row_batches(block.by_anime):
        upper_triangles = normal_equations(ratings, user_factors)[:, rows, columns]
        vectors = np.column_stack([rating_counts(ratings), upper_triangles])
        yield AnimeVectors(block.anime_ids[batch_indices], vectors, overall)
        # Batches are summed, so emit the overall vector only once to avoid double counting.
        overall = None


def _iter_row_batches(rows: SparseRows) -> Iterator[tuple[np.ndarray, SparseRows]]:
    """Yield the indices and entries of batches of rows with similar lengths."""
    sorted_indices = np.argsort(downcast_counts(rows.lengths), kind="stable")
    for batch_indices in np.split(
        sorted_indices,
        range(EQUATION_BATCH_SIZE, len(sorted_indices), EQUATION_BATCH_SIZE),
    ):
        yield batch_indices, rows.take(batch_indices)


def solve_anime(
    equation_sums: AnimeVectors,
    settings: FactorSettings,
    overall: list[float] | None = None,
) -> AnimeVectors:
    """Solve for the anime factors from the summed per-anime and `overall` normal equations."""
    size = settings.n_factors
    counts = equation_sums.vectors[:, 0]
    user_gram = overall and _unpack_equations(np.array([overall]), size)[0, :, :size]
    factors = _solve(
        _unpack_equations(equation_sums.vectors, size), counts, user_gram, settings
    )
    anime_gram = factors.T @ factors if settings.confidence else None
    return AnimeVectors(
        equation_sums.ids, np.column_stack([counts, factors]), anime_gram
    )


def _unpack_equations(vectors: np.ndarray, size: int) -> np.ndarray:
    rows, columns = triangle_indices(size)
    matrices = np.empty((len(vectors), size + 1, size + 1))
    matrices[:, rows, columns] = matrices[:, columns, rows] = vectors[:, 1:]
    return matrices[:, :size]


def triangle_indices(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the normal equations' upper triangle in packed order."""
    return np.triu_indices(size, m=size + 1)


def rating_counts(ratings: SparseRows) -> np.ndarray:
    """Count the ratings in each row, including duplicates."""
    return ratings.add_per_row(ratings.repeats)


def explained_sum_of_squares(
    ratings: SparseRows, user_factors: np.ndarray, anime: np.ndarray
) -> np.ndarray:
    """Return each user's sum of squared scores minus the sum of squared prediction errors.

    A score s with prediction p contributes p(2s - p). This is linear in s, so a pair's duplicate
    ratings can be represented by their mean.
    """
    lengths = ratings.lengths
    columns = ratings.columns.astype(np.intp)
    products = (
        np.repeat(user_factor, lengths) * anime_factor.take(columns)
        for user_factor, anime_factor in zip(user_factors.T.astype(np.float64), anime.T)
    )
    predicted = sum(products).astype(np.float32)
    return ratings.add_per_row(
        predicted * (2 * ratings.values - predicted) * ratings.repeats
    )


def _init_user_factors(block: Block, settings: FactorSettings) -> np.ndarray:
    """Return seeded vectors whose norm is the square root of each user's mean score.

    The regularization penalty is lowest when user and anime factors have equal norms. ALS balances
    them only slowly, so they are initialized at that scale.
    """
    mean_scores = (
        block.by_user.add_per_row(block.by_user.values) / block.by_user.lengths
    )
    unit_vectors = seeded_vectors(
        block.user_keys[:, -1], settings.n_factors, settings.seed
    )
    return unit_vectors * np.sqrt(np.abs(mean_scores))[:, None]


def _solve(
    equations: np.ndarray,
    counts: np.ndarray,
    other_gram: np.ndarray | None,
    settings: FactorSettings,
) -> np.ndarray:
    if settings.confidence:
        size = settings.n_factors
        equations *= settings.confidence + (np.arange(size + 1) == size)
        equations += np.pad(other_gram.reshape(size, size), [(0, 0), (0, 1)])
    return solve_ridge(
        equations, settings.penalty * counts, nonnegative=not settings.confidence
    )
