"""Test the executor-side numerical kernels against naive reference implementations."""

import itertools
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tasteloom.kernels import least_squares
from tasteloom.kernels.alternating import (
    FactorSettings,
    anime_equations,
    solve_users,
    triangle_indices,
)
from tasteloom.kernels.arrays import pop_top_k
from tasteloom.kernels.blocks import AnimeVectors, Block
from tasteloom.kernels.least_squares import (
    normal_equations,
    seeded_vectors,
    solve_ridge,
)
from tasteloom.kernels.sparse import SparseRows


def to_sparse_rows(dense):
    rows, columns = np.nonzero(dense)
    return SparseRows.from_entries(rows, columns, dense.shape, dense[rows, columns])


def test_pop_top_k_breaks_ties_by_lowest_index_and_pads_with_negative_infinity():
    columns, values = pop_top_k(np.array([[1.0, 3.0, 3.0, -np.inf]]), 4)
    assert list(columns[0, :3]) == [1, 2, 0]
    assert list(values[0]) == [3, 3, 1, -np.inf]


def test_sparse_products_and_sums():
    rng = np.random.default_rng(2)
    left, right = (
        rng.integers(1, 9, shape) * (rng.random(shape) < 0.1)
        for shape in ((700, 40), (40, 600))
    )
    left[3] = right[5] = 0
    sums, counts = map(
        np.concatenate, zip(*to_sparse_rows(left).times(to_sparse_rows(right)))
    )
    assert np.array_equal(sums, left @ right)
    assert np.array_equal(counts, np.sign(left) @ np.sign(right))
    assert np.array_equal(
        to_sparse_rows(left).gather_sums(right), np.sign(left) @ right
    )


def test_normal_equations():
    vectors = np.array([[1.0, 2.0], [3.0, 1.0]])
    ratings = SparseRows.from_entries(
        np.array([0, 0]), np.array([0, 1]), (1, 2), np.array([7.5, 4]), np.array([2, 1])
    )
    np.testing.assert_allclose(
        normal_equations(ratings, vectors), [[[11, 7, 27], [7, 9, 34]]], rtol=1e-14
    )


def solve_nnls_brute_force(gram, rhs):
    def solve_subproblem(free_indices):
        x = np.zeros(len(rhs))
        x[free_indices] = np.linalg.solve(
            gram[np.ix_(free_indices, free_indices)], rhs[free_indices]
        )
        return x

    solutions = (
        solve_subproblem(np.flatnonzero(mask))
        for mask in itertools.product([0, 1], repeat=len(rhs))
    )
    return min(
        (x for x in solutions if x.min() >= 0), key=lambda x: x @ gram @ x - 2 * x @ rhs
    )


def test_nonnegative_ridge_matches_brute_force_optimum(monkeypatch):
    rng = np.random.default_rng(3)
    fixed_factors = rng.normal(0.5, 1, (80, 3, 5))
    scores = rng.normal(2, 4, (80, 3, 1))
    equations = fixed_factors.transpose(0, 2, 1) @ np.concatenate(
        [fixed_factors, scores], axis=2
    )
    expected = [
        solve_nnls_brute_force(system[:, :5] + 0.1 * np.eye(5), system[:, 5])
        for system in equations
    ]
    for bulk_swaps in (least_squares.BULK_SWAPS, 0):
        monkeypatch.setattr(least_squares, "BULK_SWAPS", bulk_swaps)
        assert np.allclose(
            solve_ridge(equations, np.full(80, 0.1), nonnegative=True), expected
        )


def test_seeded_vectors_depend_only_on_id_and_seed():
    ids = np.array([-5, 0, 1, 2**62])
    vectors = seeded_vectors(ids, 10, seed=1)
    assert vectors.min() > 0 and np.allclose(np.linalg.norm(vectors, axis=1), 1)
    assert np.array_equal(seeded_vectors(ids[::-1], 10, seed=1), vectors[::-1])
    assert not np.allclose(seeded_vectors(ids, 10, seed=2), vectors)


def test_anime_vectors_round_trip_through_arrow():
    chunks = (
        AnimeVectors(np.array([i]), np.full((1, 3), i), np.array([i, 1]))
        for i in range(30)
    )
    deserialized = AnimeVectors.from_rows(
        pa.Table.from_batches(chunk.to_rows() for chunk in chunks)
    )
    assert deserialized.for_ids(np.array([7, 2, 99]))[:, 0].tolist() == [7, 2, 0]
    assert deserialized.overall.tolist() == [435, 30]


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_vector_lookup_does_not_copy_full_matrix():
    ids = np.arange(100_000)
    anime_vectors = AnimeVectors(ids, np.outer(ids, np.ones(11)))
    assert AnimeVectors(ids[:0], anime_vectors.vectors[:0]).for_ids(
        ids[:1]
    ).tolist() == [[0] * 11]
    selected, peak_bytes = measure_peak_memory(
        lambda: anime_vectors.for_ids(np.array([9, -4, 99_999]))
    )
    assert selected.tolist() == [[9] * 11, [0] * 11, [99_999] * 11]
    assert peak_bytes < anime_vectors.vectors.nbytes / 2


def test_solve_users_does_not_materialize_all_equations():
    rng = np.random.default_rng(4)
    user_ids = np.arange(150_000) * 2 // 3
    ratings = {
        "user_id": user_ids,
        "anime_id": np.arange(len(user_ids)) % 50,
        "my_score": 1.0 + user_ids % 9,
    }
    block = Block.from_cells(pa.table(ratings), ["user_id"])
    anime_vectors = AnimeVectors(block.anime_ids, rng.random((50, 11)))
    actual, peak_bytes = measure_peak_memory(
        lambda: solve_users(block, anime_vectors, FactorSettings())
    )
    equations = normal_equations(block.by_user, anime_vectors.vectors[:, 1:])
    expected = solve_ridge(equations, 0.1 * block.by_user.lengths, nonnegative=True)
    np.testing.assert_allclose(actual, expected, atol=1e-12)
    assert peak_bytes < equations.nbytes / 2


@pytest.mark.parametrize("confidence", [None, 5.0])
def test_large_catalog_training_does_not_materialize_all_equations(confidence):
    anime_ids = np.arange(90_000) * 2 // 3
    settings = FactorSettings(confidence=confidence)
    ratings = {
        "user_id": np.arange(len(anime_ids)) % 50,
        "anime_id": anime_ids,
        "my_score": 1.0 + anime_ids % 9,
    }
    block = Block.from_cells(pa.table(ratings), ["user_id"])
    user_factors, (rows, columns) = solve_users(
        block, None, settings
    ), triangle_indices(settings.n_factors)
    equations = normal_equations(block.by_anime, user_factors)
    chunks, peak_bytes = measure_peak_memory(
        lambda: anime_equations(block, None, settings)
    )
    assert peak_bytes < equations.nbytes / 2
    n_anime, peak_bytes = measure_peak_memory(
        lambda: sum(len(chunk.ids) for chunk in chunks)
    )
    assert n_anime == 60_000 and peak_bytes < equations.nbytes / 2

    batches = (chunk.to_rows() for chunk in anime_equations(block, None, settings))
    deserialized = AnimeVectors.from_rows(pa.Table.from_batches(batches))
    expected = np.column_stack([block.by_anime.lengths, equations[:, rows, columns]])
    np.testing.assert_allclose(
        deserialized.for_ids(block.anime_ids), expected, atol=1e-12
    )
    if confidence:
        gram = np.pad(user_factors.T @ user_factors, [(0, 0), (0, 1)])
        np.testing.assert_allclose(deserialized.overall, [0, *gram[rows, columns]])
    else:
        assert deserialized.overall is None


def test_sparse_product_with_dense_row_uses_bounded_memory():
    left = to_sparse_rows(np.ones((1, 20_000)))
    right = to_sparse_rows(np.full((20_000, 100), 2.0))
    [(sums, counts)], peak_bytes = measure_peak_memory(lambda: list(left.times(right)))
    assert sums.tolist() == [[40_000] * 100] and counts.tolist() == [[20_000] * 100]
    assert peak_bytes < right.values.nbytes
