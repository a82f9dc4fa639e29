import math

import numpy as np
import pytest

from tasteloom.llm import queries
from tasteloom.llm.kd_tree import build_kd_tree
from tasteloom.llm.neighbours import (
    build_index,
    chi_square_quantile,
    nearest_neighbours,
    select_valid_vectors,
)
from tests.helpers import assert_rows_equal, group_by_first_column
from tests.llm.samples import with_conflicting_columns


def create_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    return select_valid_vectors(with_conflicting_columns(df))


def validate_and_compute_recall(neighbours_df, rows, query_step):
    """Validate every distance and the ranking, then return recall@10 against exact search."""
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    by_query = group_by_first_column(sorted(neighbours_df.collect()))
    n_hits = 0
    assert sorted(by_query) == sorted(ids[ids % query_step == 0])
    for query_id, neighbours in by_query.items():
        distances = np.linalg.norm(vectors - vectors[ids == query_id], axis=1)
        ground_truth = sorted((d, i) for d, i in zip(distances, ids) if i != query_id)
        ranks, neighbour_ids, scores = zip(*neighbours)
        assert ranks == tuple(range(1, 11))
        assert neighbour_ids == tuple(i for _, i in ground_truth if i in neighbour_ids)
        assert scores == pytest.approx(
            [d for d, i in ground_truth if i in neighbour_ids], rel=1e-12
        )
        n_hits += len({i for _, i in ground_truth[:10]} & set(neighbour_ids))
    return n_hits / (10 * len(by_query))


def test_chi_square_quantiles():
    assert chi_square_quantile(2, 0.95) == pytest.approx(5.9915, abs=1e-4)
    assert chi_square_quantile(8, 0.99) == pytest.approx(20.0902, abs=1e-4)


def test_kd_tree_finds_all_points_within_radius_and_prunes_most_leaves():
    points = np.random.default_rng(1).random((4000, 3))
    tree, members = build_kd_tree(points, 200)
    rows, leaves, _ = tree.leaves_near(points[:40], np.full(40, 0.01))
    assert len(rows) < 40 * len(members) / 10
    for row in range(40):
        in_radius = np.flatnonzero(np.square(points - points[row]).sum(axis=1) <= 0.01)
        assert set(in_radius) <= {
            point for leaf in leaves[rows == row] for point in members[leaf]
        }
        assert set(tree.leaf_of(points[in_radius])) <= set(leaves[rows == row])


def test_nearest_embeddings_recall(spark, site_dir):
    rows = queries.read_corpus_table(spark, site_dir, "embeddings").collect()
    assert (
        validate_and_compute_recall(
            queries.nearest_embeddings(spark, site_dir), rows, 100
        )
        >= 0.9
    )


def test_recall_across_many_cells_with_heavily_duplicated_vector(spark, tight_limits):
    vectors = np.random.default_rng(2).standard_normal((3000, 32)).astype(np.float32)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = create_vectors_df(spark, rows)
    index = build_index(vectors_df, cell_rows=150, max_sample_rows=800)
    assert index.rows.count() == len(rows) and index.top.depth > 3
    neighbours_df = nearest_neighbours(
        index, vectors_df.where("vec_id % 20 = 0")
    ).checkpoint()
    assert validate_and_compute_recall(neighbours_df, rows, 20) >= 0.95
    duplicates = neighbours_df.where("query_id = 60").orderBy("rank").collect()
    assert [row.vec_id for row in duplicates] == list(range(0, 30, 3))


def test_nearest_neighbours_handles_invalid_and_duplicate_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    valid = [(0, [1.0, 0.0]), (2, [1.0, 2.0]), (1, [1.0, -2.0]), (3, [-2.0, -4.0])]
    rows = [*enumerate(invalid, 10), *valid, valid[0], valid[3], (None, [1.0, 0.0])]
    vectors_df = create_vectors_df(spark, rows)
    neighbours_df = nearest_neighbours(
        build_index(vectors_df), vectors_df.where("vec_id = 0 or vec_id >= 10")
    )
    assert_rows_equal(
        neighbours_df, [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, 5.0), (0, 4, 3, 5.0)]
    )
