"""Tests that per-task input and memory usage are bounded by block size, not table size."""

import tracemalloc

import numpy as np
import pytest
from tasteloom.kernels import alternating
from tasteloom.kernels.blocks import AnimeVectors, Block
from tasteloom.operators import tastes
from tasteloom.operators.evaluation import compare_samples, compare_settings
from tasteloom.operators.rating_matrix import RatingMatrix
from tasteloom.runtime import BLOCK_SETTING, BROADCAST_SETTING
from tests.helpers import assert_rows_equal, get_query_plan, settings, capture_stages


def create_two_ratings_per_user(spark, n_users):
    ids_df = spark.range(2 * n_users)
    return ids_df.selectExpr(
        "id div 2 AS user_id", "id % 2 AS anime_id", "5 AS my_score"
    )


def test_favourite_genres_use_one_partition_per_block_of_joined_rows(spark):
    catalog_df = spark.range(2).selectExpr("id AS anime_id", "'A, B, C, D' AS genre")
    with settings(spark, {BLOCK_SETTING: 50}):
        favourites_df = tastes.rank_favourite_genres(
            create_two_ratings_per_user(spark, 100), catalog_df, k=1
        )
    assert favourites_df.rdd.getNumPartitions() == 100 * 2 * 4 / 50
    assert_rows_equal(
        favourites_df, [(user_id, 1, "A", 2, 5.0) for user_id in range(100)]
    )


def test_unscored_pairs_are_deduplicated_in_single_aggregation(spark):
    pairs_df = create_two_ratings_per_user(spark, 10).drop("my_score")
    blocks_df = RatingMatrix(pairs_df.union(pairs_df), scored=False).blocks
    assert get_query_plan(blocks_df).count("HashAggregate") == 2
    user_matrices = [Block.from_bytes(row.data).by_user for row in blocks_df.collect()]
    assert [
        entry
        for matrix in user_matrices
        for entry in zip(matrix.values, matrix.repeats)
    ] == [(1, 1)] * 20


def test_tuning_shuffles_ratings_only_to_build_matrix(spark):
    train_df = spark.range(20_000).selectExpr(
        "id div 100 AS user_id", "id % 100 AS anime_id", "int(1 + id % 7) AS my_score"
    )
    test_df = train_df.where("user_id = 3")
    stages = capture_stages(
        spark, lambda: compare_settings(train_df, test_df, [2], [1], [10]).collect()
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2.5 * train_df.count()


def test_genre_shares_use_one_partition_per_block_of_joined_rows(spark):
    anime_genres_df = spark.range(3).selectExpr("0L AS anime_id", "int(id) AS genre_no")
    with settings(spark, {BLOCK_SETTING: 50}):
        shares_df = tastes.compute_genre_shares(
            create_two_ratings_per_user(spark, 100), anime_genres_df
        )
    assert shares_df.rdd.getNumPartitions() == 100 * (3 + 1) / 50
    assert sorted(shares_df.collect()) == [
        (user_id, 2, [0, 1, 2], [0.5] * 3) for user_id in range(100)
    ]


def test_normal_equations_per_task_stay_bounded_with_multiple_samples(
    spark, monkeypatch
):
    original_normal_equations = alternating.normal_equations

    def build_equations_with_limit(ratings, vectors):
        if len(ratings.lengths) > 4096:
            raise MemoryError(f"{len(ratings.lengths)} equations at once")
        return original_normal_equations(ratings, vectors)

    monkeypatch.setattr(alternating, "normal_equations", build_equations_with_limit)
    ratings_df = spark.range(4000).selectExpr(
        "1L AS user_id", "id AS anime_id", "5 AS my_score"
    )
    half_sample, full_sample = sorted(
        compare_samples(ratings_df, ratings_df, [50, 100]).collect()
    )
    assert 1800 < half_sample.n_predicted < 2200 and full_sample.n_predicted == 4000
    assert max(half_sample.test_rmse, full_sample.test_rmse) < 0.2


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_tasks_emit_partial_results_without_buffering(spark, broadcast_bytes):
    n_anime, n_partials, width = 2000, 100, 10

    def emit_partials(block, anime_vectors):
        partial_result = AnimeVectors(
            block.anime_ids, np.tile(anime_vectors.for_ids(block.anime_ids), width)
        )
        tracemalloc.start()
        try:
            yield from [partial_result] * n_partials
            n_buffered = (
                tracemalloc.get_traced_memory()[1] // partial_result.vectors.nbytes
            )
        finally:
            tracemalloc.stop()
        if n_buffered > 10:
            raise MemoryError(f"{n_buffered} portions at once")

    ratings_df = spark.range(n_anime).selectExpr(
        "1L AS user_id", "id AS anime_id", "5 AS my_score"
    )
    vectors_df = ratings_df.selectExpr("anime_id", "array(double(anime_id)) AS vector")
    with settings(spark, {BROADCAST_SETTING: broadcast_bytes}), RatingMatrix(
        ratings_df
    ) as matrix:
        sums = matrix.per_anime(emit_partials, width, vectors_df, 1).collect()
    assert sorted(sums) == [
        (anime_id, [anime_id * n_partials] * width) for anime_id in range(n_anime)
    ]
