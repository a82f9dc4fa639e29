"""Co-rating operators return exact results on dirty data and avoid unnecessary shuffles."""

import math
from itertools import permutations

import pytest

from tasteloom.operators.co_ratings import co_ratings
from tasteloom.operators.interactions import rated_pairs
from tasteloom.operators.requests import create_request_df
from tasteloom.operators.similarity import (
    recommend_by_cooccurrence,
    find_neighbours_by_ratings,
)
from tasteloom.runtime import BLOCK_SETTING, BROADCAST_SETTING
from tests.helpers import (
    assert_rows_equal,
    group_by_first_column,
    get_query_plan,
    settings,
    capture_stages,
)

RATINGS_SCHEMA = "user_id bigint, anime_id bigint, my_score int"
ANIME_IDS = (-7, 0, 1, 2, 3, 40_000, 2**40, 2**63 - 1)
VALID_RATINGS = [
    (user_id, anime_id, 1 + (user_id * user_id + 3 * i) % 10)
    for user_id in range(60)
    for i, anime_id in enumerate(ANIME_IDS)
    if user_id % (i + 2)
]
# Must not affect results: nulls, unrated entries, an exact duplicate and a lower-scored duplicate.
DIRTY_RATINGS = [
    (None, 1, 5),
    (1, None, 5),
    (0, 1, None),
    (0, 2, 0),
    (0, 3, -1),
    VALID_RATINGS[0],
    (1, 2, 1),
]
# Neither this user nor this anime appears in any other rating.
ISOLATED_RATING = (99, 99, 7)


@pytest.fixture
def pairs(spark):
    return rated_pairs(
        spark.createDataFrame(
            [*VALID_RATINGS, *DIRTY_RATINGS, ISOLATED_RATING], RATINGS_SCHEMA
        )
    )


def group_scores_by_anime() -> dict[int, dict[int, int]]:
    by_anime = group_by_first_column(
        (anime_id, user_id, score) for user_id, anime_id, score in VALID_RATINGS
    )
    return {anime_id: dict(scores) for anime_id, scores in by_anime.items()}


def create_dense_ratings(spark, n_users, n_anime):
    df = spark.range(n_users * n_anime)
    return df.selectExpr(
        f"id div {n_anime} user_id", f"id % {n_anime} anime_id", "5 my_score"
    )


def test_co_ratings_shuffle_each_anime_pair_once_per_user_group(spark):
    n_users = 50
    n_anime = 40
    n_groups = spark.sparkContext.defaultParallelism
    anime_df = spark.range(n_anime).toDF("anime_id")
    co_ratings_df = co_ratings(
        create_dense_ratings(spark, n_users, n_anime), anime_df, anime_df
    )
    n_shuffled = sum(
        stage.shuffleWriteRecords()
        for stage in capture_stages(spark, co_ratings_df.collect)
    )
    assert n_shuffled <= n_users * n_anime + n_groups * math.comb(n_anime, 2)
    all_pairs = permutations(range(n_anime), 2)
    assert_rows_equal(
        co_ratings_df, [(*pair, n_users, 25.0 * n_users) for pair in all_pairs]
    )


def test_partition_count_scales_with_rating_count(spark):
    anime_df = spark.range(4).toDF("anime_id")

    def count_partitions(n_users):
        co_ratings_df = co_ratings(
            create_dense_ratings(spark, n_users, 4), anime_df, anime_df
        )
        return co_ratings_df.rdd.getNumPartitions()

    with settings(spark, {BLOCK_SETTING: 5}):
        assert (count_partitions(100), count_partitions(200)) == (10, 20)


@pytest.mark.parametrize(
    "own, others",
    [
        (ANIME_IDS[:6], ANIME_IDS[2:]),
        (ANIME_IDS[2:], ANIME_IDS[:6]),
        (ANIME_IDS[4:], ANIME_IDS[:4]),
    ],
)
def test_mirrors_only_pairs_requested_in_both_directions(spark, pairs, own, others):
    scores, expected = group_scores_by_anime(), []
    for anime_id, other_id in permutations(ANIME_IDS, 2):
        common_users = scores[anime_id].keys() & scores[other_id].keys()
        dot_product = sum(
            scores[anime_id][user_id] * scores[other_id][user_id]
            for user_id in common_users
        )
        if anime_id in own and other_id in others:
            expected.append((anime_id, other_id, len(common_users), float(dot_product)))
    anime_dfs = (
        spark.createDataFrame(zip([*ids, None]), "anime_id bigint")
        for ids in (own, others)
    )
    assert_rows_equal(
        co_ratings(pairs, *anime_dfs, anime_per_stripe=3), expected, tolerance=0
    )


def test_final_counts_are_collected_into_arrays_before_shuffle(spark):
    n_anime = 200
    catalog_df = spark.range(n_anime).selectExpr(
        "id anime_id", "string(id) title", "'x' genre"
    )
    request_df = create_request_df(
        spark, [str(anime_id) for anime_id in range(1, n_anime)]
    )
    ratings_df = create_dense_ratings(spark, 1, n_anime)

    def check_recommendations():
        assert_rows_equal(
            recommend_by_cooccurrence(request_df, ratings_df, catalog_df),
            [(1, 1, 0, "0", n_anime - 1)],
        )

    n_shuffled = sum(
        stage.shuffleWriteRecords()
        for stage in capture_stages(spark, check_recommendations)
    )
    assert n_shuffled < 1.5 * math.comb(n_anime, 2)


@pytest.mark.parametrize("broadcast_bytes", [200, 2**20])
def test_cooccurrence_handles_null_duplicate_and_unmatched_requests(
    spark, pairs, broadcast_bytes
):
    catalog_rows = [
        (-7, "A", "Hentai"),
        (0, "B", None),
        (1, "C", "x"),
        (2, "C", "x"),
        (3, None, "x"),
    ]
    catalog_rows += [
        (40_000, "D", "x"),
        (2**40, "", "x"),
        (2**63 - 1, "E", "x"),
        (99, "Lone", "x"),
    ]
    request_rows = [
        (1, ["A", "D"]),
        (2, ["D", None, "A", "A"]),
        (3, ["C"]),
        (3, ["C"]),
        (None, ["B", ""]),
    ]
    request_rows += [(4, None), (5, []), (6, ["Unknown"]), (7, ["Lone"])]
    liked_by_request = {1: [-7, 40_000], 2: [-7, 40_000], 3: [1, 1, 2, 2]}
    scores, expected = group_scores_by_anime(), []
    titles = {1: "C", 2: "C", 40_000: "D", 2**40: "", 2**63 - 1: "E"}
    for request_id, liked_ids in liked_by_request.items():
        counts = {
            anime_id: sum(
                len(scores[anime_id].keys() & scores[liked_id].keys())
                for liked_id in liked_ids
            )
            for anime_id in titles.keys() - liked_ids
        }
        ranked_ids = sorted(counts, key=lambda anime_id: (-counts[anime_id], anime_id))
        expected += [
            (request_id, rank, a, titles[a], counts[a])
            for rank, a in enumerate(ranked_ids, 1)
        ]
    catalog_df = spark.createDataFrame(
        catalog_rows, "anime_id bigint, title string, genre string"
    )
    requests_df = spark.createDataFrame(
        request_rows, "request_id bigint, anime array<string>"
    )
    with settings(spark, {BROADCAST_SETTING: broadcast_bytes}):
        assert_rows_equal(
            recommend_by_cooccurrence(requests_df, pairs, catalog_df), expected
        )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_cosine_similarity_is_exact_with_and_without_broadcast(
    spark, pairs, broadcast_bytes
):
    scores, expected = group_scores_by_anime(), []
    norms = {
        anime_id: math.sqrt(sum(s * s for s in scores[anime_id].values()))
        for anime_id in ANIME_IDS
    }
    for anime_id, other_id in permutations(ANIME_IDS, 2):
        common_users = scores[anime_id].keys() & scores[other_id].keys()
        dot_product = sum(
            scores[anime_id][user_id] * scores[other_id][user_id]
            for user_id in common_users
        )
        expected.append(
            (
                anime_id,
                other_id,
                len(common_users),
                dot_product / (norms[anime_id] * norms[other_id]),
            )
        )
    conf = {
        BROADCAST_SETTING: broadcast_bytes,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, conf):
        neighbours_df = find_neighbours_by_ratings(pairs, k=len(ANIME_IDS))
        assert ("Broadcast" in get_query_plan(neighbours_df)) == (broadcast_bytes > 0)
        assert_rows_equal(neighbours_df.drop("place"), expected, tolerance=0)
