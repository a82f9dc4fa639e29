"""Test iterative and approximate audience queries against Python reference implementations."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from tasteloom.operators import graph
from tasteloom.operators.catalog import build_catalog
from tasteloom.operators.co_ratings import co_ratings
from tasteloom.operators.interactions import rated_pairs, rated_rows
from tasteloom.operators.user_neighbours import (
    generate_lsh_candidates,
    compute_user_minhashes,
    find_similar_users,
)
from tasteloom.operators.walks import RandomWalkSettings, rank_anime_by_random_walk
from tasteloom.plans import audience
from tasteloom.plans.shared_sql import RATING_PAIRS_CTE
from tasteloom.runtime import BLOCK_SETTING
from tasteloom.sources.tables import load
from tests.helpers import (
    assert_rows_equal,
    load_user_baskets,
    load_catalog,
    parse_genre_set,
    group_by_first_column,
    load_rating_triples,
    collect_sorted_rows,
    settings,
    fetch_sql_rows,
    capture_stages,
)

EDGES_SCHEMA = "user_id bigint, anime_id bigint"


def expected_components(edges):
    components = []
    for user, anime in edges:
        endpoints = {("user", user), ("anime", anime)}
        overlapping = [component for component in components if component & endpoints]
        components = [
            component for component in components if not component & endpoints
        ] + [endpoints.union(*overlapping)]
    for component in components:
        anime = [node_id for node_type, node_id in component if node_type == "anime"]
        yield from (
            (*node, min(anime), len(component) - len(anime), len(anime))
            for node in component
        )


def expected_k_core(edges, min_degree):
    while True:
        user_degrees, anime_degrees = (
            Counter(edge[side] for edge in edges) for side in (0, 1)
        )
        remaining_edges = [
            edge
            for edge in edges
            if min(user_degrees[edge[0]], anime_degrees[edge[1]]) >= min_degree
        ]
        if remaining_edges == edges:
            return remaining_edges
        edges = remaining_edges


def expected_personalized_pagerank(data_dir):
    baskets = load_user_baskets(data_dir)
    catalog = load_catalog(data_dir)
    anime = sorted(set().union(*baskets.values()))
    adjacency = np.array(
        [[a in basket for a in anime] for basket in baskets.values()], dtype=float
    )
    for genre in {genre for a in anime for genre in parse_genre_set(catalog[a][1])}:
        genre_mask = np.array([genre in parse_genre_set(catalog[a][1]) for a in anime])
        scores = restart_vector = genre_mask / genre_mask.sum()
        for _ in range(10):
            scores = (
                0.85
                * (adjacency @ (scores / adjacency.sum(axis=0)) / adjacency.sum(axis=1))
                @ adjacency
                + 0.15 * restart_vector
            )
        top_anime = sorted(
            zip(anime, scores), key=lambda entry: (-round(entry[1], 10), entry[0])
        )[:50]
        yield from (
            (genre, rank, a, score)
            for rank, (a, score) in enumerate(top_anime, start=1)
            if score > 0
        )


def assert_min_recall(result_df, baskets):
    baskets = {user: basket for user, basket in baskets.items() if len(basket) >= 5}
    actual_by_user = group_by_first_column(collect_sorted_rows(result_df))
    assert actual_by_user and actual_by_user.keys() <= baskets.keys()
    n_expected = 0
    for user, basket in baskets.items():
        overlaps = (
            (other_user, len(basket & other_basket), len(basket | other_basket))
            for other_user, other_basket in baskets.items()
        )
        true_neighbours = {
            (other_user, n_shared, n_shared / union_size)
            for other_user, n_shared, union_size in overlaps
            if other_user != user and 5 * n_shared >= 2 * union_size
        }
        rows = actual_by_user.get(user, [])
        assert len(true_neighbours.intersection(rows)) == len(rows) <= 5
        n_expected += min(5, len(true_neighbours))
    n_found = sum(map(len, actual_by_user.values()))
    assert n_found >= 0.9 * n_expected
    return n_found, n_expected


def test_rating_biases(spark, data_dir):
    triples = load_rating_triples(data_dir)
    global_mean = np.mean([score for _, _, score in triples])
    by_user = group_by_first_column(triples)
    by_anime = group_by_first_column((a, u, score) for u, a, score in triples)

    def fit_biases(groups, fixed_biases):
        return {
            key: sum(
                score - global_mean - fixed_biases[other_id] for other_id, score in rows
            )
            / (len(rows) + 5)
            for key, rows in groups.items()
        }

    user_biases = dict.fromkeys(by_user, 0)
    for _ in range(10):
        anime_biases = fit_biases(by_anime, user_biases)
        user_biases = fit_biases(by_user, anime_biases)
    expected = [
        ("user", key, len(by_user[key]), bias) for key, bias in user_biases.items()
    ]
    expected += [
        ("anime", key, len(by_anime[key]), bias) for key, bias in anime_biases.items()
    ]
    assert_rows_equal(audience.rating_biases(spark, data_dir), expected)


def test_connected_components(spark, data_dir):
    edges = [triple[:2] for triple in load_rating_triples(data_dir)]
    assert_rows_equal(
        audience.rating_graph_components(spark, data_dir), expected_components(edges)
    )


def test_connected_components_with_long_chains_and_isolated_subgraphs(spark):
    chains = [random.Random(1).sample(range(300), 300), range(1000, 1200)]
    edges = [
        (node_id, anime)
        for chain in chains
        for node_id, next_id in itertools.pairwise(chain)
        for anime in (node_id, next_id)
    ]
    edges += [(-1, 5000), (-2, 5000), (5000, -1)]
    assert_rows_equal(
        graph.connected_components(spark.createDataFrame(edges, EDGES_SCHEMA)),
        expected_components(edges),
    )


def test_k_core(spark, data_dir):
    pairs = fetch_sql_rows(f"WITH {RATING_PAIRS_CTE} FROM pairs", data_dir)
    assert_rows_equal(
        audience.dense_rating_core(spark, data_dir), expected_k_core(pairs, 5)
    )


def test_k_core_prunes_dangling_chain_until_convergence(spark):
    cycle = [(-1, 0), (-1, -1), (-2, 0), (-2, -1)]
    chain = [(user, user + step) for user in range(30) for step in (0, 1)]
    assert_rows_equal(
        graph.k_core(spark.createDataFrame(cycle + chain, EDGES_SCHEMA), min_links=2),
        cycle,
    )
    assert_rows_equal(
        graph.k_core(spark.createDataFrame(cycle, EDGES_SCHEMA), min_links=3), []
    )


def test_genre_random_walk(spark, data_dir):
    assert_rows_equal(
        audience.genre_random_walk(spark, data_dir),
        expected_personalized_pagerank(data_dir),
    )


def test_genre_random_walk_in_batches(spark, awkward_dir):
    ratings_df = load(spark, awkward_dir, "ratings")
    batched_settings = RandomWalkSettings(genres_at_once=6)
    ranked_df = rank_anime_by_random_walk(
        rated_rows(ratings_df), build_catalog(ratings_df), settings=batched_settings
    )
    assert_rows_equal(ranked_df, expected_personalized_pagerank(awkward_dir))


def test_frequent_itemsets(spark, data_dir):
    baskets = load_user_baskets(data_dir)
    raters = {
        anime: set(users)
        for anime, users in group_by_first_column(
            (a, u) for u in baskets for a in baskets[u]
        ).items()
    }
    min_support = max(10, len(baskets) / 200)

    def extend_itemset(itemset, itemset_raters):
        for anime in raters:
            if (
                anime > itemset[-1]
                and len(common_raters := itemset_raters & raters[anime]) >= min_support
            ):
                superset = [*itemset, anime]
                lift = (
                    len(common_raters)
                    / len(baskets)
                    / math.prod(len(raters[a]) / len(baskets) for a in superset)
                )
                yield ",".join(map(str, superset)), len(superset), len(
                    common_raters
                ), lift
                yield from extend_itemset(superset, common_raters)

    expected = [
        row for anime, users in raters.items() for row in extend_itemset([anime], users)
    ]
    assert expected
    assert_rows_equal(audience.frequent_anime_sets(spark, data_dir), expected)


@pytest.mark.parametrize("tables", ["site_dir", "small_dir", "awkward_dir"])
def test_similar_users(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    assert_min_recall(
        audience.approx_similar_users(spark, data_dir), load_user_baskets(data_dir)
    )


def test_similar_users_with_duplicate_baskets_and_varied_sizes(spark):
    rng = random.Random(3)
    baskets = {user: set(range(7)) for user in range(150)}
    for user in range(200, 440, 2):
        size = rng.randint(7, 90)
        union = rng.sample(range(400), size)
        n_shared = math.ceil(0.4 * size) - rng.randrange(2)
        split_index = rng.randint(n_shared, size)
        baskets[user], baskets[user + 1] = set(union[:split_index]), set(
            union[:n_shared] + union[split_index:]
        )
    pairs_df = spark.createDataFrame(
        [(user, anime) for user in baskets for anime in baskets[user]], EDGES_SCHEMA
    )
    assert_min_recall(find_similar_users(pairs_df), baskets)


def create_edges_df(spark, baskets):
    edges = [(user, anime) for user in baskets for anime in baskets[user]]
    return spark.createDataFrame(edges, EDGES_SCHEMA)


def test_full_recall_when_all_users_share_popular_anime(spark):
    rng = random.Random(5)
    baskets = {
        user: {*range(9), *rng.sample(range(9, 700), 11)} for user in range(1500)
    }
    n_found, n_expected = assert_min_recall(
        find_similar_users(create_edges_df(spark, baskets)), baskets
    )
    assert n_found == n_expected


def test_salted_signatures_find_all_pairs_including_single_item_overlaps(spark):
    rng = random.Random(6)
    baskets = {
        user: set(rng.sample(range(40), rng.randint(1, 25))) for user in range(60)
    }
    expected = [
        (
            user,
            other_user,
            len(basket & other_basket),
            len(basket & other_basket) / len(basket | other_basket),
        )
        for (user, basket), (other_user, other_basket) in itertools.permutations(
            baskets.items(), 2
        )
        if 5 * len(basket & other_basket) >= len(basket | other_basket)
    ]
    with settings(spark, {BLOCK_SETTING: 60}):
        assert_rows_equal(
            find_similar_users(create_edges_df(spark, baskets), 0.2, min_anime=1, k=60),
            expected,
        )


def test_false_positive_candidate_pairs_from_large_baskets_are_not_shuffled(spark):
    rng = random.Random(7)
    baskets = {user: set(rng.sample(range(1200), 120)) for user in range(1000)}
    baskets[-1] = set(sorted(baskets[0])[:48])
    pairs_df = create_edges_df(spark, baskets)
    expected = [(-1, 0, 48, 0.4), (0, -1, 48, 0.4)]
    stages = capture_stages(
        spark, lambda: assert_rows_equal(find_similar_users(pairs_df), expected)
    )
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 4 * pairs_df.count()


def test_lsh_candidates_scale_near_linearly_with_fixed_catalog(spark):
    def count_candidates(n_users):
        skewed_id_expr = "bigint(pow(pmod(xxhash64(id), 1000) / 1000, 3) * 100)"
        pairs_df = (
            spark.range(8 * n_users).selectExpr("id div 8", skewed_id_expr).distinct()
        )
        return generate_lsh_candidates(
            compute_user_minhashes(pairs_df.toDF("user_id", "anime_id")).cache(), 5
        ).count()

    # Most users share the most popular anime, but each is paired with only five others per band.
    assert all(
        count_candidates(n_users) < 5 * 7 * n_users**1.2 for n_users in (2000, 10_000)
    )


def test_co_ratings_in_stripes(spark, awkward_dir, tight_limits):
    pairs_df = rated_pairs(load(spark, awkward_dir, "ratings"))
    reference_sql = f"""
        WITH {RATING_PAIRS_CTE}
        SELECT one.anime_id, other.anime_id, count(*), sum(one.my_score * other.my_score)::DOUBLE
        FROM pairs one JOIN pairs other USING (user_id)
        WHERE one.anime_id <> other.anime_id AND one.anime_id > 3 AND other.anime_id < 20
        GROUP BY ALL"""
    anime_df = pairs_df.select("anime_id").distinct()
    co_ratings_df = co_ratings(
        pairs_df,
        anime_df.where("anime_id > 3"),
        anime_df.where("anime_id < 20"),
        anime_per_stripe=10,
    )
    assert_rows_equal(co_ratings_df, fetch_sql_rows(reference_sql, awkward_dir))


@pytest.mark.parametrize("tables", ["site_dir", "awkward_dir"])
def test_genre_audiences(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    ratings_sql = (
        "SELECT user_id, genre FROM ratings "
        "WHERE user_id IS NOT NULL AND anime_id IS NOT NULL AND my_score > 0"
    )
    user_genres = [
        (user, parse_genre_set(genre))
        for user, genre in fetch_sql_rows(ratings_sql, data_dir)
    ]
    raters = group_by_first_column(
        (genre, user)
        for user, genres in user_genres
        if genres
        for genre in [*genres, ""]
    )
    assert collect_sorted_rows(audience.approx_genre_audience(spark, data_dir)) == [
        (genre, len(users), pytest.approx(len(set(users)), rel=0.05, abs=2))
        for genre, users in sorted(raters.items())
    ]
