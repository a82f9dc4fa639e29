"""Jobs stay correct and balanced under data skew, where one user or anime has a third of the rows."""

import math
import re
from collections import Counter
from itertools import combinations, permutations

import pytest
from pyspark.sql.functions import avg, col, sqrt

from tasteloom.kernels.alternating import FactorSettings
from tasteloom.operators.co_ratings import co_ratings
from tasteloom.operators.evaluation import compare_settings
from tasteloom.operators.factorization import fit_factors
from tasteloom.operators.itemsets import find_frequent_itemsets
from tests.helpers import (
    assert_rows_equal,
    group_by_first_column,
    get_query_plan,
    collect_sorted_rows,
    settings,
)

RATINGS_SCHEMA = "user_id bigint, anime_id bigint, my_score int"
N_USERS, HOT = 300, 0
# Every user rates the hot-key anime and two others.
SKEWED_RATINGS = [
    (user_id, anime_id, 1 + (user_id + anime_id) % 10)
    for user_id in range(N_USERS)
    for anime_id in (HOT, 1 + user_id % 4, 5 + user_id * user_id % 7)
]


@pytest.fixture
def pairs(spark):
    return spark.createDataFrame(SKEWED_RATINGS, RATINGS_SCHEMA)


def test_co_ratings_do_not_partition_by_anime_id_alone(pairs):
    n_common, dot_products = Counter(), Counter()
    for basket in group_by_first_column(SKEWED_RATINGS).values():
        for (anime_id, score), (other_id, other_score) in permutations(basket, 2):
            n_common[anime_id, other_id] += 1
            dot_products[anime_id, other_id] += score * other_score
    catalog_df = pairs.sparkSession.range(12).toDF("anime_id")
    co_ratings_df = co_ratings(pairs, catalog_df, catalog_df, anime_per_stripe=5)
    assert not re.search(
        r"hashpartitioning\(anime_id#\w+, \d+\)", get_query_plan(co_ratings_df)
    )
    assert_rows_equal(
        co_ratings_df,
        [(*pair, n, float(dot_products[pair])) for pair, n in n_common.items()],
    )


def test_frequent_itemset_support_is_exact_with_hot_key(pairs, tight_limits):
    support = Counter(
        itemset
        for basket in group_by_first_column(SKEWED_RATINGS).values()
        for size in (1, 2, 3)
        for itemset in combinations([anime_id for anime_id, _ in basket], size)
    )

    def compute_lift(itemset):
        return (
            support[itemset]
            / N_USERS
            / math.prod(support[(a,)] / N_USERS for a in itemset)
        )

    expected = [
        (",".join(map(str, itemset)), len(itemset), n_users, compute_lift(itemset))
        for itemset, n_users in support.items()
        if len(itemset) > 1 and n_users >= 15
    ]
    assert {size for _, size, *_ in expected} == {2, 3} and min(support.values()) < 15
    assert_rows_equal(find_frequent_itemsets(pairs, min_users=15), expected)


def test_tuning_rmse_includes_duplicate_ratings_of_hot_user(spark, pairs):
    duplicates = [(HOT, i % 3, 1 + i % 7) for i in range(len(SKEWED_RATINGS) // 2)]
    train_df = pairs.union(spark.createDataFrame(duplicates, RATINGS_SCHEMA))
    test_df = spark.createDataFrame(
        [(HOT, 3, 2), (HOT, 3, 9), (HOT, 3, 9), (1, 4, 5)], RATINGS_SCHEMA
    )
    report = compare_settings(train_df, test_df, [2, 3], [1], [10]).collect()
    rmse_expr = sqrt(avg((col("predicted") - col("my_score")) ** 2))
    assert [(row.n_factors, row.n_test) for row in report] == [(2, 4), (3, 4)]
    for row in report:
        model = fit_factors(train_df, FactorSettings(row.n_factors, iterations=1))
        expected_rmse = [
            model.predict(df).agg(rmse_expr).first()[0] for df in (train_df, test_df)
        ]
        assert [row.train_rmse, row.test_rmse] == pytest.approx(expected_rmse, rel=1e-5)


def test_co_ratings_handle_users_split_across_arrow_batches(spark, pairs):
    catalog_df = spark.range(12).toDF("anime_id")
    expected = collect_sorted_rows(co_ratings(pairs, catalog_df, catalog_df))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        assert_rows_equal(co_ratings(pairs, catalog_df, catalog_df), expected)
