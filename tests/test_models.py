"""Test the ALS model and its recommendations against brute-force results and held-out ratings."""

import functools
import json
import math

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql.functions import posexplode
from tasteloom.operators.evaluation import compare_settings
from tasteloom.operators.factorization import fit_factors, fit_samples
from tasteloom.operators.interactions import rated_rows, sample_rows
from tasteloom.plans import streams
from tasteloom.plans.shared_sql import RATED_CTE
from tasteloom.sources.tables import load
from tests.brute_force import assert_top_k_by_dot_product, solve_nonnegative_ridge
from tests.helpers import (
    assert_rows_equal,
    load_catalog,
    group_by_first_column,
    load_rating_triples,
    collect_sorted_rows,
    fetch_sql_rows,
)

USER_ANIME_PAIRS_SQL = """
SELECT DISTINCT user_id, anime_id FROM ratings WHERE user_id IS NOT NULL AND anime_id IS NOT NULL
"""
RATING_UPDATES_SQL = f"""
WITH {RATED_CTE}
SELECT DISTINCT update_id, user_id, anime_id, my_score FROM rating_updates
SEMI JOIN rated USING (user_id) SEMI JOIN rated USING (anime_id)
ANTI JOIN rated USING (user_id, anime_id)
WHERE NOT removed AND my_score > 0
"""


def collect_model_factors(model):
    factor_dfs = model.users.select("user_id", "factors"), model.anime.select(
        "anime_id", "factors"
    )
    return tuple(
        {key: np.array(factors) for key, factors in collect_sorted_rows(df)}
        for df in factor_dfs
    )


@functools.cache
def fitted(spark, data_dir):
    """Return the user and anime factors that every default fit on these ratings must reproduce."""
    return collect_model_factors(
        fit_factors(rated_rows(load(spark, data_dir, "ratings")))
    )


def rmse(errors):
    return math.sqrt(np.mean(np.square(list(errors))))


def is_recommendable(title, genre):
    return title is not None and genre is not None and "Hentai" not in genre


def compute_als_loss(ratings, user_factors, anime_factors):
    return sum(
        (score - user_factors[u] @ anime_factors[a]) ** 2
        + 0.1
        * (user_factors[u] @ user_factors[u] + anime_factors[a] @ anime_factors[a])
        for u, a, score in ratings
    )


def test_training_loss_is_comparable_to_mllib_als(spark, small_dir):
    ratings = load_rating_triples(small_dir)
    user_ids = sorted({user_id for user_id, _, _ in ratings})
    ratings_df = spark.createDataFrame(
        [(user_ids.index(u), a, s) for u, a, s in ratings],
        "user int, item int, rating int",
    )
    mllib_model = ALS(rank=10, maxIter=10, regParam=0.1, nonnegative=True, seed=1).fit(
        ratings_df
    )
    user_factors = {
        user_ids[index]: np.array(factors)
        for index, factors in collect_sorted_rows(mllib_model.userFactors)
    }
    anime_factors = {
        key: np.array(factors)
        for key, factors in collect_sorted_rows(mllib_model.itemFactors)
    }
    assert compute_als_loss(
        ratings, *fitted(spark, small_dir)
    ) < 1.02 * compute_als_loss(ratings, user_factors, anime_factors)


def test_tuning_with_empty_test_set_selects_no_best_model(spark, awkward_dir):
    train_df = rated_rows(load(spark, awkward_dir, "ratings"))
    (row,) = compare_settings(train_df, train_df.limit(0), [2], [1], [10]).collect()
    assert (row.n_test, row.test_rmse, row.baseline_rmse, row.is_best) == (
        0,
        None,
        None,
        False,
    )


def test_fold_in_returns_top_k_eligible_anime_per_request(spark, data_dir):
    _, anime_factors = fitted(spark, data_dir)
    catalog = load_catalog(data_dir)
    recommendations = group_by_first_column(
        collect_sorted_rows(streams.stream_fold_in_requests(spark, data_dir))
    )
    for request_id, titles, *_ in fetch_sql_rows("FROM rec_requests", data_dir):
        liked_ids = [
            a
            for a in anime_factors
            if catalog[a][0] is not None and catalog[a][0] in (titles or [])
        ]
        if liked_ids:
            request_vector = solve_nonnegative_ridge(
                [anime_factors[a] for a in liked_ids], [10] * len(liked_ids)
            )
            candidates = {
                a: f
                for a, f in anime_factors.items()
                if a not in liked_ids and is_recommendable(*catalog[a])
            }
            assert_top_k_by_dot_product(
                recommendations.pop(request_id), request_vector, candidates, 5
            )
    assert not recommendations


def test_fit_samples_matches_fitting_each_sample_separately(spark, awkward_dir):
    def explode_factors(model):
        return model.to_table().select(
            "side", "entity_id", "n_ratings", posexplode("factors")
        )

    ratings_df = rated_rows(load(spark, awkward_dir, "ratings"))
    models = fit_samples(ratings_df, [0, 40, 40, 100])
    assert models[0].to_table().isEmpty()
    for percent in (40, 100):
        expected_model = fit_factors(sample_rows(ratings_df, percent / 100))
        assert_rows_equal(
            explode_factors(models[percent]),
            collect_sorted_rows(explode_factors(expected_model)),
            tolerance=1e-4,
        )
