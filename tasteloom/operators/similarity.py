"""Item-item similarity between anime, based on ratings, genres or latent factors."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_join,
    col,
    collect_list,
    least,
    lit,
    size,
    sort_array,
    sqrt,
    transform,
)

from tasteloom.functions.genres import BLOCKED_GENRES, genre_tokens
from tasteloom.kernels.scorers import dot_product, jaccard, term_weight
from tasteloom.operators.catalog import join_anime_attributes, filter_displayable
from tasteloom.operators.co_ratings import co_ratings
from tasteloom.operators.ranking import top_k
from tasteloom.operators.requests import resolve_titles
from tasteloom.operators.search import Search, best_matches
from tasteloom.runtime import (
    broadcast_if_small,
    materialize,
    checkpoint_to_parquet,
    compute_num_partitions,
)

DEFAULT_NUM_NEIGHBOURS = 5


def find_neighbours_by_ratings(
    interactions: DataFrame, k: int = DEFAULT_NUM_NEIGHBOURS
) -> DataFrame:
    """Find each anime's `k` nearest neighbours by cosine similarity of user scores.

    Normalization is applied after aggregation so that partial sums stay whole numbers, which add
    up exactly and compress far better in the shuffle than fractions do.
    """
    interactions = checkpoint_to_parquet(interactions)
    norm = sqrt(F.sum(F.pow("my_score", 2)))
    anime = materialize(interactions.groupBy("anime_id").agg(norm.alias("norm")))
    norms = broadcast_if_small(anime)
    similarities = (
        co_ratings(interactions, anime, anime)
        .join(norms.toDF("other_id", "other_norm"), "other_id")
        .join(norms, "anime_id")
        .withColumn("similarity", col("product") / (col("norm") * col("other_norm")))
    )
    order = [F.round("similarity", 9).desc(), "other_id"]
    return top_k(similarities, ["anime_id"], order, k).select(
        "anime_id", "place", "other_id", "n_common", "similarity"
    )


def recommend_by_cooccurrence(
    requests: DataFrame,
    interactions: DataFrame,
    catalog: DataFrame,
    k: int = DEFAULT_NUM_NEIGHBOURS,
    blocked_genres: Sequence[str] = BLOCKED_GENRES,
) -> DataFrame:
    """Recommend the `k` anime that share the most raters with each request's liked titles.

    Shared raters are counted once per liked anime. Each distinct set of liked anime is scored once.
    """
    catalog = materialize(catalog)
    liked = materialize(
        resolve_titles(requests, catalog).select("request_id", "anime_id")
    )
    liked_anime = liked.select("anime_id").distinct()
    cooccurrences = co_ratings(
        checkpoint_to_parquet(interactions),
        filter_displayable(catalog, blocked_genres),
        liked_anime,
    )
    candidates = cooccurrences.groupBy("anime_id").agg(
        collect_list("other_id").alias("terms"),
        collect_list("n_common").alias("weights"),
    )
    request_terms = liked.groupBy("request_id").agg(
        sort_array(collect_list("anime_id")).alias("terms")
    )
    request_terms = materialize(
        request_terms.withColumn("taste", col("terms").cast("string"))
    )
    n_partitions = compute_num_partitions(
        request_terms.sparkSession, request_terms.count()
    )
    queries = (
        request_terms.select("taste", "terms")
        .distinct()
        .repartition(n_partitions, "taste")
    )
    search = Search(term_weight, ["taste"], ["anime_id"], k)
    matches = best_matches(
        queries.withColumn("excluded", col("terms")), candidates, search
    )
    recommendations = request_terms.join(matches, "taste")
    return join_anime_attributes(
        recommendations, catalog.select("anime_id", "title")
    ).select(
        "request_id",
        "place",
        "anime_id",
        "title",
        col("score").cast("bigint").alias("votes"),
    )


def find_neighbours_by_genres(
    catalog: DataFrame, k: int = DEFAULT_NUM_NEIGHBOURS
) -> DataFrame:
    """Find each anime's `k` nearest neighbours by Jaccard similarity of genre tokens.

    The search runs once per distinct token set. Ties are broken by id, so only the `k + 1` lowest
    ids with each token set need to be candidates.
    """
    anime = materialize(
        catalog.withColumn("terms", sort_array(array_distinct(genre_tokens("genre"))))
        .where(size("terms") > 0)
        .select("anime_id", "terms", array_join("terms", " ").alias("token_set"))
    )
    candidates = top_k(anime, ["token_set"], ["anime_id"], k + 1).select(
        "anime_id", "terms"
    )
    matches = best_matches(
        anime.select("token_set", "terms").distinct(),
        candidates.toDF("other_id", "terms"),
        Search(jaccard, ["token_set"], ["other_id"], k + 1),
    )
    pairs = anime.join(matches, "token_set").where(col("anime_id") != col("other_id"))
    return (
        top_k(pairs, ["anime_id"], ["place"], k)
        .join(candidates.toDF("other_id", "other_terms"), "other_id")
        .withColumn("n_shared", size(array_intersect("terms", "other_terms")))
        .select(
            "anime_id",
            "place",
            "other_id",
            "n_shared",
            col("score").alias("similarity"),
        )
    )


def find_neighbours_by_factors(
    anime_factors: DataFrame, k: int = DEFAULT_NUM_NEIGHBOURS
) -> DataFrame:
    """Find each anime's `k` nearest neighbours by factor cosine similarity, skipping zero vectors."""
    norm = sqrt(aggregate("factors", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    unit_vectors = (
        anime_factors.withColumn("length", norm)
        .where(col("length") > 0)
        .select(
            "anime_id",
            transform("factors", lambda x: x / col("length")).alias("factors"),
        )
    )
    matches = best_matches(
        unit_vectors,
        unit_vectors.withColumnRenamed("anime_id", "other_id"),
        Search(
            partial(dot_product, precision=np.float64), ["anime_id"], ["other_id"], k
        ),
        excluded=anime_factors.select("anime_id", col("anime_id").alias("other_id")),
    )
    neighbours = matches.select(
        "anime_id", "place", "other_id", least("score", lit(1.0)).alias("similarity")
    )
    return join_anime_attributes(
        neighbours, anime_factors.select("anime_id", "factors")
    )
