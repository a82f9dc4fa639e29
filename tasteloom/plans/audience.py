"""Anime and user analytics computed from ratings without a matrix factorization model."""

from pyspark.sql import DataFrame, SparkSession

from tasteloom.operators import graph, popularity, similarity, tastes
from tasteloom.operators.biases import fit_biases
from tasteloom.operators.catalog import build_catalog
from tasteloom.operators.interactions import listed_pairs, rated_pairs, rated_rows
from tasteloom.operators.itemsets import find_frequent_itemsets
from tasteloom.operators.user_neighbours import find_similar_users
from tasteloom.operators.walks import rank_anime_by_random_walk
from tasteloom.sources.tables import load


def anime_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each anime's mean score, user counts and ranks from the ratings."""
    return popularity.anime_statistics(listed_pairs(load(spark, data_dir, "ratings")))


def top_anime_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-rated anime per genre, for visitors who provide no titles."""
    ratings = load(spark, data_dir, "ratings")
    return popularity.top_anime_by_genre(rated_pairs(ratings), build_catalog(ratings))


def popular_unseen_anime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most-rated anime not on each user's list, as a fallback and baseline."""
    return popularity.recommend_popular_unlisted(load(spark, data_dir, "ratings"))


def rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and anime rating biases as a baseline predictor."""
    return fit_biases(rated_rows(load(spark, data_dir, "ratings")))


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raters per genre and across all genres."""
    return tastes.estimate_genre_audiences(load(spark, data_dir, "ratings"))


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three genres, usable in place of a request's preferred genres."""
    ratings = load(spark, data_dir, "ratings")
    return tastes.rank_favourite_genres(rated_pairs(ratings), build_catalog(ratings))


def user_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by the genres of the anime they rated."""
    ratings = load(spark, data_dir, "ratings")
    return tastes.cluster_users_by_genre(rated_pairs(ratings), build_catalog(ratings))


def similar_anime_by_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each anime's five nearest neighbours by cosine similarity of user ratings."""
    return similarity.find_neighbours_by_ratings(
        rated_pairs(load(spark, data_dir, "ratings"))
    )


def similar_anime_by_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each anime's five nearest neighbours by genre token overlap, without using scores."""
    return similarity.find_neighbours_by_genres(
        build_catalog(load(spark, data_dir, "ratings"))
    )


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five neighbours per user with nearly identical sets of rated anime."""
    return find_similar_users(rated_pairs(load(spark, data_dir, "ratings")))


def frequent_anime_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of co-rated anime, for bundles and watch-next suggestions."""
    return find_frequent_itemsets(rated_pairs(load(spark, data_dir, "ratings")))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's connected components; predictions across them are meaningless."""
    return graph.connected_components(rated_rows(load(spark, data_dir, "ratings")))


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core: pairs whose user and anime have enough ratings for reliable factors."""
    return graph.k_core(rated_pairs(load(spark, data_dir, "ratings")))


def genre_random_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 50 candidate anime per genre by random walk, for requests with no matched title."""
    ratings = load(spark, data_dir, "ratings")
    return rank_anime_by_random_walk(rated_rows(ratings), build_catalog(ratings))
