"""Queries for the anime catalog, search vocabularies and search suggestions."""

from pyspark.sql import DataFrame, SparkSession

from tasteloom.jobs.serve import publish_vocabulary
from tasteloom.operators.catalog import (
    build_catalog,
    summarize_catalog_versions,
    explode_genres,
    find_title_conflicts,
)
from tasteloom.operators.matching import (
    find_frequent_searches,
    genre_suggestions,
    title_suggestions,
)
from tasteloom.operators.vocabulary import (
    extract_observed_vocabulary,
    extract_vocabulary,
)
from tasteloom.runtime import new_scratch_path
from tasteloom.sources.tables import load, replace_table, table_path


def anime_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one title and genre per anime, with source row and distinct version counts."""
    return summarize_catalog_versions(load(spark, data_dir, "ratings"))


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anime-title mappings that are not one-to-one, which make lookups miss or fan out."""
    return find_title_conflicts(load(spark, data_dir, "ratings"))


def anime_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each anime's genres into one row per genre, numbered in their original order."""
    return explode_genres(build_catalog(load(spark, data_dir, "ratings")))


def build_vocabulary(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Write the genre and title search vocabulary as JSON and read it back."""
    genres_path = table_path(data_dir, "genre_list")
    titles_path = table_path(data_dir, "title_list")
    return publish_vocabulary(
        spark, genres_path, titles_path, folder or new_scratch_path(spark, "vocabulary")
    )


def refresh_vocabulary(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Write the genres and titles in the ratings, flagging those not in the search vocabulary."""
    existing_vocabulary = extract_vocabulary(
        load(spark, data_dir, "genre_list"), load(spark, data_dir, "title_list")
    )
    observed_vocabulary = extract_observed_vocabulary(
        load(spark, data_dir, "ratings"), existing_vocabulary
    )
    return replace_table(
        observed_vocabulary, folder or new_scratch_path(spark, "vocabulary")
    )


def suggest_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to five fuzzy matches for each title search query."""
    return title_suggestions(
        load(spark, data_dir, "typed_queries"), load(spark, data_dir, "title_list")
    )


def suggest_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to five fuzzy matches for each genre search query."""
    return genre_suggestions(
        load(spark, data_dir, "typed_queries"), load(spark, data_dir, "genre_list")
    )


def approx_frequent_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent queries per search box, whose suggestions are worth caching."""
    return find_frequent_searches(load(spark, data_dir, "typed_queries"))
