"""The anime catalog, derived from denormalized and sometimes inconsistent rating rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnull, posexplode, struct

from tasteloom.functions.genres import (
    BLOCKED_GENRES,
    distinct_genres,
    split_genres,
    is_blocked,
)
from tasteloom.operators.ranking import number_rows
from tasteloom.runtime import materialize_lookup_table, materialize


def summarize_catalog_versions(ratings: DataFrame) -> DataFrame:
    """Return each anime's minimum `(title, genre)`, nulls last, with its row and version counts.

    Pre-aggregating by version reduces even the most popular anime to a few rows per task.
    """
    versions = (
        ratings.where(col("anime_id").isNotNull())
        .groupBy("anime_id", "title", "genre")
        .count()
    )
    nulls_last_key = struct(isnull("title"), "title", isnull("genre"), "genre")
    return (
        versions.groupBy("anime_id")
        .agg(
            F.min(nulls_last_key).alias("first"),
            F.sum("count").alias("n_rows"),
            count("*").alias("n_versions"),
        )
        .select("anime_id", "first.title", "first.genre", "n_rows", "n_versions")
    )


def build_catalog(ratings: DataFrame) -> DataFrame:
    """Return one `(anime_id, title, genre)` row per anime, independent of input row order."""
    return summarize_catalog_versions(ratings).select("anime_id", "title", "genre")


def find_title_conflicts(ratings: DataFrame) -> DataFrame:
    """Find `(anime_id, title)` pairs where the anime has multiple titles or the title is shared."""
    pairs = materialize(
        ratings.dropna(subset=["anime_id", "title"])
        .groupBy("anime_id", "title")
        .agg(count("*").alias("n_rows"))
    )
    per_anime = pairs.groupBy("anime_id").agg(
        count("*").alias("n_titles"), F.min("title").alias("catalog_title")
    )
    per_title = pairs.groupBy("title").agg(count("*").alias("n_anime"))
    return (
        pairs.join(per_anime, "anime_id")
        .join(per_title, "title")
        .where((col("n_titles") > 1) | (col("n_anime") > 1))
        .withColumn("is_catalog_title", col("title") == col("catalog_title"))
        .select(
            "anime_id", "title", "n_rows", "n_titles", "n_anime", "is_catalog_title"
        )
    )


def explode_genres(catalog: DataFrame) -> DataFrame:
    """Explode each anime's genre string into one row per token, keeping empties and duplicates."""
    exploded = catalog.select(
        "anime_id", posexplode(split_genres("genre")).alias("index", "genre")
    )
    return exploded.select("anime_id", (col("index") + 1).alias("ordinal"), "genre")


def explode_distinct_genres(catalog: DataFrame) -> DataFrame:
    """Return one `(anime_id, genre)` row for each distinct genre of each anime."""
    return catalog.select("anime_id", explode(distinct_genres("genre")).alias("genre"))


def index_genres(anime_genres: DataFrame) -> tuple[DataFrame, int]:
    """Return `explode_distinct_genres` rows with a zero-based `genre_no`, and the genre count."""
    anime_genres = materialize(anime_genres)
    ranks = number_rows(
        anime_genres.select("genre").distinct(), ["genre"], "genre_rank"
    )
    genre_index = ranks.select("genre", (col("genre_rank") - 1).alias("genre_no"))
    return anime_genres.join(genre_index, "genre"), genre_index.count()


def has_details() -> Column:
    """Return whether a row has the non-null title and genre required for display."""
    return col("title").isNotNull() & col("genre").isNotNull()


def filter_displayable(
    anime: DataFrame, blocked_genres: Sequence[str] = BLOCKED_GENRES
) -> DataFrame:
    """Keep rows that can be displayed: those with a title, a genre and no blocked genres."""
    return anime.where(has_details() & ~is_blocked(col("genre"), blocked_genres))


def join_anime_attributes(df: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left join a lookup table with one row per anime; its columns are null for unmatched anime."""
    joined = df.join(materialize_lookup_table(attributes), "anime_id", "left")
    return joined.select(*df.columns, *attributes.drop("anime_id").columns)
