"""Title and genre vocabularies for search suggestions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    flatten,
    length,
    lit,
    sequence,
    substring,
    transform,
    when,
)

from tasteloom.functions.genres import split_genres
from tasteloom.operators.ranking import number_rows

# Substring search uses a prefix of this length as the join key, then checks the full term.
ANCHOR_LENGTH = 3


def extract_genre_vocabulary(genres: DataFrame) -> DataFrame:
    """Split `genre` and return the distinct trimmed names as `value`, including the empty string."""
    return genres.select(explode(split_genres("genre")).alias("value")).distinct()


def extract_title_vocabulary(titles: DataFrame) -> DataFrame:
    """Return the distinct non-null titles as `value`, without normalization."""
    return titles.select(col("title").alias("value")).dropna().distinct()


def extract_vocabulary(genres: DataFrame, titles: DataFrame) -> DataFrame:
    """Union the genre and title vocabularies as `(kind, value)` rows."""
    genre_values = extract_genre_vocabulary(genres).select(
        lit("genre").alias("kind"), "value"
    )
    return genre_values.union(
        extract_title_vocabulary(titles).select(lit("title"), "value")
    )


def build_indexed_vocabulary(genres: DataFrame, titles: DataFrame) -> DataFrame:
    """Build both vocabularies, with `ordinal` numbering each kind's values in code point order."""
    ranked = number_rows(
        extract_vocabulary(genres, titles), ["kind", "value"], "overall"
    )
    n_genres = ranked.where(col("kind") == "genre").count()
    offset = when(col("kind") == "title", n_genres).otherwise(0)
    return ranked.select("kind", "value", (col("overall") - offset).alias("ordinal"))


def extract_observed_vocabulary(
    ratings: DataFrame, known_vocabulary: DataFrame
) -> DataFrame:
    """Count uses of each title and genre in the ratings, flagging those not in `known_vocabulary`."""
    variant_counts = ratings.groupBy("anime_id", "title", "genre").count()
    values = (
        variant_counts.withColumns(
            {
                "title": array_compact(array("title")),
                "genre": array_distinct(split_genres("genre")),
            }
        )
        .unpivot(["anime_id", "count"], ["title", "genre"], "kind", "values")
        .withColumn("value", explode("values"))
    )
    usage = values.groupBy("kind", "value").agg(
        F.sum("count").alias("n_rows"), count_distinct("anime_id").alias("n_anime")
    )
    flagged = usage.join(
        known_vocabulary.withColumn("is_new", lit(False)), ["kind", "value"], "left"
    )
    return flagged.fillna({"is_new": True})


def compute_genre_term_coverage(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the requests for each genre term and the anime that match it by substring or exactly.

    A genre string can contain a term only if it contains the term's prefix. That turns the
    substring search into an equi-join without losing any matches.
    """
    requested_terms = (
        requests.select(explode(array_distinct("genres")).alias("term"))
        .dropna()
        .groupBy("term")
        .agg(count("*").alias("n_requests"))
    )
    genre, term = col("genre"), col("term")
    ngrams = transform(
        sequence(lit(1), length(genre) + 1),
        lambda start: array(
            *(genre.substr(start, lit(n)) for n in range(ANCHOR_LENGTH + 1))
        ),
    )
    ngram_index = (
        catalog.groupBy("genre")
        .count()
        .withColumn("pieces", split_genres(genre))
        .withColumn("anchor", explode(array_distinct(flatten(ngrams))))
    )
    join_condition = (
        substring(term, 1, ANCHOR_LENGTH) == col("anchor")
    ) & genre.contains(term)
    is_exact_match = array_contains("pieces", term)
    return (
        requested_terms.join(ngram_index, join_condition, "left")
        .groupBy("term", "n_requests")
        .agg(
            F.sum(coalesce("count", lit(0))).alias("n_containing"),
            F.sum(when(is_exact_match, col("count")).otherwise(0)).alias("n_exact"),
        )
    )
