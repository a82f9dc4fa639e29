"""Typo-tolerant matching of search queries against titles and genres."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, inline, lower

from tasteloom.functions.genres import BLOCKED_GENRES
from tasteloom.functions.text import is_in_array, normalize_search_text
from tasteloom.operators.fuzzy import fuzzy_match
from tasteloom.operators.requests import explode_liked_titles
from tasteloom.operators.vocabulary import (
    extract_genre_vocabulary,
    extract_title_vocabulary,
)
from tasteloom.runtime import broadcast_if_small, materialize

# Maximum edits per query character allowed for each search box.
TITLE_THRESHOLD = 0.5
GENRE_THRESHOLD = 0.4


def exclude_selected(suggestions: DataFrame) -> DataFrame:
    """Filter out values the visitor has already selected, without renumbering the rest."""
    return suggestions.where(~is_in_array(col("value"), "selected"))


def _suggest(
    queries: DataFrame, search_box: str, values: DataFrame, threshold: float
) -> DataFrame:
    box_queries = queries.where(col("box") == search_box).withColumn(
        "query", normalize_search_text("typed")
    )
    suggestions = box_queries.join(fuzzy_match(box_queries, values, threshold), "query")
    return exclude_selected(suggestions).select("query_id", "place", "value", "score")


def title_suggestions(queries: DataFrame, titles: DataFrame) -> DataFrame:
    """Suggest up to five titles for each query in the title search box."""
    suggestions = _suggest(
        queries, "anime", extract_title_vocabulary(titles), TITLE_THRESHOLD
    )
    return suggestions.withColumnRenamed("value", "title")


def genre_suggestions(
    queries: DataFrame,
    genres: DataFrame,
    blocked_genres: Sequence[str] = BLOCKED_GENRES,
) -> DataFrame:
    """Suggest up to five genres for each query in the genre search box, excluding blocked ones."""
    allowed_genres = extract_genre_vocabulary(genres).where(
        ~lower("value").isin("", *map(str.lower, blocked_genres))
    )
    suggestions = _suggest(queries, "genre", allowed_genres, GENRE_THRESHOLD)
    return suggestions.withColumnRenamed("value", "genre")


def suggest_title_corrections(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Suggest the closest known title for each unmatched liked title, or null if none is close."""
    known_titles = materialize(extract_title_vocabulary(catalog))
    liked_titles = explode_liked_titles(requests).withColumnRenamed("title", "entered")
    unmatched = liked_titles.join(
        broadcast_if_small(known_titles), col("entered") == col("value"), "left_anti"
    )
    unmatched = unmatched.withColumn("query", normalize_search_text("entered"))
    corrected = unmatched.join(
        fuzzy_match(unmatched, known_titles, TITLE_THRESHOLD, k=1), "query", "left"
    )
    return corrected.select(
        "request_id", "entered", col("value").alias("title"), "score"
    )


def find_frequent_searches(queries: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Find the queries that make up roughly `min_support` or more of each search box's searches.

    A frequent-items sketch keeps the long tail of rare queries out of the shuffle. It is sized to
    keep the frequency error below a tenth of `min_support`, and the threshold allows for that.
    """
    threshold = 0.9 * min_support
    sketch = expr(
        f"approx_top_k(text, {int(1 / threshold) + 1}, {int(50 / min_support)})"
    )
    return (
        queries.select("box", normalize_search_text("typed").alias("text"))
        .dropna()
        .groupBy("box")
        .agg(count("*").alias("n_searches"), sketch.alias("top"))
        .select("box", "n_searches", inline("top").alias("search_text", "n_typed"))
        .where(col("n_typed") >= threshold * col("n_searches"))
        .drop("n_searches")
    )
