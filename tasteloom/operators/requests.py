"""Build synthetic user profiles from recommendation requests and rank their scored candidates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    size,
    when,
)

from tasteloom.functions.genres import BLOCKED_GENRES, is_blocked
from tasteloom.functions.text import contains_any, is_in_array
from tasteloom.operators.catalog import (
    join_anime_attributes,
    has_details,
    filter_displayable,
)
from tasteloom.operators.interactions import rated_rows, sample_rows
from tasteloom.operators.ranking import top_k
from tasteloom.runtime import materialize_lookup_table

# The score assigned to a request's liked titles, the fraction of real ratings sampled to train
# the request model, and the number of candidates per request.
LIKED_SCORE = 10
TRAINING_FRACTION = 0.8
POOL_SIZE = 50


def create_request_df(
    spark: SparkSession,
    titles: Sequence[str],
    genres: Sequence[str] = (),
    request_id: int = 1,
) -> DataFrame:
    """Create a single-row requests DataFrame from liked titles and preferred genres."""
    schema = "request_id bigint, anime array<string>, genres array<string>"
    return spark.createDataFrame([(request_id, list(titles), list(genres))], schema)


def explode_liked_titles(requests: DataFrame) -> DataFrame:
    """Return one `(request_id, title)` row per distinct liked title in each request."""
    title = explode(array_distinct("anime")).alias("title")
    return requests.select("request_id", title).dropna()


def resolve_titles(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolve liked titles to anime by exact match. An ambiguous title returns every match."""
    titles = materialize_lookup_table(catalog.select("anime_id", "title"))
    return (
        explode_liked_titles(requests)
        .join(titles, "title")
        .select("request_id", "anime_id", "title")
    )


def find_unmatched_requests(requests: DataFrame, resolved: DataFrame) -> DataFrame:
    """Return title counts for requests that matched no anime and so get no recommendations."""
    titles = coalesce(array_distinct(array_compact("anime")), array())
    unmatched = requests.join(resolved, "request_id", "left_anti")
    return unmatched.select("request_id", size(titles).alias("n_titles"))


def build_synthetic_profiles(resolved: DataFrame) -> DataFrame:
    """Build a synthetic user per request, with id `-request_id` and top scores for liked anime."""
    return resolved.select(
        (-col("request_id")).alias("user_id"),
        "anime_id",
        lit(LIKED_SCORE).alias("my_score"),
    )


def build_training_set(
    ratings: DataFrame, resolved: DataFrame, fraction: float = TRAINING_FRACTION
) -> DataFrame:
    """Union a sample of the real ratings with all synthetic profile rows.

    `is_profile` distinguishes a synthetic user from a real user with the same id.
    """
    sampled_ratings = sample_rows(rated_rows(ratings), fraction).withColumn(
        "is_profile", lit(False)
    )
    return sampled_ratings.unionByName(
        build_synthetic_profiles(resolved).withColumn("is_profile", lit(True))
    )


def exclude_liked(candidates: DataFrame) -> DataFrame:
    """Drop candidates whose title is already among the request's liked titles."""
    return candidates.where(~is_in_array(col("title"), "anime"))


def flag_preferred_genres(candidates: DataFrame) -> DataFrame:
    """Add `genre_match`: 1 if the genre string contains a preferred term, else 0."""
    return candidates.withColumn(
        "genre_match", contains_any(col("genre"), "genres").cast("int")
    )


def _enrich_candidates(
    candidates: DataFrame, requests: DataFrame, details: DataFrame
) -> DataFrame:
    """Join each candidate to its request's preferences and its anime's details."""
    preferences = requests.select("request_id", "anime", "genres")
    scored = candidates.select("request_id", "anime_id", "rating")
    return join_anime_attributes(scored.join(preferences, "request_id"), details)


def rank_candidates(
    candidates: DataFrame,
    requests: DataFrame,
    details: DataFrame,
    k: int = POOL_SIZE,
    blocked_genres: Sequence[str] = BLOCKED_GENRES,
) -> DataFrame:
    """Filter each request's candidates, without backfilling, and rank preferred genres first.

    `details` has one row per anime with `title`, `genre` and any extra columns to pass through.
    """
    eligible = flag_preferred_genres(
        exclude_liked(
            filter_displayable(
                _enrich_candidates(candidates, requests, details), blocked_genres
            )
        )
    )
    order = [desc("genre_match"), desc("rating"), "anime_id"]
    return top_k(eligible, ["request_id"], order, k, "rec_rank").select(
        "request_id",
        "rec_rank",
        "anime_id",
        "rating",
        "genre_match",
        *details.drop("anime_id").columns,
    )


def compute_filter_funnel(
    candidates: DataFrame,
    requests: DataFrame,
    catalog: DataFrame,
    blocked_genres: Sequence[str] = BLOCKED_GENRES,
) -> DataFrame:
    """Count the candidates that each `rank_candidates` filter removes or keeps, per request."""
    filter_outcome = (
        when(~has_details(), "no_details")
        .when(is_in_array(col("title"), "anime"), "liked")
        .when(is_blocked(col("genre"), blocked_genres), "blocked")
        .otherwise("kept")
    )
    count_exprs = {
        "n_candidates": count("*"),
        **{
            f"n_{name}": count_if(col("fate") == name)
            for name in ("no_details", "liked", "blocked", "kept")
        },
        "n_preferred": count_if((col("fate") == "kept") & (col("genre_match") == 1)),
    }
    classified = flag_preferred_genres(
        _enrich_candidates(candidates, requests, catalog)
    ).withColumn("fate", filter_outcome)
    funnel_counts = classified.groupBy("request_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    return (
        requests.select("request_id")
        .join(funnel_counts, "request_id", "left")
        .fillna(0, list(count_exprs))
    )
