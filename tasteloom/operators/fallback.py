"""Fallback recommendations for requests with too few model candidates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    desc,
    explode,
    lit,
    row_number,
    sequence,
)

from tasteloom.functions.genres import BLOCKED_GENRES
from tasteloom.functions.text import prefix_ngram, char_ngrams
from tasteloom.operators.catalog import filter_displayable
from tasteloom.operators.ranking import top_k
from tasteloom.operators.requests import rank_candidates, resolve_titles
from tasteloom.operators.serving import SERVED
from tasteloom.runtime import (
    materialize_lookup_table,
    materialize,
    checkpoint_to_parquet,
)


def lists_with_fallback(
    candidates: DataFrame,
    requests: DataFrame,
    catalog: DataFrame,
    scores: DataFrame,
    k: int = SERVED,
    blocked_genres: Sequence[str] = BLOCKED_GENRES,
) -> DataFrame:
    """Return the top `k` candidates per request, padded with the top anime by `damped_score`.

    Both sources use the same filters and ranking, preferred genres first. `origin` is the source.
    """
    catalog = materialize(catalog)
    join_keys = ["request_id", "anime_id"]
    model_recs = checkpoint_to_parquet(
        rank_candidates(candidates, requests, catalog, k, blocked_genres)
    )
    underfilled_requests = checkpoint_to_parquet(
        requests.join(model_recs.where(col("rec_rank") == k), "request_id", "left_anti")
    )
    scored_anime = scores.join(
        filter_displayable(catalog, blocked_genres), "anime_id"
    ).select("anime_id", "genre", F.round("damped_score", 9).alias("rating"))
    fallback_candidates = _get_fallback_candidates(
        underfilled_requests, catalog, scored_anime, k
    ).join(model_recs, join_keys, "left_anti")
    fallback_recs = rank_candidates(
        fallback_candidates, underfilled_requests, catalog, k, blocked_genres
    )
    all_recs = model_recs.withColumn("origin", lit("model")).unionByName(
        fallback_recs.withColumn("origin", lit("chart"))
    )
    return top_k(
        all_recs, ["request_id"], [col("origin") == "chart", "rec_rank"], k
    ).select(
        "request_id", "place", "anime_id", "origin", "genre_match", "title", "genre"
    )


def _get_fallback_candidates(
    requests: DataFrame, catalog: DataFrame, scored_anime: DataFrame, k: int
) -> DataFrame:
    """Return the top anime for each preferred genre term and the empty term, which matches all.

    A request takes `k` anime per term, plus one for each anime that it already lists.
    """
    listed_counts = resolve_titles(requests, catalog).groupBy("request_id").count()
    terms = array_union(coalesce(array_compact("genres"), array()), array(lit("")))
    request_terms = requests.join(listed_counts, "request_id", "left").select(
        "request_id",
        (coalesce("count", lit(0)) + k).alias("depth"),
        explode(terms).alias("term"),
    )
    term_matches = (
        request_terms.select("term", prefix_ngram("term").alias("opening"))
        .distinct()
        .join(
            materialize_lookup_table(
                scored_anime.withColumn("opening", explode(char_ngrams("genre")))
            ),
            "opening",
        )
        .where(col("genre").contains(col("term")))
    )
    rank = row_number().over(
        Window.partitionBy("term").orderBy(desc("rating"), "anime_id")
    )
    term_rankings = materialize_lookup_table(
        term_matches.select("term", rank.alias("place"), "anime_id", "rating")
    )
    return (
        request_terms.withColumn("place", explode(sequence(lit(1), "depth")))
        .join(term_rankings, ["term", "place"])
        .select("request_id", "anime_id", "rating")
        .distinct()
    )
