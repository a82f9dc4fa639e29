"""Queries that turn visitor requests into saved recommendation lists."""

from pyspark.sql import DataFrame, SparkSession

from tasteloom.jobs.merge import upsert_recommendations
from tasteloom.jobs.recommend import publish_request_lists
from tasteloom.operators.catalog import build_catalog
from tasteloom.operators.cluster_labels import with_clusters
from tasteloom.operators.fallback import lists_with_fallback
from tasteloom.operators.interactions import rated_pairs
from tasteloom.operators.matching import suggest_title_corrections
from tasteloom.operators.popularity import damped_scores
from tasteloom.operators.requests import (
    compute_filter_funnel,
    rank_candidates,
    resolve_titles,
    build_training_set,
    find_unmatched_requests,
)
from tasteloom.operators.similarity import recommend_by_cooccurrence
from tasteloom.operators.vocabulary import compute_genre_term_coverage
from tasteloom.runtime import new_scratch_path
from tasteloom.sources.tables import load


def _load_requests_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "rec_requests"), build_catalog(
        load(spark, data_dir, "ratings")
    )


def request_recommendations(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Publish recommendations from each request's liked titles, ranking preferred genres first."""
    requests, catalog = _load_requests_and_catalog(spark, data_dir)
    anime_details = with_clusters(catalog, load(spark, data_dir, "stored_clusters"))
    output_dir = folder or new_scratch_path(spark, "requests")
    return publish_request_lists(
        load(spark, data_dir, "ratings"),
        anime_details,
        requests,
        f"{output_dir}/lists",
        f"{output_dir}/unmatched",
    )


def resolve_request_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request's liked titles to anime IDs."""
    return resolve_titles(*_load_requests_and_catalog(spark, data_dir))


def requests_without_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests with no matched title, for which the model cannot make recommendations."""
    return find_unmatched_requests(
        load(spark, data_dir, "rec_requests"), resolve_request_titles(spark, data_dir)
    )


def correct_unmatched_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest catalog title for each liked title that would be dropped as unmatched."""
    return suggest_title_corrections(*_load_requests_and_catalog(spark, data_dir))


def interactions_with_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the request model's training set.

    Combines 80% of the ratings with one synthetic user per request, which gives the request's
    liked titles the maximum score.
    """
    return build_training_set(
        load(spark, data_dir, "ratings"), resolve_request_titles(spark, data_dir)
    )


def rerank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter and rank each request's scored candidates, adding title, genre and cluster."""
    requests, catalog = _load_requests_and_catalog(spark, data_dir)
    anime_details = with_clusters(catalog, load(spark, data_dir, "stored_clusters"))
    return rank_candidates(
        load(spark, data_dir, "scored_candidates"), requests, anime_details
    )


def serve_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five anime per request: scored candidates first, then top-rated anime as fallback."""
    requests, catalog = _load_requests_and_catalog(spark, data_dir)
    scores = damped_scores(rated_pairs(load(spark, data_dir, "ratings")))
    candidates = load(spark, data_dir, "scored_candidates")
    return lists_with_fallback(candidates, requests, catalog, scores)


def candidate_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidates removed by each filter, per request."""
    return compute_filter_funnel(
        load(spark, data_dir, "scored_candidates"),
        *_load_requests_and_catalog(spark, data_dir),
    )


def upsert_saved_recommendations(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Upsert saved recommendations, replacing the list of each request that has new candidates."""
    scored_request_ids = (
        load(spark, data_dir, "scored_candidates").select("request_id").distinct()
    )
    upsert_keys = scored_request_ids.join(
        load(spark, data_dir, "rec_requests"), "request_id", "left_semi"
    )
    saved_recommendations = load(spark, data_dir, "saved_recommendations")
    return upsert_recommendations(
        saved_recommendations,
        rerank_candidates(spark, data_dir),
        upsert_keys,
        folder or new_scratch_path(spark, "saved"),
    )


def also_rated_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five anime per request by co-occurrence with its liked titles, without a model."""
    requests, catalog = _load_requests_and_catalog(spark, data_dir)
    return recommend_by_cooccurrence(
        requests, rated_pairs(load(spark, data_dir, "ratings")), catalog
    )


def genre_demand_and_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests and matching anime for each requested genre term."""
    return compute_genre_term_coverage(*_load_requests_and_catalog(spark, data_dir))
