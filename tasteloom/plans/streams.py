"""Streaming jobs that each run until all available input in the data directory is processed.

Pass the `folder` of a previous run to resume it, reading only the files that have arrived since.
"""

from pyspark.sql import DataFrame, SparkSession

from tasteloom.operators.catalog import build_catalog
from tasteloom.runtime import new_scratch_path
from tasteloom.sources.tables import load, load_stream
from tasteloom.streaming.ingest import FeatureStatistics, FileLoader
from tasteloom.streaming.model import ModelRefresher
from tasteloom.streaming.requests import (
    FoldInServer,
    RequestServer,
    UnansweredRequests,
    request_events,
)
from tasteloom.streaming.scores import AnimeScores, CurrentRatings, DailyTrending
from tasteloom.streaming.sessions import TypingSessions


def stream_load_rating_files(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Load or quarantine each raw line exactly once and return line counts per file."""
    job = FileLoader(spark, folder or new_scratch_path(spark, "load"))
    return job.catch_up(load_stream(spark, data_dir, "rating_lines"))


def stream_feature_statistics(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Compute the ranges and standard deviations used by the feature scalers."""
    job = FeatureStatistics(spark, folder or new_scratch_path(spark, "statistics"))
    return job.catch_up(load_stream(spark, data_dir, "ratings"))


def stream_current_ratings(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Apply the change feed and return each user's current ratings."""
    job = CurrentRatings(spark, folder or new_scratch_path(spark, "current"))
    return job.catch_up(load_stream(spark, data_dir, "rating_updates"))


def stream_anime_scores(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Compute each anime's current rating count and mean score from the change feed."""
    job = AnimeScores(spark, folder or new_scratch_path(spark, "scores"))
    return job.catch_up(load_stream(spark, data_dir, "rating_updates"))


def stream_daily_trending(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Return the top five anime per day by number of new ratings."""
    job = DailyTrending(spark, folder or new_scratch_path(spark, "trending"))
    return job.catch_up(load_stream(spark, data_dir, "rating_updates"))


def stream_serve_requests(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Return the top five filtered candidates per request, ranking preferred genres first."""
    candidates = load(spark, data_dir, "scored_candidates")
    catalog = build_catalog(load(spark, data_dir, "ratings"))
    job = RequestServer(
        spark, folder or new_scratch_path(spark, "serve"), candidates, catalog
    )
    return job.catch_up(load_stream(spark, data_dir, "rec_requests"))


def stream_fold_in_requests(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Recommend five anime per request by folding it into a model that is trained only once."""
    job = FoldInServer(
        spark,
        folder or new_scratch_path(spark, "fold-in"),
        load(spark, data_dir, "ratings"),
    )
    return job.catch_up(load_stream(spark, data_dir, "rec_requests"))


def stream_unanswered_requests(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Return the requests that received no candidates within ten minutes."""
    requests, candidates = (
        load_stream(spark, data_dir, name)
        for name in ("rec_requests", "scored_candidates")
    )
    job = UnansweredRequests(spark, folder or new_scratch_path(spark, "unanswered"))
    return job.catch_up(request_events(requests, candidates))


def stream_typing_sessions(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Sessionize each visitor's typed queries to measure how much effort a request takes."""
    job = TypingSessions(spark, folder or new_scratch_path(spark, "sessions"))
    return job.catch_up(load_stream(spark, data_dir, "typed_queries"))


def stream_model_refresh(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Update the trained factors from rating changes and return each user's top five anime."""
    job = ModelRefresher(
        spark,
        folder or new_scratch_path(spark, "model"),
        load(spark, data_dir, "ratings"),
    )
    return job.catch_up(load_stream(spark, data_dir, "rating_updates"))
