"""Tests that streaming results are independent of arrival order, batching and restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tasteloom.operators.catalog import build_catalog
from tasteloom.plans import preparation_sql, raw_files_sql, streams, streams_sql
from tasteloom.runtime import get_checkpoint_dir
from tasteloom.sources import versioned
from tasteloom.sources.folders import list_directory
from tasteloom.sources.tables import load, load_stream, table_path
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
from tests.brute_force import assert_top_k_by_dot_product, solve_nonnegative_ridge
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    group_by_first_column,
    collect_sorted_rows,
    fetch_sql_rows,
)

CURRENT_SCORES_SQL = f"""
SELECT user_id, anime_id, my_score FROM ({preparation_sql.MERGED_RATINGS}) WHERE my_score > 0
"""


@pytest.fixture
def run_in_pieces(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a runner that streams tables in three shuffled batches, restarting the job for each.

    The second batch fails once, right after its first commit, and must be replayed on restart.
    """
    input_dir = tmp_path / "inbox"
    write_marker = versioned.write_text

    def commit_then_fail(*args):
        write_marker(*args)
        raise InterruptedError

    def run(job_factory, *table_names, combine=lambda stream: stream):
        def catch_up():
            job.catch_up(
                combine(*(load_stream(spark, input_dir, name) for name in table_names))
            )

        for batch_index in range(3):
            for name in table_names:
                table = pq.read_table(table_path(awkward_dir, name))
                (input_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
                row_indices = np.random.default_rng(5).permutation(len(table))[
                    batch_index::3
                ]
                pq.write_table(
                    table.take(row_indices),
                    input_dir / f"{name}.parquet" / f"{batch_index}.parquet",
                )
            job = job_factory(spark, str(tmp_path / "job"))
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(versioned, "write_text", commit_then_fail)
                    catch_up()
            else:
                catch_up()
        return job

    return run


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (FeatureStatistics, "ratings", streams_sql.FEATURE_STATISTICS),
        (CurrentRatings, "rating_updates", streams_sql.CURRENT_RATINGS),
        (AnimeScores, "rating_updates", streams_sql.CURRENT_ANIME_SCORES),
        (DailyTrending, "rating_updates", streams_sql.DAILY_TRENDING),
        (TypingSessions, "typed_queries", streams_sql.TYPING_SESSIONS),
    ],
    ids=["statistics", "current", "scores", "trending", "sessions"],
)
def test_incremental_result_matches_batch_sql(
    run_in_pieces, awkward_dir, job, table, sql
):
    assert_matches_sql(run_in_pieces(job, table).result(), sql, awkward_dir)


def test_each_line_is_loaded_or_quarantined_exactly_once(run_in_pieces, awkward_dir):
    job = run_in_pieces(FileLoader, "rating_lines")
    assert_matches_sql(job.result(), streams_sql.FILE_LINE_COUNTS, awkward_dir)
    assert_matches_sql(job.ratings.read(), raw_files_sql.TYPED_RECORDS, awkward_dir)
    assert_matches_sql(job.quarantine.read(), raw_files_sql.REJECTED_LINES, awkward_dir)


def test_requests_are_served_as_they_arrive(spark, run_in_pieces, awkward_dir):
    candidates_df = load(spark, awkward_dir, "scored_candidates")
    catalog_df = build_catalog(load(spark, awkward_dir, "ratings"))
    job = run_in_pieces(
        lambda *args: RequestServer(*args, candidates_df, catalog_df), "rec_requests"
    )
    assert_matches_sql(job.result(), streams_sql.SERVED_CANDIDATES, awkward_dir)


def test_candidates_may_arrive_before_or_after_their_request(
    run_in_pieces, awkward_dir
):
    job = run_in_pieces(
        UnansweredRequests, "rec_requests", "scored_candidates", combine=request_events
    )
    assert_matches_sql(job.result(), streams_sql.UNANSWERED_REQUESTS, awkward_dir)


def test_fold_in_reuses_initial_model_across_restarts(
    spark, run_in_pieces, awkward_dir
):
    ratings_df = load(spark, awkward_dir, "ratings")
    rating_snapshots = iter([ratings_df, ratings_df.limit(0), ratings_df.limit(0)])
    job = run_in_pieces(
        lambda *args: FoldInServer(*args, next(rating_snapshots)), "rec_requests"
    )
    assert_rows_equal(
        job.result(),
        collect_sorted_rows(streams.stream_fold_in_requests(spark, awkward_dir)),
        tolerance=0,
    )


def collect_factors(df):
    return {key: np.array(factors) for key, _, factors in collect_sorted_rows(df)}


def test_model_refresh_refits_changed_users_and_updates_all_recommendations(
    spark, awkward_dir, tmp_path
):
    job = ModelRefresher(spark, str(tmp_path), load(spark, awkward_dir, "ratings"))
    initial_factors = collect_factors(job.model().anime)
    recommendations = group_by_first_column(
        collect_sorted_rows(
            job.catch_up(load_stream(spark, awkward_dir, "rating_updates"))
        )
    )
    user_factors = collect_factors(job.model().users)
    anime_factors = collect_factors(job.model().anime)
    scores = group_by_first_column(fetch_sql_rows(CURRENT_SCORES_SQL, awkward_dir))
    assert recommendations.keys() == user_factors.keys() == scores.keys()
    assert 777 in user_factors and 888 in anime_factors.keys() - initial_factors.keys()

    changed_users = group_by_first_column(
        fetch_sql_rows("SELECT user_id FROM rating_updates", awkward_dir)
    )
    for user_id, vector in user_factors.items():
        if user_id in changed_users:
            training_pairs = [
                (initial_factors[anime_id], score)
                for anime_id, score in scores[user_id]
                if anime_id in initial_factors
            ]
            assert vector == pytest.approx(
                solve_nonnegative_ridge(*zip(*training_pairs)), abs=1e-4
            )
        assert_top_k_by_dot_product(recommendations[user_id], vector, anime_factors, 5)
    assert collect_factors(
        job.model(spark.range(777, 778).toDF("user_id")).users
    ).keys() == {777}


def test_micro_batches_clean_up_intermediate_checkpoints(spark, awkward_dir, tmp_path):
    initial_checkpoints = list_directory(spark, get_checkpoint_dir(spark))
    AnimeScores(spark, str(tmp_path)).catch_up(
        load_stream(spark, awkward_dir, "rating_updates")
    )
    assert list_directory(spark, get_checkpoint_dir(spark)) == initial_checkpoints


def test_model_refresh_refits_changed_anime_on_all_current_ratings(
    spark, run_in_pieces, awkward_dir
):
    ratings_df = load(spark, awkward_dir, "ratings")
    job = run_in_pieces(
        lambda *args: ModelRefresher(*args, ratings_df), "rating_updates"
    )
    assert_matches_sql(job.scores.read(), CURRENT_SCORES_SQL, awkward_dir)
    user_factors = collect_factors(job.model().users)
    anime_factors = collect_factors(job.model().anime)
    assert job.result().count() == 5 * len(user_factors)

    scores = fetch_sql_rows(CURRENT_SCORES_SQL, awkward_dir)
    raters_by_anime = group_by_first_column(
        (anime_id, user_factors[user_id], score) for user_id, anime_id, score in scores
    )
    changed_anime = group_by_first_column(
        fetch_sql_rows("SELECT anime_id FROM rating_updates", awkward_dir)
    )
    assert_rows_equal(
        job.model().anime.drop("factors"),
        [(anime_id, len(rows)) for anime_id, rows in raters_by_anime.items()],
    )
    for anime_id in raters_by_anime.keys() & changed_anime.keys():
        assert anime_factors[anime_id] == pytest.approx(
            solve_nonnegative_ridge(*zip(*raters_by_anime[anime_id])), abs=1e-4
        )
