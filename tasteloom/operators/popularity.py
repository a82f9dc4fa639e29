"""Popularity rankings and fallback recommendations that need no model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    size,
    stddev_samp,
    when,
)

from tasteloom.functions.genres import BLOCKED_GENRES, distinct_genres, is_blocked
from tasteloom.operators.interactions import has_ids, rated_pairs
from tasteloom.operators.ranking import number_rows, rank_descending, top_k
from tasteloom.runtime import (
    get_block_rows,
    broadcast_if_small,
    materialize,
    checkpoint_to_parquet,
)
from tasteloom.schemas import RATING_KEY_COLUMNS


def anime_statistics(listed_pairs: DataFrame) -> DataFrame:
    """Compute each anime's user count and mean score, and rank by each. Ties share a rank."""
    score = when(col("my_score") > 0, col("my_score"))
    statistics = listed_pairs.groupBy("anime_id").agg(
        count("*").alias("n_listed"),
        count(score).alias("n_rated"),
        avg(score).alias("mean_score"),
        stddev_samp(score).alias("stddev_score"),
    )
    ranked_by_score = rank_descending(
        materialize(statistics), "mean_score", "score_rank"
    )
    return rank_descending(ranked_by_score, "n_listed", "popularity_rank")


def damped_scores(pairs: DataFrame, damping: int = 10) -> DataFrame:
    """Compute each anime's Bayesian average, adding `damping` pseudo-ratings at the global mean."""
    totals = materialize(
        pairs.groupBy("anime_id").agg(
            count("*").alias("n_rated"), F.sum("my_score").alias("total")
        )
    )
    global_mean = totals.agg(F.sum("total") / F.sum("n_rated")).scalar()
    damped_score = (col("total") + damping * global_mean) / (col("n_rated") + damping)
    return totals.select("anime_id", "n_rated", damped_score.alias("damped_score"))


def top_anime_by_genre(
    pairs: DataFrame,
    catalog: DataFrame,
    k: int = 5,
    damping: int = 10,
    blocked_genres: Sequence[str] = BLOCKED_GENRES,
) -> DataFrame:
    """Return the top `k` anime per genre, ranked by `damped_scores`."""
    scored_anime = (
        damped_scores(pairs, damping)
        .join(catalog.where(~is_blocked(col("genre"), blocked_genres)), "anime_id")
        .withColumn("genre", explode(distinct_genres("genre")))
    )
    rankings = top_k(
        scored_anime, ["genre"], [F.round("damped_score", 9).desc(), "anime_id"], k
    )
    return rankings.select(
        "genre", "place", "anime_id", "title", "n_rated", "damped_score"
    )


def recommend_popular_unlisted(ratings: DataFrame, k: int = 5) -> DataFrame:
    """Recommend to each user the `k` most-rated anime that are not on their list.

    The ranking is processed one page at a time, which bounds the set collected per user. Only
    users who have listed nearly all of a page continue to the next.
    """
    rater_counts = (
        rated_pairs(ratings).groupBy("anime_id").agg(count("*").alias("n_raters"))
    )
    ranking = materialize(
        number_rows(
            materialize(rater_counts), [desc("n_raters"), "anime_id"], "position"
        )
    )
    positions = range(1, max(ranking.count(), 1) + 1)
    page_size = get_block_rows(ratings.sparkSession)
    ranking = broadcast_if_small(ranking)
    listed = (
        ratings.where(has_ids())
        .select(*RATING_KEY_COLUMNS)
        .join(ranking, "anime_id", "left")
    )

    recs = _fill_from_page(
        listed.withColumn("found", array()), positions[:page_size], k
    )
    is_full = size("found") == k
    while positions := positions[page_size:]:
        recs = checkpoint_to_parquet(recs)
        if recs.where(~is_full).isEmpty():
            break
        pending = listed.join(recs.where(~is_full), "user_id")
        recs = recs.where(is_full).union(
            _fill_from_page(pending, positions[:page_size], k)
        )

    exploded_recs = recs.select(
        "user_id", posexplode("found").alias("index", "position")
    )
    return exploded_recs.join(ranking, "position").select(
        "user_id", (col("index") + 1).alias("place"), "anime_id", "n_raters"
    )


def _fill_from_page(listed: DataFrame, page: range, k: int) -> DataFrame:
    """Fill each user's `found` array up to `k` with positions in `page` they have not listed."""
    position = col("position")
    listed_positions = collect_set(when(position.between(page[0], page[-1]), position))
    candidate_positions = sequence(
        lit(page[0]), least(page[0] + size(listed_positions) + k, lit(page[-1]))
    )
    selected_positions = F.slice(
        concat("before", array_except(candidate_positions, listed_positions)), 1, k
    )
    by_user = listed.withColumnRenamed("found", "before").groupBy("user_id", "before")
    return by_user.agg(selected_positions.alias("found")).drop("before")
