"""Random walk with restart on the bipartite user-anime rating graph.

Edges stay partitioned by user. Each iteration joins the anime probability masses to the edges,
aggregates per user within each partition, and shuffles only one partial sum per anime and task.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline

from tasteloom.operators.catalog import explode_distinct_genres, index_genres
from tasteloom.operators.ranking import top_k
from tasteloom.runtime import (
    cached,
    choose_join_hint,
    materialize,
    checkpoint_to_parquet,
)
from tasteloom.schemas import RATING_KEY_COLUMNS


@dataclass(frozen=True)
class RandomWalkSettings:
    """Iteration count and per-step restart probability for a random walk.

    Genres are processed in batches of `genres_at_once`, with one column per genre.
    """

    iterations: int = 10
    restart: float = 0.15
    genres_at_once: int = 48


DEFAULT_SETTINGS = RandomWalkSettings()


def rank_anime_by_random_walk(
    ratings: DataFrame,
    catalog: DataFrame,
    k: int = 50,
    settings: RandomWalkSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the top `k` anime per genre by probability mass in a walk seeded from that genre."""
    with cached(
        ratings.select(*RATING_KEY_COLUMNS).distinct().repartition("user_id")
    ) as edges:
        anime_degrees = materialize(
            edges.groupBy("anime_id").agg(count("*").alias("n_users"))
        )
        rated_anime_genres = explode_distinct_genres(catalog).join(
            anime_degrees, "anime_id", "left_semi"
        )
        genre_members, n_genres = index_genres(rated_anime_genres)
        genres = genre_members.groupBy("genre", "genre_no").agg(
            (1 / count("*")).alias("start")
        )
        genres = materialize(genres)
        seed_weights = anime_degrees.join(
            genre_members.drop("genre_no").join(genres, "genre"), "anime_id", "left"
        )
        genre_batches = batched(range(n_genres), settings.genres_at_once)
        masses = reduce(
            DataFrame.union,
            (
                _run_random_walk(edges, seed_weights, genre_indices, settings)
                for genre_indices in genre_batches
            ),
            seed_weights.select(
                "anime_id", "genre_no", col("start").alias("mass")
            ).limit(0),
        )

    order_by = [F.round("mass", 10).desc(), "anime_id"]
    top_anime = top_k(masses.where(col("mass") > 0), ["genre_no"], order_by, k)
    return top_anime.join(genres, "genre_no").select(
        "genre", "place", "anime_id", "mass"
    )


def _run_random_walk(
    edges: DataFrame,
    seed_weights: DataFrame,
    genre_indices: tuple[int, ...],
    settings: RandomWalkSettings,
) -> DataFrame:
    """Return the final probability mass per anime and genre for one batch of genres."""
    column_indices = range(len(genre_indices))

    def build_mass_columns(template: str) -> list:
        return [expr(template.format(i)).alias(f"mass{i}") for i in column_indices]

    seed_exprs = (
        expr(f"max(if(genre_no = {genre_index}, start, 0))")
        for genre_index in genre_indices
    )
    anime = checkpoint_to_parquet(
        seed_weights.groupBy("anime_id", "n_users").agg(
            array(*seed_exprs).alias("start")
        )
    )
    masses = anime.select("anime_id", "n_users", *build_mass_columns("start[{0}]"))
    apply_join_hint = choose_join_hint(anime)
    user_aggs = build_mass_columns("sum(mass{0} / n_users) / count(*)")
    anime_aggs = build_mass_columns("sum(mass{0})")
    restart_exprs = build_mass_columns(
        f"(1 - {settings.restart}D) * mass{{0}} + {settings.restart}D * start[{{0}}]"
    )
    for _ in range(settings.iterations):
        user_contributions = (
            edges.join(apply_join_hint(masses), "anime_id")
            .groupBy("user_id")
            .agg(*user_aggs)
        )
        incoming_masses = (
            edges.join(user_contributions.hint("shuffle_hash"), "user_id")
            .groupBy("anime_id")
            .agg(*anime_aggs)
        )
        masses_with_seeds = incoming_masses.join(apply_join_hint(anime), "anime_id")
        masses = checkpoint_to_parquet(
            masses_with_seeds.select("anime_id", "n_users", *restart_exprs)
        )
    mass_structs = (
        expr(f"struct({genre_indices[i]} AS genre_no, mass{i} AS mass)")
        for i in column_indices
    )
    return masses.select("anime_id", inline(array(*mass_structs)))
