"""Incremental updates to the rating model between full retraining runs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, zip_with

from tasteloom.operators.factorization import (
    FactorModel,
    build_anime_equations,
    fit_factors,
    fold_in_users,
    solve_anime,
)
from tasteloom.operators.interactions import get_latest_updates, rated_pairs, rated_rows
from tasteloom.operators.rating_matrix import VECTOR_SCHEMA
from tasteloom.operators.recommending import recommend
from tasteloom.runtime import run_concurrently, materialize, checkpoint_to_parquet
from tasteloom.schemas import RATING_KEY_COLUMNS
from tasteloom.streaming.base import StreamJob

FACTORS_SCHEMA = "n_ratings bigint, factors array<float>"


class ModelRefresher(StreamJob):
    """Keeps latent factors and each user's top five recommendations current as scores change.

    The model is trained once, on the export's highest score per user-anime pair. Each batch then
    runs one training iteration restricted to the changed data. Users in the batch are refitted
    from all their ratings. Their anime are refitted from stored normal equations summed over all
    raters, after replacing these users' old terms with their new ones.

    A change to an anime's factors can affect any user's top five. Recommendations are therefore
    computed on read from the current factors, so they are never stale and a batch's cost depends
    only on what it changes.
    """

    def __init__(self, spark: SparkSession, folder: str, ratings: DataFrame):
        super().__init__(spark, folder)
        self.scores = self.table(
            "scores",
            "user_id bigint, anime_id bigint, my_score int",
            RATING_KEY_COLUMNS,
        )
        self.users = self.table(
            "user_factors", f"user_id bigint, {FACTORS_SCHEMA}", ["user_id"]
        )
        self.anime = self.table(
            "anime_factors", f"anime_id bigint, {FACTORS_SCHEMA}", ["anime_id"]
        )
        self.equations = self.table("anime_equations", VECTOR_SCHEMA, ["anime_id"])
        if not self.anime.has_version(0):
            self._train(ratings)

    def changes(self, stream: DataFrame) -> DataFrame:
        return get_latest_updates(stream)

    def store(self, batch: DataFrame, version: int) -> None:
        score_upserts = rated_rows(batch.where(~col("removed")))
        old_scores = checkpoint_to_parquet(
            self.scores.lookup(batch.select("user_id"), before=version)
        )
        new_scores = checkpoint_to_parquet(
            old_scores.join(batch, list(RATING_KEY_COLUMNS), "left_anti").unionByName(
                score_upserts
            )
        )
        user_factors = materialize(
            fold_in_users(new_scores, self.anime.read(before=version))
        )

        old_terms = _build_weighted_terms(
            old_scores, self.users.lookup(batch, before=version), -1
        )
        deltas = materialize(
            build_anime_equations(
                old_terms.union(_build_weighted_terms(new_scores, user_factors, +1))
            )
        )
        equations = materialize(
            _apply_vector_deltas(self.equations.lookup(deltas, before=version), deltas)
        )
        run_concurrently(
            self.spark,
            partial(self.scores.upsert, score_upserts, version, clear=batch),
            partial(self.users.upsert, user_factors, version, clear=batch),
            partial(self.equations.upsert, equations, version),
        )
        self.anime.upsert(solve_anime(equations), version, clear=equations)

    def result(self) -> DataFrame:
        return recommend(self.model())

    def model(self, users: DataFrame | None = None) -> FactorModel:
        """Return the model as of the last complete batch, optionally limited to `users`."""
        next_version = self.anime.next_version()
        user_factors = (
            self.users.read(next_version)
            if users is None
            else self.users.lookup(users, next_version)
        )
        return FactorModel(user_factors, self.anime.read(next_version))

    def _train(self, ratings: DataFrame) -> None:
        self.scores.replace(rated_pairs(ratings), 0)
        scores = self.scores.read()
        model = fit_factors(scores)
        run_concurrently(
            self.spark,
            partial(self.users.replace, model.users, 0),
            partial(
                self.equations.replace,
                build_anime_equations(_build_weighted_terms(scores, model.users, +1)),
                0,
            ),
        )
        self.anime.replace(model.anime, 0)


def _build_weighted_terms(
    scores: DataFrame, user_factors: DataFrame, weight: int
) -> DataFrame:
    with_factors = scores.join(user_factors, "user_id")
    return with_factors.select(
        "anime_id", "my_score", "factors", lit(weight).alias("weight")
    )


def _apply_vector_deltas(stored_vectors: DataFrame, deltas: DataFrame) -> DataFrame:
    updated_vector = coalesce(
        zip_with("stored", "vector", lambda old, delta: old + delta), "vector"
    )
    joined = deltas.join(
        stored_vectors.withColumnRenamed("vector", "stored"), "anime_id", "left"
    )
    return joined.select("anime_id", updated_vector.alias("vector"))
