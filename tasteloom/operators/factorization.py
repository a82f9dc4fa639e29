"""Matrix factorization model that predicts scores as the dot product of user and anime factors.

It is fitted by alternating least squares over a `RatingMatrix` rather than by MLlib's ALS, which
supports only 32-bit ids and collects all ratings of an anime in one task.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    concat,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import ArrayType

from tasteloom.kernels import alternating
from tasteloom.kernels.alternating import FactorSettings
from tasteloom.kernels.arrays import to_lists
from tasteloom.kernels.blocks import AnimeVectors, Block
from tasteloom.operators.interactions import nested_samples
from tasteloom.operators.rating_matrix import VECTOR_SCHEMA, RatingMatrix
from tasteloom.runtime import broadcast_if_small, materialize_lookup_table, materialize
from tasteloom.schemas import BIGINT, FLOAT, TEXT, build_schema

FACTORS_TYPE = ArrayType(FLOAT)
FACTOR_TABLE_SCHEMA = build_schema(
    side=TEXT, entity_id=BIGINT, n_ratings=BIGINT, factors=FACTORS_TYPE
)
DEFAULT_SETTINGS = FactorSettings()


@dataclass(frozen=True)
class FactorModel:
    """Trained factor tables for `users` and `anime`, each with an id, `n_ratings` and `factors`."""

    users: DataFrame
    anime: DataFrame

    @classmethod
    def from_table(cls, table: DataFrame) -> "FactorModel":
        """Load a model from a table produced by `to_table`."""
        users, anime = (
            table.where(col("side") == side)
            .drop("side")
            .withColumnRenamed("entity_id", f"{side}_id")
            for side in ("user", "anime")
        )
        return cls(users, anime)

    def to_table(self) -> DataFrame:
        """Union the user and anime factors into one `FACTOR_TABLE_SCHEMA` table for storage."""
        users, anime = (
            df.select(lit(side), f"{side}_id", "n_ratings", "factors")
            for side, df in (("user", self.users), ("anime", self.anime))
        )
        return users.union(anime).toDF(*FACTOR_TABLE_SCHEMA.names)

    def n_factors(self) -> int:
        """Return the number of latent factors, or 1 for an empty model."""
        first_row = self.anime.first()
        return len(first_row.factors) if first_row else 1

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the unclipped `predicted` score, dropping pairs with an unknown user or anime."""
        n_factors = self.n_factors()
        user_factors = self.users.select("user_id", col("factors").alias("of_user"))
        anime_factors = materialize_lookup_table(
            self.anime.select("anime_id", col("factors").alias("of_anime"))
        )
        predicted = (
            dot(col("of_user"), col("of_anime"), n_factors)
            .cast("float")
            .alias("predicted")
        )
        return (
            pairs.join(user_factors, "user_id")
            .join(anime_factors, "anime_id")
            .select(*pairs.columns, predicted)
        )


@dataclass(frozen=True)
class AnimeFit:
    """The final anime `vectors` of a fit, from which the user factors can be solved."""

    vectors: DataFrame
    settings: FactorSettings

    @property
    def anime(self) -> DataFrame:
        """The anime factors in the `FactorModel.anime` schema."""
        return _from_vectors(self.vectors, self.settings)


def dot(left: Column, right: Column, size: int) -> Column:
    """Return the dot product of two arrays, unrolled so that it compiles to straight-line code."""
    return sum(left[index].cast("double") * right[index] for index in range(size))


def _training_matrix(
    rows: DataFrame, settings: FactorSettings, user_keys: Sequence[str]
) -> RatingMatrix:
    """Build the training matrix. Implicit models use deduplicated pairs with a score of 1."""
    return RatingMatrix(rows, user_keys, scored=not settings.confidence)


def fit_factors(
    rows: DataFrame,
    settings: FactorSettings = DEFAULT_SETTINGS,
    user_keys: Sequence[str] = ("user_id",),
) -> FactorModel:
    """Fit a model to `(user_id, anime_id, my_score)` rows in any order or partitioning."""
    with _training_matrix(rows, settings, user_keys) as matrix:
        return fit_matrix(matrix, settings)


def fit_samples(rows: DataFrame, percents: Sequence[int]) -> dict[int, FactorModel]:
    """Fit a default model to the `sample_rows` sample for each percentage, in one joint fit.

    Every sample gets its own copy of each user and anime, which keeps the models independent.
    """
    anime_copies = materialize(
        rows.select("anime_id")
        .distinct()
        .withColumn("sample_percent", explode(lit(sorted({*percents}))))
        .withColumn("copy_id", monotonically_increasing_id())
    )
    sampled = nested_samples(rows, percents)
    sampled = sampled.join(
        broadcast_if_small(anime_copies), ["sample_percent", "anime_id"]
    )
    joint_model = fit_factors(
        sampled.withColumn("anime_id", col("copy_id")),
        user_keys=["sample_percent", "user_id"],
    )
    anime = anime_copies.join(
        joint_model.anime.withColumnRenamed("anime_id", "copy_id"), "copy_id"
    )
    factor_tables = joint_model.users, materialize(anime.drop("copy_id"))

    def extract_model(percent: int) -> FactorModel:
        in_sample = col("sample_percent") == percent
        return FactorModel(
            *(df.where(in_sample).drop("sample_percent") for df in factor_tables)
        )

    return {percent: extract_model(percent) for percent in percents}


def fit_matrix(
    matrix: RatingMatrix,
    settings: FactorSettings = DEFAULT_SETTINGS,
    start: FactorModel | None = None,
) -> FactorModel:
    """Run ALS, optionally warm-starting from `start`, an explicit model of the same matrix."""
    fit = fit_anime(matrix, settings, start and start.anime)
    return FactorModel(
        materialize(_fit_users(matrix, fit.vectors, settings)), fit.anime
    )


def fit_anime(
    matrix: RatingMatrix, settings: FactorSettings, start: DataFrame | None = None
) -> AnimeFit:
    """Fit the anime vectors by ALS, optionally warm-starting from the anime factors in `start`."""
    vectors = None if start is None else _to_vectors(start)
    for _ in range(settings.iterations):
        vectors = _run_als_iteration(matrix, vectors, settings)
    return AnimeFit(materialize(vectors), settings)


def solve_users_for_fits(matrix: RatingMatrix, fits: Sequence[AnimeFit]) -> DataFrame:
    """Solve the user factors for all explicit fits in one pass, as `of_user_<n>` for the n-th fit.

    `explained_<n>` is the user's sum of squared scores minus their sum of squared errors in fit n.
    """
    all_settings = [fit.settings for fit in fits]
    end_offsets = np.cumsum([1 + settings.n_factors for settings in all_settings])

    def solve_block(block: Block, joint_vectors: AnimeVectors | None) -> dict:
        columns = {}
        vectors_by_fit = np.hsplit(
            joint_vectors.for_ids(block.anime_ids), end_offsets[:-1]
        )
        for n, (vectors, settings) in enumerate(zip(vectors_by_fit, all_settings)):
            users = alternating.solve_users(
                block, AnimeVectors(block.anime_ids, vectors), settings
            )
            users = users.astype(np.float32)
            anime = vectors[:, 1:].astype(np.float32)
            columns[f"of_user_{n}"] = to_lists(users)
            columns[f"explained_{n}"] = alternating.explained_sum_of_squares(
                block.by_user, users, anime
            )
        return columns

    vector_cols = [f"vector_{n}" for n in range(len(fits))]
    vector_tables = (
        fit.vectors.toDF("anime_id", name) for fit, name in zip(fits, vector_cols)
    )
    joined = reduce(partial(DataFrame.join, on="anime_id"), vector_tables)
    joined = joined.select("anime_id", concat(*vector_cols).alias("vector"))
    schema = ", ".join(
        f"of_user_{n} array<float>, explained_{n} double" for n in range(len(fits))
    )
    return matrix.per_user(solve_block, schema, joined, int(end_offsets[-1]))


def fold_in_users(
    rows: DataFrame, anime: DataFrame, settings: FactorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Solve user factors for `rows` from an explicit model's `anime`, ignoring unknown anime."""
    trained_ids = materialize_lookup_table(anime.select("anime_id"))
    matched_rows = materialize(rows.join(trained_ids, "anime_id", "left_semi"))
    return _fit_users(
        RatingMatrix(matched_rows),
        _get_vectors_for_ratings(matched_rows, anime),
        settings,
    )


def build_anime_equations(
    terms: DataFrame, settings: FactorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate each anime's normal equations into a `vector` of sums for `solve_anime`.

    Each term holds a rating's `anime_id` and `my_score`, its user's `factors`, and a `weight`. The
    vectors are additive, so a weight of -1 retracts a previously counted term.
    """
    n_factors = settings.n_factors
    variables = [
        *(f"double(factors[{index}])" for index in range(n_factors)),
        "my_score",
    ]
    sums = (
        f"sum(weight * {variables[i]} * {variables[j]})"
        for i, j in zip(*alternating.triangle_indices(n_factors))
    )
    return terms.groupBy("anime_id").agg(
        expr(f"array(sum(weight), {', '.join(sums)}) AS vector")
    )


def solve_anime(
    equations: DataFrame, settings: FactorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Solve the output of `build_anime_equations` for factors, skipping anime with no ratings."""
    return _from_vectors(_solve_equations(equations, settings), settings)


def _solve_equations(
    equations: DataFrame,
    settings: FactorSettings,
    global_sums: list[float] | None = None,
) -> DataFrame:
    def solve_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = AnimeVectors.from_rows(pa.table(batch))
            yield alternating.solve_anime(sums, settings, global_sums).to_rows()

    return equations.where(col("vector")[0] > 0).mapInArrow(
        solve_batches, VECTOR_SCHEMA
    )


def _run_als_iteration(
    matrix: RatingMatrix, vectors: DataFrame | None, settings: FactorSettings
) -> DataFrame:
    """Solve the user factors from the anime vectors, then update the anime vectors from them."""
    build_equations = partial(alternating.anime_equations, settings=settings)
    n_sums = 1 + len(alternating.triangle_indices(settings.n_factors)[0])
    equations = matrix.per_anime(
        build_equations, n_sums, vectors, 1 + settings.n_factors
    )
    if not settings.confidence:
        return _solve_equations(equations, settings)
    equations = materialize(equations)
    global_row = equations.where(isnull("anime_id")).first()
    return _solve_equations(equations, settings, global_row and global_row.vector)


def _fit_users(
    matrix: RatingMatrix, vectors: DataFrame, settings: FactorSettings
) -> DataFrame:
    def solve_block(block: Block, anime: AnimeVectors | None) -> dict:
        return {
            "n_ratings": alternating.rating_counts(block.by_user).astype(np.int64),
            "factors": to_lists(
                alternating.solve_users(block, anime, settings).astype(np.float32)
            ),
        }

    schema = "n_ratings bigint, factors array<float>"
    return matrix.per_user(solve_block, schema, vectors, 1 + settings.n_factors)


def _get_vectors_for_ratings(rows: DataFrame, anime: DataFrame) -> DataFrame:
    return _to_vectors(
        anime.join(rows.select("anime_id").distinct(), "anime_id", "left_semi")
    )


def _to_vectors(anime: DataFrame) -> DataFrame:
    vector = array_prepend(
        col("factors").cast("array<double>"), col("n_ratings").cast("double")
    )
    return anime.select("anime_id", vector.alias("vector"))


def _from_vectors(vectors: DataFrame, settings: FactorSettings) -> DataFrame:
    return vectors.dropna(subset=["anime_id"]).select(
        "anime_id",
        F.round(col("vector")[0]).cast("bigint").alias("n_ratings"),
        F.slice("vector", 2, settings.n_factors).cast(FACTORS_TYPE).alias("factors"),
    )
