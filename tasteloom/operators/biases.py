"""The baseline predictor: global mean score plus a user bias and an anime bias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from tasteloom.runtime import cached, choose_join_hint, checkpoint_to_parquet
from tasteloom.schemas import RATING_KEY_COLUMNS


def fit_biases(ratings: DataFrame, iterations: int = 10, damping: int = 5) -> DataFrame:
    """Fit user and anime biases relative to the global mean, each controlling for the other.

    Updates alternate between anime and users. Each bias is the mean residual of its ratings,
    regularized as if there were `damping` additional ratings with zero residual.

    Duplicate (user, anime) pairs are pre-aggregated and stay partitioned by user, so an iteration
    shuffles only one partial sum per anime and task.
    """
    global_mean = ratings.agg(avg("my_score")).first()[0]
    pairs = ratings.groupBy(*RATING_KEY_COLUMNS).agg(
        count("*").alias("n"), F.sum("my_score").alias("total")
    )

    def compute_biases(df: DataFrame, id_column: str) -> DataFrame:
        """Compute a bias per `id_column` from pairs that include the other side's `bias`."""
        residual_sum = F.sum(col("total") - col("n") * (col("bias") + lit(global_mean)))
        return df.groupBy(id_column).agg(
            F.sum("n").alias("n_ratings"),
            (residual_sum / (F.sum("n") + damping)).alias("bias"),
        )

    with cached(pairs.repartition("user_id")) as cached_pairs:
        anime_biases = checkpoint_to_parquet(
            compute_biases(cached_pairs.withColumn("bias", lit(0.0)), "anime_id")
        )
        apply_join_hint = choose_join_hint(anime_biases)

        def fit_user_biases() -> DataFrame:
            return compute_biases(
                cached_pairs.join(apply_join_hint(anime_biases), "anime_id"), "user_id"
            )

        for _ in range(iterations - 1):
            user_biases = fit_user_biases().hint("shuffle_hash")
            anime_biases = checkpoint_to_parquet(
                compute_biases(cached_pairs.join(user_biases, "user_id"), "anime_id")
            )
        user_biases = checkpoint_to_parquet(fit_user_biases())
    biases = user_biases.selectExpr("'user'", "*").union(
        anime_biases.selectExpr("'anime'", "*")
    )
    return biases.toDF("side", "entity_id", "n_ratings", "bias")
