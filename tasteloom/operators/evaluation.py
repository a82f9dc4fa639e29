"""Evaluate the rating model on scores that users submitted after it was trained."""

import math
from collections.abc import Sequence
from functools import partial, reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    log2,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from tasteloom.kernels.alternating import FactorSettings
from tasteloom.operators.factorization import (
    AnimeFit,
    FactorModel,
    dot,
    fit_anime,
    fit_samples,
    solve_users_for_fits,
)
from tasteloom.operators.interactions import is_rated
from tasteloom.operators.profiling import aggregate_to_rows
from tasteloom.operators.rating_matrix import RatingMatrix
from tasteloom.operators.recommending import RECOMMENDED, recommend
from tasteloom.runtime import run_concurrently, materialize_lookup_table, materialize
from tasteloom.schemas import RATING_KEY_COLUMNS


def build_test_set(updates: DataFrame, train_df: DataFrame) -> DataFrame:
    """Select new ratings whose user and anime both appear in `train_df`, but not as a pair."""
    new_ratings = (
        updates.where(is_rated() & ~col("removed"))
        .select("update_id", *RATING_KEY_COLUMNS, "my_score")
        .distinct()
    )
    return (
        new_ratings.join(
            materialize_lookup_table(train_df.select("anime_id").distinct()),
            "anime_id",
            "left_semi",
        )
        .join(train_df.select("user_id").distinct(), "user_id", "left_semi")
        .join(
            train_df.select(*RATING_KEY_COLUMNS).distinct(),
            list(RATING_KEY_COLUMNS),
            "left_anti",
        )
        .select(new_ratings.columns)
    )


def compare_models(
    old_model: FactorModel, new_model: FactorModel, test_df: DataFrame
) -> DataFrame:
    """Return both predictions and the user's `n_ratings` for test rows both models can predict."""
    predictions = new_model.predict(
        old_model.predict(test_df).withColumnRenamed("predicted", "old_predicted")
    )
    return predictions.join(
        new_model.users.select("user_id", "n_ratings"), "user_id"
    ).select(
        *test_df.columns,
        "n_ratings",
        "old_predicted",
        col("predicted").alias("new_predicted"),
    )


def mean_score(train_df: DataFrame) -> Column:
    """Return the mean training score as a constant baseline prediction."""
    return lit(train_df.agg(avg("my_score")).first()[0]).cast("double")


def _rmse(prediction: Column) -> Column:
    return sqrt(avg(F.pow(prediction - col("my_score"), 2)))


def compare_settings(
    train_df: DataFrame,
    test_df: DataFrame,
    factor_counts: Sequence[int] = (5, 10),
    iteration_counts: Sequence[int] = (3, 10),
    penalty_percents: Sequence[int] = (10, 30),
) -> DataFrame:
    """Grid search the hyperparameters, reporting each RMSE and flagging the best on `test_df`.

    Training errors are summed within the matrix blocks, in the same pass that solves the user
    factors of all models. Only the test set is joined to the factors. Its duplicate pairs are
    pre-aggregated to a count, mean and variance, so even the most active user has at most one row
    per anime.
    """

    def weighted_rmse(prediction: Column) -> Column:
        pair_mse = F.pow(prediction - col("mean"), 2) + col("variance")
        return sqrt(F.sum(col("n") * pair_mse) / F.sum("n"))

    with RatingMatrix(train_df) as matrix:
        fits = _fit_grid(matrix, factor_counts, iteration_counts, penalty_percents)
        user_factors = materialize(solve_users_for_fits(matrix, list(fits.values())))
    anime_factors = _join_factor_tables([fit.anime for fit in fits.values()], "anime")
    scores = (
        test_df.groupBy(*RATING_KEY_COLUMNS)
        .agg(count("*"), avg("my_score"), var_pop("my_score"))
        .toDF(*RATING_KEY_COLUMNS, "n", "mean", "variance")
        .join(user_factors, "user_id")
        .join(materialize_lookup_table(anime_factors), "anime_id")
    )
    train_errors = _training_errors(train_df, user_factors, len(fits))
    baseline, report_rows = mean_score(train_df), []
    for index, (n_factors, iterations, penalty_percent) in enumerate(fits):
        prediction_column = f"predicted_{index}"
        factor_columns = (col(f"of_user_{index}"), col(f"of_anime_{index}"))
        scores = scores.withColumn(
            prediction_column, dot(*factor_columns, n_factors).cast("float")
        )
        report_rows.append(
            {
                "n_factors": n_factors,
                "n_rounds": iterations,
                "penalty_percent": penalty_percent,
                "n_test": coalesce(F.sum("n"), lit(0)),
                "train_rmse": train_errors[index],
                "test_rmse": weighted_rmse(col(prediction_column)),
                "baseline_rmse": weighted_rmse(baseline),
            }
        )
    report = materialize(aggregate_to_rows(scores, report_rows))
    sort_key = struct("test_rmse", "n_factors", "n_rounds", "penalty_percent")
    is_best = (col("n_test") > 0) & (sort_key == report.agg(F.min(sort_key)).scalar())
    return report.withColumn("is_best", is_best)


def _training_errors(
    train_df: DataFrame, user_factors: DataFrame, n_fits: int
) -> list[Column]:
    """Compute each fit's RMSE on `train_df` from the output of `solve_users_for_fits`."""
    n_rows, sum_of_squares = train_df.agg(
        count("*"), F.sum(F.pow("my_score", 2))
    ).first()
    explained_sums = user_factors.agg(
        *(F.sum(f"explained_{index}") for index in range(n_fits))
    ).first()
    errors = (
        math.sqrt(max(sum_of_squares - explained, 0) / n_rows) if n_rows else None
        for explained in explained_sums
    )
    return [lit(error).cast("double") for error in errors]


def _join_factor_tables(tables: Sequence[DataFrame], side: str) -> DataFrame:
    """Join factor tables on user or anime id, aliasing the nth table's factors `of_<side>_<n>`."""
    join_key = f"{side}_id"
    aliased_tables = (
        table.select(join_key, col("factors").alias(f"of_{side}_{index}"))
        for index, table in enumerate(tables)
    )
    return reduce(partial(DataFrame.join, on=join_key), aliased_tables)


def _fit_grid(
    matrix: RatingMatrix,
    factor_counts: Sequence[int],
    iteration_counts: Sequence[int],
    penalty_percents: Sequence[int],
) -> dict[tuple[int, int, int], AnimeFit]:
    """Fit all combinations on one cached matrix, warm-starting longer fits from shorter ones."""

    def fit_incrementally(n_factors: int, penalty_percent: int) -> dict:
        fits, fit, completed_iterations = {}, None, 0
        for iterations in sorted(iteration_counts):
            settings = FactorSettings(
                n_factors, iterations - completed_iterations, penalty_percent / 100
            )
            fit = fit_anime(matrix, settings, start=fit and fit.anime)
            completed_iterations = iterations
            fits[n_factors, iterations, penalty_percent] = fit
        return fits

    fit_jobs = [
        partial(fit_incrementally, *params)
        for params in product(factor_counts, penalty_percents)
    ]
    return reduce(or_, run_concurrently(matrix.spark, *fit_jobs))


def compare_samples(
    train_df: DataFrame, test_df: DataFrame, sample_percents: Sequence[int]
) -> DataFrame:
    """Report prediction coverage and RMSE on `test_df` for each training sample percentage."""
    test_df = materialize(test_df)
    n_test_rows = test_df.count()

    def evaluate_sample(percent: int, model: FactorModel) -> DataFrame:
        return model.predict(test_df).agg(
            lit(percent).alias("sample_percent"),
            count("*").alias("n_predicted"),
            try_divide(count("*"), lit(n_test_rows)).alias("coverage"),
            _rmse(col("predicted")).alias("test_rmse"),
        )

    eval_jobs = (
        partial(evaluate_sample, *sample_fit)
        for sample_fit in fit_samples(train_df, sample_percents).items()
    )
    return reduce(DataFrame.union, run_concurrently(train_df.sparkSession, *eval_jobs))


def evaluate_ranking(
    model: FactorModel, train_df: DataFrame, test_df: DataFrame, k: int = RECOMMENDED
) -> DataFrame:
    """Return the top `k` unrated anime, hit count and NDCG for each test user."""
    relevant_pairs = materialize(test_df.select(*RATING_KEY_COLUMNS).distinct())
    test_users = relevant_pairs.groupBy("user_id").agg(count("*").alias("n_relevant"))
    user_factors = model.users.join(test_users, "user_id", "left_semi")
    recommendations = recommend(
        FactorModel(user_factors, model.anime), k, train_df.select(*RATING_KEY_COLUMNS)
    )

    ranked_ids = sort_array(collect_list(struct("rec_rank", "anime_id")))["anime_id"]
    discounted_gain = when(col("hit"), 1 / log2(col("rec_rank") + 1)).otherwise(0.0)
    user_metrics = (
        recommendations.join(
            relevant_pairs.withColumn("hit", lit(True)),
            list(RATING_KEY_COLUMNS),
            "left",
        )
        .groupBy("user_id")
        .agg(
            array_join(ranked_ids.cast("array<string>"), ",").alias("anime_ids"),
            count("hit").cast("int").alias("n_hits"),
            F.sum(discounted_gain).alias("gain"),
        )
    )
    ideal_dcg = sum(
        (col("n_relevant") >= rank).cast("int") / math.log2(rank + 1)
        for rank in range(1, k + 1)
    )
    return test_users.join(user_metrics, "user_id").select(
        "user_id",
        "n_relevant",
        "anime_ids",
        "n_hits",
        (col("gain") / ideal_dcg).alias("ndcg"),
    )
