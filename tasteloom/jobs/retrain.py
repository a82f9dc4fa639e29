"""Retrain the rating model, and promote it only if it predicts the latest scores better."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from tasteloom.jobs.reports import write_report
from tasteloom.operators.evaluation import compare_models, build_test_set
from tasteloom.operators.factorization import (
    FACTOR_TABLE_SCHEMA,
    FactorModel,
    fit_factors,
)
from tasteloom.operators.interactions import (
    rated_rows,
    split_updates_by_time,
    apply_rating_updates,
)
from tasteloom.runtime import run_concurrently, checkpoint_to_parquet
from tasteloom.schemas import BIGINT, INT, RATING_UPDATES_SCHEMA, build_schema
from tasteloom.sources.folders import validate_no_path_overlap
from tasteloom.sources.tables import read_table
from tasteloom.sources.versioned import VersionedTable

SCORES_SCHEMA = build_schema(user_id=BIGINT, anime_id=BIGINT, my_score=INT)
HOLDOUT_PERIOD = timedelta(weeks=1)


def retrain(
    spark: SparkSession,
    ratings: str,
    updates: str,
    folder: str,
    held_out: timedelta = HOLDOUT_PERIOD,
) -> DataFrame:
    """Train a challenger model on updated ratings and evaluate it against the baseline.

    The baseline is trained on the ratings export. The challenger also uses the update feed, except
    for the holdout period (by default the last week), on which both models are evaluated.

    The baseline is saved as the active model unless the folder already has one. The challenger is
    promoted atomically, and only if its mean squared error is strictly lower. Returns both
    predictions for each test score, and writes the errors and the decision to `report.json`.
    """
    validate_no_path_overlap(spark, [ratings, updates], [folder])
    base_df = rated_rows(read_table(spark, ratings, SCORES_SCHEMA))
    train_updates_df, holdout_df = split_updates_by_time(
        read_table(spark, updates, RATING_UPDATES_SCHEMA), held_out
    )
    updated_df = checkpoint_to_parquet(apply_rating_updates(base_df, train_updates_df))
    baseline, challenger = run_concurrently(
        spark, partial(fit_factors, base_df), partial(fit_factors, updated_df)
    )
    model_table = _get_model_table(spark, folder)
    model_table.replace(baseline.to_table(), 0)

    predictions_df = checkpoint_to_parquet(
        compare_models(
            baseline, challenger, build_test_set(holdout_df, base_df.union(updated_df))
        )
    )
    mse_exprs = (
        expr(f"avg(pow(double({prefix}_predicted) - my_score, 2))")
        for prefix in ("old", "new")
    )
    n_tests, baseline_mse, challenger_mse = predictions_df.agg(
        count("*"), *mse_exprs
    ).first()
    promoted = n_tests > 0 and challenger_mse < baseline_mse
    if promoted:
        model_table.replace(challenger.to_table(), model_table.next_version())
    write_report(
        spark,
        f"{folder}/report.json",
        n_tests=n_tests,
        old_mean_squared_error=baseline_mse,
        new_mean_squared_error=challenger_mse,
        promoted=promoted,
    )
    return predictions_df.withColumn("promoted", lit(promoted))


def load_active_model(spark: SparkSession, folder: str) -> FactorModel:
    """Load the model most recently activated by `retrain`."""
    return FactorModel.from_table(_get_model_table(spark, folder).read())


def _get_model_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/model", FACTOR_TABLE_SCHEMA)
