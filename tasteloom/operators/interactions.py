"""Extract and sample user-anime ratings from the wide export, and apply the change feed."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    conv,
    inline,
    lit,
    md5,
    struct,
    substring,
    unix_micros,
    when,
)

from tasteloom.schemas import RATING_KEY_COLUMNS

SAMPLE_SEED = 42
N_SAMPLE_BUCKETS = 16**4


def has_ids() -> Column:
    """Return whether both `user_id` and `anime_id` are non-null."""
    return col("user_id").isNotNull() & col("anime_id").isNotNull()


def is_rated() -> Column:
    """Return whether a row is a valid rating. A score of 0 means listed but not rated."""
    return has_ids() & (col("my_score") > 0)


def rated_rows(ratings: DataFrame) -> DataFrame:
    """Return `(user_id, anime_id, my_score)` for every valid rating, including duplicates."""
    return ratings.where(is_rated()).select(*RATING_KEY_COLUMNS, "my_score")


def listed_pairs(ratings: DataFrame) -> DataFrame:
    """Deduplicate listed user-anime pairs, rated or not, keeping the highest score."""
    return (
        ratings.where(has_ids())
        .groupBy(*RATING_KEY_COLUMNS)
        .agg(F.max("my_score").alias("my_score"))
    )


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Deduplicate rated user-anime pairs, keeping the highest score."""
    return listed_pairs(rated_rows(ratings))


def sample_rows(
    df: DataFrame,
    fraction: float,
    keys: Sequence[str] = RATING_KEY_COLUMNS,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Sample rows whose key hash (the first four MD5 hex digits) is in the lowest `fraction`.

    Unlike `DataFrame.sample`, this is deterministic across repartitioning and task retries, and a
    larger sample contains every smaller one.
    """
    threshold = _sample_threshold(fraction)
    return (
        df
        if threshold == N_SAMPLE_BUCKETS
        else df.where(_sample_bucket(keys, seed) < threshold)
    )


def nested_samples(df: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Compute `sample_rows` for each distinct `sample_percent` in one pass, hashing rows once."""
    thresholds = (
        struct(lit(percent), lit(_sample_threshold(percent / 100)))
        for percent in {*percents}
    )
    return (
        df.withColumn("_draw", _sample_bucket(RATING_KEY_COLUMNS, SAMPLE_SEED))
        .select("*", inline(array(*thresholds)).alias("sample_percent", "_cut"))
        .where("_draw < _cut")
        .drop("_draw", "_cut")
    )


def _sample_bucket(keys: Sequence[str], seed: int) -> Column:
    hash_prefix = substring(md5(concat_ws(":", lit(seed), *keys)), 1, 4)
    return conv(hash_prefix, 16, 10).cast("int")


def _sample_threshold(fraction: float) -> int:
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"the sample fraction must lie between 0 and 1, not {fraction}"
        )
    return round(fraction * N_SAMPLE_BUCKETS)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return each pair's latest update by `updated_at`, breaking ties by the highest `update_id`.

    A max aggregate is unaffected by duplicate or out-of-order delivery, and works on both
    streaming and batch input.
    """
    latest = F.max(struct("updated_at", "update_id", "my_score", "removed"))
    return (
        updates.where(has_ids())
        .groupBy(*RATING_KEY_COLUMNS)
        .agg(latest.alias("latest"))
        .select(*RATING_KEY_COLUMNS, "latest.*")
    )


def split_updates_by_time(
    updates: DataFrame, lookback: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Split updates into those at least `lookback` older than the latest, and more recent ones."""
    updates = updates.where(has_ids())
    event_time = unix_micros("updated_at")
    age = lit(updates.agg(F.max(event_time)).first()[0]) - event_time
    is_recent = coalesce(age < lookback // timedelta.resolution, lit(False))
    return updates.where(~is_recent), updates.where(is_recent)


def apply_rating_updates(ratings: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest updates into `rated_rows` output, dropping removed or unrated pairs."""
    latest_updates = get_latest_updates(updates)
    unchanged = ratings.join(latest_updates, list(RATING_KEY_COLUMNS), "left_anti")
    return unchanged.unionByName(rated_rows(latest_updates.where(~col("removed"))))


def build_initial_lists(ratings: DataFrame) -> DataFrame:
    """Convert the exported pairs to the schema that `apply_updates` maintains."""
    return listed_pairs(ratings).withColumns(
        {
            "origin": lit("kept"),
            "updated_at": lit(None).cast("timestamp"),
            "update_id": lit(None).cast("bigint"),
            "removed": lit(False),
        }
    )


def apply_updates(user_lists: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge a change feed into the user lists idempotently.

    A deleted pair is kept as a tombstone, flagged `removed`, so an older update cannot restore it.
    """
    update = struct("updated_at", "update_id", "my_score", "removed").alias("update")
    merged = user_lists.join(
        get_latest_updates(updates).select(*RATING_KEY_COLUMNS, update),
        list(RATING_KEY_COLUMNS),
        "full",
    )
    is_newer = struct("update.updated_at", "update.update_id") > struct(
        "updated_at", "update_id"
    )
    was_exported = col("origin").isin("kept", "updated")
    changes = {
        name: col("update")[name] for name in merged.schema["update"].dataType.names
    }
    changes["origin"] = when(was_exported, "updated").otherwise("inserted")
    return merged.withColumns(
        {
            name: when(is_newer, value).otherwise(col(name))
            for name, value in changes.items()
        }
    ).drop("update")
