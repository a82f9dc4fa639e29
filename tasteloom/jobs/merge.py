"""Merge changes into versioned tables atomically and idempotently.

Each table starts at version 0, a copy of its source. A merge writes the next version or a
caller-specified one, such as a day number. Rerunning a committed version is a no-op, and merging
the same changes into a later version has no further effect.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tasteloom.operators.interactions import apply_updates, build_initial_lists
from tasteloom.schemas import RATING_KEY_COLUMNS, SAVED_RECOMMENDATIONS_SCHEMA
from tasteloom.sources.versioned import VersionedTable


def merge_updates(
    ratings_df: DataFrame, updates_df: DataFrame, path: str, version: int | None = None
) -> DataFrame:
    """Apply a change feed of inserts, updates and deletes to the user lists, and return them."""
    base_df = build_initial_lists(ratings_df)
    table = VersionedTable(ratings_df.sparkSession, path, base_df.schema)
    table.replace(base_df, 0)
    version = version or table.next_version()
    table.replace(apply_updates(table.read(before=version), updates_df), version)
    return (
        table.read()
        .where(~col("removed"))
        .select(*RATING_KEY_COLUMNS, "my_score", "origin", "updated_at")
    )


def upsert_recommendations(
    saved_df: DataFrame,
    new_recommendations_df: DataFrame,
    processed_requests_df: DataFrame,
    path: str,
    version: int | None = None,
) -> DataFrame:
    """Replace the recommendations for the processed requests, and return the full table.

    A processed request's old rows are removed even if it has no new recommendations.
    `is_new` marks the rows inserted by this version.
    """
    base_df = saved_df.select(
        *SAVED_RECOMMENDATIONS_SCHEMA.names, lit(False).alias("is_new")
    )
    table = VersionedTable(saved_df.sparkSession, path, base_df.schema)
    table.replace(base_df, 0)
    version = version or table.next_version()
    unchanged_df = table.read(before=version).join(
        processed_requests_df, "request_id", "left_anti"
    )
    inserted_df = new_recommendations_df.select(
        *SAVED_RECOMMENDATIONS_SCHEMA.names, lit(True).alias("is_new")
    )
    table.replace(
        unchanged_df.withColumn("is_new", lit(False)).unionByName(inserted_df), version
    )
    return table.read()
