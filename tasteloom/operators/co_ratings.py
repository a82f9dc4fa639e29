"""Co-rating statistics for pairs of anime rated by the same users.

Computed as a block matrix product. Each task handles one tile: it multiplies one stripe of anime
by the other anime over one group of users. Sums accumulate in memory, so per-user anime pairs are
never materialized as rows. Spark then aggregates across groups. The product is symmetric, so a
pair needed in both orders is shuffled and aggregated once, then mirrored.
"""

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, stack

from tasteloom.functions.buckets import all_bucket_ids, get_hash_bucket
from tasteloom.kernels.arrays import downcast_counts
from tasteloom.kernels.sparse import SparseRows
from tasteloom.runtime import materialize_lookup_table, compute_num_partitions
from tasteloom.schemas import RATING_KEY_COLUMNS

# A user group spans several rating blocks, since more users per task pre-aggregate more pairs.
BLOCKS_PER_GROUP = 8

# Stripes split the work for a user who rated much of a large catalog across tasks.
ANIME_PER_STRIPE = 8192

# A task transposes its stripe in this many passes to avoid holding its ratings in memory twice.
N_INTERLEAVED_PASSES = 16

# An anime's pairs compress well when adjacent, so they are shuffled in `other_id` ranges of this
# size. Even for a hot anime, a shuffle key receives at most this many rows from each user group.
IDS_PER_RANGE = 8192

# Flags per anime: in this tile's stripe, in `other_anime`, and in both `anime` and `other_anime`.
ROLES = ("is_own", "is_other", "is_both")

OVERLAPS_SCHEMA = "anime_id bigint, other_id bigint, is_mutual boolean, n_common bigint, product double"


def co_ratings(
    ratings: DataFrame,
    anime: DataFrame,
    other_anime: DataFrame,
    anime_per_stripe: int = ANIME_PER_STRIPE,
) -> DataFrame:
    """Count common raters and sum score products for each pair from `anime` and `other_anime`."""
    spark = ratings.sparkSession
    n_groups = compute_num_partitions(spark, ratings.count() // BLOCKS_PER_GROUP)
    n_stripes = max(1, math.ceil(anime.count() / anime_per_stripe))
    # Set explicitly, as Spark coalesces partitions by compressed size, a poor proxy for row count.
    n_reducers = max(
        n_groups * n_stripes, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    anime_stripes = anime.select(
        "anime_id", get_hash_bucket(["anime_id"], n_stripes).alias("own_stripe")
    )
    other_flags = other_anime.select("anime_id", lit(True).alias("is_other"))
    is_own = col("own_stripe") == col("stripe")
    tile_id = get_hash_bucket(["user_id"], n_groups) * n_stripes + col("stripe")
    id_range = floor(col("other_id") / IDS_PER_RANGE)
    pair_stats = (
        ratings.join(
            materialize_lookup_table(
                anime_stripes.join(other_flags, "anime_id", "full")
            ),
            "anime_id",
        )
        .withColumn("stripe", explode(all_bucket_ids(n_stripes)))
        .where(is_own | col("is_other"))
        .select(
            tile_id.alias("tile"),
            *RATING_KEY_COLUMNS,
            "my_score",
            is_own.alias("is_own"),
            "is_other",
        )
        .repartitionById(n_groups * n_stripes, "tile")
        .sortWithinPartitions("user_id")
        .withColumn("is_both", col("is_own").isNotNull() & col("is_other"))
        .mapInArrow(_multiply_tile, OVERLAPS_SCHEMA)
        .repartition(n_reducers, "anime_id", id_range)
        .groupBy("anime_id", id_range, "other_id", "is_mutual")
        .agg(F.sum("n_common").alias("n_common"), F.sum("product").alias("product"))
    )
    return _add_reverse_pairs(pair_stats)


def _add_reverse_pairs(pair_stats: DataFrame) -> DataFrame:
    """Return every pair, plus the reverse of each mutual pair."""
    forward = ("anime_id", "other_id", lit(True))
    reverse = ("other_id", "anime_id", "is_mutual")
    directed_pairs = stack(lit(2), *forward, *reverse).alias(
        "anime_id", "other_id", "is_wanted"
    )
    return (
        pair_stats.select(directed_pairs, "n_common", "product")
        .where("is_wanted")
        .drop("is_wanted")
    )


def _read_tile(
    batches: Iterator[pa.RecordBatch],
) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    """Return a tile's sparse user-by-anime score matrix, its anime ids and their `ROLES` flags.

    Rows must be sorted by user. Each batch is compacted as it is read, to about 12 bytes a rating.
    """
    batch_anime_ids = []
    role_flags = []
    local_indices = []
    scores = []
    row_start_masks = []
    last_user_id = None
    for batch in filter(len, batches):
        ids, first_indices, inverse, _ = np.unique_all(batch["anime_id"].to_numpy())
        flags = (batch[role].take(first_indices).fill_null(False) for role in ROLES)
        user_ids = batch["user_id"].to_numpy(zero_copy_only=False)
        batch_anime_ids.append(ids)
        role_flags.append(
            np.stack([flag.to_numpy(zero_copy_only=False) for flag in flags])
        )
        local_indices.append(downcast_counts(inverse))
        scores.append(batch["my_score"].to_numpy(zero_copy_only=False, writable=True))
        row_start_masks.append(
            np.append(user_ids[0] != last_user_id, user_ids[1:] != user_ids[:-1])
        )
        last_user_id = user_ids[-1]
    anime_ids, first_indices = np.unique(
        np.concatenate(batch_anime_ids), return_index=True
    )
    column_indices = np.concatenate(
        [
            downcast_counts(np.searchsorted(anime_ids, ids))[indices]
            for ids, indices in zip(batch_anime_ids, local_indices)
        ]
    )
    offsets = np.flatnonzero(np.concatenate([*row_start_masks, [True]]))
    unit_counts = np.broadcast_to(np.uint8(1), len(column_indices))
    score_matrix = SparseRows(
        offsets, column_indices, np.concatenate(scores), unit_counts, len(anime_ids)
    )
    return score_matrix, anime_ids, np.hstack(role_flags)[:, first_indices]


def _multiply_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    score_matrix, anime_ids, (is_own, is_other, is_both) = _read_tile(
        chain([first_batch], batches)
    )
    stripe_indices = np.flatnonzero(is_own)
    for pending in filter(
        len,
        (
            stripe_indices[offset::N_INTERLEAVED_PASSES]
            for offset in range(N_INTERLEAVED_PASSES)
        ),
    ):
        for products, counts in score_matrix.transposed(pending).times(score_matrix):
            chunk_indices, pending = np.split(pending, [len(counts)])
            counts[np.arange(len(chunk_indices)), chunk_indices] = 0
            is_mutual = is_both[chunk_indices, None] & is_both
            is_reverse_pair = is_mutual & (anime_ids[chunk_indices, None] > anime_ids)
            coords = rows, cols = np.nonzero((counts > 0) & is_other & ~is_reverse_pair)
            if len(rows):
                ids = {
                    "anime_id": anime_ids[chunk_indices[rows]],
                    "other_id": anime_ids[cols],
                }
                partial_sums = {"n_common": counts[coords], "product": products[coords]}
                yield pa.record_batch(
                    ids | {"is_mutual": is_mutual[coords]} | partial_sums
                )
