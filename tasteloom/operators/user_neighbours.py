"""Two-pass Jaccard similarity join on users' rated anime, with exact verification.

The first pass uses MinHash LSH. Two users share a MinHash with probability equal to their Jaccard
similarity. Each band sorts all users by a few of these hashes: the first two define the bucket, and
the rest order it so that similar users are adjacent, even in a skewed bucket. Each user is compared
with the next few in their bucket. This immediately finds neighbours for large groups of duplicate
lists, and keeps the number of pairs proportional to users times bands. A few bands are enough,
since the second pass recovers any misses.

Users who still have too few neighbours are then matched against all users by signatures, which have
no false negatives (after Wang et al., 2016). Sort each list from rarest to most common anime, and
partition the anime into g groups. If two lists share n anime, then two of their first g + 1 shared
anime fall in one group, and n - g - 1 more follow. Lists therefore only need to be matched on such
pairs of fairly rare anime. So that both lists use the same g, overlap sizes are bucketed into
levels: level L covers 2^L to 2^(L+1) - 1, with g = 2^(L-1).

For a fixed catalogue, the number of pairs sharing a signature is quadratic in the number of users.
Spark therefore shuffles lists to their signatures' shards, and pairs are only built within tasks.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lead,
    least,
    length,
    lit,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from tasteloom.functions.buckets import all_bucket_ids, get_hash_bucket
from tasteloom.kernels.signatures import Tile
from tasteloom.operators.ranking import number_rows, top_k
from tasteloom.runtime import (
    get_block_rows,
    materialize_lookup_table,
    checkpoint_to_parquet,
    compute_num_partitions,
)
from tasteloom.schemas import DOUBLE, INT, build_schema

N_BANDS, BUCKET_HASHES, SPLITTING_HASHES = 4, 2, 4
BAND_HASHES = BUCKET_HASHES + SPLITTING_HASHES
# List entries are small integers, so this many count as one row when sizing blocks.
ENTRIES_PER_ROW = 4
SKETCH_COLUMNS = [f"sketch_{word}" for word in range(2)]


def find_similar_users(
    interactions: DataFrame, threshold: float = 0.4, min_anime: int = 5, k: int = 5
) -> DataFrame:
    """Find up to `k` neighbours per user with a Jaccard similarity of at least `threshold`.

    Only users with at least `min_anime` distinct anime are included. The returned metrics are
    exact. If a user has `k` or fewer neighbours, all are returned. Otherwise the `k` returned are
    not guaranteed to be the nearest.
    """
    min_jaccard = Fraction(threshold).limit_denominator(1000)
    if not 0 < min_jaccard <= 1:
        raise ValueError("threshold must lie between 0.001 and 1")
    user_lists = checkpoint_to_parquet(
        compute_user_minhashes(interactions).where(col("size") >= min_anime)
    )
    verified_pairs = _verified(
        _prune_candidate_pairs(generate_lsh_candidates(user_lists, k), min_jaccard),
        user_lists,
        min_jaccard,
    )
    lsh_neighbours = checkpoint_to_parquet(
        _nearest(_symmetrize_pairs(verified_pairs), k)
    )
    flagged_lists = (
        _rank_anime_by_rarity(user_lists)
        .join(lsh_neighbours.groupBy("user_id").count(), "user_id", "left")
        .withColumn("short", coalesce("count", lit(0)) < k)
    )
    signature_neighbours = _find_neighbours_by_signature(
        checkpoint_to_parquet(
            _with_prefix_length(flagged_lists, min_jaccard, min_anime)
        ),
        min_jaccard,
        k,
    )
    return _nearest(lsh_neighbours.union(signature_neighbours).distinct(), k)


def compute_user_minhashes(interactions: DataFrame) -> DataFrame:
    """Compute each user's `anime` list with its `size`, MinHashes and sketch.

    The sketch is a bitmap of a few 64-bit words, in which every anime sets one hashed bit.
    """
    bit = get_hash_bucket(["anime_id"], 64 * len(SKETCH_COLUMNS))
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit % 64)
    sketch = (
        bit_or(when(floor(bit / 64) == word, mask).otherwise(0)).alias(name)
        for word, name in enumerate(SKETCH_COLUMNS)
    )
    minhash_exprs = ", ".join(
        f"min(hash({n}, anime_id))" for n in range(N_BANDS * BAND_HASHES)
    )
    by_user = interactions.repartition("user_id").groupBy("user_id")
    hashes = expr(f"array({minhash_exprs})").alias("hashes")
    user_hashes = by_user.agg(count("*").alias("size"), hashes, *sketch)
    return user_hashes.join(
        by_user.agg(collect_list("anime_id").alias("anime")), "user_id"
    )


def generate_lsh_candidates(user_lists: DataFrame, k: int) -> DataFrame:
    """Pair each user (`one`) with the next `k` users (`other`) in their bucket, for every band."""
    band_hash_exprs = [
        f"hashes[band * {BAND_HASHES} + {n}]" for n in range(BAND_HASHES)
    ]
    order = [f"split_{n}" for n in range(SPLITTING_HASHES + 1)]
    n_partitions = compute_num_partitions(
        user_lists.sparkSession, user_lists.count() * N_BANDS
    )
    # Only the few pairs that cross a range partition boundary are skipped.
    partitioned = (
        user_lists.withColumn("band", explode(all_bucket_ids(N_BANDS)))
        .selectExpr(
            f"xxhash64(band, {', '.join(band_hash_exprs[:BUCKET_HASHES])})",
            *band_hash_exprs[BUCKET_HASHES:],
            "xxhash64(band, user_id)",
            f"struct(user_id, size, {', '.join(SKETCH_COLUMNS)})",
        )
        .toDF("bucket", *order, "one")
        .repartitionByRange(n_partitions, "bucket", *order)
        .withColumn("range", spark_partition_id())
        .repartitionById(n_partitions, "range")
    )
    bucket_window = Window.partitionBy("range", "bucket").orderBy(order)
    next_users = array(
        *(lead("one", offset + 1).over(bucket_window) for offset in range(k))
    )
    pairs = partitioned.select("one", next_users.alias("others")).select(
        "one", explode("others")
    )
    return pairs.toDF("one", "other").dropna()


def _rank_anime_by_rarity(user_lists: DataFrame) -> DataFrame:
    """Encode each user's anime as sorted frequency `ranks`, where the rarest anime has rank 1."""
    entries = user_lists.select("user_id", "size", explode("anime").alias("anime_id"))
    anime_ranks = number_rows(
        entries.groupBy("anime_id").count(), ["count", "anime_id"], "rank"
    )
    n_entries = user_lists.agg(F.sum("size")).first()[0] or 0
    return (
        entries.join(materialize_lookup_table(anime_ranks.drop("count")), "anime_id")
        .repartition(
            compute_num_partitions(user_lists.sparkSession, n_entries), "user_id"
        )
        .groupBy("user_id", "size")
        .agg(sort_array(collect_list("rank")).alias("ranks"))
    )


def _with_prefix_length(
    user_lists: DataFrame, min_jaccard: Fraction, min_anime: int
) -> DataFrame:
    """Add `smallest_overlap` and `n_leading`, the number of ranks that may start a signature."""
    size = col("size")
    min_overlap = col("smallest_overlap")

    def get_prefix_length(level: Column) -> Column:
        level_min_overlap = call_function("shiftleft", lit(1), level)
        return (
            size
            - greatest(min_overlap, level_min_overlap)
            + shiftright(level_min_overlap + 1, 1)
        )

    min_other_size = greatest(
        ceil(size * min_jaccard.numerator / min_jaccard.denominator), lit(min_anime)
    )
    levels = sequence(*(length(F.bin(overlap)) - 1 for overlap in (min_overlap, size)))
    user_lists = user_lists.withColumn(
        "smallest_overlap", _required_overlap(size, min_other_size, min_jaccard)
    )
    return user_lists.withColumn(
        "n_leading", array_max(transform(levels, get_prefix_length))
    )


def _find_neighbours_by_signature(
    user_lists: DataFrame, min_jaccard: Fraction, k: int
) -> DataFrame:
    """Find up to `k` neighbours per tile for each user who still has too few.

    Signatures are sharded by their first anime. Users in a skewed shard are salted into blocks,
    and each pair of blocks forms a tile, which bounds the memory used per task.
    """
    spark = user_lists.sparkSession
    n_entries, max_rank = user_lists.selectExpr(
        "sum(size * n_leading)", "max(array_max(ranks))"
    ).first()
    n_shards = compute_num_partitions(spark, (n_entries or 0) // ENTRIES_PER_ROW)

    def search_tile(key: tuple, users: pa.Table) -> pa.Table:
        return Tile(users, min_jaccard, k).neighbours(key[0].as_py(), n_shards)

    shards = transform(
        F.slice("ranks", 1, col("n_leading")), lambda rank: rank % n_shards
    )
    sharded_lists = user_lists.withColumn("shard", explode(array_distinct(shards)))
    # Only salt shards of more than two blocks: two would form one tile as large as the shard.
    n_blocks = ceil(F.sum("size") / (ENTRIES_PER_ROW * get_block_rows(spark))).cast(
        "int"
    )
    skewed_shards = (
        sharded_lists.groupBy("shard")
        .agg(n_blocks.alias("n_blocks"))
        .where("n_blocks > 2")
    )
    id_type = user_lists.schema["user_id"].dataType
    return (
        sharded_lists.join(materialize_lookup_table(skewed_shards), "shard", "left")
        .fillna(1, ["n_blocks"])
        .withColumn("block", get_hash_bucket(["user_id"], col("n_blocks")))
        .withColumn("partner", explode(expr("sequence(0, n_blocks - 1)")))
        .where("block != partner OR n_blocks = 1")
        .select(
            "shard",
            least("block", "partner").alias("lower"),
            greatest("block", "partner").alias("upper"),
            "user_id",
            "smallest_overlap",
            "short",
            col("ranks").cast(
                "array<smallint>" if (max_rank or 0) < 2**15 else "array<int>"
            ),
        )
        .repartition(n_shards, "shard", "lower", "upper")
        .groupBy("shard", "lower", "upper")
        .applyInArrow(
            search_tile,
            build_schema(
                user_id=id_type, other_id=id_type, n_common=INT, similarity=DOUBLE
            ),
        )
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    directions = array(
        struct("user_id", "other_id"),
        struct(col("other_id").alias("user_id"), col("user_id").alias("other_id")),
    )
    return pairs.select(inline(directions), "n_common", "similarity")


def _nearest(neighbours: DataFrame, k: int) -> DataFrame:
    return top_k(neighbours, ["user_id"], [desc("similarity"), "other_id"], k).drop(
        "place"
    )


def _required_overlap(
    size: Column, other_size: Column, min_jaccard: Fraction
) -> Column:
    overlap_ratio = min_jaccard / (1 + min_jaccard)
    return ceil(
        (size + other_size) * overlap_ratio.numerator / overlap_ratio.denominator
    )


def _prune_candidate_pairs(candidates: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return the distinct pairs whose sizes and sketches allow the required overlap."""
    left, right = col("one"), col("other")
    sizes = (left["size"], right["size"])
    ids = (left["user_id"], right["user_id"])
    min_overlap = _required_overlap(*sizes, min_jaccard)
    hamming_distance = sum(
        bit_count(left[name].bitwiseXOR(right[name])) for name in SKETCH_COLUMNS
    )
    return (
        candidates.where(
            (min_overlap <= least(*sizes))
            & (hamming_distance <= sum(sizes) - 2 * min_overlap)
        )
        .select(least(*ids).alias("user_id"), greatest(*ids).alias("other_id"))
        .distinct()
    )


def _verified(
    candidates: DataFrame, user_lists: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    size = col("size")
    other_size = col("other_size")
    n_common = col("n_common")
    user_lists = user_lists.select("user_id", "anime", "size")
    return (
        candidates.join(
            user_lists.toDF("other_id", "other_anime", "other_size"), "other_id"
        )
        .join(user_lists, "user_id")
        .withColumn("n_common", F.size(array_intersect("anime", "other_anime")))
        .where(n_common >= _required_overlap(size, other_size, min_jaccard))
        .select(
            "user_id",
            "other_id",
            "n_common",
            (n_common / (size + other_size - n_common)).alias("similarity"),
        )
    )
