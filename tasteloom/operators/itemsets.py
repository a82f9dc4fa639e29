"""Frequent itemset mining over the anime rated by each user."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    col,
    collect_list,
    count,
    explode,
    posexplode,
    product,
    size,
    sort_array,
    struct,
)

from tasteloom.runtime import (
    broadcast_if_small,
    materialize,
    checkpoint_to_parquet,
    compute_num_partitions,
)


def find_frequent_itemsets(
    pairs: DataFrame, min_users: int = 10, min_support: float = 0.005
) -> DataFrame:
    """Return every frequent itemset of two or more anime, with its lift over independence.

    Itemsets grow one anime at a time, least frequent first. Each projected basket holds a `prefix`
    and the `tail` of anime that may still extend it. Baskets stay in their partitions, and only
    counts are shuffled. MLlib's FP-growth would collect all raters of an anime in one task.
    """
    pairs = checkpoint_to_parquet(pairs)
    n_baskets = pairs.select("user_id").distinct().count()
    min_count = max(min_users, math.ceil(n_baskets * Fraction(str(min_support))))
    is_frequent = col("n_users") >= min_count
    support = col("n_users") / n_baskets
    item_counts = pairs.groupBy("anime_id").agg(count("*").alias("n_users"))
    frequent_items = materialize(item_counts.where(is_frequent))
    item_supports = broadcast_if_small(
        frequent_items.select("anime_id", support.alias("share"))
    )

    items_by_support = sort_array(collect_list(struct("share", "anime_id")))["anime_id"]
    baskets = checkpoint_to_parquet(
        pairs.join(item_supports, "anime_id")
        .repartition(
            compute_num_partitions(pairs.sparkSession, pairs.count()), "user_id"
        )
        .groupBy("user_id")
        .agg(
            array().cast("array<bigint>").alias("prefix"),
            items_by_support.alias("tail"),
        )
        .drop("user_id")
    )
    levels = []
    while not levels or not baskets.isEmpty():
        baskets, itemsets = _extend_itemsets(baskets, is_frequent)
        levels.append(itemsets)

    members = reduce(DataFrame.union, levels).select(
        array_join(sort_array("members").cast("array<string>"), ",").alias("anime_ids"),
        size("members").alias("n_anime"),
        "n_users",
        explode("members").alias("anime_id"),
    )
    return (
        members.join(item_supports, "anime_id")
        .groupBy("anime_ids", "n_anime", "n_users")
        .agg((support / product("share")).alias("lift"))
    )


def _extend_itemsets(
    baskets: DataFrame, is_frequent: Column
) -> tuple[DataFrame, DataFrame]:
    """Extend prefixes by each tail item and return the projected baskets and frequent itemsets."""
    projected = baskets.select("*", posexplode("tail").alias("index", "next")).select(
        array_append("prefix", col("next")).alias("prefix"),
        F.slice("tail", col("index") + 2, size("tail")).alias("tail"),
    )
    candidates = projected.select("prefix", explode("tail").alias("last")).groupBy(
        "prefix", "last"
    )
    frequent = checkpoint_to_parquet(
        candidates.agg(count("*").alias("n_users")).where(is_frequent)
    )
    extensions = frequent.groupBy("prefix").agg(collect_list("last").alias("endings"))
    pruned = (
        projected.join(
            broadcast_if_small(extensions.where(size("endings") > 1)), "prefix"
        )
        .select("prefix", array_intersect("tail", "endings").alias("tail"))
        .where(size("tail") > 1)
    )
    members = array_append("prefix", col("last")).alias("members")
    return checkpoint_to_parquet(pruned), frequent.select(members, "n_users")
