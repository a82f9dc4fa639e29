"""Blockwise self-join of grouped shingle sets, with at most two blocks in memory per task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tasteloom.functions.buckets import get_hash_bucket
from tasteloom.llm.prefix_tree import find_similar_sets
from tasteloom.llm.shingles import ShingleOrder
from tasteloom.llm.texts import map_texts
from tasteloom.runtime import broadcast_if_small, checkpoint_to_parquet

# Target number of sets per block. Blocks hold fewer if their sets exceed `TYPICAL_SHINGLES`.
BLOCK_SETS = 2048
TYPICAL_SHINGLES = 500


def assign_blocks(members: DataFrame, block_sets: int) -> DataFrame:
    """Assign each group member a `block`, to be joined with blocks `first_met` to `last_met`.

    `settled` members need not be compared with each other, so they go in the last blocks and are
    joined only with the unsettled blocks that come first.
    """

    def count_blocks(condition: Column) -> Column:
        weight = F.sum(
            when(condition, greatest(col("size") / TYPICAL_SHINGLES, lit(1)))
        )
        return least(ceil(weight / block_sets), count_if(condition)).cast("int")

    settled = col("settled")
    n_unsettled = col("n_loose")
    n_settled = col("n_settled")
    block_counts = members.groupBy("group").agg(
        count_blocks(~settled), count_blocks(settled)
    )
    block_counts = checkpoint_to_parquet(
        block_counts.toDF("group", "n_loose", "n_settled").where(n_unsettled > 0)
    )
    bucket = get_hash_bucket(
        ["set_id"], when(settled, n_settled).otherwise(n_unsettled)
    )
    return members.join(block_counts, "group").select(
        "set_id",
        "size",
        "group",
        (bucket + when(settled, n_unsettled).otherwise(0)).alias("block"),
        lit(0).alias("first_met"),
        (n_unsettled + when(settled, 0).otherwise(n_settled) - 1).alias("last_met"),
    )


def join_blocks(
    blocks: DataFrame,
    texts: DataFrame,
    sets: DataFrame,
    order: ShingleOrder,
    percent: int,
) -> DataFrame:
    """Join each assigned block pair, returning set_id, parent and n_links for its linked sets.

    Shingles are recomputed from `texts`, which is cheaper than storing every set.
    """

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, percent)

    assignment = struct("group", "block", "first_met", "last_met")
    assigned_sets = checkpoint_to_parquet(
        blocks.groupBy("set_id")
        .agg(collect_list(assignment).alias("places"))
        .join(sets.select("set_id", "copies", "first.identity"), "set_id")
    )
    shingles = map_texts(
        "text", "array<long>", lambda batch: pa.array(order.sets(batch))
    )
    return (
        texts.join(broadcast_if_small(assigned_sets), "identity")
        .dropDuplicates(["set_id"])
        .select("set_id", "copies", "places", shingles.alias("shingles"))
        .select("*", inline("places"))
        .withColumn("other_block", explode(sequence("first_met", "last_met")))
        .select(
            "group",
            least("block", "other_block").alias("lower_block"),
            greatest("block", "other_block").alias("upper_block"),
            "block",
            "set_id",
            "copies",
            F.filter("places.group", lambda other: other < col("group")).alias(
                "earlier_groups"
            ),
            "shingles",
        )
        .groupBy("group", "lower_block", "upper_block")
        .applyInArrow(join_tile, "set_id long, parent long, n_links long")
    )


def _join_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return the smallest connected set id and the link count for each linked set in a block pair.

    Two sets may share several groups. Their link is counted only in the first.
    """
    tile = tile.sort_by("set_id")
    set_ids, copies, block = (
        tile[name].to_numpy() for name in ("set_id", "copies", "block")
    )
    is_indexed, is_probe = (
        block == tile[side].to_numpy() for side in ("lower_block", "upper_block")
    )
    bit_by_group: dict[int, int] = {}
    earlier_group_masks = np.array(
        [
            sum(
                1 << bit_by_group.setdefault(group, len(bit_by_group))
                for group in groups
            )
            for groups in tile["earlier_groups"].to_pylist()
        ],
        object,
    )
    shingles = tile["shingles"].combine_chunks()
    offsets = shingles.offsets.to_numpy().astype(np.int64)
    roots = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    for set_idx, matches in find_similar_sets(
        shingles.values.to_numpy(), offsets, is_indexed, is_probe, percent
    ):
        if is_probe[set_idx]:
            matches = matches[matches < set_idx]
        if earlier_group_masks[set_idx]:
            matches = matches[
                earlier_group_masks[matches] & earlier_group_masks[set_idx] == 0
            ]
        n_links[set_idx] += copies[matches].sum()
        n_links[matches] += copies[set_idx]
        merge_mask = np.zeros(len(tile), bool)
        merge_mask[roots[matches]] = merge_mask[roots[set_idx]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
    has_links = n_links > 0
    columns = {"set_id": set_ids, "parent": set_ids[roots], "n_links": n_links}
    return pa.table({name: values[has_links] for name, values in columns.items()})
