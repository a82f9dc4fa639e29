"""Near-duplicate clustering of a corpus using an exact n-gram Jaccard self-join.

1. Convert documents to ordered shingle sets (`shingles`) and deduplicate identical sets.
2. Apply prefix filtering: similar sets must share some prefix shingles. Group those that do, using
   aggregates and joins that never enumerate pairs. Most sets are in no group and are not compared.
3. Split large groups into blocks and join block pairs with a prefix tree (`block_join`). Each task
   emits one row per set, with its link count and one set that it is connected to.
4. Merge those edges into connected components by star contraction.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tasteloom.llm.block_join import BLOCK_SETS, assign_blocks, join_blocks
from tasteloom.llm.shingles import ShingleOrder, fingerprint, fit_shingle_order
from tasteloom.llm.texts import map_texts, to_struct_array
from tasteloom.operators.graph import contract_to_stars
from tasteloom.runtime import broadcast_if_small, checkpoint_to_parquet


def cluster_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_sets: int = BLOCK_SETS,
    count_links: bool = True,
) -> DataFrame:
    """Return each row's doc_id, n_shingles, component_id and, if `count_links` is set, n_links.

    Two rows are linked if the Jaccard similarity of their full texts' `width`-word shingles is at
    least `percent`. A component is identified by its smallest id. Counting links requires comparing
    all distinct texts in a near-duplicate cluster; computing only the components takes roughly
    linear time (see `_find_component_edges`).

    Rows with null text or no words have no links. Every row is a document, so duplicate rows link
    to each other. A row with a null id links normally but never supplies the component id. Empty
    input gives empty output, and other columns are ignored.
    """
    texts = _select_texts(documents, id_column, text_column)
    clustered = _cluster_texts(texts, width, percent, block_sets, count_links)
    return clustered.select(
        "doc_id", "n_shingles", "component_id", *["n_links"] * count_links
    )


def drop_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the full row with the smallest id in each `cluster_near_duplicates` component.

    Ties between rows with the same id and text are broken by the lowest row hash.
    """
    texts = _select_texts(documents, id_column, text_column)
    duplicate_keys = checkpoint_to_parquet(
        _cluster_texts(texts, width, percent, BLOCK_SETS, count_links=False)
        .groupBy("identity")
        .agg(F.max("is_first").alias("stays"), count("*").alias("n_rows"))
        .where("not stays or n_rows > 1")
        .drop("n_rows")
    )
    rows = documents.select(struct("*").alias("row"), _row_key(id_column, text_column))
    deduplicated = rows.join(
        broadcast_if_small(duplicate_keys), "identity", "left_anti"
    ).select("row")
    tied_keys = duplicate_keys.where("stays")
    if not tied_keys.isEmpty():
        tied_groups = rows.join(broadcast_if_small(tied_keys), "identity").groupBy(
            "identity"
        )
        lowest_hash_row = min_by("row", xxhash64(col("row").cast("string")))
        deduplicated = deduplicated.union(
            tied_groups.agg(lowest_hash_row).drop("identity")
        )
    return deduplicated.select("row.*")


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a key for joining back to the input, even when ids are null or duplicated."""
    hashes = xxhash64(id_column).alias("id_hash"), xxhash64(text_column).alias(
        "text_hash"
    )
    return struct(*hashes).alias("identity")


def _select_texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    texts = documents.select(id_column, text_column, _row_key(id_column, text_column))
    return texts.toDF("doc_id", "text", "identity")


def _cluster_texts(
    texts: DataFrame, width: int, percent: int, block_sets: int, count_links: bool
) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("needs a width of at least 1 and a percentage from 1 to 100")
    order = fit_shingle_order(texts, width)
    signatures = checkpoint_to_parquet(_signatures(texts, order, percent))
    rows, sets = _deduplicate_sets(signatures.drop("prefix"))
    duplicates = broadcast_if_small(rows.where("serial != set_id").select("serial"))
    members = _build_candidate_groups(
        signatures.join(duplicates, "serial", "left_anti"), percent
    )
    blocks = assign_blocks(members.withColumn("settled", lit(False)), block_sets)
    join_fn = partial(join_blocks, texts=texts, sets=sets, order=order, percent=percent)
    edges = (
        checkpoint_to_parquet(join_fn(blocks))
        if count_links
        else _find_component_edges(checkpoint_to_parquet(blocks), join_fn, block_sets)
    )
    return rows.join(_summarize_components(sets, edges), "set_id").select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        "n_links",
        "identity",
        (col("first.serial") == col("serial")).alias("is_first"),
    )


def _shingles_per_prefix_extension(percent: int) -> int:
    """Return the divisor of set size that extends a prefix by about 5% of the required overlap."""
    return 2000 // percent


def _signatures(texts: DataFrame, order: ShingleOrder, percent: int) -> DataFrame:
    """Compute each row's serial number and its shingle set's fingerprint, size and prefix.

    The prefix length is the most shingles a similar set can lack, plus one, plus a small extension.
    """

    def get_prefix(shingles: np.ndarray) -> np.ndarray:
        n_extra = len(shingles) // _shingles_per_prefix_extension(percent)
        return shingles[: (100 - percent) * len(shingles) // 100 + 1 + n_extra]

    def compute_signatures(batch: pa.Array) -> pa.Array:
        sets = order.sets(batch)
        return to_struct_array(
            fingerprint=pa.array(map(fingerprint, sets)),
            size=pa.array(map(len, sets)),
            prefix=pa.array(map(get_prefix, sets)),
        )

    schema = "struct<fingerprint: binary, size: long, prefix: array<long>>"
    return texts.withColumn(
        "signature", map_texts("text", schema, compute_signatures)
    ).select(
        "doc_id",
        "identity",
        "signature.*",
        monotonically_increasing_id().alias("serial"),
    )


def _deduplicate_sets(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their `set_id`, and the distinct sets with `first` and `copies`.

    A set's id is the serial number of its first row. Each row without words gets its own set.
    """
    sort_key = struct(
        isnull("doc_id").alias("nameless"), "doc_id", "identity", "serial"
    )
    content_hash = when(col("size") > 0, col("fingerprint"))
    rows = signatures.withColumn(
        "fingerprint", content_hash.otherwise(F.hex("serial").cast("binary"))
    )
    sets = checkpoint_to_parquet(
        rows.groupBy("fingerprint", "size")
        .agg(F.min(sort_key).alias("first"), count("*").alias("copies"))
        .withColumn("set_id", col("first.serial"))
    )
    rows = rows.join(sets.select("fingerprint", "set_id"), "fingerprint")
    return checkpoint_to_parquet(rows.drop("fingerprint")), sets


def _build_candidate_groups(signatures: DataFrame, percent: int) -> DataFrame:
    """Return the set_id and size of each `group` member. Two similar sets always share a group.

    With prefixes extended by s, similar sets share at least s + 1 prefix shingles. Each set can
    thus skip its s most frequent shared shingles, pruning coincidental matches and common passages.

    For each remaining shingle, a set maps to the smallest set id containing it (the `leader`), then
    to that set's own smallest leader. Near duplicates therefore land in one group rather than one
    per shingle. No list collected here is longer than the set's prefix.
    """
    postings = signatures.select("serial", "size", explode("prefix")).toDF(
        "set_id", "size", "shingle"
    )
    shared_shingles = checkpoint_to_parquet(
        postings.groupBy("shingle")
        .agg(count("*").alias("n_holders"), F.min("set_id").alias("leader"))
        .where("n_holders > 1")
    )
    min_match_size = floor(col("size") * percent / 100)
    n_retained = count("*") - floor(
        min_match_size / _shingles_per_prefix_extension(percent)
    )
    rarest_first = sort_array(collect_list(struct("n_holders", "leader")))["leader"]
    leaders = array_distinct(F.slice(rarest_first, 1, greatest(n_retained, lit(0))))
    set_leaders = checkpoint_to_parquet(
        postings.join(shared_shingles, "shingle")
        .groupBy("set_id", "size")
        .agg(leaders.alias("leaders"))
        .where(size("leaders") > 0)
    )
    min_leaders = set_leaders.select("set_id", array_min("leaders")).toDF(
        "leader", "top"
    )
    return checkpoint_to_parquet(
        set_leaders.withColumn("leader", explode("leaders"))
        .join(min_leaders, "leader", "left")
        .select("set_id", "size", coalesce("top", "leader").alias("group"))
        .distinct()
    )


def _find_component_edges(
    blocks: DataFrame, join_fn: Callable[[DataFrame], DataFrame], block_sets: int
) -> DataFrame:
    """Find enough edges for exact connected components without comparing all pairs in a cluster.

    Joining only adjacent blocks first puts nearly all of a large cluster in one component, where
    further edges would be redundant. Only the remaining sets are then joined with every block.
    """
    adjacent_range = {
        "first_met": greatest("first_met", col("block") - 1),
        "last_met": least("last_met", col("block") + 1),
    }
    edges = checkpoint_to_parquet(join_fn(blocks.withColumns(adjacent_range)))
    large_groups = blocks.where(col("last_met") > 1)
    if large_groups.isEmpty():
        return edges
    large_groups = checkpoint_to_parquet(_with_roots(large_groups, edges))
    component_sizes = large_groups.groupBy("group", "root").count()
    largest_components = checkpoint_to_parquet(
        component_sizes.groupBy("group").agg(max_by("root", "count").alias("main"))
    )
    members = large_groups.join(largest_components, "group").select(
        "set_id", "size", "group", (col("root") == col("main")).alias("settled")
    )
    return edges.union(
        checkpoint_to_parquet(
            join_fn(assign_blocks(checkpoint_to_parquet(members), block_sets))
        )
    )


def _with_roots(sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `root` column with the smallest set_id reachable through `edges`."""
    links = (
        edges.where("set_id != parent")
        .select("set_id", "parent")
        .toDF("node", "parent")
    )
    sets_with_roots = sets.join(
        contract_to_stars(links).toDF("set_id", "root"), "set_id", "left"
    )
    return sets_with_roots.withColumn("root", coalesce("root", "set_id"))


def _summarize_components(sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each set's per-row link count and the `first` row of its component."""
    link_counts = edges.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    n_links = (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links")
    sets_with_roots = _with_roots(sets, edges).join(link_counts, "set_id", "left")
    sets_with_roots = checkpoint_to_parquet(
        sets_with_roots.select("set_id", "first", "root", n_links)
    )
    representatives = checkpoint_to_parquet(
        sets_with_roots.groupBy("root").agg(F.min("first").alias("first"))
    )
    return sets_with_roots.drop("first").join(representatives, "root")
