"""Algorithms on the bipartite user-anime graph, in which each rating is an edge."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tasteloom.runtime import (
    broadcast_if_small,
    cached,
    materialize_lookup_table,
    materialize,
    checkpoint_to_parquet,
    compute_num_partitions,
)


def connected_components(ratings: DataFrame) -> DataFrame:
    """Label each user and anime with its connected component's smallest anime id and size.

    A user only connects the anime they rated, so each user is replaced by edges from their smallest
    anime id to the others. The algorithm then runs on the much smaller anime-only graph.
    """
    min_anime_by_user = checkpoint_to_parquet(
        ratings.groupBy("user_id").agg(F.min("anime_id").alias("home"))
    )
    edges = (
        ratings.join(min_anime_by_user, "user_id")
        .select("anime_id", "home")
        .toDF("node", "parent")
    )
    edges = checkpoint_to_parquet(edges.distinct())
    stars = contract_to_stars(edges.where(col("node") != col("parent")))
    anime_components = materialize(
        edges.select("node")
        .distinct()
        .join(stars, "node", "left")
        .select("node", coalesce("parent", "node").alias("component"))
    )
    members = (
        min_anime_by_user.join(
            broadcast_if_small(anime_components), col("home") == col("node")
        )
        .select(lit("user"), "user_id", "component")
        .union(anime_components.select(lit("anime"), "node", "component"))
        .toDF("side", "entity_id", "component")
    )
    is_user = col("side") == "user"
    component_sizes = members.groupBy("component").agg(
        count_if(is_user).alias("n_users"), count_if(~is_user).alias("n_anime")
    )
    members_with_sizes = members.join(
        materialize_lookup_table(component_sizes), "component"
    )
    return members_with_sizes.select(*members.columns, "n_users", "n_anime")


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract `(node, parent)` edges, parent < node, until each points to its component's minimum.

    Uses the large-star and small-star steps of Kiveris et al. (2014). They converge in roughly
    O(log n) iterations even on a long chain, and never collect a node's neighbours.
    """
    node = col("node")
    parent = col("parent")
    min_parent = col("least")
    while True:
        # Checkpoint because Spark splits a skewed parent key only in a join of two plain shuffles.
        min_parents = checkpoint_to_parquet(
            edges.groupBy(node.alias("parent")).agg(F.min(parent).alias("least"))
        )
        large_star_edges = edges.join(min_parents, "parent", "left").select(
            node, coalesce(min_parent, parent).alias("parent")
        )
        min_parents = large_star_edges.groupBy("node").agg(F.min(parent).alias("least"))
        small_star_edges = (
            large_star_edges.join(min_parents, "node")
            .where(parent != min_parent)
            .select(parent, min_parent)
        )
        edges = checkpoint_to_parquet(
            min_parents.union(small_star_edges).toDF("node", "parent").distinct()
        )
        endpoints = edges.select(node).union(edges.select(parent).distinct())
        if endpoints.groupBy("node").count().where(col("count") > 1).isEmpty():
            return edges


def k_core(pairs: DataFrame, min_links: int = 5) -> DataFrame:
    """Return the largest subset of distinct pairs in which every node has degree >= `min_links`.

    Pairs stay partitioned by user, and the only state is the set of remaining anime. User degrees
    are recomputed within each partition, so an iteration shuffles only the per-anime counts.
    """
    has_enough_anime = count("*").over(Window.partitionBy("user_id")) >= min_links
    has_enough_users = col("count") >= min_links
    pairs = checkpoint_to_parquet(pairs)
    n_partitions = compute_num_partitions(pairs.sparkSession, pairs.count())
    with cached(
        pairs.repartition(n_partitions, "user_id").sortWithinPartitions("user_id")
    ) as by_user:
        anime_degrees = checkpoint_to_parquet(by_user.groupBy("anime_id").count())
        while True:
            remaining_anime = broadcast_if_small(anime_degrees.where(has_enough_users))
            core = (
                by_user.join(remaining_anime, "anime_id", "left_semi")
                .withColumn("stays", has_enough_anime)
                .where("stays")
                .select(pairs.columns)
            )
            anime_degrees = checkpoint_to_parquet(core.groupBy("anime_id").count())
            if anime_degrees.where(~has_enough_users).isEmpty():
                return checkpoint_to_parquet(core)
