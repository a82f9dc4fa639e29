"""Approximate nearest neighbour search using stable projections and a kd-tree (Sun et al., 2014).

Vectors are projected onto m Gaussian directions. For any data, the ratio of projected to true
squared distance follows a chi-square distribution with m degrees of freedom. Each query retrieves
candidates from the tree, nearest leaf first, and reranks them using the original vectors. It stops
once any vector closer than its k-th best would have been found with the requested confidence.

The top levels of the tree partition rows into cells, and each Spark task builds the subtree for its
cell. A query searches its home cell (the one containing it) first, and is then routed only to cells
that the stopping condition cannot prune.
"""

import math
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
)

from tasteloom.functions.buckets import get_hash_bucket
from tasteloom.kernels.arrays import to_lists, to_matrix
from tasteloom.llm.kd_tree import KdTree, build_kd_tree
from tasteloom.llm.sampling import bounded_sample
from tasteloom.llm.texts import slice_by_bytes
from tasteloom.operators.ranking import top_k
from tasteloom.runtime import materialize_lookup_table, checkpoint_to_parquet

LEAF_ROWS = 64
QUERIES_PER_TASK = 1024
MIN_SAMPLES_PER_CELL = 16
NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"


class ProjectionIndex(NamedTuple):
    """Indexed `rows` (vec_id, vector, cell, serial) and the projection and tree assigning cells."""

    rows: DataFrame
    projection: np.ndarray
    top: KdTree
    cell_rows: int


def chi_square_quantile(dof: int, probability: float) -> float:
    """Compute the chi-square inverse CDF by bisection. The degrees of freedom must be even."""
    if dof % 2 or not 0 < probability < 1:
        raise ValueError(
            "needs an even number of projections and a confidence between 0 and 1"
        )
    low, high = 0.0, 100.0 + 4 * dof
    for _ in range(60):
        half_mid = (low + high) / 4
        log_terms = (
            i * math.log(half_mid) - half_mid - math.lgamma(i + 1)
            for i in range(dof // 2)
        )
        tail = sum(map(math.exp, log_terms))
        low, high = (
            (2 * half_mid, high) if 1 - tail < probability else (low, 2 * half_mid)
        )
    return high


def select_valid_vectors(
    df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Select `vec_id` and `vector` from rows with an id and a finite, non-zero, null-free vector."""
    rows = df.select(col(id_column).cast("bigint"), vector_column).toDF(
        "vec_id", "vector"
    )
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    no_nulls = size(array_compact("vector")) == size("vector")
    return rows.where(
        col("vec_id").isNotNull() & (max_abs > 0) & (max_abs < math.inf) & no_nulls
    )


def build_index(
    vectors: DataFrame,
    n_projections: int = 8,
    cell_rows: int = 8192,
    max_sample_rows: int = 200_000,
    seed: int = 42,
) -> ProjectionIndex:
    """Build a projection index over the output of `select_valid_vectors`.

    Indexes every vector with the most common dimension, preferring the smaller dimension on ties.
    Only the cell boundaries are fitted on a sample, of at most `max_sample_rows` projected vectors.
    """
    dim_counts = vectors.groupBy(size("vector").alias("length")).count()
    dim, n_rows = dim_counts.orderBy(desc("count"), "length").first() or (1, 0)
    vectors = vectors.where(size("vector") == dim)
    projection = np.random.default_rng(seed).standard_normal((dim, n_projections))

    @arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        return to_lists(to_matrix(column) @ projection)

    points = vectors.select("vec_id", project("vector").alias("point"))
    sample = bounded_sample(points, ["vec_id"], max_sample_rows).toArrow()["point"]
    n_cells = min(math.ceil(n_rows / cell_rows), len(sample) // MIN_SAMPLES_PER_CELL)
    cell_tree, _ = build_kd_tree(to_matrix(sample).reshape(-1, n_projections), n_cells)

    @arrow_udf("long")
    def assign_cell(column: pa.Array) -> pa.Array:
        return pa.array(cell_tree.leaf_of(to_matrix(column) @ projection))

    columns = {"cell": assign_cell("vector"), "serial": monotonically_increasing_id()}
    return ProjectionIndex(
        checkpoint_to_parquet(vectors.withColumns(columns)),
        projection,
        cell_tree,
        cell_rows,
    )


def nearest_neighbours(
    index: ProjectionIndex, queries: DataFrame, k: int = 10, confidence: float = 0.98
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query from `select_valid_vectors`.

    Returns query_id, rank, vec_id and score, the double-precision Euclidean distance between the
    original vectors. Each true neighbour is found with probability at least `confidence`. Ties go
    to the smaller id.

    Rows with the query's own id are excluded; other duplicate rows are separate candidates. Queries
    are deduplicated by id, keeping the smallest vector, and those with a mismatched dimension
    return no results. If there are fewer than `k` candidates, all are returned. Either input may be
    empty.
    """
    projection = index.projection
    cell_tree = index.top
    quantile = chi_square_quantile(projection.shape[1], confidence)
    queries = checkpoint_to_parquet(
        queries.where(size("vector") == len(projection))
        .groupBy(col("vec_id").alias("query_id"))
        .agg(F.min("vector").alias("vector"))
    )

    def route_queries(query_df: DataFrame, to_home_cell: bool) -> DataFrame:
        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            max_query_bytes = 8 * len(projection) << (
                0 if to_home_cell else cell_tree.depth
            )
            chunks = (
                slice_by_bytes(batch, np.arange(len(batch) + 1) * max_query_bytes)
                for batch in batches
            )
            for chunk in chain.from_iterable(chunks):
                points = to_matrix(chunk["vector"]) @ projection
                home_cells = cell_tree.leaf_of(points)
                if to_home_cell:
                    yield chunk.append_column("cell", pa.array(home_cells))
                    continue
                rows, cells, _ = cell_tree.leaves_near(
                    points, quantile * chunk["bound"].to_numpy() ** 2
                )
                is_other = cells != home_cells[rows]
                yield chunk.take(rows[is_other]).append_column(
                    "cell", pa.array(cells[is_other])
                )

        return query_df.mapInArrow(
            route_batches, query_df.withColumn("cell", col("query_id")).schema
        )

    def select_top_k(candidates: DataFrame) -> DataFrame:
        return top_k(candidates, ["query_id"], ["score", "vec_id"], k, "rank")

    unbounded = queries.withColumn("bound", lit(math.inf))
    home_hits = checkpoint_to_parquet(
        select_top_k(
            _search_cells(
                index, route_queries(unbounded, to_home_cell=True), k, quantile
            )
        )
    )
    bounds = home_hits.where(col("rank") == k).select(
        "query_id", col("score").alias("bound")
    )
    bounded = queries.join(bounds, "query_id", "left").fillna(math.inf, "bound")
    other_hits = _search_cells(
        index, route_queries(bounded, to_home_cell=False), k, quantile
    )
    return select_top_k(home_hits.drop("rank").union(other_hits)).select(
        "query_id", "rank", "vec_id", "score"
    )


def _search_cells(
    index: ProjectionIndex, queries: DataFrame, k: int, quantile: float
) -> DataFrame:
    """Search each cell with the queries routed to it.

    To limit skew, large cells are split into shards and large query groups into blocks.
    """
    queries = checkpoint_to_parquet(queries)
    projection = index.projection

    def count_splits(df: DataFrame, split_size: int, name: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(count("*") / split_size).cast("int").alias(name)
        )

    def explode_range(count_column: str):
        return explode(sequence(lit(0), col(count_column) - 1))

    shard_counts = count_splits(index.rows, 2 * index.cell_rows, "n_shards")
    layout = materialize_lookup_table(
        shard_counts.join(count_splits(queries, QUERIES_PER_TASK, "n_blocks"), "cell")
    )
    shard = get_hash_bucket(["serial"], col("n_shards"))
    block = get_hash_bucket(["query_id"], col("n_blocks"))
    salted_rows = index.rows.join(layout, "cell").select(
        "cell",
        shard.alias("shard"),
        explode_range("n_blocks").alias("block"),
        "vec_id",
        "vector",
    )
    salted_queries = queries.join(layout, "cell").select(
        explode_range("n_shards").alias("shard"), block.alias("block"), *queries.columns
    )
    group_keys = ["cell", "shard", "block"]
    return (
        salted_rows.groupBy(group_keys)
        .cogroup(salted_queries.groupBy(group_keys))
        .applyInArrow(
            lambda rows, query_block: _search(
                rows, query_block, projection, k, quantile
            ),
            NEIGHBOURS_SCHEMA,
        )
    )


def _search(
    rows: pa.Table, queries: pa.Table, projection: np.ndarray, k: int, quantile: float
) -> pa.Table:
    """Search one shard. At step s, every active query scans its s-th nearest leaf."""
    if not (len(rows) and len(queries)):
        return pa.table({})
    rows = rows.sort_by("vec_id")
    ids = rows["vec_id"].to_numpy()
    vectors = to_matrix(rows["vector"])
    query_ids = queries["query_id"].to_numpy()
    query_vectors = to_matrix(queries["vector"])
    points = vectors @ projection
    query_points = query_vectors @ projection
    tree, leaf_rows = build_kd_tree(points, math.ceil(len(ids) / LEAF_ROWS))
    members = np.full((len(leaf_rows), max(map(len, leaf_rows))), -1)
    for slots, indices in zip(members, leaf_rows):
        slots[: len(indices)] = indices
    # Allow for floating-point error so that exact duplicates still match at a radius of zero.
    tolerance = 1e-20 * np.square(query_vectors).sum(axis=1)

    bounds = queries["bound"].to_numpy().copy()
    scores = np.full((len(query_vectors), k), np.inf)
    top_rows = np.full((len(query_vectors), k), -1)
    query_rows, leaves, sq_dists = tree.leaves_near(
        query_points, quantile * bounds**2 + tolerance
    )
    probe_order = np.lexsort((sq_dists, query_rows))
    steps = np.arange(len(query_rows)) - np.searchsorted(query_rows, query_rows)
    for step in range(len(leaf_rows)):
        sq_radii = quantile * bounds**2 + tolerance
        probes = probe_order[steps == step]
        probes = probes[sq_dists[probes] <= sq_radii[query_rows[probes]]]
        if not len(probes):
            break
        active, candidates = query_rows[probes], members[leaves[probes]]
        in_radius = (
            np.square(points[candidates] - query_points[active, None]).sum(axis=2)
            <= sq_radii[active, None]
        )
        query_pos, slot = np.nonzero(
            in_radius & (candidates >= 0) & (ids[candidates] != query_ids[active, None])
        )
        dists = np.full(candidates.shape, np.inf)
        dists[query_pos, slot] = np.linalg.norm(
            vectors[candidates[query_pos, slot]] - query_vectors[active[query_pos]],
            axis=1,
        )
        dists, candidates = np.hstack([scores[active], dists]), np.hstack(
            [top_rows[active], candidates]
        )
        top_slots = np.lexsort((candidates, dists))[:, :k]
        scores[active], top_rows[active] = (
            np.take_along_axis(a, top_slots, 1) for a in (dists, candidates)
        )
        bounds[active] = np.minimum(bounds[active], scores[active, -1])
    query_pos, slot = np.nonzero((top_rows >= 0) & (scores <= bounds[:, None]))
    columns = [
        query_ids[query_pos],
        ids[top_rows[query_pos, slot]],
        scores[query_pos, slot],
    ]
    return pa.table(columns, ["query_id", "vec_id", "score"])
