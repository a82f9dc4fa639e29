"""Block-partitioned user-by-anime rating matrix for iterative algorithms.

Users vastly outnumber anime, and popular anime cause heavy skew, so the cells are partitioned into
blocks by user once. In each pass a task receives the anime vectors, processes its users, and
returns one partial sum per anime. Even the most popular anime therefore costs one vector per task,
and user data is never shuffled again. Duplicate (user, anime) pairs are aggregated beforehand, so
each user has at most one cell per anime.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, avg, col, count, explode, expr, lit

from tasteloom.functions.buckets import get_hash_bucket
from tasteloom.kernels.arrays import to_matrix
from tasteloom.kernels.blocks import AnimeVectors, Block
from tasteloom.runtime import (
    WORD_BYTES,
    get_block_rows,
    get_broadcast_limit,
    checkpoint_to_parquet,
    compute_num_partitions,
)

VECTOR_SCHEMA = "anime_id bigint, vector array<double>"

PARTITIONS_SETTING = "spark.tasteloom.trainingPartitions"
STORAGE_SETTING = "spark.tasteloom.trainingStorageLevel"

# Maximum number of blocks a task processes, one at a time. Each block gets its own partition,
# since Spark would pass all blocks of a partition to Python in a single batch.
BLOCKS_PER_TASK = 8

Batches = Iterable[pa.RecordBatch]
ReceivedVectors = AnimeVectors | None


class RatingMatrix:
    """Matrix of the mean score and row count per pair in `(user_id, anime_id, my_score)` rows.

    If `scored` is false, each pair has a count and a score of 1.

    `user_keys` may list extra integer or boolean columns before `user_id` to form a composite key.
    Use the matrix as a context manager to cache its blocks between passes. Its broadcasts are
    destroyed on exit, so results must be materialized before then.

    Every pass accepts `vectors`: `(anime_id, vector)` rows with vectors of length `vector_dim`.
    They must only include anime that are in the matrix.
    """

    def __init__(
        self,
        ratings: DataFrame,
        user_keys: Sequence[str] = ("user_id",),
        scored: bool = True,
    ):
        def serialize_block(cells: pa.Table) -> pa.Table:
            block = Block.from_cells(cells, user_keys)
            columns = [cells["block"][:1], [block.anime_ids], [block.to_bytes()]]
            return pa.table(columns, ["block", "anime_ids", "data"])

        self.spark = ratings.sparkSession
        self.user_keys = list(user_keys)
        counts = (
            ratings.groupBy("anime_id").count().agg(count("*"), F.sum("count")).first()
        )
        self.n_anime, n_rows = counts[0], counts[1] or 1
        default_partitions = compute_num_partitions(
            self.spark, n_rows // BLOCKS_PER_TASK
        )
        self.n_tasks = int(
            self.spark.conf.get(PARTITIONS_SETTING, str(default_partitions))
        )
        self._shared: list[Broadcast] = []
        self.n_blocks = self.n_tasks * math.ceil(
            n_rows / self.n_tasks / get_block_rows(self.spark)
        )
        cell_keys = [*user_keys, col("anime_id").cast("bigint").alias("anime_id")]
        score, row_count = (
            (avg("my_score"), count("*")) if scored else (lit(1.0), lit(1))
        )
        self.blocks = (
            ratings.groupBy(cell_keys)
            .agg(score.alias("my_score"), row_count.alias("repeats"))
            .withColumn("block", get_hash_bucket(user_keys, self.n_blocks))
            .repartitionById(self.n_blocks, "block")
            .groupBy("block")
            .applyInArrow(
                serialize_block, "block int, anime_ids array<bigint>, data binary"
            )
        )

    def __enter__(self) -> "RatingMatrix":
        storage_level = self.spark.conf.get(STORAGE_SETTING, "MEMORY_AND_DISK_DESER")
        self.blocks.persist(getattr(StorageLevel, storage_level))
        return self

    def __exit__(self, *_) -> None:
        self.blocks.unpersist()
        for broadcast in self._shared:
            broadcast.destroy()

    def per_user(
        self,
        compute_columns: Callable[[Block, ReceivedVectors], dict],
        value_schema: str,
        vectors: DataFrame,
        vector_dim: int,
    ) -> DataFrame:
        """Return one row per user: their keys as bigints and the output of `compute_columns`."""
        key_names = self.user_keys

        def process_blocks(
            blocks: Iterable[Block], anime_vectors: ReceivedVectors
        ) -> Batches:
            for block in blocks:
                keys = dict(zip(key_names, block.user_keys.T))
                yield pa.record_batch(keys | compute_columns(block, anime_vectors))

        schema = "".join(f"{name} bigint, " for name in key_names) + value_schema
        return self._map_blocks(process_blocks, schema, vectors, vector_dim)

    def per_anime(
        self,
        compute_partials: Callable[[Block, ReceivedVectors], Iterable[AnimeVectors]],
        output_dim: int,
        vectors: DataFrame | None = None,
        vector_dim: int = 0,
    ) -> DataFrame:
        """Sum by anime the `output_dim`-length vectors that `compute_partials` yields per block."""
        term_names = [f"term_{index}" for index in range(output_dim)]

        def process_blocks(
            blocks: Iterable[Block], anime_vectors: ReceivedVectors
        ) -> Batches:
            for rows in (
                part.to_rows()
                for block in blocks
                for part in compute_partials(block, anime_vectors)
            ):
                columns = np.ascontiguousarray(to_matrix(rows["vector"]).T)
                yield pa.record_batch(
                    [rows["anime_id"], *columns], ["anime_id", *term_names]
                )

        schema = ", ".join(
            ["anime_id bigint", *(f"{name} double" for name in term_names)]
        )
        sum_exprs = ", ".join(f"sum({name})" for name in term_names)
        partial_sums = self._map_blocks(process_blocks, schema, vectors, vector_dim)
        if self.n_blocks > self.n_tasks:
            partial_sums = partial_sums.coalesce(self.n_tasks)
        return partial_sums.groupBy("anime_id").agg(
            expr(f"array({sum_exprs}) AS vector")
        )

    def _map_blocks(
        self,
        process_blocks: Callable[[Iterable[Block], ReceivedVectors], Batches],
        schema: str,
        vectors: DataFrame | None = None,
        vector_dim: int = 0,
    ) -> DataFrame:
        """Apply `process_blocks` to each task's blocks and the anime vectors.

        Vectors are broadcast if they fit within the broadcast limit. Otherwise each block is joined
        to the vectors of its own anime. Both paths truncate the lineage of `vectors`.
        """

        def process_batches(batches: Batches, vector_table: pa.Table | None) -> Batches:
            anime_vectors = (
                AnimeVectors.from_rows(vector_table) if vector_table else None
            )
            return process_blocks(
                map(Block.from_bytes, _iter_payloads(batches)), anime_vectors
            )

        def process_group(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return process_batches(*_split_block_and_vectors(batches))

        blocks = self.blocks.select("block", "data")
        if vectors is None:
            return blocks.mapInArrow(
                lambda batches: process_batches(batches, None), schema
            )
        if self.n_anime * (vector_dim + 1) * WORD_BYTES <= get_broadcast_limit(
            self.spark
        ):
            broadcast = self.spark.sparkContext.broadcast(vectors.toArrow())
            self._shared.append(broadcast)
            return blocks.mapInArrow(
                lambda batches: process_batches(batches, broadcast.value), schema
            )
        # Use union and groupBy rather than cogroup so that results can be streamed in batches.
        blocks_and_vectors = blocks.unionByName(
            self._route(vectors), allowMissingColumns=True
        )
        return blocks_and_vectors.groupBy("block").applyInArrow(process_group, schema)

    def _route(self, vectors: DataFrame) -> DataFrame:
        """Replicate each vector to the blocks that need it. All get the global (null id) vector."""
        required_id = explode(array_append("anime_ids", None)).alias("wanted")
        routes = self.blocks.select("block", required_id)
        routed = routes.join(vectors, col("wanted").eqNullSafe(col("anime_id")))
        return checkpoint_to_parquet(routed.select("block", "anime_id", "vector"))


def _split_block_and_vectors(batches: Batches) -> tuple[Batches, pa.Table]:
    """Separate a block's payload row from its vector rows, one batch at a time."""
    block_batches, vector_batches = [], []
    for batch in batches:
        block_batches.append(batch.select(["data"]).drop_null())
        vector_batches.append(
            batch.select(["anime_id", "vector"]).filter(batch["data"].is_null())
        )
    return block_batches, pa.Table.from_batches(vector_batches)


def _iter_payloads(batches: Batches) -> Iterator[bytes]:
    return (data.as_py() for batch in batches for data in batch["data"])
