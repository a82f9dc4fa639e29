"""Runtime helpers shared by all jobs: checkpointing, size-checked broadcasts and partitioning."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    broadcast,
    coalesce,
    lit,
    octet_length,
)
from pyspark.sql.types import ArrayType, DataType, NumericType, StringType

from tasteloom.operators.cleaning import column_named
from tasteloom.sources.folders import locate

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.tasteloom.broadcastBytes"
BLOCK_SETTING = "spark.tasteloom.blockRows"
CSV_FILE_SETTING = "spark.tasteloom.csvFileBytes"

DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
DEFAULT_BLOCK_ROWS = 500_000
DEFAULT_CSV_FILE_BYTES = 32 * 1024 * 1024
WORD_BYTES = 8

# Paths returned by `new_scratch_path` within the current `passing_intermediates` block.
_temp_paths: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, where intermediate data survives executor loss.

    On a cluster, `spark.checkpoint.dir` must be set. Only local sessions default to a temp directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or urlparse(configured_dir).path not in current_dir:
            sc.setCheckpointDir(configured_dir)
        return configured_dir
    if current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tasteloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    path = f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    if (tracked_paths := _temp_paths.get()) is not None:
        tracked_paths.append(path)
    return path


@contextmanager
def passing_intermediates(spark: SparkSession) -> Iterator[None]:
    """Track the scratch paths created within a `with` block and delete them on exit."""
    tracked_paths: list[str] = []
    token = _temp_paths.set(tracked_paths)
    try:
        yield
    finally:
        _temp_paths.reset(token)
        for file_system, hadoop_path in (locate(spark, path) for path in tracked_paths):
            file_system.delete(hadoop_path, True)


def materialize(frame: DataFrame) -> DataFrame:
    """Compute `frame` once and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(frame.sparkSession)
    return (
        frame.checkpoint()
        if _temp_paths.get() is None
        else checkpoint_to_parquet(frame)
    )


def checkpoint_to_parquet(frame: DataFrame) -> DataFrame:
    """Truncate lineage by writing Parquet to the checkpoint directory and reading it back.

    Prefer this to `materialize` for large tables, which it compresses, and in unbounded loops,
    where a checkpoint would propagate ever-growing size estimates across iterations.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "stash")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` for the duration of a `with` block, preserving its partitioning."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def get_block_rows(spark: SparkSession) -> int:
    """Return the block size: the number of rows a task should hold in memory at once."""
    return int(spark.conf.get(BLOCK_SETTING, str(DEFAULT_BLOCK_ROWS)))


def compute_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that uses every core, with at most one block per partition."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / get_block_rows(spark))
    )


def _value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = array_size(value).cast("bigint") * WORD_BYTES
    elif isinstance(data_type, NumericType):
        payload_bytes = lit(0)
    else:
        payload_bytes = octet_length(value.cast("string"))
    return coalesce(payload_bytes, lit(0)).cast("bigint") + WORD_BYTES


def _row_bytes(frame: DataFrame) -> Column:
    return sum(
        _value_bytes(column_named(field.name), field.dataType) for field in frame.schema
    )


def measure_size_bytes(frame: DataFrame) -> int:
    """Return the uncompressed size of `frame` in bytes, summed over its actual values."""
    return frame.agg(F.sum(_row_bytes(frame))).first()[0] or 0


def estimate_rows_per_csv_file(materialized_df: DataFrame) -> int:
    """Estimate the rows per CSV file from the mean row size, capped at the block size."""
    spark = materialized_df.sparkSession
    target_file_bytes = int(
        spark.conf.get(CSV_FILE_SETTING, str(DEFAULT_CSV_FILE_BYTES))
    )
    avg_row_bytes = (
        materialized_df.agg(avg(_row_bytes(materialized_df))).first()[0] or WORD_BYTES
    )
    return min(get_block_rows(spark), math.ceil(target_file_bytes / avg_row_bytes))


def choose_join_hint(materialized_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return `F.broadcast` if `materialized_df` fits the broadcast limit, otherwise a no-op."""
    can_broadcast = measure_size_bytes(materialized_df) <= get_broadcast_limit(
        materialized_df.sparkSession
    )
    return broadcast if can_broadcast else lambda frame: frame


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint only if the measured size is within the broadcast limit.

    Above the limit the join shuffles, and adaptive query execution handles skewed keys.
    """
    return choose_join_hint(materialized_df)(materialized_df)


def materialize_lookup_table(frame: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if it fits the limit."""
    return broadcast_if_small(materialize(frame))


def ensure_min_partitions(frame: DataFrame) -> DataFrame:
    """Repartition an input with too few splits so that expensive per-row work uses all cores."""
    n_cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(n_cores)
        if frame.rdd.getNumPartitions() * 2 <= n_cores
        else frame
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
