"""Base class for streaming jobs: output directory, checkpointing and exactly-once micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tasteloom.runtime import passing_intermediates, new_scratch_path
from tasteloom.sources.versioned import VersionedTable

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Keep state off-heap in RocksDB for queries started in this block, unless a provider is set."""
    if spark.conf.get(STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_SETTING)


class StreamJob(ABC):
    """A streaming query that maintains the versioned tables under `folder`.

    Batch n writes version n + 1 of each table and reads only earlier versions; version 0 is
    reserved for initial state. Spark replays an interrupted batch with the same rows, and each
    version is written only once, so a restart neither loses nor duplicates data.

    No job sets a watermark, so late data is never dropped.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def changes(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before its batches reach `store`. Put stateful operations here."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, version: int) -> None:
        """Write one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has published so far."""

    def start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume the job, passing any keyword arguments to `DataStreamWriter.trigger`."""
        writer = (
            self.changes(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._store_batch)
        )
        with _use_rocksdb_state_store(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all new data since the last run, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def table(
        self, name: str, schema: StructType | str, keys: Sequence[str] = ()
    ) -> VersionedTable:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, keys)

    def _store_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Evaluating the batch commits Spark's state store, so it must be evaluated exactly once,
        # even on a replay where every table is already written. Read the staged copy in the job's
        # session, because the batch's session has adaptive query execution disabled.
        with passing_intermediates(self.spark):
            staging_path = new_scratch_path(self.spark, "batch")
            batch.write.parquet(staging_path)
            self.store(
                self.spark.read.schema(batch.schema).parquet(staging_path), batch_id + 1
            )
