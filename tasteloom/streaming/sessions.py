"""Sessionization of search box typing events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, struct, unix_micros

from tasteloom.streaming.base import StreamJob


class TypingSessions(StreamJob):
    """Maintains each visitor's sessions, which end after inactivity longer than `gap`.

    Each event starts as its own session and is merged with the visitor's other new and stored
    sessions, so a late event can extend a session or merge two. Spark's session windows would
    require a watermark for this, and would drop events older than it.
    """

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, folder)
        self.gap_micros = gap // timedelta.resolution
        self.sessions = self.table(
            "sessions",
            "visitor_id bigint, started_at timestamp, ended_at timestamp, n_queries bigint, "
            "n_title_queries bigint, last_typed string, last_query_id bigint",
            ["visitor_id"],
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream.dropna(subset=["visitor_id"]).select(
            "visitor_id",
            col("typed_at").alias("started_at"),
            col("typed_at").alias("ended_at"),
            lit(1).alias("n_queries"),
            (col("box") == "anime").cast("int").alias("n_title_queries"),
            col("typed").alias("last_typed"),
            col("query_id").alias("last_query_id"),
        )

    def store(self, batch: DataFrame, version: int) -> None:
        # A visitor's events in the same gap-sized time bucket always share a session.
        # Pre-aggregate to one row per visitor and bucket to limit skew in the window below.
        start = unix_micros("started_at")
        end = unix_micros("ended_at")
        intervals = _merge_sessions(batch, start - pmod(start, self.gap_micros))
        intervals = intervals.unionByName(self.sessions.lookup(batch, before=version))

        visitor_window = Window.partitionBy("visitor_id").orderBy(
            "started_at", "last_query_id"
        )
        idle_micros = start - F.max(end).over(
            visitor_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sessionized = intervals.withColumn(
            "opens", idle_micros > self.gap_micros
        ).withColumn("session", count_if("opens").over(visitor_window))
        self.sessions.upsert(_merge_sessions(sessionized, col("session")), version)

    def result(self) -> DataFrame:
        return self.sessions.read().drop("last_query_id")


def _merge_sessions(intervals: DataFrame, group_key: Column) -> DataFrame:
    """Merge intervals into one session per visitor and `group_key`."""
    last_event = F.max(struct("ended_at", "last_query_id", "last_typed"))
    merged = intervals.groupBy("visitor_id", group_key).agg(
        F.min("started_at").alias("started_at"),
        F.sum("n_queries").alias("n_queries"),
        F.sum("n_title_queries").alias("n_title_queries"),
        last_event.alias("last"),
    )
    return merged.select(
        "visitor_id", "started_at", "n_queries", "n_title_queries", "last.*"
    )
