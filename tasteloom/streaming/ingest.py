"""Streaming jobs that ingest and profile incoming ratings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tasteloom.operators.cleaning import fill_numeric
from tasteloom.operators.profiling import feature_statistics
from tasteloom.operators.raw_lines import (
    LINE_KEY_COLUMNS,
    count_lines_by_file,
    get_rejected_lines,
    parse_typed_records,
)
from tasteloom.runtime import run_concurrently
from tasteloom.schemas import FEATURE_COLUMNS, RATING_LINES_SCHEMA, RATINGS_SCHEMA
from tasteloom.sources.csv_files import REJECTED_LINES_SCHEMA
from tasteloom.streaming.base import StreamJob


class FileLoader(StreamJob):
    """Parses raw lines into a typed table, quarantines invalid ones, and tracks per-file counts."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ratings = self.table(
            "ratings",
            StructType(
                [
                    *(RATING_LINES_SCHEMA[name] for name in LINE_KEY_COLUMNS),
                    *RATINGS_SCHEMA,
                ]
            ),
        )
        self.quarantine = self.table("quarantine", REJECTED_LINES_SCHEMA)
        self.tallies = self.table(
            "tallies",
            "file_name string, n_headers bigint, n_loaded bigint, "
            "n_quarantined bigint, n_rated bigint",
        )

    def store(self, batch: DataFrame, version: int) -> None:
        run_concurrently(
            self.spark,
            partial(self.ratings.append, parse_typed_records(batch), version),
            partial(self.quarantine.append, get_rejected_lines(batch), version),
            partial(self.tallies.append, count_lines_by_file(batch), version),
        )

    def result(self) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in self.tallies.schema.names[1:])
        return self.tallies.read().groupBy("file_name").agg(*totals)


class FeatureStatistics(StreamJob):
    """Publishes running summary statistics for the rating features. Its state is a single row."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.statistics = self.table(
            "statistics",
            "feature string, n_rows bigint, min_value double, max_value double, "
            "mean double, stddev double",
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return feature_statistics(fill_numeric(stream, FEATURE_COLUMNS))

    def store(self, batch: DataFrame, version: int) -> None:
        self.statistics.replace(batch, version)

    def result(self) -> DataFrame:
        return self.statistics.read()
