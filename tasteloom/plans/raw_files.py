"""Queries for ingesting and profiling raw ratings files."""

from pyspark.sql import DataFrame, SparkSession

from tasteloom.jobs.ingest import ingest_lines, publish_lookup_lists, quarantine_lines
from tasteloom.operators.raw_lines import infer_file_schemas, impute_missing_features
from tasteloom.runtime import ensure_min_partitions, new_scratch_path
from tasteloom.sources.tables import load


def _load_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(load(spark, data_dir, "rating_lines"))


def load_rating_files(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Load valid lines into a typed table and quarantine malformed lines."""
    output_dir = folder or new_scratch_path(spark, "load")
    return ingest_lines(
        _load_rating_lines(spark, data_dir),
        f"{output_dir}/ratings",
        f"{output_dir}/quarantine",
    )


def rejected_rating_lines(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Quarantine malformed lines and return them with their rejection reasons."""
    return quarantine_lines(
        _load_rating_lines(spark, data_dir),
        folder or new_scratch_path(spark, "quarantine"),
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's schema, revealing numeric columns that invalid values turn into strings."""
    return infer_file_schemas(_load_rating_lines(spark, data_dir))


def fill_missing_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's clustering features, imputing zero for blank and "unknown" values."""
    return impute_missing_features(_load_rating_lines(spark, data_dir))


def extract_unique_texts(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Return the distinct titles and genre strings and write them to two CSV lookup lists."""
    output_dir = folder or new_scratch_path(spark, "texts")
    return publish_lookup_lists(
        _load_rating_lines(spark, data_dir),
        f"{output_dir}/titles.csv",
        f"{output_dir}/genres.csv",
    )
