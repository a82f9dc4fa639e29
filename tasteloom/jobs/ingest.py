"""Ingest raw ratings files and quarantine malformed lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, nullif

from tasteloom.operators.cleaning import column_named, infer_types
from tasteloom.operators.profiling import aggregate_while_writing, summarise_columns
from tasteloom.operators.raw_lines import (
    get_rejected_lines,
    parse_typed_records,
    count_text_values,
)
from tasteloom.runtime import run_concurrently, materialize
from tasteloom.sources.csv_files import read_csv_with_rejects, read_lines, write_csv
from tasteloom.sources.folders import validate_no_path_overlap
from tasteloom.sources.tables import replace_table


def import_export(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    line_breaks: bool = False,
    header_start: str | None = None,
) -> DataFrame:
    """Load any CSV file or folder with headers, infer its schema and profile its columns.

    Empty fields become null, even if quoted. See `read_csv_with_rejects` for the options.
    """
    validate_no_path_overlap(spark, [source], [table, quarantine])
    raw_df, rejected_df = read_csv_with_rejects(
        spark, source, line_breaks, header_start
    )
    if not raw_df.columns:
        raise ValueError(f"{source} holds no header")
    raw_df = raw_df.withColumns(
        {c: nullif(column_named(c), lit("")) for c in raw_df.columns}
    )
    typed_df = infer_types(raw_df, raw_df.columns)
    profile_df = summarise_columns(typed_df, partial(replace_table, location=table))
    write_quarantine = partial(replace_table, location=quarantine)
    (n_quarantined,) = aggregate_while_writing(
        rejected_df, write_quarantine, count("*")
    )
    return profile_df.withColumn("n_quarantined", n_quarantined).select(
        "column_name",
        "data_type",
        "n_rows",
        "n_quarantined",
        "n_values",
        "mean",
        "n_chars",
    )


def load_files(
    spark: SparkSession, source: str, table: str, quarantine: str
) -> DataFrame:
    """Load a ratings CSV file or folder into a typed table and a quarantine table."""
    validate_no_path_overlap(spark, [source], [table, quarantine])
    return ingest_lines(read_lines(spark, source), table, quarantine)


def ingest_lines(lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Overwrite the typed and quarantine tables, and return the typed table."""
    loaded_df, _ = run_concurrently(
        lines.sparkSession,
        partial(replace_table, parse_typed_records(lines), table),
        partial(quarantine_lines, lines, quarantine),
    )
    return loaded_df


def quarantine_lines(lines: DataFrame, quarantine: str) -> DataFrame:
    """Overwrite the quarantine table with the rejected lines and return it."""
    return replace_table(get_rejected_lines(lines), quarantine)


def extract_texts(
    spark: SparkSession, source: str, titles_csv: str, genres_csv: str
) -> DataFrame:
    """Extract distinct titles and genre strings from raw ratings files for the vocabulary."""
    validate_no_path_overlap(spark, [source], [titles_csv, genres_csv])
    return publish_lookup_lists(read_lines(spark, source), titles_csv, genres_csv)


def publish_lookup_lists(
    lines: DataFrame, titles_csv: str, genres_csv: str
) -> DataFrame:
    """Overwrite both single-column lookup CSVs, and return their values with line counts."""
    value_counts_df = materialize(count_text_values(lines))
    for name, path in (("title", titles_csv), ("genre", genres_csv)):
        write_csv(
            value_counts_df.where(col("column_name") == name).select(
                col("value").alias(name)
            ),
            path,
        )
    return value_counts_df
