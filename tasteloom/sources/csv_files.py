"""Lossless readers and writers for CSV files with headers."""

import uuid

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    replace,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from tasteloom.functions.csv_fields import (
    diagnose_malformed_line,
    has_field_count,
    split_fields,
    unquote,
)
from tasteloom.runtime import (
    get_block_rows,
    materialize_lookup_table,
    checkpoint_to_parquet,
)
from tasteloom.schemas import enforce_schema
from tasteloom.sources.folders import OUTPUT_MARKER, is_file, locate, replacing

# Escape quotes by doubling them, treat backslashes literally and preserve whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

REJECTED_LINES_SCHEMA = (
    "file_name string, line_no bigint, reason string, n_fields int, line string"
)


def write_csv(
    frame: DataFrame,
    path: str,
    single_file: bool = False,
    rows_per_file: int | None = None,
) -> None:
    """Overwrite a CSV directory, writing nulls as empty fields and empty strings as `""`.

    Fields may contain line breaks, so files are not splittable and are capped at `rows_per_file`
    rows (default: the block size). `single_file` writes all rows from a single partition, so use
    it only for small results.
    """
    rows_per_file = (
        0 if single_file else rows_per_file or get_block_rows(frame.sparkSession)
    )
    with replacing(frame.repartition(1) if single_file else frame, path) as writer:
        writer.options(**CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


def _create_csv_reader(spark: SparkSession) -> DataFrameReader:
    # Spark reads `""` as null unless `nullValue` is set to something else. Unquoted empty fields
    # are null regardless, so use a sentinel that appears in no file.
    reader = spark.read.options(**CSV_OPTIONS, nullValue=uuid.uuid4().hex)
    return reader.options(
        multiLine=True, mode="FAILFAST", unescapedQuoteHandling="RAISE_ERROR"
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or directory whose headers exactly match the columns of `schema`."""
    return _create_csv_reader(spark).csv(path, schema=schema, enforceSchema=False)


def read_csv_columns(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read only the columns in `schema`, matching them by header name rather than position."""
    return enforce_schema(_create_csv_reader(spark).csv(path), schema).select(
        schema.names
    )


def read_csv_with_rejects(
    spark: SparkSession,
    path: str,
    multiline: bool = False,
    header_prefix: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read a CSV file or directory with headers, returning string columns and rejected lines.

    Each line is one record, so files are read in parallel splits and a malformed line affects no
    other. Rejected lines include their file_name, line_no and reason. All files must start with the
    same header, which may repeat, unless `header_prefix` is given to identify header lines.

    Fields may span lines only if `multiline` is set or the directory was written by `write_csv`.
    A missing quote then makes record boundaries ambiguous, so any malformed record fails the read.
    """
    if multiline or is_file(spark, f"{path}/{OUTPUT_MARKER}"):
        _validate_quotes_closed(spark, path)
        return _create_csv_reader(spark).csv(
            path, enforceSchema=False
        ), spark.createDataFrame([], REJECTED_LINES_SCHEMA)
    lines = read_lines(spark, path)
    line = col("line")
    header, columns = _detect_header(lines, header_prefix)
    is_header = (
        line.startswith(header_prefix) if header_prefix else (col("line_no") == 1)
    )
    lines = lines.where(~is_header & (line != header))
    is_valid = has_field_count(line, len(columns))

    def parse_field(field: Column) -> Column:
        return when(field == '""', "").otherwise(unquote(field))

    records = lines.where(is_valid).select(split_fields(line).alias("fields"))
    return (
        records.select(
            [
                parse_field(col("fields")[i]).alias(name)
                for i, name in enumerate(columns)
            ]
        ),
        lines.where(~is_valid).select(
            "file_name", "line_no", *diagnose_malformed_line(line, len(columns)), "line"
        ),
    )


def _detect_header(
    lines: DataFrame, header_prefix: str | None
) -> tuple[str, list[str]]:
    """Return the most frequent header line and its column names."""
    line = col("line")
    headers = lines.where(
        line.startswith(header_prefix) if header_prefix else col("line_no") == 1
    )
    names = transform(split_fields(line), unquote).alias("names")
    header_counts = headers.groupBy(names).agg(
        F.min(line).alias("line"), count("*").alias("n")
    )
    top_headers = header_counts.orderBy(desc("n"), "line").take(2)
    if len(top_headers) > 1 and not header_prefix:
        raise ValueError(
            f"the files have different headers: {[row.line for row in top_headers]}"
        )
    if not top_headers:
        return "", []
    return top_headers[0].line, [
        name or f"_c{i}" for i, name in enumerate(top_headers[0].names)
    ]


def _validate_quotes_closed(spark: SparkSession, path: str) -> None:
    """Raise on an unclosed quote: in a last field, Spark would read all that follows as its value."""
    n_quotes = F.sum(regexp_count("value", lit('"'))).alias("n_quotes")
    quote_counts = spark.read.text(path).groupBy("_metadata.file_path").agg(n_quotes)
    if malformed_file := quote_counts.where("n_quotes % 2 = 1").first():
        raise ValueError(f"{malformed_file.file_path} leaves a quote open")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory as `(file_name, line_no, line)`, numbering lines from 1.

    Large files are read in parallel splits. Only per-split line counts are shuffled, to compute
    each split's line offset. Files in subdirectories are named by their path relative to `path`.
    """
    file_system, hadoop_path = locate(spark, path)
    depth = file_system.makeQualified(hadoop_path).depth() - is_file(spark, path)
    relative_path = regexp_replace(
        "file_path", f"^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/", ""
    )
    file_name = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    lines = checkpoint_to_parquet(
        spark.read.text(path, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file_path"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
        )
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_path").orderBy("split")
    )
    split_offsets = (
        lines.groupBy("file_path", "split")
        .agg(count("*").alias("n_lines"), F.max("serial").alias("last_serial"))
        .select(
            "file_path", "split", (cumulative_lines - col("last_serial")).alias("shift")
        )
        .withColumn("file_name", file_name)
    )
    return lines.join(
        materialize_lookup_table(split_offsets), ["file_path", "split"]
    ).select("file_name", (col("serial") + col("shift")).alias("line_no"), "line")
