"""Classify, parse and cast raw CSV rating lines, given as `(file_name, line_no, line)`.

Each line is a header, a valid record with the nine rating columns, or rejected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, get, lit, when

from tasteloom.functions.csv_fields import (
    diagnose_malformed_line,
    has_field_count,
    split_fields,
    unquote,
)
from tasteloom.functions.numbers import (
    TYPE_WIDENING_ORDER,
    is_missing_number,
    narrowest_type_index,
    parse_number,
)
from tasteloom.operators.cleaning import fill_numeric
from tasteloom.operators.interactions import is_rated
from tasteloom.operators.profiling import aggregate_to_rows
from tasteloom.schemas import FEATURE_COLUMNS, RATINGS_SCHEMA, TEXT

HEADER_PREFIX = "user_id,"
LINE_KEY_COLUMNS = ("file_name", "line_no")


def _is_header() -> Column:
    return col("line").startswith(HEADER_PREFIX)


def _is_record() -> Column:
    return ~_is_header() & has_field_count(col("line"), len(RATINGS_SCHEMA))


def _with_string_columns(lines: DataFrame, fields: Column) -> DataFrame:
    """Add the nine rating columns as unquoted strings."""
    string_columns = {
        name: unquote(col("fields")[index])
        for index, name in enumerate(RATINGS_SCHEMA.names)
    }
    return lines.withColumn("fields", fields).withColumns(string_columns)


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Add `fields` and the string columns to every line. They are null unless it is a record."""
    return _with_string_columns(lines, when(_is_record(), split_fields(col("line"))))


def _cast_numeric_columns(texts: DataFrame) -> DataFrame:
    return texts.withColumns(
        {
            f.name: parse_number(col(f.name), f.dataType)
            for f in RATINGS_SCHEMA
            if f.dataType != TEXT
        }
    )


def parse_string_records(lines: DataFrame) -> DataFrame:
    """Parse valid records into string columns. Empty fields become null."""
    records = _with_string_columns(lines.where(_is_record()), split_fields(col("line")))
    return records.select(*LINE_KEY_COLUMNS, *RATINGS_SCHEMA.names)


def parse_typed_records(lines: DataFrame) -> DataFrame:
    """Parse valid records to the ratings schema. Malformed numbers become null; rows are kept."""
    return _cast_numeric_columns(parse_string_records(lines))


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return lines that are neither headers nor records, each with its first rejection reason."""
    rejected = lines.where(~_is_header() & ~_is_record())
    return rejected.select(
        *LINE_KEY_COLUMNS,
        *diagnose_malformed_line(col("line"), len(RATINGS_SCHEMA)),
        "line"
    )


def impute_missing_features(lines: DataFrame) -> DataFrame:
    """Parse each record's clustering features as numbers, filling missing values with 0."""
    n_filled = sum(is_missing_number(col(name)).cast("int") for name in FEATURE_COLUMNS)
    n_malformed = sum(col(name).isNull().cast("int") for name in FEATURE_COLUMNS)
    imputed = fill_numeric(
        parse_string_records(lines).withColumn("n_filled", n_filled), FEATURE_COLUMNS
    )
    return imputed.withColumn("score", col("score").cast("float")).select(
        *LINE_KEY_COLUMNS,
        *FEATURE_COLUMNS,
        "n_filled",
        (n_malformed == 0).alias("complete")
    )


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column, per file."""

    def infer_column_type(name: str) -> Column:
        widest_type_index = F.max(narrowest_type_index(col(name)))
        return coalesce(
            get(lit(list(TYPE_WIDENING_ORDER)), widest_type_index), lit("string")
        )

    row_specs = [
        {
            "ordinal": ordinal,
            "column_name": name,
            "data_type": infer_column_type(name),
            "n_values": count(name),
        }
        for ordinal, name in enumerate(RATINGS_SCHEMA.names, start=1)
    ]
    return aggregate_to_rows(_parse_lines(lines), row_specs, by=["file_name"])


def count_text_values(lines: DataFrame) -> DataFrame:
    """Count the lines for each distinct title and unsplit genre string."""
    unpivoted = parse_string_records(lines).unpivot(
        [], ["title", "genre"], "column_name", "value"
    )
    value_counts = unpivoted.groupBy("column_name", "value").agg(
        count("value").alias("n_lines")
    )
    return value_counts.where(col("n_lines") > 0)


def count_lines_by_file(lines: DataFrame) -> DataFrame:
    """Count the lines in each file that are headers, loaded, quarantined, and usable for training."""
    is_loaded = col("fields").isNotNull()
    return (
        _cast_numeric_columns(_parse_lines(lines))
        .groupBy("file_name")
        .agg(
            count_if(_is_header()).alias("n_headers"),
            count_if(is_loaded).alias("n_loaded"),
            count_if(~_is_header() & ~is_loaded).alias("n_quarantined"),
            count_if(is_rated()).alias("n_rated"),
        )
    )
