"""Expressions for parsing and validating individual CSV records.

Spark's CSV reader silently repairs stray quotes. Ingestion must reject those lines instead, so the
quoting rule is defined here: a field either contains no double quotes, or is enclosed in them with
inner quotes doubled. The patterns never backtrack, so they run in linear time on any line.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    when,
)

FIELD_PATTERN = r'(?>"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def has_valid_quoting(line: Column) -> Column:
    """Check whether every field follows the quoting rule."""
    return line.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z")


def has_field_count(line: Column, n_fields: int) -> Column:
    """Check whether the line has valid quoting and exactly `n_fields` fields."""
    return line.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{n_fields - 1}}}\z")


def split_fields(line: Column) -> Column:
    """Split a line with valid quoting into fields, preserving their quotes."""
    return regexp_extract_all(concat(line, lit(",")), lit(rf"\G({FIELD_PATTERN}),"), 1)


def unquote(field: Column) -> Column:
    """Return the field's unquoted, unescaped value, or null if it is empty."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def diagnose_malformed_line(line: Column, n_expected: int) -> tuple[Column, Column]:
    """Return a malformed line's first matching rejection `reason` and its `n_fields`, if known."""
    n_fields = when((line != "") & has_valid_quoting(line), size(split_fields(line)))
    reason = (
        when(line == "", "empty")
        .when(n_fields.isNull(), "bad_quotes")
        .when(n_fields < n_expected, "too_few_fields")
        .otherwise("too_many_fields")
    )
    return reason.alias("reason"), n_fields.alias("n_fields")
