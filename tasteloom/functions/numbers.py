"""Strict parsers for numeric strings.

Unlike Spark's casts, these reject formats such as "1d", "0x1p3" and "Infinity".
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, trim, when
from pyspark.sql.types import DataType, IntegralType

# Sentinel that the export uses for a missing value.
MISSING_VALUE_MARKER = "unknown"

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *\z"
# Also accepts double formats that other tools may write: ".5", "5.", "Infinity" and "-Infinity".
LENIENT_DECIMAL_PATTERN = (
    r"\A *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|-?Infinity) *\z"
)

# Candidate types for type inference, narrowest first.
TYPE_WIDENING_ORDER = ("int", "bigint", "double", "string")


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse `text` as a number, returning null if it is malformed or outside the type's range."""
    number = trim(text).try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return when(text.rlike(INTEGER_PATTERN), number)
    return when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def is_missing_marker(text: Column, marker: str = MISSING_VALUE_MARKER) -> Column:
    """Check whether the value equals `marker`, ignoring case and surrounding spaces."""
    return lower(trim(text.cast("string"))) == marker.lower()


def is_missing_number(text: Column) -> Column:
    """Check whether the text is null, blank, "NaN" or the missing-value marker."""
    return (
        text.isNull()
        | (trim(text) == "")
        | is_missing_marker(text)
        | is_missing_marker(text, "NaN")
    )


def narrowest_type_index(
    text: Column, decimal_pattern: str = DECIMAL_PATTERN
) -> Column:
    """Return the index of the first type in `TYPE_WIDENING_ORDER` that fits; null if input is."""
    is_integer = text.rlike(INTEGER_PATTERN)
    return (
        when(is_integer & text.try_cast("int").isNotNull(), 0)
        .when(is_integer & text.try_cast("bigint").isNotNull(), 1)
        .when(text.rlike(decimal_pattern) | (trim(text) == "NaN"), 2)
        .when(text.isNotNull(), 3)
    )
