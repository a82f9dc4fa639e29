"""Missing-value handling and type coercion for the ratings export."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, nullif, trim, when
from pyspark.sql.types import DataType, NumericType, StringType

from tasteloom.functions.numbers import (
    LENIENT_DECIMAL_PATTERN,
    MISSING_VALUE_MARKER,
    TYPE_WIDENING_ORDER,
    is_missing_number,
    narrowest_type_index,
    parse_number,
)
from tasteloom.schemas import (
    DOUBLE,
    FEATURE_COLUMNS,
    FLOAT,
    enforce_schema,
    build_schema,
)


def column_named(name: str) -> Column:
    """Reference a column by its quoted name, since names from file headers may contain dots."""
    return col("`" + name.replace("`", "``") + "`")


def classify_type(data_type: DataType) -> str:
    """Classify a data type as "numeric", "string" or "other" for cleaning."""
    if isinstance(data_type, NumericType):
        return "numeric"
    return "string" if isinstance(data_type, StringType) else "other"


def get_columns_by_kind(df: DataFrame, kind: str) -> list[str]:
    """Return the names of the columns of the given kind: numeric, string or other."""
    return [field.name for field in df.schema if classify_type(field.dataType) == kind]


def fill_numeric(
    df: DataFrame, columns: Sequence[str] | None = None, value: int = 0
) -> DataFrame:
    """Fill nulls and NaNs in `columns`, which defaults to all numeric columns.

    String columns in `columns` are parsed as double. Their blanks and missing-value markers are
    also filled, and any other non-numeric string becomes null.
    """

    def fill_column(name: str) -> Column:
        column = column_named(name)
        data_type = df.schema[name].dataType
        if isinstance(data_type, StringType):
            return when(is_missing_number(column), value).otherwise(
                parse_number(column, DOUBLE)
            )
        fill_value = lit(value).cast(data_type)
        return coalesce(
            nanvl(column, fill_value) if data_type in (FLOAT, DOUBLE) else column,
            fill_value,
        )

    columns = get_columns_by_kind(df, "numeric") if columns is None else columns
    return df.withColumns({name: fill_column(name) for name in columns})


def fill_strings(df: DataFrame, value: str = MISSING_VALUE_MARKER) -> DataFrame:
    """Fill nulls in every string column. Empty strings are left unchanged."""
    columns = get_columns_by_kind(df, "string")
    return df.withColumns(
        {name: coalesce(column_named(name), lit(value)) for name in columns}
    )


def drop_incomplete(
    df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Drop rows with a null or NaN in any of `columns`."""
    return df.dropna(subset=list(columns))


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Fill all numeric and string columns, even unknown ones, and cast `score` to 32-bit float."""
    return enforce_schema(
        fill_strings(fill_numeric(ratings)), build_schema(score=FLOAT)
    )


def infer_types(texts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each given string column to the narrowest type for its values, inferred in one pass."""
    if not columns:
        return texts
    values = {name: nullif(column_named(name), lit("")) for name in columns}
    max_type_indices = texts.agg(
        *(
            F.max(narrowest_type_index(column, LENIENT_DECIMAL_PATTERN))
            for column in values.values()
        )
    )
    inferred_types = (
        "string" if index is None else TYPE_WIDENING_ORDER[index]
        for index in max_type_indices.first()
    )
    numeric_types = {
        name: dtype for name, dtype in zip(columns, inferred_types) if dtype != "string"
    }
    return texts.withColumns(
        {name: trim(values[name]).cast(numeric_types[name]) for name in numeric_types}
    )
