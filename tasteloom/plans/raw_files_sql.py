"""DuckDB reference queries for `raw_files`."""

from tasteloom.plans.shared_sql import union_all
from tasteloom.schemas import FEATURE_COLUMNS, RATINGS_SCHEMA

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_RECORD_PATTERN = "^" + ",".join([_FIELD_PATTERN] * 9) + "$"
_INTEGER_PATTERN = " *[+-]?[0-9]+ *"
_DECIMAL_PATTERN = r" *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *"


def _unquote_sql(name: str) -> str:
    unquoted_expr = f"""replace(f.{name}[2:-2], '""', '"')"""
    return f"""nullif(if(f.{name}[1] = '"', {unquoted_expr}, f.{name}), '') AS {name}"""


def _parse_number_sql(name: str, sql_type: str) -> str:
    pattern = _DECIMAL_PATTERN if sql_type == "DOUBLE" else _INTEGER_PATTERN
    return f"if(regexp_full_match({name}, '{pattern}'), try_cast({name} AS {sql_type}), NULL)"


def _is_missing_sql(name: str) -> str:
    return f"(lower(trim(coalesce({name}, ''), ' ')) IN ('', 'unknown', 'nan'))"


def _fill_missing_sql(name: str) -> str:
    return (
        f"if({_is_missing_sql(name)}, 0, {_parse_number_sql(name, 'DOUBLE')}) AS {name}"
    )


def _infer_column_type_sql(ordinal: int, name: str) -> str:
    return f"""
    SELECT file_name, {ordinal} AS ordinal, '{name}' AS column_name,
           CASE count({name})
               WHEN 0 THEN 'string'
               WHEN count({_parse_number_sql(name, "INT")}) THEN 'int'
               WHEN count({_parse_number_sql(name, "BIGINT")}) THEN 'bigint'
               WHEN count(*) FILTER (regexp_full_match({name}, '{_DECIMAL_PATTERN}| *NaN *')) THEN 'double'
               ELSE 'string' END AS data_type,
           count({name}) AS n_values
    FROM (SELECT DISTINCT file_name FROM rating_lines) LEFT JOIN texts USING (file_name)
    GROUP BY file_name"""


_STRING_RECORDS_CTE = f"""texts AS (
    SELECT file_name, line_no, {", ".join(map(_unquote_sql, RATINGS_SCHEMA.names))}
    FROM (SELECT *, regexp_extract(line, '{_RECORD_PATTERN}', {RATINGS_SCHEMA.names}) AS f FROM rating_lines
          WHERE NOT starts_with(line, 'user_id,') AND regexp_full_match(line, '{_RECORD_PATTERN}'))
)"""

TYPED_RECORDS = f"""
WITH {_STRING_RECORDS_CTE}
SELECT file_name, line_no,
       {_parse_number_sql("user_id", "BIGINT")} AS user_id, {_parse_number_sql("anime_id", "BIGINT")} AS anime_id,
       {_parse_number_sql("my_score", "INT")} AS my_score, title, genre,
       {_parse_number_sql("score", "DOUBLE")} AS score, {_parse_number_sql("scored_by", "INT")} AS scored_by,
       {_parse_number_sql("rank", "DOUBLE")} AS rank, {_parse_number_sql("popularity", "INT")} AS popularity
FROM texts
"""

REJECTED_LINES = f"""
WITH counted AS (
    SELECT *, CASE WHEN line <> '' AND regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*')
                   THEN len(string_split(regexp_replace(line, '"[^"]*"', '', 'g'), ','))::INT
              END AS n_fields
    FROM rating_lines WHERE NOT starts_with(line, 'user_id,')
)
SELECT file_name, line_no,
       CASE WHEN line = '' THEN 'empty' WHEN n_fields IS NULL THEN 'bad_quotes'
            WHEN n_fields < 9 THEN 'too_few_fields' ELSE 'too_many_fields' END AS reason,
       n_fields, line
FROM counted WHERE n_fields IS DISTINCT FROM 9
"""

FILE_SCHEMAS = f"WITH {_STRING_RECORDS_CTE} " + union_all(
    map(_infer_column_type_sql, range(1, 10), RATINGS_SCHEMA.names)
)

IMPUTED_FEATURES = f"""
WITH {_STRING_RECORDS_CTE}, numbers AS (
    SELECT file_name, line_no, {", ".join(map(_fill_missing_sql, FEATURE_COLUMNS))},
           {" + ".join(f"{_is_missing_sql(name)}::INT" for name in FEATURE_COLUMNS)} AS n_filled
    FROM texts
)
SELECT * REPLACE (score::FLOAT AS score), ({" + ".join(FEATURE_COLUMNS)}) IS NOT NULL AS complete
FROM numbers
"""

TEXT_VALUE_COUNTS = f"""
WITH {_STRING_RECORDS_CTE}
SELECT name AS column_name, value, count(*) AS n_lines
FROM (UNPIVOT texts ON title, genre) GROUP BY ALL
"""
