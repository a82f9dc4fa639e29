"""DuckDB reference queries for `preparation`."""

from tasteloom.plans.shared_sql import (
    LATEST_UPDATES_CTE,
    IMPUTED_RATINGS_CTE,
    RATED_CTE,
    union_all,
)
from tasteloom.schemas import FEATURE_COLUMNS

_NUMERIC_COLUMNS = ("user_id", "anime_id", *FEATURE_COLUMNS)
_CLEANED_CTE = f"{IMPUTED_RATINGS_CTE}, cleaned AS (SELECT * REPLACE (score::FLOAT AS score) FROM filled)"


def _minmax_scale_sql(name: str) -> str:
    min_expr = f"min({name}::DOUBLE) OVER ()"
    max_expr = f"max({name}::DOUBLE) OVER ()"
    return f"coalesce(({name} - {min_expr}) / nullif({max_expr} - {min_expr}, 0), 0.5) AS scaled_{name}"


def _standardize_sql(name: str) -> str:
    return (
        f"coalesce({name} / nullif(stddev_samp({name}) OVER (), 0), 0) AS scaled_{name}"
    )


def _table_profile_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, (cid + 1)::INT AS ordinal, name AS column_name,
           CASE type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                ELSE lower(type) END AS data_type,
           if(type = 'VARCHAR', 'string', 'numeric') AS kind,
           (SELECT count(*) FROM {table}) - value AS n_nulls,
           (SELECT count(*) FROM {table}) AS n_rows, (count(*) OVER ())::INT AS n_columns
    FROM pragma_table_info('{table}')
    JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*)) USING (name)"""


PREPARED_RATINGS = f"""
WITH {_CLEANED_CTE}
SELECT *, {", ".join(map(_minmax_scale_sql, _NUMERIC_COLUMNS))},
       concat('[', array_to_string(regexp_extract_all(lower(genre), '[a-z0-9_]+'), ', '), ']')
           AS genre_tokens
FROM cleaned
"""

PREPARED_PROFILE = f"""
WITH {_CLEANED_CTE},
numbers AS (UNPIVOT (SELECT COLUMNS(* EXCLUDE (title, genre))::DOUBLE FROM cleaned) ON COLUMNS(*)),
texts AS (UNPIVOT (SELECT title, genre FROM cleaned) ON title, genre)
SELECT name AS column_name, count(*) AS n_values, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min_number, max(value) AS max_number, NULL AS min_text, NULL AS max_text
FROM numbers GROUP BY name
UNION ALL
SELECT name, count(*), NULL, NULL, NULL, NULL, min(value), max(value) FROM texts GROUP BY name
"""

TABLE_PROFILES = union_all(
    map(_table_profile_sql, ("ratings", "stored_clusters", "saved_recommendations"))
)

QUALITY_AUDIT = """
WITH counts AS (
    SELECT count(*) FILTER (user_id IS NULL OR anime_id IS NULL) AS missing_id,
           count(*) FILTER (my_score IS NULL) AS missing_my_score,
           count(*) FILTER (my_score = 0) AS unrated,
           count(*) FILTER (my_score < 0 OR my_score > 10) AS out_of_range,
           count(*) FILTER (title IS NULL OR genre IS NULL) AS missing_text,
           count(*) FILTER (score IS NULL OR isnan(score) OR scored_by IS NULL
                            OR rank IS NULL OR isnan(rank) OR popularity IS NULL)
               AS missing_feature,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS repeated_row,
           count(*) FILTER (user_id IS NOT NULL AND anime_id IS NOT NULL)
               - count(DISTINCT user_id || ':' || anime_id) AS repeated_pair
    FROM ratings
)
SELECT name AS check_name, value AS n_rows, value / (SELECT count(*) FROM ratings) AS share
FROM (UNPIVOT counts ON COLUMNS(*))
"""

RATED_INTERACTIONS = f"WITH {RATED_CTE} SELECT * FROM rated"

STANDARDIZED_FEATURES = f"""
SELECT user_id, anime_id, {", ".join(map(_standardize_sql, FEATURE_COLUMNS))}
FROM ratings WHERE {" AND ".join(f"NOT isnan({name})" for name in FEATURE_COLUMNS)}
"""

ALL_RATINGS = "SELECT * FROM ratings"

MERGED_RATINGS = f"""
WITH {LATEST_UPDATES_CTE}, base AS (
    SELECT user_id, anime_id, max(my_score) AS my_score FROM ratings
    WHERE user_id IS NOT NULL AND anime_id IS NOT NULL GROUP BY ALL
)
SELECT user_id, anime_id, if(update_id IS NULL, base.my_score, deciding.my_score) AS my_score,
       CASE WHEN update_id IS NULL THEN 'kept' WHEN base.user_id IS NULL THEN 'inserted'
            ELSE 'updated' END AS origin,
       updated_at
FROM base FULL JOIN deciding USING (user_id, anime_id) WHERE removed IS NOT TRUE
"""
