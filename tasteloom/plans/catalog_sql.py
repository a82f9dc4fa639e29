"""DuckDB reference queries for `catalog`."""

from tasteloom.plans.shared_sql import CATALOG_CTE, split_genres_sql

_LISTED_VOCABULARY_CTE = f"""listed AS (
    SELECT 'genre' AS kind, unnest({split_genres_sql("genre")}) AS value FROM genre_list
    UNION SELECT 'title', title FROM title_list WHERE title IS NOT NULL
)"""

CATALOG_VERSIONS = f"""
WITH {CATALOG_CTE}, counts AS (
    SELECT anime_id, count(*) AS n_rows, count(DISTINCT [title, genre]) AS n_versions
    FROM ratings GROUP BY anime_id
)
SELECT * FROM catalog JOIN counts USING (anime_id)
"""

TITLE_CONFLICTS = """
SELECT anime_id, title, count(*) AS n_rows,
       count(*) OVER (PARTITION BY anime_id) AS n_titles,
       count(*) OVER (PARTITION BY title) AS n_anime,
       title = min(title) OVER (PARTITION BY anime_id) AS is_catalog_title
FROM ratings WHERE anime_id IS NOT NULL AND title IS NOT NULL
GROUP BY anime_id, title QUALIFY n_titles > 1 OR n_anime > 1
"""

ANIME_GENRES = f"""
WITH {CATALOG_CTE}
SELECT anime_id, generate_subscripts(parts, 1)::INT AS ordinal, unnest(parts) AS genre
FROM (SELECT anime_id, {split_genres_sql("genre")} AS parts FROM catalog)
"""

NUMBERED_VOCABULARY = f"""
WITH {_LISTED_VOCABULARY_CTE}
SELECT *, (row_number() OVER (PARTITION BY kind ORDER BY value))::INT AS ordinal FROM listed
"""

OBSERVED_VOCABULARY = f"""
WITH {_LISTED_VOCABULARY_CTE}, seen AS (
    SELECT anime_id, 'genre' AS kind, unnest(list_distinct({split_genres_sql("genre")})) AS value FROM ratings
    UNION ALL SELECT anime_id, 'title', title FROM ratings WHERE title IS NOT NULL
)
SELECT kind, value, count(*) AS n_rows, count(DISTINCT anime_id) AS n_anime,
       count(listed.kind) = 0 AS is_new
FROM seen LEFT JOIN listed USING (kind, value) GROUP BY kind, value
"""
