"""DuckDB reference queries for `serving`."""

from tasteloom.plans.shared_sql import genre_names_sql, split_genres_sql

_ROW_NUMBER_EXPR = (
    "(row_number() OVER (PARTITION BY request_id ORDER BY rec_rank))::INT AS place"
)

TOP_FIVE = f"""
SELECT request_id, {_ROW_NUMBER_EXPR}, rec_rank, genre, title, cluster
FROM saved_recommendations QUALIFY place <= 5
"""

TOP_FIVE_SAME_CLUSTER = f"""
SELECT request_id, {_ROW_NUMBER_EXPR}, rec_rank, genre, title, cluster
FROM (SELECT * FROM saved_recommendations
      QUALIFY cluster = first_value(cluster) OVER (PARTITION BY request_id ORDER BY rec_rank))
QUALIFY place <= 5
"""

SERVED_IN_BOTH_MODES = f"""
SELECT request_id, 'normal' AS mode, * EXCLUDE request_id FROM ({TOP_FIVE})
UNION ALL SELECT request_id, 'personalize', * EXCLUDE request_id FROM ({TOP_FIVE_SAME_CLUSTER})
"""

TOP_FIVE_PER_CLUSTER = """
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id, cluster ORDER BY rec_rank))::INT AS place,
       rec_rank, genre, title, cluster
FROM saved_recommendations WHERE cluster IS NOT NULL QUALIFY place <= 5
"""

_SERVED_CTE = f"""served AS (
    SELECT *, 'normal' AS mode FROM ({TOP_FIVE})
    UNION ALL SELECT *, 'personalize' FROM ({TOP_FIVE_SAME_CLUSTER})
)"""

ANSWERED_CALLS = """
WITH bodies AS (
    SELECT DISTINCT call_id, request_id, if(json_valid(body), body, 'true')::JSON AS body
    FROM serve_calls
), calls AS (
    SELECT call_id, request_id,
           if(json_exists(body, '$.mode'), body ->> '$.mode', 'normal') AS mode,
           if(json_type(body, '$.cluster') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              try_cast(body ->> '$.cluster' AS DOUBLE), NULL) AS wanted,
           CASE WHEN json(body)::VARCHAR IN ('null', 'false', '""', '[]')
                     OR try_cast(json(body)::VARCHAR AS DOUBLE) = 0 THEN 'ok'
                WHEN json_type(body) <> 'OBJECT' THEN 'bad_body'
                WHEN mode IS NULL OR mode NOT IN ('normal', 'personalize') THEN 'unknown_mode'
                WHEN mode = 'personalize' AND (body ->> '$.cluster') IS NULL THEN 'cluster_required'
                ELSE 'ok' END AS status
    FROM bodies
)
SELECT call_id,
       (count(rec_rank) OVER (PARTITION BY call_id ORDER BY rec_rank))::INT AS place,
       status, genre, title, cluster
FROM calls LEFT JOIN saved_recommendations saved
  ON calls.request_id = saved.request_id AND status = 'ok' AND (mode = 'normal' OR cluster = wanted)
QUALIFY place <= 5
"""

JSON_RESPONSES = f"""
WITH {_SERVED_CTE}
SELECT request_id, mode, count(place)::INT AS n_records,
       concat('[', string_agg(json_object('genre', genre, 'title', title, 'cluster', cluster), ','
                              ORDER BY place) FILTER (place > 0), ']') AS response
FROM (SELECT DISTINCT request_id, unnest(['normal', 'personalize']) AS mode FROM served)
LEFT JOIN served USING (request_id, mode) GROUP BY request_id, mode
"""

RECOMMENDATION_CARDS = f"""
SELECT request_id, rec_rank, title, parts[1] AS primary_genre,
       array_to_string(parts, ', ') AS genre_line
FROM (SELECT *, {split_genres_sql("genre")} AS parts FROM saved_recommendations)
"""

MODE_COMPARISON = f"""
WITH {_SERVED_CTE}, named AS (
    SELECT *, mode = 'normal' AS normal, {genre_names_sql("genre")} AS names FROM served
)
SELECT request_id, (count(*) FILTER (normal))::INT AS n_normal,
       (count(*) FILTER (NOT normal))::INT AS n_personal,
       (count(*) - count(DISTINCT rec_rank))::INT AS n_shared,
       max(rec_rank) FILTER (NOT normal) AS deepest_rank,
       list_unique(flatten(list(if(normal, names, []))))::INT AS genres_normal,
       list_unique(flatten(list(if(normal, [], names))))::INT AS genres_personal
FROM named GROUP BY request_id
"""

TITLE_EXPOSURE = f"""
WITH stored AS (
    SELECT title, count(DISTINCT request_id) AS lists,
           count(DISTINCT request_id) FILTER (place <= 5) AS served
    FROM (SELECT *, {_ROW_NUMBER_EXPR} FROM saved_recommendations) GROUP BY title
), rated AS (
    SELECT title, count(DISTINCT user_id) FILTER (my_score > 0) AS raters
    FROM ratings GROUP BY title
)
SELECT title, coalesce(lists, 0) AS n_lists, coalesce(served, 0) AS n_served,
       n_served / (SELECT count(DISTINCT request_id) FROM saved_recommendations) AS served_share,
       coalesce(raters, 0) AS n_raters
FROM stored FULL JOIN rated USING (title) WHERE title IS NOT NULL
"""

HEAD_AND_TAIL = """
WITH numbered AS (
    SELECT row_number() OVER (ORDER BY request_id, rec_rank) AS row_no, *,
           count(*) OVER () AS n_rows
    FROM saved_recommendations
)
SELECT 'head' AS side, row_no::INT AS place, * EXCLUDE (row_no) FROM numbered WHERE row_no <= 5
UNION ALL
SELECT 'tail', (row_no - greatest(n_rows - 5, 0))::INT, * EXCLUDE (row_no) FROM numbered
WHERE row_no > n_rows - 5
"""
