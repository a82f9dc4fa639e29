"""DuckDB batch queries that compute the final results of `streams` over the full tables."""

from tasteloom.plans.raw_files_sql import TYPED_RECORDS
from tasteloom.plans.requests_sql import RANKED_CANDIDATES
from tasteloom.plans.shared_sql import LATEST_UPDATES_CTE, IMPUTED_RATINGS_CTE
from tasteloom.schemas import FEATURE_COLUMNS

FILE_LINE_COUNTS = f"""
SELECT file_name, count(*) FILTER (starts_with(line, 'user_id,')) AS n_headers,
       count(loaded.line_no) AS n_loaded, count(*) - n_headers - n_loaded AS n_quarantined,
       count(*) FILTER (user_id IS NOT NULL AND anime_id IS NOT NULL AND my_score > 0) AS n_rated
FROM rating_lines LEFT JOIN ({TYPED_RECORDS}) loaded USING (file_name, line_no) GROUP BY file_name
"""

FEATURE_STATISTICS = f"""
WITH {IMPUTED_RATINGS_CTE}
SELECT name AS feature, count(*) AS n_rows, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean, stddev_samp(value) AS stddev
FROM (UNPIVOT filled ON {", ".join(FEATURE_COLUMNS)}) GROUP BY name
"""

CURRENT_RATINGS = f"""
WITH {LATEST_UPDATES_CTE}
SELECT user_id, anime_id, my_score, update_id, updated_at FROM deciding WHERE NOT removed
"""

CURRENT_ANIME_SCORES = f"""
SELECT anime_id, count(*) AS n_rated, avg(my_score) AS mean_score
FROM ({CURRENT_RATINGS}) WHERE my_score > 0 GROUP BY anime_id
"""

DAILY_TRENDING = """
WITH scores AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(updated_at))::DATE AS rated_on FROM rating_updates
    WHERE NOT removed AND user_id IS NOT NULL AND anime_id IS NOT NULL AND my_score > 0
)
SELECT rated_on,
       (row_number() OVER (PARTITION BY rated_on ORDER BY count(*) DESC, anime_id))::INT AS place,
       anime_id, count(*) AS n_updates, avg(my_score) AS mean_score
FROM scores GROUP BY rated_on, anime_id QUALIFY place <= 5
"""

SERVED_CANDIDATES = f"""
SELECT request_id, rec_rank AS place, anime_id, genre_match, title, genre
FROM ({RANKED_CANDIDATES}) WHERE rec_rank <= 5
"""

UNANSWERED_REQUESTS = """
SELECT request_id, requested_at, min(scored_at) AS first_scored_at,
       if(first_scored_at IS NULL, 'never', 'late') AS status
FROM rec_requests LEFT JOIN scored_candidates USING (request_id) GROUP BY request_id, requested_at
HAVING (epoch_us(first_scored_at) - epoch_us(requested_at) <= 600e6) IS NOT TRUE
"""

TYPING_SESSIONS = """
WITH paused AS (
    SELECT *, coalesce(epoch_us(typed_at) - lag(epoch_us(typed_at)) OVER (
                  PARTITION BY visitor_id ORDER BY typed_at, query_id) > 1800e6, false) AS opens
    FROM typed_queries WHERE visitor_id IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY visitor_id ORDER BY typed_at, query_id) AS session
    FROM paused
)
SELECT visitor_id, min(typed_at) AS started_at, max(typed_at) AS ended_at, count(*) AS n_queries,
       count(*) FILTER (box = 'anime') AS n_title_queries,
       last(typed ORDER BY typed_at, query_id) AS last_typed
FROM numbered GROUP BY visitor_id, session
"""
