"""DuckDB reference queries for `requests`."""

from tasteloom.plans.shared_sql import (
    CATALOG_CTE,
    CLUSTER_LABELS_CTE,
    RATING_PAIRS_CTE,
    RATED_CTE,
    split_genres_sql,
)

_RESOLVED_TITLES_CTE = f"""{CATALOG_CTE}, resolved AS (
    SELECT DISTINCT request_id, anime_id, title
    FROM (SELECT request_id, unnest(anime) AS title FROM rec_requests) JOIN catalog USING (title)
)"""

_FILTER_OUTCOMES_CTE = f"""{CATALOG_CTE}, judged AS (
    SELECT request_id, anime_id, rating, title, genre,
           CASE WHEN title IS NULL OR genre IS NULL THEN 'no_details'
                WHEN list_contains(anime, title) THEN 'liked'
                WHEN contains(genre, 'Hentai') THEN 'blocked' ELSE 'kept' END AS fate,
           coalesce(len(list_filter(genres, lambda term: contains(genre, term))) > 0, false)::INT
               AS genre_match
    FROM scored_candidates JOIN rec_requests USING (request_id) LEFT JOIN catalog USING (anime_id)
)"""

RESOLVED_TITLES = f"WITH {_RESOLVED_TITLES_CTE} SELECT * FROM resolved"

UNMATCHED_REQUESTS = f"""
WITH {_RESOLVED_TITLES_CTE}
SELECT request_id, coalesce(list_unique(anime), 0)::INT AS n_titles
FROM rec_requests ANTI JOIN resolved USING (request_id)
"""

TRAINING_SET = f"""
WITH {RATED_CTE}, {_RESOLVED_TITLES_CTE}
SELECT *, false AS is_profile FROM rated
WHERE ('0x' || md5('42:' || user_id || ':' || anime_id)[1:4])::INT < 52429
UNION ALL SELECT -request_id, anime_id, 10, true FROM resolved
"""

RANKED_CANDIDATES = f"""
WITH {_FILTER_OUTCOMES_CTE}, {CLUSTER_LABELS_CTE}
SELECT request_id,
       (row_number() OVER (
           PARTITION BY request_id ORDER BY genre_match DESC, rating DESC, anime_id
       ))::INT AS rec_rank,
       anime_id, rating, genre_match, title, genre, cluster
FROM judged LEFT JOIN labels USING (anime_id) WHERE fate = 'kept' QUALIFY rec_rank <= 50
"""

RECOMMENDATIONS_WITH_FALLBACK = f"""
WITH {CATALOG_CTE}, {RATING_PAIRS_CTE}, chart AS (
    SELECT anime_id,
           round((sum(my_score) + 10 * (SELECT avg(my_score) FROM pairs)) / (count(*) + 10), 9)
               AS rating
    FROM pairs GROUP BY anime_id
), offers AS (
    SELECT request_id, anime_id, rating::DOUBLE AS rating, 'model' AS origin FROM scored_candidates
    UNION ALL
    SELECT request_id, anime_id, rating, 'chart'
    FROM (FROM rec_requests, chart) ANTI JOIN scored_candidates USING (request_id, anime_id)
), eligible AS (
    SELECT *, coalesce(len(list_filter(genres, lambda term: contains(genre, term))) > 0, false)::INT
               AS genre_match
    FROM offers JOIN rec_requests USING (request_id) JOIN catalog USING (anime_id)
    WHERE title IS NOT NULL AND NOT contains(genre, 'Hentai')
      AND NOT coalesce(list_contains(anime, title), false)
)
SELECT request_id,
       (row_number() OVER (
           PARTITION BY request_id ORDER BY origin DESC, genre_match DESC, rating DESC, anime_id
       ))::INT AS place,
       anime_id, origin, genre_match, title, genre
FROM eligible QUALIFY place <= 5
"""

FILTER_FUNNEL = f"""
WITH {_FILTER_OUTCOMES_CTE}
SELECT request_id, count(fate) AS n_candidates,
       count(*) FILTER (fate = 'no_details') AS n_no_details,
       count(*) FILTER (fate = 'liked') AS n_liked,
       count(*) FILTER (fate = 'blocked') AS n_blocked,
       count(*) FILTER (fate = 'kept') AS n_kept,
       count(*) FILTER (fate = 'kept' AND genre_match = 1) AS n_preferred
FROM rec_requests LEFT JOIN judged USING (request_id) GROUP BY request_id
"""

UPSERTED_RECOMMENDATIONS = f"""
SELECT request_id, rec_rank, genre, title, cluster, true AS is_new FROM ({RANKED_CANDIDATES})
UNION ALL
SELECT *, false FROM saved_recommendations WHERE request_id NOT IN (
    SELECT request_id FROM rec_requests INTERSECT SELECT request_id FROM scored_candidates)
"""

COOCCURRENCE_RECOMMENDATIONS = f"""
WITH {RATING_PAIRS_CTE}, {_RESOLVED_TITLES_CTE}, shared AS (
    SELECT liked.anime_id AS liked_id, other.anime_id, count(*) AS n_common
    FROM pairs liked JOIN pairs other USING (user_id) GROUP BY ALL
), voted AS (
    SELECT request_id, shared.anime_id, sum(n_common)::BIGINT AS votes
    FROM resolved JOIN shared ON resolved.anime_id = liked_id GROUP BY ALL
)
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY votes DESC, anime_id))::INT AS place,
       anime_id, title, votes
FROM voted ANTI JOIN resolved USING (request_id, anime_id) JOIN catalog USING (anime_id)
WHERE title IS NOT NULL AND NOT contains(genre, 'Hentai') QUALIFY place <= 5
"""

GENRE_TERM_COVERAGE = f"""
WITH {CATALOG_CTE}, split AS (SELECT genre, {split_genres_sql("genre")} AS parts FROM catalog), terms AS (
    SELECT term, count(DISTINCT request_id) AS n_requests
    FROM (SELECT request_id, unnest(genres) AS term FROM rec_requests)
    WHERE term IS NOT NULL GROUP BY term
)
SELECT *, (SELECT count(*) FROM split WHERE contains(genre, term)) AS n_containing,
       (SELECT count(*) FROM split WHERE list_contains(parts, term)) AS n_exact
FROM terms
"""
