"""Brute-force DuckDB reference queries for `audience`."""

from tasteloom.plans.shared_sql import CATALOG_CTE, GENRE_MEMBERS_CTE, RATING_PAIRS_CTE

ANIME_STATISTICS = """
WITH listed AS (
    SELECT anime_id, max(my_score) FILTER (my_score > 0) AS best FROM ratings
    WHERE user_id IS NOT NULL AND anime_id IS NOT NULL GROUP BY user_id, anime_id
)
SELECT anime_id, count(*) AS n_listed, count(best) AS n_rated,
       sum(best)::DOUBLE / count(best) AS mean_score, stddev_samp(best) AS stddev_score,
       if(n_rated > 0, rank() OVER (ORDER BY mean_score DESC NULLS LAST), NULL)::INT AS score_rank,
       (rank() OVER (ORDER BY n_listed DESC))::INT AS popularity_rank
FROM listed GROUP BY anime_id
"""

TOP_ANIME_PER_GENRE = f"""
WITH {RATING_PAIRS_CTE}, {GENRE_MEMBERS_CTE}, damped AS (
    SELECT anime_id, count(*) AS n_rated,
           (sum(my_score) + 10 * (SELECT avg(my_score) FROM pairs)) / (n_rated + 10) AS damped_score
    FROM pairs GROUP BY anime_id
)
SELECT members.genre,
       (row_number() OVER (
           PARTITION BY members.genre ORDER BY round(damped_score, 9) DESC, anime_id
       ))::INT AS place,
       anime_id, title, n_rated, damped_score
FROM damped JOIN catalog USING (anime_id) JOIN members USING (anime_id)
WHERE NOT contains(catalog.genre, 'Hentai') QUALIFY place <= 5
"""

POPULAR_UNSEEN_ANIME = f"""
WITH {RATING_PAIRS_CTE}, chart AS (SELECT anime_id, count(*) AS n_raters FROM pairs GROUP BY anime_id),
users AS (SELECT DISTINCT user_id FROM ratings WHERE user_id IS NOT NULL AND anime_id IS NOT NULL)
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY n_raters DESC, anime_id))::INT AS place,
       anime_id, n_raters
FROM (SELECT * FROM users, chart) ANTI JOIN ratings USING (user_id, anime_id) QUALIFY place <= 5
"""

FAVOURITE_GENRES = f"""
WITH {RATING_PAIRS_CTE}, {GENRE_MEMBERS_CTE}
SELECT user_id,
       (row_number() OVER (
           PARTITION BY user_id ORDER BY sum(my_score) DESC, avg(my_score) DESC, genre
       ))::INT AS place,
       genre, count(*) AS n_rated, avg(my_score) AS mean_score
FROM pairs JOIN members USING (anime_id) GROUP BY user_id, genre QUALIFY place <= 3
"""

NEIGHBOURS_BY_RATINGS = f"""
WITH {RATING_PAIRS_CTE}, normed AS (
    SELECT *, sqrt(sum(my_score * my_score) OVER (PARTITION BY anime_id)) AS norm FROM pairs
), cosines AS (
    SELECT one.anime_id, other.anime_id AS other_id, count(*) AS n_common,
           sum(one.my_score * other.my_score) / any_value(one.norm * other.norm) AS similarity
    FROM normed one JOIN normed other USING (user_id)
    WHERE one.anime_id <> other.anime_id GROUP BY ALL
)
SELECT anime_id,
       (row_number() OVER (
           PARTITION BY anime_id ORDER BY round(similarity, 9) DESC, other_id))::INT AS place,
       other_id, n_common, similarity
FROM cosines QUALIFY place <= 5
"""

NEIGHBOURS_BY_GENRES = f"""
WITH {CATALOG_CTE}, tokens AS (
    SELECT anime_id, len(words) AS size, unnest(words) AS token
    FROM (SELECT *, list_distinct(regexp_extract_all(lower(genre), '[a-z0-9_]+')) AS words
          FROM catalog)
), shared AS (
    SELECT one.anime_id, other.anime_id AS other_id, count(*)::INT AS n_shared,
           n_shared / (any_value(one.size + other.size) - n_shared) AS similarity
    FROM tokens one JOIN tokens other USING (token) WHERE one.anime_id <> other.anime_id
    GROUP BY one.anime_id, other.anime_id
)
SELECT anime_id,
       (row_number() OVER (PARTITION BY anime_id ORDER BY similarity DESC, other_id))::INT AS place,
       other_id, n_shared, similarity
FROM shared QUALIFY place <= 5
"""
