"""DuckDB SQL expressions and CTEs shared by the `_sql` modules."""

WHITESPACE_PATTERN = r"[\pZ\t-\r\x{85}]"


def trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def split_genres_sql(genre_expr: str) -> str:
    return f"list_transform(string_split({genre_expr}, ','), lambda piece: {trim_sql('piece')})"


def genre_names_sql(genre_expr: str) -> str:
    return f"list_distinct(list_filter({split_genres_sql(genre_expr)}, lambda name: name <> ''))"


def zero_if_missing_sql(expr: str) -> str:
    return f"if(NOT isnan({expr}), {expr}, 0)"


def union_all(queries) -> str:
    return "\nUNION ALL\n".join(queries)


RATED_CTE = """rated AS (
    SELECT user_id, anime_id, my_score FROM ratings
    WHERE user_id IS NOT NULL AND anime_id IS NOT NULL AND my_score > 0
)"""

RATING_PAIRS_CTE = f"""{RATED_CTE}, pairs AS (
    SELECT user_id, anime_id, max(my_score) AS my_score FROM rated GROUP BY ALL
)"""

IMPUTED_RATINGS_CTE = f"""filled AS (
    SELECT coalesce(user_id, 0) AS user_id, coalesce(anime_id, 0) AS anime_id,
           coalesce(my_score, 0) AS my_score,
           coalesce(title, 'unknown') AS title, coalesce(genre, 'unknown') AS genre,
           {zero_if_missing_sql("score")} AS score, coalesce(scored_by, 0) AS scored_by,
           {zero_if_missing_sql("rank")} AS rank, coalesce(popularity, 0) AS popularity
    FROM ratings
)"""

CATALOG_CTE = """catalog AS (
    SELECT anime_id, title, genre FROM ratings WHERE anime_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY anime_id ORDER BY title NULLS LAST, genre NULLS LAST) = 1
)"""

GENRE_MEMBERS_CTE = f"""{CATALOG_CTE}, members AS (
    SELECT anime_id, unnest({genre_names_sql("genre")}) AS genre FROM catalog
)"""

CLUSTER_LABELS_CTE = """labels AS (
    SELECT anime_id, cluster FROM stored_clusters GROUP BY anime_id, cluster
    QUALIFY row_number() OVER (PARTITION BY anime_id ORDER BY count(*) DESC, cluster) = 1
)"""

LATEST_UPDATES_CTE = """deciding AS (
    SELECT * FROM rating_updates WHERE user_id IS NOT NULL AND anime_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, anime_id ORDER BY updated_at DESC, update_id DESC) = 1
)"""
