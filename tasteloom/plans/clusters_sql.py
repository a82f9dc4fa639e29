"""DuckDB reference queries for `clusters`."""

from tasteloom.plans.shared_sql import (
    IMPUTED_RATINGS_CTE,
    GENRE_MEMBERS_CTE,
    zero_if_missing_sql,
    union_all,
)
from tasteloom.schemas import FEATURE_COLUMNS

_FEATURE_MEAN_EXPRS = ", ".join(
    f"avg({name}) AS mean_{name}" for name in FEATURE_COLUMNS
)


def _squared_distance_sql(name: str) -> str:
    stddev_expr = f"(SELECT nullif(stddev_samp({name}), 0) FROM stored_clusters)"
    return f"coalesce(pow(({zero_if_missing_sql(name)} - mean_{name}) / {stddev_expr}, 2), 0)"


def _feature_drift_sql(name: str) -> str:
    return f"""
    SELECT '{name}' AS feature, *, (new_mean - old_mean) / nullif(old_stddev, 0) AS shift
    FROM (SELECT avg({name}) AS old_mean, stddev_samp({name}) AS old_stddev FROM stored_clusters)
    POSITIONAL JOIN
         (SELECT avg({name}) AS new_mean, stddev_samp({name}) AS new_stddev FROM filled)"""


NEAREST_CLUSTERS = f"""
WITH centres AS (SELECT cluster, {_FEATURE_MEAN_EXPRS} FROM stored_clusters GROUP BY cluster)
SELECT user_id, anime_id, my_score, cluster,
       sqrt({" + ".join(map(_squared_distance_sql, FEATURE_COLUMNS))}) AS distance
FROM (SELECT *, row_number() OVER () AS row_no FROM ratings), centres
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY distance, cluster) = 1
"""

ANIME_LABELS = """
SELECT anime_id, cluster, (sum(count(*)) OVER anime)::BIGINT AS n_rows,
       (count(*) OVER anime)::INT AS n_labels, count(*) / n_rows AS share
FROM stored_clusters GROUP BY anime_id, cluster WINDOW anime AS (PARTITION BY anime_id)
QUALIFY row_number() OVER (PARTITION BY anime_id ORDER BY count(*) DESC, cluster) = 1
"""

CLUSTER_MEANS = f"""
SELECT cluster, count(*) AS n_rows, count(DISTINCT anime_id) AS n_anime, {_FEATURE_MEAN_EXPRS}
FROM stored_clusters GROUP BY cluster
"""

CLUSTER_GENRE_DISTRIBUTION = f"""
WITH {GENRE_MEMBERS_CTE}, sizes AS (SELECT cluster, count(*) AS size FROM stored_clusters GROUP BY cluster)
SELECT cluster, genre, count(*) AS n_rows, n_rows / size AS share,
       share * (SELECT sum(size) FROM sizes) / sum(n_rows) OVER (PARTITION BY genre) AS lift
FROM stored_clusters JOIN members USING (anime_id) JOIN sizes USING (cluster)
GROUP BY cluster, genre, size
"""

FEATURE_DRIFT = f"WITH {IMPUTED_RATINGS_CTE} " + union_all(
    map(_feature_drift_sql, FEATURE_COLUMNS)
)

LABEL_COUNTS = (
    "SELECT anime_id, cluster, count(*) AS n_rows FROM stored_clusters GROUP BY ALL"
)
