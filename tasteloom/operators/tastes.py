"""Genre audience estimates, user genre preferences and user segmentation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    from_json,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline_outer,
    lit,
    posexplode_outer,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    when,
)

from tasteloom.functions.genres import distinct_genres
from tasteloom.operators.catalog import explode_distinct_genres, index_genres
from tasteloom.operators.clustering import N_CLUSTERS, SEED
from tasteloom.operators.interactions import is_rated
from tasteloom.operators.kmeans import MAX_ITERATIONS
from tasteloom.operators.ranking import top_k
from tasteloom.runtime import (
    broadcast_if_small,
    materialize_lookup_table,
    materialize,
    checkpoint_to_parquet,
    compute_num_partitions,
)
from tasteloom.schemas import build_schema

# HyperLogLog sketches use 2^14 buckets, for a standard error of under one percent.
SKETCH_BITS = 14


def estimate_genre_audiences(ratings: DataFrame) -> DataFrame:
    """Return the exact rating count and approximate distinct user count per genre.

    The genre "" is the rollup across all genres. Each distinct genre string is split once, and
    each task shuffles one sketch per genre.
    """
    rated = ratings.where(is_rated()).withColumnRenamed("genre", "text")
    genres = (
        rated.select("text")
        .distinct()
        .select("text", explode(distinct_genres("text")).alias("name"))
        .select("text", explode(array("name", lit(""))).alias("genre"))
        .distinct()
    )
    n_users = hll_sketch_estimate(hll_sketch_agg("user_id", SKETCH_BITS))
    return (
        rated.join(materialize_lookup_table(genres), "text")
        .groupBy("genre")
        .agg(count("*").alias("n_rows"), n_users.alias("n_users"))
    )


def _repartition_by_user(interactions: DataFrame, anime_genres: DataFrame) -> DataFrame:
    """Repartition by user so that each partition has about one block of rows after the genre join.

    By default, Spark would size partitions from the compressed input, without accounting for the
    join's fan-out.
    """
    interactions = checkpoint_to_parquet(interactions)
    rating_counts = (
        interactions.groupBy("anime_id").count().join(anime_genres, "anime_id", "left")
    )
    n_rows = rating_counts.agg(F.sum("count")).first()[0] or 0
    return interactions.repartition(
        compute_num_partitions(interactions.sparkSession, n_rows), "user_id"
    )


def rank_favourite_genres(
    interactions: DataFrame, catalog: DataFrame, k: int = 3
) -> DataFrame:
    """Return each user's top `k` genres by total score, breaking ties by highest mean score."""
    anime_genres = materialize_lookup_table(explode_distinct_genres(catalog))
    totals = (
        _repartition_by_user(interactions, anime_genres)
        .join(anime_genres, "anime_id")
        .groupBy("user_id", "genre")
        .agg(count("*").alias("n_rated"), F.sum("my_score").alias("total"))
    )
    top_genres = top_k(totals, ["user_id"], [desc("total"), "n_rated", "genre"], k)
    mean_score = (col("total") / col("n_rated")).alias("mean_score")
    return top_genres.select("user_id", "place", "genre", "n_rated", mean_score)


def compute_genre_shares(interactions: DataFrame, anime_genres: DataFrame) -> DataFrame:
    """Compute each user's `n_rated` and the fraction of their anime in each of their `genre_nos`."""
    genres_by_anime = anime_genres.groupBy("anime_id").agg(
        collect_list("genre_no").alias("genre_nos")
    )
    # Each anime explodes to one row per genre (one row if it has none), so count only the first.
    is_first = coalesce("index", lit(0)) == 0
    genre_count = when(col("genre_no").isNotNull(), struct("genre_no", "n"))
    return (
        _repartition_by_user(interactions, anime_genres)
        .join(materialize_lookup_table(genres_by_anime), "anime_id", "left")
        .select("user_id", posexplode_outer("genre_nos").alias("index", "genre_no"))
        .groupBy("user_id", "genre_no")
        .agg(count("*").alias("n"), count_if(is_first).alias("n_first"))
        .groupBy("user_id")
        .agg(
            F.sum("n_first").alias("n_rated"),
            sort_array(collect_list(genre_count)).alias("counts"),
        )
        .withColumn("shares", transform("counts.n", lambda n: n / col("n_rated")))
        .select(
            "user_id", "n_rated", col("counts.genre_no").alias("genre_nos"), "shares"
        )
    )


def _to_sparse_vector(size: int, indices_col: str, values_col: str) -> Column:
    """Build an MLlib sparse vector via JSON, since a struct cannot be cast to one directly."""
    fields = {
        "type": 0,
        "size": size,
        "indices": col(indices_col),
        "values": col(values_col),
    }
    vector = struct(*(lit(value).alias(name) for name, value in fields.items()))
    vector_json = to_json(struct(vector.alias("vector")))
    return from_json(vector_json, build_schema(vector=VectorUDT()))["vector"]


def cluster_users_by_genre(
    interactions: DataFrame, catalog: DataFrame, k: int = N_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Run k-means on genre shares and return each user's `segment` and centroid `distance`."""
    anime_genres, n_genres = index_genres(explode_distinct_genres(catalog))
    users = checkpoint_to_parquet(compute_genre_shares(interactions, anime_genres))
    if users.isEmpty():
        return users.select(
            "user_id", "n_rated", lit(0).alias("segment"), lit(0.0).alias("distance")
        )
    features = _to_sparse_vector(max(n_genres, 1), "genre_nos", "shares")
    # MLlib's seeded initialization depends on partitioning and row order, so derive both from ids.
    n_partitions = int(users.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_users = users.repartition(n_partitions, "user_id").sortWithinPartitions(
        "user_id"
    )
    vectors = materialize(partitioned_users.withColumn("features", features))
    model = KMeans(k=k, maxIter=MAX_ITERATIONS, seed=seed, predictionCol="segment").fit(
        vectors
    )
    return _with_centroid_distances(
        checkpoint_to_parquet(model.transform(vectors).drop("features"))
    )


def _with_centroid_distances(users: DataFrame) -> DataFrame:
    """Compute each user's distance to their segment's centroid from their non-zero shares only.

    The squared distance is the centroid's squared norm plus s(s - 2m) for each share s with mean m.
    """
    entries = users.select(
        "user_id",
        "n_rated",
        "segment",
        inline_outer(arrays_zip("genre_nos", "shares")).alias("genre_no", "share"),
    ).fillna({"genre_no": 0, "share": 0.0})
    share, mean = col("share"), col("mean")
    centroids = materialize(
        entries.groupBy("segment", "genre_no")
        .agg(F.sum(share).alias("total"))
        .join(users.groupBy("segment").count(), "segment")
        .select("segment", "genre_no", (col("total") / col("count")).alias("mean"))
    )
    squared_norms = materialize_lookup_table(
        centroids.groupBy("segment").agg(F.sum(mean * mean).alias("squared_length"))
    )
    distance = sqrt(greatest(col("squared_length") + col("excess"), lit(0.0)))
    return (
        entries.join(broadcast_if_small(centroids), ["segment", "genre_no"])
        .groupBy("user_id", "n_rated", "segment")
        .agg(F.sum(share * (share - 2 * mean)).alias("excess"))
        .join(squared_norms, "segment")
        .select("user_id", "n_rated", "segment", distance.alias("distance"))
    )
