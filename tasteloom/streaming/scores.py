"""Streaming jobs that consume the rating change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_from_unix_date,
    desc,
    floor,
    lit,
    unix_seconds,
)

from tasteloom.operators.interactions import get_latest_updates, is_rated
from tasteloom.operators.ranking import top_k
from tasteloom.schemas import RATING_KEY_COLUMNS
from tasteloom.streaming.base import StreamJob

SECONDS_PER_DAY = 86_400


class CurrentRatings(StreamJob):
    """Maintains each user's current scores. Tombstones ensure that removed pairs stay removed."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.pairs = self.table(
            "pairs",
            "user_id bigint, anime_id bigint, my_score int, "
            "update_id bigint, updated_at timestamp, removed boolean",
            RATING_KEY_COLUMNS,
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return get_latest_updates(stream)

    def store(self, batch: DataFrame, version: int) -> None:
        self.pairs.upsert(batch, version)

    def result(self) -> DataFrame:
        return self.pairs.read().where(~col("removed")).drop("removed")


class AnimeScores(CurrentRatings):
    """Maintains each anime's rating count and mean score as scores are updated and deleted.

    For each changed pair, the previous score is retracted from the anime's integer totals and the
    new score is added, which avoids re-aggregating that anime's other ratings.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = self.table(
            "totals", "anime_id bigint, n_rated bigint, total bigint", ["anime_id"]
        )

    def store(self, batch: DataFrame, version: int) -> None:
        def build_deltas(pairs: DataFrame, sign: int) -> DataFrame:
            active_ratings = pairs.where(is_rated() & ~col("removed"))
            return active_ratings.select("anime_id", lit(sign), sign * col("my_score"))

        previous_pairs = self.pairs.lookup(batch, before=version)
        totals = (
            self.totals.lookup(batch, before=version)
            .union(build_deltas(previous_pairs, -1))
            .union(build_deltas(batch, +1))
            .groupBy("anime_id")
            .agg(F.sum("n_rated").alias("n_rated"), F.sum("total").alias("total"))
        )
        self.totals.upsert(totals, version)
        super().store(batch, version)

    def result(self) -> DataFrame:
        rated = self.totals.read().where(col("n_rated") > 0)
        return rated.select(
            "anime_id", "n_rated", (col("total") / col("n_rated")).alias("mean_score")
        )


class DailyTrending(StreamJob):
    """Maintains the top `k` anime by number of new scores for each UTC day.

    Counts only increase, so a day's top `k` can be recomputed from its previous top `k` and the
    updated counts.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = 5):
        super().__init__(spark, folder)
        self.k = k
        self.charts = self.table(
            "charts",
            "rated_on date, place int, anime_id bigint, n_updates bigint, mean_score double",
            ["rated_on"],
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        utc_day = date_from_unix_date(
            floor(unix_seconds("updated_at") / SECONDS_PER_DAY).cast("int")
        )
        return (
            stream.where(is_rated() & ~col("removed"))
            .select("update_id", utc_day.alias("rated_on"), "anime_id", "my_score")
            .dropDuplicates(["update_id"])
            .groupBy("rated_on", "anime_id")
            .agg(count("*").alias("n_updates"), avg("my_score").alias("mean_score"))
        )

    def store(self, batch: DataFrame, version: int) -> None:
        unchanged = self.charts.lookup(batch, before=version).join(
            batch, ["rated_on", "anime_id"], "left_anti"
        )
        candidates = unchanged.drop("place").unionByName(batch)
        self.charts.upsert(
            top_k(candidates, ["rated_on"], [desc("n_updates"), "anime_id"], self.k),
            version,
        )

    def result(self) -> DataFrame:
        return self.charts.read()
