"""Streaming jobs that serve and monitor recommendation requests."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, unix_micros, when

from tasteloom.operators.catalog import build_catalog
from tasteloom.operators.factorization import fit_factors
from tasteloom.operators.interactions import rated_rows
from tasteloom.operators.recommending import fold_in_requests
from tasteloom.operators.requests import rank_candidates
from tasteloom.operators.serving import SERVED
from tasteloom.runtime import materialize, new_scratch_path
from tasteloom.sources.versioned import VersionedTable
from tasteloom.streaming.base import StreamJob


class RequestServer(StreamJob):
    """Serves the top-ranked scored candidates for each incoming request.

    Candidates are bucketed by request ID once per run, so a batch reads only the buckets it needs.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        candidates: DataFrame,
        catalog: DataFrame,
    ):
        super().__init__(spark, folder)
        self.catalog = materialize(catalog)
        candidates_path = new_scratch_path(spark, "pools")
        self.candidates = VersionedTable(
            spark, candidates_path, candidates.schema, ["request_id"]
        )
        self.candidates.replace(candidates, 0)
        self.lists = self.table(
            "lists",
            "request_id bigint, place int, anime_id bigint, genre_match int, "
            "title string, genre string",
            ["request_id"],
        )

    def store(self, batch: DataFrame, version: int) -> None:
        ranked = rank_candidates(
            self.candidates.lookup(batch), batch, self.catalog, SERVED
        )
        self.lists.upsert(
            ranked.withColumnRenamed("rec_rank", "place"), version, clear=batch
        )

    def result(self) -> DataFrame:
        return self.lists.read()


class FoldInServer(StreamJob):
    """Serves requests by folding them into a shared model, trained only if none is saved yet."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, ratings: DataFrame):
        super().__init__(spark, folder)
        self.anime = self.table(
            "model",
            "anime_id bigint, n_ratings bigint, factors array<float>, title string, genre string",
        )
        self.lists = self.table(
            "lists",
            "request_id bigint, rec_rank int, anime_id bigint, rating float, "
            "title string, genre string",
            ["request_id"],
        )
        if not self.anime.has_version(0):
            self.anime.replace(
                fit_factors(rated_rows(ratings)).anime.join(
                    build_catalog(ratings), "anime_id"
                ),
                0,
            )

    def store(self, batch: DataFrame, version: int) -> None:
        self.lists.upsert(
            fold_in_requests(batch, self.anime.read()), version, clear=batch
        )

    def result(self) -> DataFrame:
        return self.lists.read()


def request_events(requests: DataFrame, candidates: DataFrame) -> DataFrame:
    """Union the request and candidate streams; each row has `requested_at` or `scored_at` set."""
    request_times = requests.select("request_id", "requested_at")
    return request_times.unionByName(
        candidates.select("request_id", "scored_at"), allowMissingColumns=True
    )


class UnansweredRequests(StreamJob):
    """Flags requests in `request_events` whose candidates are late or missing.

    Aggregating the unioned streams keeps only two timestamps of state per request. A stream-stream
    join would keep every candidate in state, and could not classify the latest requests until the
    watermark passed them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        deadline: timedelta = timedelta(minutes=10),
    ):
        super().__init__(spark, folder)
        self.deadline = deadline
        self.flagged = self.table(
            "flagged",
            "request_id bigint, requested_at timestamp, first_scored_at timestamp, status string",
            ["request_id"],
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy("request_id").agg(
            F.max("requested_at").alias("requested_at"),
            F.min("scored_at").alias("first_scored_at"),
        )

    def store(self, batch: DataFrame, version: int) -> None:
        latency_micros = unix_micros("first_scored_at") - unix_micros("requested_at")
        status = when(isnull("first_scored_at"), "never").when(
            latency_micros > self.deadline // timedelta.resolution, "late"
        )
        requests = batch.dropna(subset=["requested_at"]).withColumn("status", status)
        self.flagged.upsert(requests.dropna(subset=["status"]), version, clear=requests)

    def result(self) -> DataFrame:
        return self.flagged.read()
