"""Versioned Parquet tables with atomic commits."""

import json
import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, collect_set, lit, rank
from pyspark.sql.types import BooleanType, StructField, StructType

from tasteloom.functions.buckets import get_hash_bucket
from tasteloom.runtime import get_block_rows, cached, materialize_lookup_table
from tasteloom.sources.folders import is_file, list_directory, read_text, write_text

# Flags a tombstone: a change that only deletes the earlier rows for its key.
TOMBSTONE_FIELD = StructField("_cleared", BooleanType())
BUCKET_COLUMN = "bucket"

# Compaction rewrites the base layer once the deltas reach this fraction of its row count.
COMPACTION_THRESHOLD = 0.25


class Layer(NamedTuple):
    """A directory of Parquet files, hash-partitioned by the first key column when large."""

    name: str
    n_rows: int
    n_buckets: int


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table stored as a base layer followed by delta layers.

    Each version is a small manifest listing its layers, so readers never see a partial commit.
    Writing an existing version is a no-op, which makes job and micro-batch retries idempotent.
    Nothing is overwritten or deleted; layers that no recent version references may be expired.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str] = ()
    compact_after: int = 16

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the last snapshot before the given version."""
        return self._merge(self._layers(before), self._scan)

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows matching `keys_df` on the first key column and any other keys it contains.

        Only the buckets for those keys are listed and read, and non-matching rows are filtered out
        before the layers are merged.
        """
        layers = self._layers(before)
        if not layers:
            return self.read(before)
        join_keys = [name for name in self.keys if name in keys_df.columns]
        lookup_df = materialize_lookup_table(keys_df.select(join_keys).distinct())

        @cache
        def get_matching_buckets(n_buckets: int) -> list[int]:
            return lookup_df.agg(
                collect_set(get_hash_bucket(self.keys[:1], n_buckets))
            ).first()[0]

        def scan_matching_rows(layer: Layer) -> DataFrame:
            buckets = (
                get_matching_buckets(layer.n_buckets) if layer.n_buckets > 1 else None
            )
            return self._scan(layer, buckets).join(lookup_df, join_keys, "left_semi")

        return self._merge(layers, scan_matching_rows)

    def has_version(self, version: int) -> bool:
        return is_file(self.spark, self._listing(version))

    def next_version(self) -> int:
        return max(self._versions(), default=-1) + 1

    def replace(self, rows: DataFrame, version: int) -> None:
        """Replace the entire contents of the table with `rows`."""
        self._commit([], rows.select(self.schema.names), version)

    def append(self, rows: DataFrame, version: int) -> None:
        """Append rows to a table that has no key columns."""
        self.upsert(rows, version)

    def upsert(
        self, rows: DataFrame, version: int, clear: DataFrame | None = None
    ) -> None:
        """Delete the existing rows whose key appears in `rows` or `clear`, then insert `rows`.

        Only the changes are written. Once there are `compact_after` layers, the deltas are compacted
        into one layer, or into the base layer if they reach `COMPACTION_THRESHOLD` of its row count.
        """
        layers = self._layers(version)
        changes = rows.select(
            *self.schema.names, lit(False).alias(TOMBSTONE_FIELD.name)
        )
        if clear is not None:
            tombstones = clear.select(
                *self.keys, lit(True).alias(TOMBSTONE_FIELD.name)
            ).distinct()
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        if not layers:
            return self.replace(rows, version)
        if len(layers) < self.compact_after:
            return self._commit(layers, changes, version)
        base_layer, *delta_layers = layers
        changes = self._newest([*map(self._scan, delta_layers), changes])
        if (
            sum(layer.n_rows for layer in delta_layers)
            < COMPACTION_THRESHOLD * base_layer.n_rows
        ):
            return self._commit([base_layer], changes, version)
        return self.replace(self._overlay(self._scan(base_layer), changes), version)

    def _merge(
        self, layers: Sequence[Layer], scan: Callable[[Layer], DataFrame]
    ) -> DataFrame:
        if not layers:
            null_columns = [
                lit(None).cast(f.dataType).alias(f.name) for f in self.schema
            ]
            return self.spark.range(0).select(null_columns)
        base_df, *deltas = map(scan, layers)
        return (self._overlay(base_df, self._newest(deltas)) if deltas else base_df)[
            self.schema.names
        ]

    def _newest(self, deltas: Sequence[DataFrame]) -> DataFrame:
        """Return each key's rows from the latest delta that contains the key."""
        columns = [*self.schema.names, TOMBSTONE_FIELD.name]
        deltas_with_age = (
            delta.select(*columns, lit(-i).alias("_age"))
            for i, delta in enumerate(deltas)
        )
        rows = reduce(DataFrame.union, deltas_with_age)
        if self.keys:
            recency_rank = rank().over(Window.partitionBy(*self.keys).orderBy("_age"))
            rows = rows.withColumn("_place", recency_rank).where("_place = 1")
        return rows.select(columns)

    def _overlay(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged_df = (
            base_df.join(changes, list(self.keys), "left_anti")
            if self.keys
            else base_df
        )
        upserts_df = changes.where(~col(TOMBSTONE_FIELD.name))
        return unchanged_df.select(self.schema.names).union(
            upserts_df.select(self.schema.names)
        )

    def _commit(
        self, existing_layers: Sequence[Layer], rows: DataFrame, version: int
    ) -> None:
        if self.has_version(version):
            return
        layer_name = f"{version:012d}-{uuid.uuid4().hex}"
        with cached(rows):
            n_rows = rows.count()
            n_buckets = (
                math.ceil(n_rows / get_block_rows(self.spark)) if self.keys else 1
            )
            if n_buckets > 1:
                bucketed_df = rows.withColumn(
                    BUCKET_COLUMN, get_hash_bucket(self.keys[:1], n_buckets)
                )
                writer = bucketed_df.hint("rebalance", BUCKET_COLUMN).write.partitionBy(
                    BUCKET_COLUMN
                )
            else:
                writer = rows.write
            writer.parquet(f"{self.path}/{layer_name}")
        layers = [*existing_layers, Layer(layer_name, n_rows, n_buckets)]
        write_text(self.spark, self._listing(version), json.dumps(layers))

    def _listing(self, version: int) -> str:
        return f"{self.path}/versions/{version:012d}"

    def _versions(self) -> list[int]:
        return list(
            map(
                int,
                filter(
                    str.isdigit, list_directory(self.spark, f"{self.path}/versions")
                ),
            )
        )

    def _layers(self, before: int | None) -> list[Layer]:
        """Return the snapshot's layers. Streams write consecutive versions, so need no directory listing."""
        if before and self.has_version(before - 1):
            latest_version = before - 1
        else:
            latest_version = max(
                (v for v in self._versions() if before is None or v < before),
                default=-1,
            )
        manifest = read_text(self.spark, self._listing(latest_version)) or "[]"
        return [Layer(*entry) for entry in json.loads(manifest)]

    def _scan(self, layer: Layer, buckets: Sequence[int] | None = None) -> DataFrame:
        reader = self.spark.read.schema(StructType([*self.schema, TOMBSTONE_FIELD]))
        layer_path = f"{self.path}/{layer.name}"
        if buckets is None:
            return reader.parquet(layer_path)
        bucket_dirs = {f"{BUCKET_COLUMN}={bucket}" for bucket in buckets} & {
            *list_directory(self.spark, layer_path)
        }
        return reader.parquet(*(f"{layer_path}/{name}" for name in sorted(bucket_dirs)))
