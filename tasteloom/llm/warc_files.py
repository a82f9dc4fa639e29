"""Read and write standard WARC files to import and export archive records (see `warc`)."""

import gzip
import io
import re
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tasteloom.llm.files import attempt_file_name, create_file, resolve_uri, open_file
from tasteloom.llm.texts import SLICE_BYTES, to_python
from tasteloom.llm.warc import RECORD_END, record_bytes

CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*([0-9]+)", re.IGNORECASE)
HTTP_CONTENT_TYPE = re.compile(
    rb"\r\ncontent-type:[ \t]*application/http", re.IGNORECASE
)


def write_warc_files(records: DataFrame, output_dir: str) -> DataFrame:
    """Write each partition to a new `output_dir` as a `.warc.gz` file, one gzip member per record.

    Returns the `path` of each file, also saved as the `manifest` table. The manifest excludes
    files written by failed task attempts.
    """
    spark = records.sparkSession
    uri = resolve_uri(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        path = f"{uri}/{attempt_file_name('.warc.gz')}"
        with create_file(path) as file:
            for batch in chain([first_batch], batches):
                for record in batch["record"]:
                    file.write(gzip.compress(record.as_py(), compresslevel=6, mtime=0))
        yield pa.record_batch([pa.array([path])], ["path"])

    manifest = records.select(record_bytes().alias("record")).mapInArrow(
        write_partition, "path string"
    )
    manifest.write.parquet(f"{output_dir}/manifest")
    return spark.read.schema("path string").parquet(f"{output_dir}/manifest")


def list_warc_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the `path` of every WARC file, for directories without a manifest."""
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.warc{,.gz}"}
    files = spark.read.load(input_dir, "binaryFile", **options)
    return files.select(col("_metadata.file_path").alias("path"))


def read_warc_files(files: DataFrame) -> DataFrame:
    """Read the records from each `path`, plain or gzipped. Files are streamed, not fully loaded.

    A truncated or incorrectly framed record fails the job.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(to_python(batch["path"]) for batch in batches):
            with io.BufferedReader(open_file(path), 1 << 20) as file:
                yield from _batch_records(
                    _parse_records(gzip.open(file) if path.endswith(".gz") else file)
                )

    n_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    paths = files.select("path").repartition(n_partitions, "path")
    return paths.mapInArrow(read_partition, "head binary, payload binary")


def _parse_records(stream: BinaryIO) -> Iterator[dict[str, bytes]]:
    while header := stream.readline():
        while header.startswith(b"WARC/") and not header.endswith(RECORD_END):
            if not (line := stream.readline()):
                break
            header += line
        length_match = CONTENT_LENGTH.search(header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(f"damaged WARC record: {header[:200]!r}")
        http_header_end = (
            block.find(RECORD_END) if HTTP_CONTENT_TYPE.search(header) else -1
        )
        payload_start = 0 if http_header_end < 0 else http_header_end + len(RECORD_END)
        yield {"head": header + block[:payload_start], "payload": block[payload_start:]}


def _batch_records(records: Iterator[dict[str, bytes]]) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for record in records:
        rows.append(record)
        n_bytes += sum(map(len, record.values()))
        if n_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows)
            rows, n_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)
