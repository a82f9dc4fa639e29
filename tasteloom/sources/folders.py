"""Helpers for small files and directory listings on any file system configured in Spark."""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import combinations, product

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, count, xxhash64

# Marker file written to every published output directory. It lists the output's columns.
OUTPUT_MARKER = "_PUBLISHED"


def locate(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file rather than a directory."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.isFile(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = locate(spark, path)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return sorted(entry.getPath().getName() for entry in entries)


def validate_no_path_overlap(
    spark: SparkSession, inputs: Sequence[str], outputs: Sequence[str]
) -> None:
    """Raise if an output location equals, contains or is nested in an input or another output."""

    def normalize_location(location: str) -> str:
        if location.startswith("jdbc:"):
            url, _, table = location.rpartition("#")
            return f"{url}#{table.partition('?')[0].lower()}/"
        file_system, hadoop_path = locate(spark, location.partition("?")[0])
        return file_system.makeQualified(hadoop_path).toString() + "/"

    inputs = list(map(normalize_location, inputs))
    outputs = list(map(normalize_location, outputs))
    for output, other in [*product(outputs, inputs), *combinations(outputs, 2)]:
        if output.startswith(other) or other.startswith(output):
            raise ValueError(f"the output {output[:-1]} overlaps {other[:-1]}")


@contextmanager
def replacing(
    frame: DataFrame, path: str, names: Sequence[str] = ()
) -> Iterator[DataFrameWriter]:
    """Yield an overwrite-mode writer if `path` has no data or a prior output with the same columns.

    This prevents a mistyped path from deleting unrelated files or another job's output. Pass the
    output's columns as `names` when `frame` has already serialized them to text.
    """
    spark = frame.sparkSession
    columns_json = json.dumps(names or frame.columns)
    file_system, _ = locate(spark, path)

    def count_matches(pattern: str) -> int:
        return len(file_system.globStatus(locate(spark, f"{path}/{pattern}")[1]) or [])

    is_prior_output = read_text(spark, f"{path}/{OUTPUT_MARKER}") == columns_json
    if is_file(spark, path) or count_matches("[^_.]*") > (
        count_matches("part-*") if is_prior_output else 0
    ):
        raise FileExistsError(
            f"{path} holds files that are no earlier output of this job"
        )
    yield frame.write.mode("overwrite")
    write_text(spark, f"{path}/{OUTPUT_MARKER}", columns_json)


def compute_path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when any file under `path` is added, removed or rewritten."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files.agg(concat_ws(" files, digest ", count("*"), F.hex(digest))).first()[0]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a marker or report. New files are created atomically."""
    file_system, hadoop_path = locate(spark, path)
    is_new = not file_system.exists(hadoop_path)
    write_path = hadoop_path.suffix(f".{uuid.uuid4().hex}") if is_new else hadoop_path
    stream = file_system.create(write_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if is_new and not file_system.rename(write_path, hadoop_path):
        raise FileExistsError(f"{path} was written by someone else meanwhile")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, hadoop_path = locate(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
