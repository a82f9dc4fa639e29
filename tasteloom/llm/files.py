"""Direct binary file I/O from tasks, on any file system that Arrow supports."""

import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tasteloom.sources.folders import locate


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return Spark's fully qualified URI for `path`, so it resolves the same on every node."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def attempt_file_name(suffix: str) -> str:
    """Return a file name that sorts by partition and is unique to this task attempt."""
    return f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}{suffix}"


def create_file(uri: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent directory if needed."""
    file_system, path = FileSystem.from_uri(uri)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)
