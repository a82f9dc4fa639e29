"""Read and write tables by location, so that jobs are independent of the storage format.

A location is one of
  `jdbc:<address>#<table>`  a database table,
  `<path>.csv`              a CSV file or directory with headers,
  any other path            a Parquet file or directory.

Options use URL query syntax. Databases accept Spark's JDBC options and `connections`, for example
`...#lists?driver=org.sqlite.JDBC&connections=1`. CSV inputs accept `line_breaks=true` for multiline
fields, and `quarantine=<location>` as the destination for malformed lines.
"""

import logging
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tasteloom.operators.cleaning import infer_types
from tasteloom.runtime import checkpoint_to_parquet, new_scratch_path
from tasteloom.schemas import BIGINT, TABLE_SCHEMAS, enforce_schema
from tasteloom.sources.csv_files import read_csv, read_csv_with_rejects, write_csv
from tasteloom.sources.database import jdbc_table_exists, read_jdbc, write_jdbc
from tasteloom.sources.folders import OUTPUT_MARKER, is_file, replacing

log = logging.getLogger(__name__)


def _is_jdbc_location(location: str) -> bool:
    return location.startswith("jdbc:")


def _is_csv(location: str) -> bool:
    return strip_location_options(location).rstrip("/").endswith(".csv")


def strip_location_options(location: str) -> str:
    """Return the location without its query-string options."""
    return location.partition("?")[0]


def _parse_location_options(location: str) -> dict[str, str]:
    return dict(parse_qsl(location.partition("?")[2]))


def _parse_jdbc_location(location: str) -> dict[str, str]:
    url, _, table = location.rpartition("#")
    if not url or not table:
        raise ValueError("a database location has the form jdbc:<address>#<table>")
    return {
        "url": url,
        "table": strip_location_options(table),
        **_parse_location_options(table),
    }


def _read_csv_table(
    spark: SparkSession, path: str, line_breaks: str = "false", quarantine: str = ""
) -> DataFrame:
    raw_df, rejected_df = read_csv_with_rejects(spark, path, line_breaks == "true")
    if quarantine or not rejected_df.isEmpty():
        quarantine = quarantine or new_scratch_path(spark, "quarantine")
        if n_rejected := replace_table(rejected_df, quarantine).count():
            log.warning(
                "%d lines of %s are no sound records, see %s",
                n_rejected,
                path,
                quarantine,
            )
    return raw_df


def read_table(
    spark: SparkSession, location: str, schema: StructType | None = None
) -> DataFrame:
    """Read all columns of a table. Those in `schema` are required and cast to their declared types.

    For CSV tables, the types of the remaining columns are inferred.
    """
    schema = schema or StructType()
    if _is_jdbc_location(location):
        partition_column = next(
            (field.name for field in schema if field.dataType == BIGINT), None
        )
        return enforce_schema(
            read_jdbc(
                spark, split_by=partition_column, **_parse_jdbc_location(location)
            ),
            schema,
        )
    if _is_csv(location):
        raw_df = _read_csv_table(
            spark, strip_location_options(location), **_parse_location_options(location)
        )
        extra_columns = [name for name in raw_df.columns if name not in schema.names]
        return infer_types(enforce_schema(raw_df, schema), extra_columns)
    return enforce_schema(spark.read.parquet(location), schema)


def replace_table(frame: DataFrame, location: str) -> DataFrame:
    """Overwrite the table at `location` and read it back to avoid recomputing `frame`."""
    spark = frame.sparkSession
    if _is_jdbc_location(location):
        write_jdbc(frame, **_parse_jdbc_location(location))
        return read_table(spark, location, frame.schema)
    if _is_csv(location):
        write_csv(frame, location)
        return read_csv(spark, location, frame.schema)
    with replacing(frame, location) as writer:
        writer.parquet(location)
    return spark.read.schema(frame.schema).parquet(location)


def replace_rows(frame: DataFrame, location: str, condition: Column) -> DataFrame:
    """Replace the rows matching `condition` with `frame`, creating the table if needed."""
    spark = frame.sparkSession
    frame = checkpoint_to_parquet(frame)
    if _table_exists(spark, location):
        retained_df = checkpoint_to_parquet(
            read_table(spark, location, frame.schema).where(~condition)
        )
        replace_table(frame.unionByName(retained_df), location)
    else:
        replace_table(frame, location)
    return frame


def _table_exists(spark: SparkSession, location: str) -> bool:
    if _is_jdbc_location(location):
        return jdbc_table_exists(spark, **_parse_jdbc_location(location))
    return is_file(spark, f"{location}/{OUTPUT_MARKER}")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the named table as a file stream, processing files in arrival order."""
    path = table_path(data_dir, name)
    if is_file(spark, path):
        # The file source requires a directory or a glob, so express the file name as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)
