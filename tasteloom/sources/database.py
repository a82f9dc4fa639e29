"""JDBC readers and writers for relational database tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from tasteloom.functions.buckets import get_hash_bucket
from tasteloom.runtime import checkpoint_to_parquet

DATABASE_SETTING = "spark.tasteloom.databaseUrl"
EMBEDDED_DATABASE = "jdbc:derby:memory:tasteloom;create=true"

# Default maximum number of connections per read or write.
DEFAULT_NUM_CONNECTIONS = 8
JDBC_BATCH_SIZE = 10_000
MAX_WRITE_ATTEMPTS = 3

# Partition column that distributes rows evenly across readers, regardless of key skew.
READ_BUCKET, N_READ_BUCKETS = "read_bucket", 1024


def resolve_database_url(spark: SparkSession, url: str | None = None) -> str:
    """Return `url`, falling back to `spark.tasteloom.databaseUrl`.

    If neither is set, a local session uses an embedded database that other processes cannot access.
    """
    url = url or spark.conf.get(DATABASE_SETTING, EMBEDDED_DATABASE)
    if url == EMBEDDED_DATABASE and not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"name a database that the executors can reach in {DATABASE_SETTING}"
        )
    return url


def write_jdbc(
    frame: DataFrame,
    url: str,
    table: str,
    connections: int = DEFAULT_NUM_CONNECTIONS,
    **options: str,
) -> None:
    """Overwrite a table, adding `READ_BUCKET`. Use one connection for single-writer databases.

    `options` such as `driver`, `user` and `password` are passed to Spark's JDBC source. Each task
    commits independently, so a task retried after its commit inserts duplicates. The row count is
    therefore verified after the write, which is retried on a mismatch.
    """
    bucket = get_hash_bucket([monotonically_increasing_id()], N_READ_BUCKETS)
    bucketed_df = checkpoint_to_parquet(frame.withColumn(READ_BUCKET, bucket))
    n_rows = bucketed_df.count()
    # Concurrent writers only cause contention in the embedded database.
    n_writers = 1 if url == EMBEDDED_DATABASE else connections
    writer = bucketed_df.write.options(
        numPartitions=n_writers, batchsize=JDBC_BATCH_SIZE
    ).options(**options)
    for _ in range(MAX_WRITE_ATTEMPTS):
        writer.jdbc(url, table, mode="overwrite")
        if _query_aggregates(frame.sparkSession, url, table, ["COUNT(*)"], options) == (
            n_rows,
        ):
            return
    raise RuntimeError(
        f"{table} does not hold the {n_rows} rows that were written to it"
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    split_by: str | None = None,
    connections: int = DEFAULT_NUM_CONNECTIONS,
    **options: str,
) -> DataFrame:
    """Read a table, range-partitioned on `READ_BUCKET` if present, else on the integer `split_by`.

    The database computes the bounds, and subsequent projections and filters are pushed down.
    """
    reader = spark.read.options(fetchsize=JDBC_BATCH_SIZE).options(**options)
    table_df = reader.jdbc(url, table)
    split_by = READ_BUCKET if READ_BUCKET in table_df.columns else split_by
    if split_by in table_df.columns:
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
        quoted_col = dialect.quoteIdentifier(split_by)
        lower_bound, upper_bound = _query_aggregates(
            spark, url, table, [f"MIN({quoted_col})", f"MAX({quoted_col})"], options
        )
        if lower_bound is not None:
            table_df = reader.jdbc(
                url, table, split_by, lower_bound, upper_bound, int(connections)
            )
    return table_df.drop(READ_BUCKET)


def jdbc_table_exists(
    spark: SparkSession, url: str, table: str, **options: str
) -> bool:
    """Return whether the table exists, using the same check Spark runs before a write."""
    jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
    jdbc_options = jdbc.JdbcOptionsInWrite(
        url, table, spark._jvm.PythonUtils.toScalaMap(options)
    )
    dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
    connection = dialect.createConnectionFactory(jdbc_options).apply(-1)
    try:
        return jdbc.JdbcUtils.tableExists(connection, jdbc_options)
    finally:
        connection.close()


def _query_aggregates(
    spark: SparkSession, url: str, table: str, aggregates: list[str], options: dict
) -> tuple:
    """Push the aggregates down to the database and return their values."""
    select_list = ", ".join(
        f"{aggregate} AS a{index}" for index, aggregate in enumerate(aggregates)
    )
    result_df = spark.read.options(**options).jdbc(
        url, f"(SELECT {select_list} FROM {table}) answer"
    )
    return tuple(result_df.first())
