"""Named queries over a data directory that stores the site's tables as `<name>.parquet`.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write output use a new
directory under `spark.checkpoint.dir`; call the underlying job directly to set the output path.

A module's `_sql` counterpart defines equivalent DuckDB queries that the tests use as a reference.
"""
