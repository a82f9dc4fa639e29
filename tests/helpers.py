"""Helpers for comparing Spark results against DuckDB and plain Python reference results."""

import io
from collections import defaultdict
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tasteloom.plans.shared_sql import CATALOG_CTE, RATED_CTE


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings within a `with` block."""
    original_conf = spark.conf.getAll
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in reversed(values):
            if name in original_conf:
                spark.conf.set(name, original_conf[name])
            else:
                spark.conf.unset(name)


def capture_stages(spark, action) -> list:
    """Run `action` and return the status store records for its stages."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def get_job_ids():
        context.listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    previous_job_ids = get_job_ids()
    action()
    stage_ids = {
        stage_id
        for job_id in get_job_ids() - previous_job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return [
        context.statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_stage_ids
    ]


def get_query_plan(df: DataFrame, mode="simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def run_sql(sql, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            if path.stem in sql:
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'"
                )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples in a canonical order, with timestamps as microseconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return sort_rows(zip(*(column.to_pylist() for column in columns)))


def sort_rows(rows) -> list[tuple]:
    def to_sort_key(value):
        if value is None or value != value:
            return (1 if value is None else 2, 0)
        return (0, round(value, 7) if isinstance(value, float) else value)

    return sorted(
        map(tuple, rows), key=lambda row: [to_sort_key(value) for value in row]
    )


def assert_rows_equal(result, expected, tolerance=1e-9):
    """Assert that the rows are equal as multisets, comparing floats within `tolerance`."""

    def to_approx(value):
        if isinstance(value, float):
            return pytest.approx(value, rel=tolerance, abs=tolerance, nan_ok=True)
        return value

    actual = collect_sorted_rows(result)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or actual_row == tuple(
            map(to_approx, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(result: DataFrame, sql, data_dir):
    """Assert that column names, types and rows match the DuckDB result, which must be non-empty."""

    def get_column_types(table):
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert get_column_types(actual) == get_column_types(
        expected
    ), f"got {get_column_types(actual)}, wanted {get_column_types(expected)}"
    assert len(expected) > 0
    assert_rows_equal(actual, collect_sorted_rows(expected))


def fetch_sql_rows(sql, data_dir) -> list[tuple]:
    return collect_sorted_rows(run_sql(sql, data_dir))


def load_rating_triples(data_dir) -> list[tuple]:
    return fetch_sql_rows(f"WITH {RATED_CTE} SELECT * FROM rated", data_dir)


def load_catalog(data_dir) -> dict[int, tuple]:
    rows = fetch_sql_rows(f"WITH {CATALOG_CTE} SELECT * FROM catalog", data_dir)
    return {anime_id: (title, genre) for anime_id, title, genre in rows}


def load_user_baskets(data_dir) -> dict[int, set]:
    return {
        user_id: {anime_id for anime_id, _ in rows}
        for user_id, rows in group_by_first_column(
            load_rating_triples(data_dir)
        ).items()
    }


def parse_genre_set(genre: str | None) -> set[str]:
    return {token.strip() for token in (genre or "").split(",")} - {""}


def group_by_first_column(rows) -> dict[object, list[tuple]]:
    """Group rows by their first column, keeping the remaining columns as tuples."""
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return dict(groups)
