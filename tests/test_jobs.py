"""End-to-end tests for the batch jobs and their outputs, run through the CLI where available."""

import csv
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tasteloom.cli import main
from tasteloom.jobs.merge import merge_updates, upsert_recommendations
from tasteloom.plans import preparation_sql, raw_files_sql, serving_sql
from tasteloom.plans.shared_sql import CLUSTER_LABELS_CTE
from tasteloom.schemas import RATINGS_SCHEMA
from tasteloom.sources.tables import load, read_table, replace_table, table_path
from tests.helpers import (
    assert_matches_sql,
    assert_rows_equal,
    load_user_baskets,
    load_catalog,
    group_by_first_column,
    collect_sorted_rows,
    fetch_sql_rows,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(*args, **options):
    for name, value in options.items():
        args += (
            f"--{name.replace('_', '-')}",
            *(value if isinstance(value, list) else [str(value)]),
        )
    main(args)


def read_csv_rows(csv_dir):
    rows = []
    for path in csv_dir.glob("*.csv"):
        with path.open(newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_raw_file_ingestion_writes_table_quarantine_and_vocabulary(
    awkward_dir, tmp_path
):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    for name, lines in group_by_first_column(
        fetch_sql_rows("FROM rating_lines", awkward_dir)
    ).items():
        (raw_dir / name).write_text("".join(f"{line}\n" for _, line in lines))

    run(
        "load",
        source=raw_dir,
        table=tmp_path / "typed",
        quarantine=tmp_path / "rejected",
    )
    assert_rows_equal(
        pq.read_table(tmp_path / "typed"),
        fetch_sql_rows(raw_files_sql.TYPED_RECORDS, awkward_dir),
    )
    assert_rows_equal(
        pq.read_table(tmp_path / "rejected"),
        fetch_sql_rows(raw_files_sql.REJECTED_LINES, awkward_dir),
    )

    titles_path = tmp_path / "titles.csv"
    genres_path = tmp_path / "genres.csv"
    run(
        "texts",
        source=raw_dir / "many.csv",
        titles_csv=titles_path,
        genres_csv=genres_path,
    )
    run(
        "vocabulary",
        titles=titles_path,
        genres=genres_path,
        document=tmp_path / "vocabulary",
    )
    (vocabulary_path,) = (tmp_path / "vocabulary").glob("*.json")
    assert json.loads(vocabulary_path.read_text()) == {
        "genre": ["", '"', "Alpha", "Back\\", "Heist", "Noir", 'The "Delta"'],
        "title": [" Alpha ", '"', ",", "Alpha", "Back\\", "Noir, Heist", 'The "Delta"'],
    }


def test_vocabulary_preserves_numeric_strings(tmp_path):
    (tmp_path / "both.csv").write_text("title,genre\n007,1.50\n86,2\n")
    run(
        "vocabulary",
        titles=tmp_path / "both.csv",
        genres=tmp_path / "both.csv",
        document=tmp_path / "out",
    )
    (vocabulary_path,) = (tmp_path / "out").glob("*.json")
    assert json.loads(vocabulary_path.read_text()) == {
        "genre": ["1.50", "2"],
        "title": ["007", "86"],
    }


def test_prepare_cleans_extra_columns_by_data_type(tmp_path):
    (tmp_path / "raw.csv").write_text(
        ",".join([*RATINGS_SCHEMA.names, "avg.length", "source"]) + "\n"
        '1,10,8,Alpha,"Sci-Fi, Noir",7.5,100,3,5,24,Manga\n'
        "3,10,,,,unknown,300,NaN,5,,\n"
    )
    run(
        "prepare",
        ratings=tmp_path / "raw.csv",
        processed_csv=tmp_path / "out",
        report=tmp_path / "report.json",
    )
    first_row, second_row = sorted(
        read_csv_rows(tmp_path / "out"), key=lambda row: row["user_id"]
    )
    assert first_row["raw_features"] == "[1.0, 10.0, 8.0, 7.5, 100.0, 3.0, 5.0, 24.0]"
    assert first_row["scaled_features"] == "[0.0, 0.5, 1.0, 1.0, 0.0, 1.0, 0.5, 1.0]"
    assert first_row["genre_tokens"] == "[sci, fi, noir]"
    assert (
        list(second_row.values())[:11]
        == "3 10 0 unknown unknown 0.0 300 0.0 5 0 unknown".split()
    )
    report = json.loads((tmp_path / "report.json").read_text())
    assert (report["n_rows"], report["n_columns"], report["schema"]["score"]) == (
        2,
        14,
        "float",
    )

    run(
        "cluster",
        processed_csv=tmp_path / "out",
        table=tmp_path / "clusters",
        report=tmp_path / "report.json",
        k=2,
    )
    report = json.loads((tmp_path / "report.json").read_text())
    assert report["labels"] == [0, 1]
    assert [cluster["mean_scored_by"] for cluster in report["clusters"]] == [300, 100]


def test_sampled_recommend_job_reads_and_writes_jdbc_tables(
    spark, awkward_dir, tmp_path
):
    jdbc_url = "jdbc:derby:memory:jobs;create=true"
    replace_table(load(spark, awkward_dir, "stored_clusters"), f"{jdbc_url}#clusters")
    replace_table(load(spark, awkward_dir, "ratings"), str(tmp_path / "ratings.csv"))
    run(
        "recommend",
        ratings=tmp_path / "ratings.csv",
        clusters=f"{jdbc_url}#clusters",
        table=f"{jdbc_url}#lists",
        csv=tmp_path / "lists.csv",
        fraction=0.1,
        k=2,
    )
    rows, catalog = collect_sorted_rows(
        read_table(spark, f"{jdbc_url}#lists")
    ), load_catalog(awkward_dir)
    labels = dict(fetch_sql_rows(f"WITH {CLUSTER_LABELS_CTE} FROM labels", awkward_dir))
    assert (
        0
        < len(rows)
        == len(read_csv_rows(tmp_path / "lists.csv"))
        < 2 * len(load_user_baskets(awkward_dir))
    )
    assert all(row[4:] == (*catalog[row[2]], labels.get(row[2])) for row in rows)


def test_visitor_recommendations_are_saved_and_served_per_request(
    awkward_dir, tmp_path
):
    for request_id, titles in ((7, ["Alpha", "Beta", "No such title"]), (8, ["Beta"])):
        run(
            "visitor",
            ratings=table_path(awkward_dir, "ratings"),
            clusters=table_path(awkward_dir, "stored_clusters"),
            table=tmp_path / "lists",
            unmatched=tmp_path / "unmatched",
            request_id=request_id,
            titles=titles,
            genres=["Heist"],
        )
    run("serve", saved=tmp_path / "lists", responses=tmp_path / "responses")
    (first_id, n_records, response), (second_id, *_) = collect_sorted_rows(
        pq.read_table(tmp_path / "responses")
    )
    assert (first_id, second_id) == (7, 8)
    records = json.loads(response)
    assert n_records == len(records) == 5 and list(records[0]) == [
        "genre",
        "title",
        "cluster",
    ]
    assert "Heist" in records[0]["genre"] and not {"Alpha", "Beta"} & {
        record["title"] for record in records
    }


def test_unmatched_requests_are_reported(awkward_dir, tmp_path):
    inputs = {
        "ratings": "ratings",
        "clusters": "stored_clusters",
        "requests": "rec_requests",
    }
    paths = {option: table_path(awkward_dir, name) for option, name in inputs.items()}
    run("requests", **paths, table=tmp_path / "lists", unmatched=tmp_path / "unmatched")
    request_ids, matched_ids, unmatched_ids = (
        set(pq.read_table(path)["request_id"].to_pylist())
        for path in (paths["requests"], tmp_path / "lists", tmp_path / "unmatched")
    )
    assert matched_ids and unmatched_ids and unmatched_ids == request_ids - matched_ids


def test_every_call_gets_one_json_response(awkward_dir, tmp_path):
    calls_path = table_path(awkward_dir, "serve_calls")
    saved_path = table_path(awkward_dir, "saved_recommendations")
    run("calls", calls=calls_path, saved=saved_path, responses=tmp_path / "out")
    responses = [
        json.loads(line)
        for path in (tmp_path / "out").glob("part-*")
        for line in path.open()
    ]
    expected = []
    for call_id, rows in group_by_first_column(
        fetch_sql_rows(serving_sql.ANSWERED_CALLS, awkward_dir)
    ).items():
        records = [
            dict(zip(("genre", "title", "cluster"), row[2:])) for row in rows if row[0]
        ]
        status = rows[0][1]
        expected.append(
            {"call_id": call_id}
            | ({"recommendations": records} if status == "ok" else {"error": status})
        )
    assert sorted(responses, key=lambda response: response["call_id"]) == expected


def test_merge_updates_is_incremental_and_idempotent(spark, awkward_dir, tmp_path):
    ratings_df = load(spark, awkward_dir, "ratings")
    updates_df = load(spark, awkward_dir, "rating_updates")
    is_odd = col("update_id") % 2 == 1
    merge_updates(ratings_df, updates_df.where(is_odd), str(tmp_path), version=1)
    for version, batch_df in [
        (2, updates_df.where(~is_odd)),
        (2, updates_df.where(~is_odd)),
        (3, updates_df),
    ]:
        merged_df = merge_updates(ratings_df, batch_df, str(tmp_path), version)
        assert_matches_sql(merged_df, preparation_sql.MERGED_RATINGS, awkward_dir)


def test_merge_updates_applies_second_batch_without_explicit_version(
    spark, awkward_dir, tmp_path
):
    ratings_df, updates_df = (
        load(spark, awkward_dir, name) for name in ("ratings", "rating_updates")
    )
    for parity in (0, 1):
        merged_df = merge_updates(
            ratings_df, updates_df.where(f"update_id % 2 = {parity}"), str(tmp_path)
        )
    assert_matches_sql(merged_df, preparation_sql.MERGED_RATINGS, awkward_dir)


@pytest.mark.parametrize(
    "output", ["in/ratings", "in/ratings/factors", "in", "in/../in/ratings/"]
)
def test_rejects_output_path_overlapping_input(spark, awkward_dir, tmp_path, output):
    ratings_df = replace_table(
        load(spark, awkward_dir, "ratings"), f"{tmp_path}/in/ratings"
    )
    with pytest.raises(ValueError, match="overlaps"):
        run("factors", ratings=f"{tmp_path}/in/ratings", table=f"{tmp_path}/{output}")
    assert ratings_df.count() > 0


def test_import_infers_schema_of_arbitrary_csv(tmp_path):
    (tmp_path / "any.csv").write_text(
        'a.b,big,x,word\n 1,3000000000,.5,""\n+2,,-Infinity,x\ncut\n'
    )
    run(
        "import",
        source=tmp_path / "any.csv",
        table=tmp_path / "t",
        quarantine=tmp_path / "q",
    )
    table = pq.read_table(tmp_path / "t")
    assert list(map(str, table.schema.types)) == ["int32", "int64", "double", "string"]
    assert collect_sorted_rows(table) == [
        (1, 3_000_000_000, 0.5, None),
        (2, None, -float("inf"), "x"),
    ]
    assert collect_sorted_rows(pq.read_table(tmp_path / "q")) == [
        ("any.csv", 4, "too_few_fields", 1, "cut")
    ]


def test_upserting_empty_recommendations_deletes_old_rows_idempotently(
    spark, awkward_dir, tmp_path
):
    saved_df = load(spark, awkward_dir, "saved_recommendations")
    request_ids_df = spark.createDataFrame([(3,)], "request_id bigint")
    for _ in range(2):
        merged_df = upsert_recommendations(
            saved_df, saved_df.limit(0), request_ids_df, str(tmp_path)
        )
        assert_rows_equal(
            merged_df,
            [(*row, False) for row in collect_sorted_rows(saved_df) if row[0] != 3],
        )


def test_stream_rerun_writes_no_new_version(awkward_dir, tmp_path):
    for _ in range(2):
        run(
            "stream", "stream_feature_statistics", data_dir=awkward_dir, folder=tmp_path
        )
    assert len(list(tmp_path.glob("statistics/versions/[0-9]*"))) == 1
