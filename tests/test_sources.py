"""Tests for lossless connector round trips and atomic commits in versioned tables."""

import csv
import itertools
import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, spark_partition_id, struct, to_json

from tasteloom.operators.vocabulary import build_indexed_vocabulary
from tasteloom.runtime import BLOCK_SETTING
from tasteloom.schemas import BIGINT, DOUBLE, TEXT, build_schema
from tasteloom.sources.csv_files import (
    read_csv,
    read_csv_columns,
    read_lines,
    write_csv,
)
from tasteloom.sources.folders import compute_path_fingerprint, replacing
from tasteloom.sources.tables import load, read_table, replace_rows, replace_table
from tasteloom.sources.versioned import VersionedTable
from tasteloom.sources.vocabulary_json import (
    read_vocabulary_json,
    write_vocabulary_json,
)
from tests.helpers import assert_rows_equal, collect_sorted_rows, settings

# Synthetic edge-case tokens that CSV libraries often mishandle.
FUZZ_TOKENS = [
    "",
    "a",
    ",",
    '"',
    "\\",
    " ",
    "\t",
    "\n",
    "\r",
    "#",
    "\0",
    "\N{ZERO WIDTH NO-BREAK SPACE}",
    "\N{CRESCENT MOON}",
]


def test_csv_round_trip_preserves_strings_and_numbers(spark, tmp_path):
    texts = [
        None,
        "null",
        "NaN",
        *map("".join, itertools.product(FUZZ_TOKENS, repeat=3)),
    ]
    numbers = itertools.cycle([None, float("nan"), float("inf"), -0.1, 1e-300])
    rows = [
        (text, 2**63 - 1 - index, next(numbers), text)
        for index, text in enumerate(texts)
    ] + [(None,) * 4]
    df = spark.createDataFrame(
        rows, build_schema(first=TEXT, id=BIGINT, number=DOUBLE, last=TEXT)
    )
    for _ in range(2):
        write_csv(df, str(tmp_path / "out"))
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "out"), df.schema), rows, tolerance=0
    )


@pytest.mark.parametrize("output", ["kept", "kept/notes.csv"])
def test_replace_table_does_not_overwrite_unmanaged_files(spark, tmp_path, output):
    (tmp_path / "kept").mkdir()
    (tmp_path / "kept" / "notes.csv").write_text("mine")
    with pytest.raises(FileExistsError):
        replace_table(spark.range(1), str(tmp_path / output))
    assert (tmp_path / "kept" / "notes.csv").read_text() == "mine"


def test_replace_table_rejects_unmanaged_output_or_mismatched_columns(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "foreign"))
    replace_table(spark.range(3).toDF("other"), str(tmp_path / "published"))
    for name in ("foreign", "published"):
        with pytest.raises(FileExistsError):
            replace_table(spark.range(1), str(tmp_path / name))
        assert read_table(spark, str(tmp_path / name)).count() == 3


def test_fingerprint_detects_rewritten_file_of_same_size(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text("one")
    original_fingerprint = compute_path_fingerprint(spark, str(tmp_path))
    assert compute_path_fingerprint(spark, str(tmp_path)) == original_fingerprint
    (tmp_path / "ratings.csv").write_text("two")
    assert compute_path_fingerprint(spark, str(tmp_path)) != original_fingerprint


def test_single_file_csv_is_readable_by_standard_parser(spark, tmp_path):
    df = spark.createDataFrame([(1, 'say "hi", ok'), (2, None)], ["id", "text"])
    write_csv(df, str(tmp_path / "out"), single_file=True)
    (path,) = (tmp_path / "out").glob("*.csv")
    header, *rows = csv.reader(path.read_text().splitlines())
    assert (header, sorted(rows)) == (
        ["id", "text"],
        [["1", 'say "hi", ok'], ["2", ""]],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_supports_inferred_and_explicit_schemas(spark, tmp_path, line_end):
    path = tmp_path / "scores.csv"
    path.write_bytes(
        line_end.join(
            ["id,score,title", "1,unknown,A", '2,7.5,"B, ""C"""', ""]
        ).encode()
    )
    inferred_df = read_table(spark, str(path))
    assert inferred_df.dtypes == [
        ("id", "int"),
        ("score", "string"),
        ("title", "string"),
    ]
    assert_rows_equal(inferred_df, [(1, "unknown", "A"), (2, "7.5", 'B, "C"')])
    assert_rows_equal(
        read_csv_columns(spark, str(path), build_schema(score=DOUBLE, id=BIGINT)),
        [(None, 1), (7.5, 2)],
    )
    with pytest.raises(ValueError, match="lacks these columns: genre"):
        read_table(spark, str(path), build_schema(genre=TEXT))


def test_unclosed_quote_quarantines_only_the_malformed_line(spark, tmp_path, caplog):
    path = tmp_path / "a b+c.csv"
    quarantine_dir = tmp_path / "quarantine"
    lines = ['10,"Cut, sh' if n == 10 else f"{n},Title" for n in range(1000)]
    path.write_text("\n".join(["id,title", *lines, "id,title"]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        titles_df = read_table(spark, f"{path}?quarantine={quarantine_dir}")
        assert titles_df.rdd.getNumPartitions() > 1
    assert_rows_equal(titles_df, [(n, "Title") for n in range(1000) if n != 10])
    rejected_df = read_table(spark, str(quarantine_dir))
    assert_rows_equal(
        rejected_df, [("a b+c.csv", 12, "bad_quotes", None, '10,"Cut, sh')]
    )
    assert "1 lines of" in caplog.text


def test_multiline_csv_option_reads_line_breaks_and_fails_on_malformed_records(
    spark, tmp_path
):
    def write_and_read(name, records):
        (tmp_path / name).write_text(f"id,title\n{records}\n")
        return collect_sorted_rows(
            read_table(spark, f"{tmp_path / name}?line_breaks=true")
        )

    assert write_and_read("sound.csv", '1,"Two\nLines"\n2,x') == [
        (1, "Two\nLines"),
        (2, "x"),
    ]
    with pytest.raises(ValueError, match="leaves a quote open"):
        write_and_read("one.csv", '1,"Cut\n2,x')
    for name, records in (
        ("two.csv", '1,"Cut\n2,x\n3,"Cut\n4,x'),
        ("wide.csv", "1,x,y"),
    ):
        with pytest.raises(Exception, match="Unescaped quote|MALFORMED_RECORD"):
            write_and_read(name, records)


def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "all.csv").mkdir()
    (tmp_path / "all.csv" / "1.csv").write_text("id,title\n1,a\n")
    (tmp_path / "all.csv" / "2.csv").write_text("title,id\nb,2\n")
    with pytest.raises(ValueError, match="different headers"):
        read_table(spark, str(tmp_path / "all.csv"))


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "long.csv": [f"line {n}" if n % 9 else "" for n in range(2000)],
        "short.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 3000,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        lines_df = read_lines(spark, str(tmp_path))
    assert_rows_equal(
        lines_df,
        [
            (name, n, line)
            for name, lines in files.items()
            for n, line in enumerate(lines, 1)
        ],
    )


def test_replace_table_overwrites_jdbc_table(spark):
    location = "jdbc:derby:memory:sources;create=true#lists"
    schema = build_schema(request_id=BIGINT, title=TEXT)
    replace_table(spark.createDataFrame([(1, "old")], schema), location)
    rows = [(2**62, "\N{CRESCENT MOON}"), (2, None), (2, None)]
    assert_rows_equal(
        replace_table(spark.createDataFrame(rows, schema), location), rows
    )
    with pytest.raises(ValueError, match="#<table>"):
        read_table(spark, "jdbc:derby:memory:sources")


def test_jdbc_read_partitions_are_balanced_despite_key_skew(spark):
    options = "driver=org.apache.derby.jdbc.EmbeddedDriver&connections=4"
    skewed_df = spark.range(2000).selectExpr(
        "if(id = 0, 4000000000000000000, 7) AS anime_id"
    )
    stored_df = replace_table(
        skewed_df, f"jdbc:derby:memory:sources;create=true#hot?{options}"
    )
    partition_counts = stored_df.groupBy(spark_partition_id()).count().collect()
    assert (
        stored_df.columns == ["anime_id"]
        and [400 < n < 600 for _, n in partition_counts] == [True] * 4
    )
    with pytest.raises(Exception, match="no.such.Driver"):
        read_table(spark, "jdbc:derby:memory:sources#hot?driver=no.such.Driver")


def test_external_jdbc_table_is_range_partitioned_by_id(spark):
    url = "jdbc:derby:memory:sources;create=true"
    spark.range(100).write.jdbc(url, "elsewhere")
    stored_df = read_table(spark, f"{url}#elsewhere", build_schema(id=BIGINT))
    assert stored_df.rdd.getNumPartitions() == 8
    assert_rows_equal(stored_df, zip(range(100)))


def test_replace_rows_overwrites_only_matching_jdbc_rows(spark):
    location = "jdbc:derby:memory:sources;create=true#some_rows"
    for key, value in ((1, 10), (2, 20), (1, 30)):
        replace_rows(
            spark.createDataFrame([(key, value)], ["k", "v"]), location, col("k") == key
        )
    assert_rows_equal(read_table(spark, location), [(1, 30), (2, 20)])


def test_jdbc_table_is_rewritten_when_task_retry_duplicates_rows(spark, monkeypatch):
    original_write = DataFrameWriter.jdbc

    def write_twice(writer, url, table, mode):
        monkeypatch.undo()
        original_write(writer, url, table, mode)
        original_write(writer, url, table, "append")

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    stored_df = replace_table(
        spark.range(2), "jdbc:derby:memory:sources;create=true#doubled"
    )
    assert_rows_equal(stored_df, [(0,), (1,)])


def test_vocabulary_round_trips_as_single_json_document(spark, awkward_dir, tmp_path):
    vocabulary_df = build_indexed_vocabulary(
        load(spark, awkward_dir, "genre_list"), load(spark, awkward_dir, "title_list")
    )
    rows = collect_sorted_rows(vocabulary_df)
    output_dir = tmp_path / "vocabulary"
    write_vocabulary_json(vocabulary_df, str(output_dir))
    (json_path,) = output_dir.glob("*.json")
    expected = {
        target_kind: [value for kind, value, _ in rows if kind == target_kind]
        for target_kind in ("genre", "title")
    }
    assert json.loads(json_path.read_text()) == expected
    assert_rows_equal(read_vocabulary_json(spark, str(output_dir)), rows)


@pytest.mark.parametrize("n_titles", [0, 20_000])
def test_vocabulary_is_written_with_bounded_row_size(
    spark, tmp_path, monkeypatch, n_titles
):
    max_row_lengths = []

    def replacing_spy(df, *args):
        max_row_lengths.append(df.agg(F.max(length(to_json(struct("*"))))).first()[0])
        return replacing(df, *args)

    output_dir = tmp_path / "vocabulary"
    with replacing(
        spark.sql("SELECT array('a') genre, array('b') title"), str(output_dir)
    ) as writer:
        writer.json(str(output_dir))
    titles = [f'["{n}",\n😀]' for n in range(n_titles)]
    rows = [("title", title, n + 1) for n, title in enumerate(titles)]
    vocabulary_df = spark.createDataFrame(
        rows[::-1], "kind string, value string, ordinal int"
    )
    monkeypatch.setattr("tasteloom.sources.vocabulary_json.replacing", replacing_spy)
    write_vocabulary_json(vocabulary_df, str(output_dir))
    (json_path,) = output_dir.glob("*.json")
    assert json.loads(json_path.read_text()) == {"genre": [], "title": titles}
    assert max(max_row_lengths) < 50_000


def test_missing_vocabulary_list_is_read_as_empty(spark, tmp_path):
    (tmp_path / "values.json").write_text(json.dumps({"genre": ["Noir", ""]}, indent=2))
    vocabulary_df = read_vocabulary_json(
        spark, str(tmp_path / "values.json"), indented=True
    )
    assert_rows_equal(vocabulary_df, [("genre", "Noir", 1), ("genre", "", 2)])


@pytest.mark.parametrize("compact_after", [2, 16])
def test_versioned_upsert_replaces_and_deletes_rows_by_key(
    spark, tmp_path, compact_after
):
    table = VersionedTable(
        spark,
        str(tmp_path),
        build_schema(key=BIGINT, value=TEXT),
        ["key"],
        compact_after,
    )

    def create_df(*rows):
        return spark.createDataFrame(list(rows), table.schema)

    assert_rows_equal(table.read(), [])
    table.upsert(create_df((1, "a"), (1, "b"), (2, "c"), (3, "d")), 0)
    table.upsert(create_df((1, "e")), 1, clear=create_df((1, None), (2, None)))
    table.upsert(create_df((3, "a repeated version is ignored")), 1)
    table.upsert(create_df((2, "f"), (4, "g")), 2, clear=create_df((3, None)))
    create_df((9, "never committed")).write.parquet(
        str(tmp_path / "000000000003-whole-interrupted")
    )

    assert_rows_equal(table.read(), [(1, "e"), (2, "f"), (4, "g")])
    assert_rows_equal(table.read(before=2), [(1, "e"), (3, "d")])
    assert_rows_equal(
        table.lookup(create_df((1, None), (7, None)), before=1), [(1, "a"), (1, "b")]
    )


def test_small_batches_avoid_full_table_scans_and_rewrites(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), build_schema(key=BIGINT, value=TEXT), ["key"]
    )

    def create_df(start, end, value):
        return spark.range(start, end, 1, 1).toDF("key").withColumn("value", lit(value))

    with settings(spark, {BLOCK_SETTING: 100}):
        table.replace(create_df(0, 2000, "old"), 0)
        for version in range(1, 19):
            table.upsert(
                create_df(version, version + 1, "new"),
                version,
                clear=create_df(0, 1, ""),
            )
    assert_rows_equal(
        table.read(), [(key, "new" if key < 19 else "old") for key in range(1, 2000)]
    )
    files = list(tmp_path.rglob("*.parquet"))
    assert sum(pq.read_metadata(file).num_rows for file in files) < 2100

    # Corrupt every bucket without the lookup key, so the lookup fails unless it prunes them.
    bucket_files = tmp_path.glob("*/bucket=*/*.parquet")
    unrelated_files = [
        file
        for file in bucket_files
        if 500 not in pq.read_table(file)["key"].to_pylist()
    ]
    for file in unrelated_files:
        file.write_bytes(b"garbled")
    assert len(unrelated_files) == 19
    assert_rows_equal(table.lookup(create_df(500, 501, ""), before=19), [(500, "old")])


def test_lookup_prunes_input_files_by_bucket(spark, tmp_path, tight_limits):
    df = spark.range(300).select((col("id") % 4).alias("id"))
    table = VersionedTable(spark, str(tmp_path), df.schema, ["id"])
    table.replace(df, 0)
    assert {*table.lookup(spark.range(1)).inputFiles()} < {*table.read().inputFiles()}
    assert table.lookup(spark.range(3, 100)).count() == 75
    assert table.lookup(spark.range(0)).count() == 0
