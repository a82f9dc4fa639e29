import base64
import gzip
import hashlib
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException

from tasteloom.llm import queries, queries_sql, warc
from tasteloom.llm.warc_files import list_warc_files, read_warc_files, write_warc_files
from tests.helpers import assert_matches_sql
from tests.llm.samples import to_multiset, with_conflicting_columns

# Synthetic pages. One payload mimics a WARC record, and one URL attempts header injection.
PAGES = [
    (7, "http://a.example/", "<p>é😀</p>"),
    (3, "http://b.example/", "<p>é😀</p>"),
    (None, "http://c.example/", "<p>é😀</p>"),
    (9, None, None),
    (8, "", ""),
    (
        4,
        "http://d.example/a b\r\nWARC-Page-ID: 1",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (5, "http://e.example/", "long " * 700_000),
    (6, "http://f.example/", "twice"),
    (6, "http://f.example/", "twice"),
    (10, "http://g.example/", "twice"),
    *((page_id, f"http://hot.example/{page_id}", "hot") for page_id in range(100, 160)),
]


def create_warc_records(spark, **options):
    pages_df = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    return warc.build_page_records(with_conflicting_columns(pages_df), **options)


@pytest.mark.parametrize("min_bytes", [0, 4])
def test_pages_round_trip_as_response_and_revisit_records(
    spark, tmp_path, tight_limits, min_bytes
):
    records_df = create_warc_records(spark, min_revisit_bytes=min_bytes)
    warc.write_archive(records_df, str(tmp_path))
    restored_df = warc.read_archive(spark, str(tmp_path))
    assert to_multiset(restored_df.collect()) == to_multiset(records_df.collect())
    assert len(pq.read_table(tmp_path / "payloads")) == len(
        {html or "" for *_, html in PAGES}
    )

    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        canonical_id = min(
            i for i, _, other_html in PAGES if i and (other_html or "") == (html or "")
        )
        is_response = page_id == canonical_id or len(payload) < min_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if is_response else ("revisit", canonical_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_reference))
    assert to_multiset(
        row[:5] for row in warc.describe_pages(restored_df).collect()
    ) == to_multiset(expected)


def test_warc_files_contain_well_formed_records(spark, tmp_path):
    records_df = create_warc_records(spark)
    files = write_warc_files(records_df, str(tmp_path))
    assert to_multiset(read_warc_files(files).collect()) == to_multiset(
        records_df.collect()
    )
    remaining = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    for _ in PAGES:
        header, remaining = remaining.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ") for line in lines)
        assert version == "WARC/1.1" and len(fields) == len(lines)
        assert re.fullmatch("<urn:uuid:[0-9a-f-]{36}>", fields["WARC-Record-ID"])
        assert ("WARC-Refers-To" in fields) == (fields["WARC-Type"] == "revisit")
        length = int(fields["Content-Length"])
        assert (
            remaining.startswith(b"HTTP/1.1 200")
            and remaining[length : length + 4] == b"\r\n\r\n"
        )
        remaining = remaining[length + 4 :]
    assert remaining == b""


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    def build_record(fields, block):
        header = b"WARC/1.0\r\n%s\r\ncontent-length:  %d" % (fields, len(block))
        return b"\r\n\r\n".join([header, block, b""])

    response_fields = b"WARC-Type: response\r\nContent-Type: application/http"
    originals = [
        build_record(
            b"WARC-Type: warcinfo\r\nX-Odd:\t\xff\xfe", b"software: made up\r\n\r\n"
        ),
        build_record(response_fields, b"HTTP/1.0 200 OK\r\nA: 1\r\n\r\n\x00\xff body"),
        build_record(response_fields, b"HTTP/1.0 404 No\r\nA: 2\r\n\r\n\x00\xff body"),
    ]
    (tmp_path / "in put").mkdir()
    (tmp_path / "in put" / "crawl.warc").write_bytes(b"".join(originals))
    files = list_warc_files(spark, str(tmp_path / "in put"))
    archive_dir = str(tmp_path / "archive")
    warc.write_archive(read_warc_files(files), archive_dir)
    restored_rows = (
        warc.read_archive(spark, archive_dir).select(warc.record_bytes()).collect()
    )
    assert sorted(row[0] for row in restored_rows) == sorted(originals)
    assert len(pq.read_table(f"{archive_dir}/payloads")) == 2

    (tmp_path / "in put" / "crawl.warc").write_bytes(b"".join(originals)[:-9])
    with pytest.raises(PythonException, match="damaged WARC record"):
        read_warc_files(files).collect()


@pytest.mark.parametrize(
    "stored, fault", [(b"x", "does not match"), (b"y", "is missing")]
)
def test_read_archive_raises_on_corrupt_or_missing_payload(
    spark, tmp_path, stored, fault
):
    payloads = {
        "address": [stored],
        "n_bytes": [5],
        "packed": [zstandard.compress(b"other")],
    }
    pq.write_table(pa.table(payloads), tmp_path / "payloads")
    pq.write_table(pa.table({"head": [b""], "address": [b"x"]}), tmp_path / "heads")
    with pytest.raises(PythonException, match=fault):
        warc.read_archive(spark, str(tmp_path)).collect()


def test_archived_pages_match_reference_sql(spark, small_dir):
    pages_df = queries.archived_pages(spark, small_dir)
    assert_matches_sql(pages_df, queries_sql.ARCHIVED_PAGES, small_dir)
