"""WARC records in a content-addressed archive.

A record is a row with two binary columns. `head` holds the raw bytes before the payload (the WARC
header and any HTTP header), and `payload` holds the rest of the content block. An archive is a
directory with two Parquet tables: `payloads`, which stores deduplicated, compressed payloads keyed
by SHA-256, and `heads`, where each record references its payload by that hash. Joining the tables
reconstructs the records byte for byte.
"""

import hashlib
import string
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    format_string,
    isnull,
    length,
    lit,
    lpad,
    md5,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sha2,
    split,
    struct,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from tasteloom.llm.texts import (
    lengths_to_offsets,
    slice_by_bytes,
    to_python,
    sanitize_text,
)
from tasteloom.runtime import broadcast_if_small, checkpoint_to_parquet

RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html;charset=utf-8\r\nContent-Length: %d\r\n\r\n"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

HEADERS_SCHEMA = "head binary, address binary"
PAYLOADS_SCHEMA = "address binary, n_bytes long, packed binary"


def base32_sha1(payload: Column) -> Column:
    """Return the Base32 SHA-1 digest used in WARC headers (8 characters per 10 hex digits)."""
    chunks = transform(
        regexp_extract_all(sha1(payload), lit(".{10}"), 0),
        lambda hex_digits: lpad(conv(hex_digits, 16, 32), 8, "0"),
    )
    letters = string.ascii_uppercase
    return translate(
        array_join(chunks, ""), string.digits + letters[:22], letters + "234567"
    )


def record_bytes() -> Column:
    """Serialize a record to the bytes stored in a WARC file."""
    return concat("head", "payload", lit(RECORD_END))


def header_field(name: str) -> Column:
    """Extract a field value from a record's WARC header, or null if it is missing or empty."""
    header = substring_index(col("head").cast("string"), "\r\n\r\n", 1)
    return nullif(regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r]*)", 1), lit(""))


def build_page_records(
    pages: DataFrame,
    min_revisit_bytes: int = 0,
    date: Column | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Build one WARC record per page, with the full UTF-8 HTML as its payload (empty if null).

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the smallest
    id becomes a response. The others become revisits, which reference it and have no payload. Null
    ids sort last, ties are broken by a hash of the URL, and exact duplicate rows produce identical
    records. Spaces and control characters in URLs are percent-encoded, and a missing URL becomes
    `about:blank`. `date` is the capture time as an ISO 8601 string. Empty input produces no
    records, and other columns are ignored.
    """
    url = coalesce(nullif(col(url_column).cast("string"), lit("")), lit("about:blank"))
    captures = pages.select(
        col(id_column).cast("bigint").alias("page_id"),
        _escape_url(url).alias("url"),
        coalesce(lit(date).cast("string"), lit(UNKNOWN_DATE)).alias("date"),
        sanitize_text(html_column).cast("binary").alias("payload"),
    ).withColumn("address", _content_address(col("payload")))
    record_id = _record_id("page_id", "url", "date", F.hex("address"))
    captures = captures.withColumn("record_id", record_id)

    sort_key = struct(isnull("page_id"), "page_id", "record_id", "url", "date")
    originals = checkpoint_to_parquet(
        captures.where(length("payload") >= min_revisit_bytes)
        .groupBy("address")
        .agg(F.min(sort_key).alias("original"), count("*").alias("n_pages"))
        .where("n_pages > 1")
        .select("address", "original")
    )
    is_revisit = coalesce(col("original.record_id") != col("record_id"), lit(False))
    stored_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_header = format_string(HTTP_HEADER_TEMPLATE, length("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("url"),
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), base32_sha1(col("payload"))),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, col("original.record_id")),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
        "WARC-Refers-To-Date": when(is_revisit, col("original.date")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(stored_payload),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    head = concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_header)
    return captures.join(broadcast_if_small(originals), "address", "left").select(
        head.cast("binary").alias("head"), stored_payload.alias("payload")
    )


def _escape_url(url: Column) -> Column:
    unsafe_chars = r"[\x00-\x20\x7f]"

    def percent_encode(part: Column) -> Column:
        return when(
            part.rlike(unsafe_chars), format_string("%%%02X", F.ascii(part))
        ).otherwise(part)

    encoded_parts = transform(
        split(url, f"(?={unsafe_chars})|(?<={unsafe_chars})"), percent_encode
    )
    return when(url.rlike(unsafe_chars), array_join(encoded_parts, "")).otherwise(url)


def _content_address(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


def _record_id(*key_columns: Column | str) -> Column:
    """Build a name-based UUID, which is deterministic across task retries and reruns."""
    digest = md5(concat_ws(" ", *key_columns))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def write_archive(records: DataFrame, archive_dir: str) -> None:
    """Write records to a new archive in `archive_dir`.

    Null heads and payloads are stored as empty, and duplicate records are kept. Payloads are
    compressed and deduplicated map-side, so a task shuffles each distinct payload only once.
    """

    @arrow_udf("binary")
    def compress_payloads(payloads: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor().compress
        return pa.array(
            (compress(payload.as_buffer()) for payload in payloads), pa.binary()
        )

    head, payload = (coalesce(name, lit(b"")) for name in ("head", "payload"))
    address = _content_address(payload).alias("address")
    payloads = records.select(
        address,
        length(payload).cast("bigint").alias("n_bytes"),
        compress_payloads(payload).alias("packed"),
    )
    payloads.distinct().write.parquet(f"{archive_dir}/payloads", compression="none")
    records.select(head.alias("head"), address).write.parquet(
        f"{archive_dir}/heads", compression="zstd"
    )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The stored records. A payload that is missing or does not match its address fails the job.

    Payloads stay compressed through the join, whose hot addresses adaptive execution splits.
    """

    def decompress_and_verify(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            if batch["packed"].null_count:
                raise ValueError("damaged archive: a payload is missing")
            for chunk in slice_by_bytes(
                batch, lengths_to_offsets(batch["n_bytes"].to_numpy())
            ):
                payloads = [
                    decompress(compressed) for compressed in to_python(chunk["packed"])
                ]
                if [hashlib.sha256(p).digest() for p in payloads] != to_python(
                    chunk["address"]
                ):
                    raise ValueError(
                        "damaged archive: a payload does not match its address"
                    )
                yield pa.record_batch(
                    [chunk["head"], pa.array(payloads)], ["head", "payload"]
                )

    headers = spark.read.schema(HEADERS_SCHEMA).parquet(f"{archive_dir}/heads")
    payloads = spark.read.schema(PAYLOADS_SCHEMA).parquet(f"{archive_dir}/payloads")
    return headers.join(payloads, "address", "left").mapInArrow(
        decompress_and_verify, "head binary, payload binary"
    )


def describe_pages(records: DataFrame) -> DataFrame:
    """Return page_id, payload_bytes, payload_digest, record_type and url per response or revisit.

    Size and digest are computed from the payload. A revisit uses the payload of the response it
    references, and `refers_to` is that response's page_id. All three are null if the response is
    not in `records`.
    """
    parsed = checkpoint_to_parquet(
        records.select(
            header_field("WARC-Page-ID").try_cast("bigint").alias("page_id"),
            length("payload").cast("bigint").alias("payload_bytes"),
            base32_sha1(col("payload")).alias("payload_digest"),
            header_field("WARC-Type").alias("record_type"),
            header_field("WARC-Target-URI").alias("url"),
            header_field("WARC-Record-ID").alias("record_id"),
            header_field("WARC-Refers-To").alias("original_id"),
        )
    )
    payload_columns = ["payload_bytes", "payload_digest"]
    responses = parsed.where(col("record_type") == "response")
    originals = responses.select(
        col("record_id").alias("original_id"),
        col("page_id").alias("refers_to"),
        *payload_columns,
    )
    revisits = parsed.where(col("record_type") == "revisit").drop(*payload_columns)
    revisits = revisits.join(
        checkpoint_to_parquet(originals.distinct()), "original_id", "left"
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id", *payload_columns, "record_type", "refers_to", "url"
    )
