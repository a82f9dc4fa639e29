"""Store token ids as length-delimited binary records, with an offset index for shuffled reads.

A folder holds `records/*.rec` and the Parquet table `index`. All numbers are little-endian.

    record    length uint64 | length checksum uint32 | payload | payload checksum uint32
    payload   doc_id int64 | has_id uint8 | bytes per id uint8 (2 or 4) | ids

Checksums are zlib's CRC-32, masked by a rotation and an added constant so that they stay reliable
for data that itself contains checksums. Each task attempt writes its own file, and the index, which
Spark commits, references only files from successful attempts. Readers therefore never see partial
output from a lost executor.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, xxhash64

from tasteloom.llm.files import attempt_file_name, create_file, resolve_uri, open_file
from tasteloom.llm.texts import lengths_to_offsets, slice_by_bytes, to_python
from tasteloom.operators.cleaning import column_named
from tasteloom.operators.ranking import add_exclusive_prefix_sum
from tasteloom.runtime import materialize_lookup_table

LENGTH_BYTES, CHECK_BYTES = 8, 4
SEQUENCE_HEADER_FORMAT = "<q?B"
# The standard constant for masked CRCs.
MASK_DELTA = 0xA282EAD8
INDEX_SCHEMA = "doc_id long, file string, offset long, length long, start_in_file long, n_tokens long"


def masked_checksum(data: bytes) -> bytes:
    """Return the four-byte masked CRC-32 that follows `data` in a record."""
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        CHECK_BYTES, "little"
    )


def encode_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Encode a token sequence as a framed record, using two bytes per id if all ids fit."""
    bytes_per_id = 2 if ids.max(initial=0) <= 0xFFFF else 4
    header = struct.pack(
        SEQUENCE_HEADER_FORMAT, doc_id or 0, doc_id is not None, bytes_per_id
    )
    payload = header + ids.astype(f"<u{bytes_per_id}").tobytes()
    length = len(payload).to_bytes(LENGTH_BYTES, "little")
    return b"".join(
        [length, masked_checksum(length), payload, masked_checksum(payload)]
    )


def decode_record(record: bytes) -> tuple[int | None, np.ndarray]:
    """Decode a record's doc_id and token ids. Raises ValueError if it is truncated or corrupt."""
    payload_start = LENGTH_BYTES + CHECK_BYTES
    length = record[:LENGTH_BYTES]
    length_crc = record[LENGTH_BYTES:payload_start]
    payload = record[payload_start:-CHECK_BYTES]
    if length_crc != masked_checksum(length) or int.from_bytes(length, "little") != len(
        payload
    ):
        raise ValueError("damaged token record: wrong length")
    if record[-CHECK_BYTES:] != masked_checksum(payload):
        raise ValueError("damaged token record: wrong checksum")
    doc_id, has_id, bytes_per_id = struct.unpack_from(SEQUENCE_HEADER_FORMAT, payload)
    ids = np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=struct.calcsize(SEQUENCE_HEADER_FORMAT)
    )
    return doc_id if has_id else None, ids


def write_records(
    df: DataFrame,
    folder: str,
    packed_ids: Column,
    end_id: int | None = None,
    id_column: str = "doc_id",
) -> None:
    """Write one record per row to an unused `folder`, sorted by ascending id across files.

    `packed_ids` holds a row's token ids as little-endian 32-bit integers, with null treated as
    empty. It is evaluated once, after the sort. `end_id`, if given, is appended to every sequence.
    Null document ids sort last, and rows with duplicate ids are all written, ordered by row hash.
    Every column of `df` is shuffled, whatever its name, so select only those needed. Empty input
    produces an empty index.
    """
    records_dir = f"{resolve_uri(df.sparkSession, folder)}/records"
    packed_end_id = b"" if end_id is None else end_id.to_bytes(4, "little")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = attempt_file_name(".rec")
        byte_offset = 0
        token_offset = 0
        with create_file(f"{records_dir}/{file_name}") as file:
            for batch in chain([first_batch], batches):
                entries = []
                for doc_id, packed in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                    ids = np.frombuffer((packed.as_py() or b"") + packed_end_id, "<u4")
                    length = file.write(encode_record(doc_id, ids))
                    entries.append(
                        (file_name, byte_offset, length, token_offset, len(ids))
                    )
                    byte_offset, token_offset = (
                        byte_offset + length,
                        token_offset + len(ids),
                    )
                names = [
                    "doc_id",
                    "file",
                    "offset",
                    "length",
                    "start_in_file",
                    "n_tokens",
                ]
                yield pa.record_batch(
                    [batch["doc_id"], *map(pa.array, zip(*entries))], names
                )

    sort_keys = [asc_nulls_last(id_column), xxhash64(*map(column_named, df.columns))]
    (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(col(id_column).cast("bigint").alias("doc_id"), packed_ids.alias("ids"))
        .mapInArrow(write_partition, INDEX_SCHEMA)
        .write.parquet(f"{folder}/index")
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's doc_id, file, offset, length, n_tokens and global token offset `start`."""
    index_df = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    files_df = index_df.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens"))
    files_df = add_exclusive_prefix_sum(
        files_df, [], ["file"], "n_tokens", "before_file"
    ).drop("n_tokens")
    start = (col("before_file") + col("start_in_file")).alias("start")
    return index_df.join(materialize_lookup_table(files_df), "file").select(
        "doc_id", "file", "offset", "length", "n_tokens", start
    )


def read_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read and verify each record, returning its `doc_id`, `start` and `packed_ids`.

    Records are returned in write order or, given a seed, in a random order determined only by the
    seed and the records. Only the index is sorted; each record is then fetched by its offset.
    """
    records_dir = f"{resolve_uri(spark, folder)}/records"

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in chain.from_iterable(map(_slice_index_entries, batches)):
            doc_ids, packed = [], []
            locations = zip(
                *(to_python(entries[name]) for name in ("file", "offset", "length"))
            )
            for file_name, file_locations in groupby(
                locations, key=lambda location: location[0]
            ):
                with open_file(f"{records_dir}/{file_name}") as file:
                    for _, offset, length in file_locations:
                        doc_id, ids = decode_record(file.read_at(length, offset))
                        doc_ids.append(doc_id)
                        packed.append(ids.astype("<u4").tobytes())
            columns = [
                pa.array(doc_ids, pa.int64()),
                entries["start"],
                pa.array(packed),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "packed_ids"])

    sort_keys = [col("file"), col("offset")]
    if shuffle_seed is not None:
        sort_keys.insert(0, xxhash64(lit(shuffle_seed), "start", "doc_id"))
    # Index rows are small but expensive to process, so Spark must not coalesce their partitions.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index_df = read_index(spark, folder).repartitionByRange(n_partitions, *sort_keys)
    return index_df.sortWithinPartitions(*sort_keys).mapInArrow(
        read_partition, "doc_id long, start long, packed_ids binary"
    )


def _slice_index_entries(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return slice_by_bytes(entries, lengths_to_offsets(entries["length"].to_numpy()))
