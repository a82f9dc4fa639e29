"""Test SentencePiece IDs, prefix token counts and binary records against reference tokenizers."""

import random
import struct
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit, nullif
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from tasteloom.llm import chunks, queries, token_counts, token_ids, token_records
from tasteloom.llm.sentence_pieces import (
    SentencePieceModel,
    decoded_text,
    encode_documents,
)
from tasteloom.llm.texts import tokenizer_file
from tasteloom.llm.token_ids import load_tokenizer, packed_token_ids
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    to_multiset,
)

FRAGMENTS = [
    *"aeRlst'  \n\t.,!|<>1é\u0301\u0338İΣ日▁\u00a0\u3000😀",
    *["'re", "'LL", "the", "ing", "<|endoftext|>", "    ", "\r\n"],
]
edge_case_text_strategy = strategies.lists(
    strategies.sampled_from(FRAGMENTS), max_size=25
).map("".join)
hypothesis_settings = settings(max_examples=400, deadline=None, derandomize=True)


def read_tokenizer_bytes(name):
    return Path(tokenizer_file(name)).read_bytes()


def ids_by_package(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def collect_corpus_rows(spark, data_dir):
    return (
        queries.read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceModel(read_tokenizer_bytes(queries.SENTENCEPIECE_MODEL))


@pytest.fixture(
    scope="module", params=[queries.COUNTING_TOKENIZER, queries.RECORD_TOKENIZER]
)
def counting(request):
    return token_counts.PrefixCounter(
        read_tokenizer_bytes(request.param)
    ), ids_by_package(request.param)


@hypothesis_settings
@given(text=edge_case_text_strategy | strategies.text(max_size=30))
def test_encode_and_decode_match_sentencepiece(pieces, text):
    ids = pieces.encode(pa.array([text]))
    assert ids.to_pylist() == [pieces.model.encode(text)]
    assert pieces.decode(ids).to_pylist() == pieces.model.decode(ids.to_pylist())


@pytest.mark.parametrize(
    "text", [generate_text(1, 3000).replace(" ", ""), "a" * 5000, "=" * 5000]
)
def test_stream_emits_pieces_with_bounded_lookahead(pieces, text):
    unread, n_emitted_chars = list(reversed(text)), 0
    for piece in pieces.stream(unread.pop() for _ in text):
        assert len(text) - len(unread) - n_emitted_chars < 200
        n_emitted_chars += len(piece)
    assert n_emitted_chars == len(text)


def test_unigram_model_selects_most_likely_segmentation():
    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    # Synthetic model protobuf: random scores, no byte pieces, no normalisation table.
    rng = random.Random(3)
    vocab = sorted(
        {"".join(rng.choices("abc▁", k=rng.randint(1, 5))) for _ in range(150)}
    )
    piece_protos = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, rng.uniform(-12, -2), 1) for text in vocab),
    ]
    model_proto = (
        b"".join(piece_protos)
        + encode_field(2, b"\x18\x01")
        + encode_field(3, encode_field(1, b"identity"))
    )
    samples = [
        "".join(rng.choices("aabbcc zé", k=rng.randint(0, 40))) for _ in range(300)
    ]
    expected = SentencePieceProcessor(model_proto=model_proto).encode(samples)
    actual = SentencePieceModel(model_proto).encode(pa.array(samples)).to_pylist()
    # Permutations of the same pieces score equally, so floating-point rounding breaks the tie.
    assert list(map(sorted, actual)) == list(map(sorted, expected))
    assert sum(a == e for a, e in zip(actual, expected)) > 0.9 * len(samples)


def test_documents_encode_and_decode(spark, pieces, small_dir):
    rows = [*make_edge_case_rows(), (99, "a ▁ mark")]
    path = tokenizer_file(queries.SENTENCEPIECE_MODEL)

    def build_expected_row(doc_id, text):
        ids = pieces.model.encode(text or "")
        return doc_id, ids, len(ids), "▁" not in (text or "")

    encoded_df = encode_documents(create_documents_df(spark, rows), path)
    assert to_multiset(encoded_df.collect()) == to_multiset(
        build_expected_row(*row) for row in rows
    )
    decoded_df = encoded_df.select("doc_id", decoded_text(nullif("ids", lit([])), path))
    assert to_multiset(decoded_df.collect()) == to_multiset(
        (i, (t or "").replace("▁", " ")) for i, t in rows
    )
    encoded_corpus = queries.piece_encoding(spark, small_dir).collect()
    assert to_multiset(encoded_corpus) == to_multiset(
        build_expected_row(*row) for row in collect_corpus_rows(spark, small_dir)
    )


@hypothesis_settings
@given(text=edge_case_text_strategy)
def test_prefix_token_counts_match_reference(counting, text):
    counter, encode = counting
    (prefix_counts,) = counter.tables(pa.array([text]))
    assert len(prefix_counts) == len(text) + 1
    for end, count in enumerate(prefix_counts):
        if text[end : end + 1] not in ("\u0301", "\u0338"):
            assert count == len(encode(text[:end])), repr(text[:end])


@hypothesis_settings
@given(text=strategies.text(max_size=40))
def test_total_token_count_matches_reference(counting, text):
    counter, encode = counting
    assert counter.tables(pa.array([text]))[0][-1] == len(encode(text))


def test_document_token_counts(spark, small_dir):
    encode, path = (
        f(queries.COUNTING_TOKENIZER) for f in (ids_by_package, tokenizer_file)
    )

    def compute_expected_counts(rows, limit):
        return to_multiset(
            (i, len((t or "").encode()), len(encode(t)), len(encode(t)) > limit)
            for i, t in rows
        )

    counts_df = token_counts.count_tokens(
        create_documents_df(spark, make_edge_case_rows()), path, limit=8
    )
    assert to_multiset(
        row[:4] for row in counts_df.collect()
    ) == compute_expected_counts(make_edge_case_rows(), 8)
    corpus_counts = queries.token_lengths(spark, small_dir).collect()
    assert to_multiset(row[:4] for row in corpus_counts) == compute_expected_counts(
        collect_corpus_rows(spark, small_dir), 2048
    )


def test_token_budget_lookups_from_prefix_counts(spark):
    encode, path = (
        f(queries.COUNTING_TOKENIZER) for f in (ids_by_package, tokenizer_file)
    )
    texts = [
        "",
        "short",
        EDGE_CASE_TEXTS[5],
        EDGE_CASE_TEXTS[9],
        generate_text(2, 30),
        "a " * 6 + "internationally x",
    ]
    max_prefix_lengths = [
        max(n for n in range(len(t) + 1) if len(encode(t[:n])) <= 7) for t in texts
    ]
    documents_df = create_documents_df(spark, list(enumerate(texts)))
    counts_df = token_counts.count_tokens(documents_df, path, limit=7)
    assert [
        row.chars_within_limit for row in sorted(counts_df.collect())
    ] == max_prefix_lengths
    prefix_counts_df = documents_df.select(
        "doc_id", token_counts.prefix_token_counts("text", path).alias("counts")
    )
    result_df = prefix_counts_df.select(
        "doc_id",
        token_counts.chars_within_budget(col("counts"), 7),
        token_counts.tokens_in_prefix(col("counts"), 20),
    )
    expected = [
        (i, max_prefix_lengths[i], len(encode(text[:20])))
        for i, text in enumerate(texts)
    ]
    assert sorted(result_df.collect()) == expected


def test_cache_eviction_does_not_change_results(monkeypatch):
    monkeypatch.setattr(chunks, "MEMO_BYTES", 2000)
    boundary_pairs = chunks.word_boundary_pairs([])
    cache = chunks.ChunkCache(
        boundary_pairs, lambda misses: [chunk.encode("utf-32-le") for chunk in misses]
    )
    for seed in range(20):
        texts = [generate_text(seed, 15), "", "é " + generate_text(seed + 1, 5)]
        assert cache(pa.array(texts)).to_pylist() == [
            list(map(ord, text)) for text in texts
        ]
        assert cache.known.nbytes < 3000


@pytest.mark.parametrize("added", [[], ["tea"]])
def test_plain_word_fast_path_produces_same_ids(added):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.RECORD_TOKENIZER))
    tokenizer.add_tokens(added)
    assert token_ids._preserves_plain_words(tokenizer) == (not added)
    texts = [
        f"{c}a steam{c}, it's {c} x{c}y<|endoftext|>z" for c in map(chr, range(0x180))
    ]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        token_ids._build_chunk_cache(tokenizer)(pa.array(texts)).to_pylist() == expected
    )


def test_rejects_tokenizer_with_cross_word_context():
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.RECORD_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    with pytest.raises(ValueError, match="each word on its own"):
        load_tokenizer(tokenizer.to_str().encode())


def write_token_records(spark, rows, output_dir):
    ids = packed_token_ids("text", tokenizer_file(queries.RECORD_TOKENIZER))
    token_records.write_records(
        create_documents_df(spark, rows), str(output_dir), ids, end_id=2
    )


def test_records_round_trip_in_id_order_or_shuffled(spark, tmp_path, many_partitions):
    rows = [
        *make_edge_case_rows(),
        *((seed, generate_text(seed, 20)) for seed in range(200, 100, -1)),
    ]
    output_dir = tmp_path / "with space"
    encode = ids_by_package(queries.RECORD_TOKENIZER)
    write_token_records(spark, rows, output_dir)
    assert len(list(output_dir.glob("records/*.rec"))) > 1
    # Simulate a partial file left by a failed task attempt.
    (output_dir / "records" / "part-00000000-lost.rec").write_bytes(b"half a record")

    records = token_records.read_records(spark, str(output_dir)).collect()
    sequences = [np.frombuffer(row.packed_ids, "<u4").tolist() for row in records]
    actual = zip((row.doc_id for row in records), sequences)
    assert to_multiset(actual) == to_multiset(
        (doc_id, [*encode(text), 2]) for doc_id, text in rows
    )
    assert [row.start for row in records] == list(
        accumulate(map(len, sequences), initial=0)
    )[:-1]
    assert [row.doc_id for row in records[-2:]] == [None, None]
    assert all(prev.doc_id <= curr.doc_id for prev, curr in pairwise(records[:-2]))

    shuffled, same_seed_rows, other_seed_rows = (
        token_records.read_records(spark, str(output_dir), seed).collect()
        for seed in (1, 1, 2)
    )
    assert (
        shuffled == same_seed_rows
        and shuffled not in (other_seed_rows, records)
        and to_multiset(shuffled) == to_multiset(records)
    )


def test_token_record_summary_on_corpus(spark, small_dir):
    encode = ids_by_package(queries.RECORD_TOKENIZER)
    start = 0
    expected = []
    for doc_id, text in sorted(collect_corpus_rows(spark, small_dir)):
        ids = [*encode(text), 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert queries.token_record_summary(spark, small_dir).collect() == expected


@pytest.mark.parametrize("ids", [[], [0, 65535], [65536, 2**32 - 1]])
def test_decode_record_detects_bit_flips_and_truncation(ids):
    record = token_records.encode_record(-7, np.array(ids, np.uint32))
    doc_id, decoded_ids = token_records.decode_record(record)
    assert (doc_id, decoded_ids.tolist()) == (-7, ids)
    for offset in range(len(record)):
        flipped = record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
        for corrupted in (flipped, record[:offset]):
            with pytest.raises(ValueError, match="damaged"):
                token_records.decode_record(corrupted)


def test_read_records_raises_on_truncated_file(spark, tmp_path):
    write_token_records(spark, [(1, "some text")], tmp_path)
    (file,) = tmp_path.glob("records/*.rec")
    file.write_bytes(file.read_bytes()[:-3])
    with pytest.raises(PythonException, match="damaged token record"):
        token_records.read_records(spark, str(tmp_path)).collect()
