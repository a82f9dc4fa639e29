"""Queries that apply the operators to full corpus tables. Each takes `(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
    when,
)

from tasteloom.llm import mixing, neighbours, quality, token_records, warc
from tasteloom.llm.jaccard_join import cluster_near_duplicates
from tasteloom.llm.secret_scan import RULES, scan_documents
from tasteloom.llm.sentence_pieces import encode_documents
from tasteloom.llm.texts import tokenizer_file
from tasteloom.llm.token_counts import count_tokens
from tasteloom.llm.token_ids import packed_token_ids
from tasteloom.llm.url_filter import ALLOW, BLOCK, UrlRule
from tasteloom.runtime import new_scratch_path
from tasteloom.sources.tables import table_path

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
RECORD_TOKENIZER, END_ID = "byte_bpe_50k.json", 2
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
MIX_OPTIONS = {
    "weights": mixing.round_robin_weights([5, 2, 1]),
    "budget": 1.5,
    "max_epochs": 2,
}
URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: documents, labels, pages or embeddings."""
    return spark.read.parquet(table_path(data_dir, name))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to its text."""
    return encode_documents(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_file(SENTENCEPIECE_MODEL),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in a 150% mix with round-robin source weights 5, 2 and 1."""
    plan = mixing.plan_mix(
        read_corpus_table(spark, data_dir, "documents"), **MIX_OPTIONS
    )
    return plan.select(
        "row.doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's plaintext secret counts and digest, plus a list of all spans.

    Spans are formatted as `kind:start:end` and cover the full match, so an assignment's span starts
    at the key name. Kinds found by decoding are prefixed with `encoded_`.
    """

    def format_span(span: Column) -> Column:
        kind = concat(
            when(span["layers"] == "", "").otherwise("encoded_"), span["kind"]
        )
        return concat_ws(":", kind, span["start"], span["end"])

    def count_plaintext(kind: str) -> Column:
        return size(F.filter(plaintext_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    plaintext_spans = F.filter("spans", lambda span: span["layers"] == "")
    return scan_documents(
        read_corpus_table(spark, data_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(count_plaintext(rule.kind).alias(f"n_{rule.kind}") for rule in RULES),
        sha2(array_join(transform(plaintext_spans, format_span), ","), 256).alias(
            "base_sha256"
        ),
        array_join(transform("spans", format_span), ",").alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to a content-addressed WARC archive and describe the records read back."""
    archive_dir = new_scratch_path(spark, "archive")
    warc.write_archive(
        warc.build_page_records(read_corpus_table(spark, data_dir, "pages")),
        archive_dir,
    )
    return warc.describe_pages(warc.read_archive(spark, archive_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each whose id is divisible by 100."""
    vectors = neighbours.select_valid_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    index = neighbours.build_index(vectors)
    return neighbours.nearest_neighbours(
        index, vectors.where(col("vec_id") % 100 == 0), k=10
    )


def token_record_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip binary token records and return each document's offset, length and checksum."""
    records_dir = new_scratch_path(spark, "tokens")
    texts = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ids = packed_token_ids("text", tokenizer_file(RECORD_TOKENIZER))
    token_records.write_records(texts, records_dir, ids, END_ID)
    return token_records.read_records(spark, records_dir).select(
        "doc_id",
        "start",
        (length("packed_ids") / 4).cast("bigint").alias("n_tokens"),
        crc32("packed_ids").alias("ids_crc32"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model to the labels and return each document's base statistics and verdict."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    base_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return quality.score_documents(documents, model).select(
        "doc_id", *base_columns, "kept", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs with at least 90% Jaccard similarity on 3-word shingles."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), width=3, percent=90
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and how much of it fits a 2,048-token context window."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(documents, tokenizer_file(COUNTING_TOKENIZER), CONTEXT_TOKENS)
