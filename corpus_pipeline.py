"""Convert raw documents to token ids: filter, deduplicate, redact, mix and encode.

    spark-submit corpus_pipeline.py <folder with documents and labels> <output folder>

Each stage takes `(spark, docs, sf_dir)`. Its output is checkpointed to the shared folder and read
back by the next stage, so losing an executor recomputes at most part of one stage. See the operator
docstrings for how nulls, duplicate rows and empty tables are handled. Extra columns pass through
all but the last stage.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from tasteloom.llm.jaccard_join import drop_near_duplicates
from tasteloom.llm.mixing import mix_documents
from tasteloom.llm.quality import fit_quality_model, filter_by_quality
from tasteloom.llm.queries import MIX_OPTIONS, SENTENCEPIECE_MODEL, read_corpus_table
from tasteloom.llm.secret_scan import redacted_text
from tasteloom.llm.sentence_pieces import encode_documents
from tasteloom.llm.texts import tokenizer_file
from tasteloom.runtime import checkpoint_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or tree model, including null and empty texts."""
    return filter_by_quality(
        docs, fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate group (80% Jaccard threshold, 5-word shingles)."""
    return drop_near_duplicates(docs, width=5, percent=80)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and adjust `n_chars` accordingly. No rows are dropped."""
    redacted = redacted_text("text")
    length_delta = coalesce(length(redacted) - length("text"), lit(0))
    return docs.withColumns(
        {"text": redacted, "n_chars": col("n_chars") + length_delta}
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice, with source weights cycling 5, 2, 1. Copies keep their id."""
    return mix_documents(docs, **MIX_OPTIONS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's doc_id and SentencePiece ids, verified by a round-trip decode."""
    return encode_documents(docs, tokenizer_file(SENTENCEPIECE_MODEL))


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
