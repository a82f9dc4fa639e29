"""Read and write the search vocabulary JSON document: `{"genre": [...], "title": [...]}`.

The web page loads the entire document, so it is always a single record. Fragments are encoded in
parallel and streamed to the file by one task. Reading loads the entire document in one task, so
store a vocabulary too large for a web page as a table of `(kind, value, ordinal)` rows instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    floor,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
)

from tasteloom.schemas import TEXTS, build_schema
from tasteloom.sources.folders import locate, list_directory, replacing

VOCABULARY_KINDS = ("genre", "title")
DOCUMENT_SCHEMA = build_schema(genre=TEXTS, title=TEXTS)
ORDINALS_PER_FRAGMENT = 1000


def write_vocabulary_json(vocabulary: DataFrame, path: str) -> None:
    """Write `(kind, value, ordinal)` rows as one JSON document, overwriting directory `path`."""
    # The sort can spill to disk, and JSON ignores the whitespace separating the fragments.
    sorted_fragments = (
        _build_json_fragments(vocabulary)
        .repartition(1)
        .sortWithinPartitions("section", "range")
    )
    with replacing(sorted_fragments.select("text"), path, VOCABULARY_KINDS) as writer:
        writer.text(path, lineSep=" ")
    _set_json_extension(vocabulary.sparkSession, path)


def _set_json_extension(spark: SparkSession, folder: str) -> None:
    """Change the extension of the text writer's part file from `.txt` to `.json`."""
    (name,) = (
        name for name in list_directory(spark, folder) if name.startswith("part-")
    )
    file_system, text_path = locate(spark, f"{folder}/{name}")
    _, json_path = locate(spark, f"{folder}/{name.replace('.txt', '.json')}")
    if not file_system.rename(text_path, json_path):
        raise OSError(f"{folder}/{name} could not be renamed")


def _build_json_fragments(vocabulary: DataFrame) -> DataFrame:
    """Return the document's `text` fragments, keyed by `section` and `range`.

    Odd sections hold array elements; even sections hold the surrounding keys and brackets.
    """
    bucketed_entries = vocabulary.where(col("kind").isin(*VOCABULARY_KINDS)).select(
        (2 * array_position(lit(list(VOCABULARY_KINDS)), col("kind")) - 1).alias(
            "section"
        ),
        floor(col("ordinal") / ORDINALS_PER_FRAGMENT).alias("range"),
        struct("ordinal", "value").alias("entry"),
    )
    section_starts = bucketed_entries.groupBy("section").agg(
        F.min("range").alias("start")
    )
    comma = when(col("range") > col("start"), ",").otherwise("")
    value_fragments = (
        bucketed_entries.groupBy("section", "range")
        .agg(to_json(sort_array(collect_list("entry"))["value"]).alias("list"))
        .join(broadcast(section_starts), "section")
        .select(
            "section", "range", concat(comma, expr("substr(list, 2, length(list) - 2)"))
        )
    )
    delimiters = [
        f'{{"{VOCABULARY_KINDS[0]}":[',
        *(f'],"{kind}":[' for kind in VOCABULARY_KINDS[1:]),
        "]}",
    ]
    delimiter_fragments = vocabulary.sparkSession.range(0, 1, 1, 1).select(
        posexplode(lit(delimiters))
    )
    return value_fragments.union(
        delimiter_fragments.selectExpr("2 * pos", "0", "col")
    ).toDF("section", "range", "text")


def read_vocabulary_json(
    spark: SparkSession, path: str, indented: bool = False
) -> DataFrame:
    """Read the document as `(kind, value, ordinal)` rows, treating a missing array as empty.

    Set `indented` to read multiline JSON, such as a document pretty-printed by another tool.
    """
    documents = spark.read.json(
        path, schema=DOCUMENT_SCHEMA, multiLine=indented, mode="FAILFAST"
    )
    values = documents.unpivot([], list(VOCABULARY_KINDS), "kind", "values").select(
        "kind", posexplode("values").alias("index", "value")
    )
    return values.select("kind", "value", (col("index") + 1).alias("ordinal"))
