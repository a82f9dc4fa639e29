import inspect
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tasteloom.llm import queries
from tasteloom.runtime import checkpoint_to_parquet
from tests.llm.samples import make_edge_case_rows, with_conflicting_columns

QUERIES = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
]


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "pages", "embeddings"):
        table = pq.read_schema(f"{small_dir}/{name}.parquet").empty_table()
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_give_empty_results(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_each_stage_produces_expected_output(spark, small_dir):
    source_df = queries.read_corpus_table(spark, small_dir, "documents")
    labels_df = queries.read_corpus_table(spark, small_dir, "labels")
    high_quality_df = (
        source_df.join(labels_df, "doc_id")
        .where("quality = 1 and n_chars > 3000")
        .orderBy("doc_id")
    )
    text = high_quality_df.first().text
    reversed_text = " ".join(reversed(text.split(" ")))
    # The password is a dummy test value.
    injected_rows = [
        (9001, text),
        (9002, text + " One more."),
        (None, reversed_text + " password=madeup42"),
    ]
    edge_case_rows = [
        (doc_id and doc_id + 8000, text) for doc_id, text in make_edge_case_rows()
    ]
    rows = [
        (i, text, None, None, len(text or "") or None)
        for i, text in injected_rows + edge_case_rows
    ]
    documents_df = with_conflicting_columns(
        source_df.union(spark.createDataFrame(rows * 2, source_df.schema))
    )

    expected_dtypes, results = documents_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == expected_dtypes
        documents_df = checkpoint_to_parquet(stage(spark, documents_df, small_dir))
        results.append(documents_df.collect())
    filtered, deduped, redacted, mixed, encoded = (
        Counter(r.doc_id for r in rs) for rs in results
    )

    labels_by_id = dict(labels_df.select("doc_id", "quality").collect())
    confusion_matrix = Counter(
        (quality, doc_id in filtered) for doc_id, quality in labels_by_id.items()
    )
    assert (
        confusion_matrix[0, True] == 0
        and confusion_matrix[1, True] > 10 * confusion_matrix[1, False]
    )
    assert (
        filtered[9001] == filtered[9002] == filtered[None] == 2 and 8005 not in filtered
    )
    assert (
        set(deduped.values()) == {1}
        and None in deduped
        and not {9001, 9002} & set(deduped)
    )
    assert redacted == deduped
    (redacted_row,) = (row for row in results[2] if row.doc_id is None)
    assert redacted_row.text.endswith(
        "password=[REDACTED]"
    ) and redacted_row.n_chars == len(redacted_row.text)
    assert set(mixed) <= set(redacted) and set(mixed.values()) == {1, 2}
    n_words = [sum(len(row.text.split()) for row in rows) for rows in results[2:4]]
    assert n_words[1] / n_words[0] == pytest.approx(1.5, abs=0.05)
    assert encoded == mixed and all(row.round_trip for row in results[4])
