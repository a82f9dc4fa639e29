import pytest
from pyspark.sql.functions import col, get, lit, when

from tasteloom.llm import queries
from tasteloom.llm.mixing import mix_documents, weights_by_name, plan_mix
from tests.helpers import group_by_first_column
from tests.llm.samples import (
    make_edge_case_rows,
    generate_text,
    to_multiset,
    with_conflicting_columns,
    extract_words,
)

SOURCES = ["b", "a", None, "Z", "é", "", "\U0001f600", "\uffee"]


def compute_expected_targets(sizes):
    """Allocate the budget by weight, capping sources at two epochs and reallocating the excess."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    capped = {}
    while True:
        uncapped = [name for name in names if name not in capped]
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        targets = {
            name: remaining * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if targets[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_meets_targets(plan_df):
    by_source = group_by_first_column(
        plan_df.select("source", "size", "source_size", "target", "taken").collect()
    )
    sizes = {source: sum(row[0] for row in rows) for source, rows in by_source.items()}
    for source, target in compute_expected_targets(sizes).items():
        doc_sizes, source_sizes, targets, sampled_sizes = zip(*by_source[source])
        assert set(source_sizes) == {sizes[source]}
        assert list(set(targets)) == [pytest.approx(target)]
        assert abs(sum(sampled_sizes) - target) <= max(doc_sizes) / 2 + 1e-6
        epochs = target // max(sizes[source], 1)
        for size, sampled_size in zip(doc_sizes, sampled_sizes):
            assert sampled_size in (epochs * size, min(epochs + 1, 2) * size)


def create_corpus_df(spark, rows):
    schema = "doc_id long, text string, source string"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def test_source_mix_meets_targets_on_corpus(spark, small_dir):
    plan_df = queries.source_mix(spark, small_dir)
    assert_meets_targets(plan_df)
    documents = queries.read_corpus_table(spark, small_dir, "documents").collect()
    sizes = {row.doc_id: len(extract_words(row.text)) for row in documents}
    assert dict(plan_df.select("doc_id", "size").collect()) == sizes


def test_mix_handles_edge_cases_and_skew_regardless_of_partitioning(
    spark, many_partitions
):
    rows = [
        (*row, SOURCES[i % len(SOURCES)]) for i, row in enumerate(make_edge_case_rows())
    ]
    rows += [
        (seed, generate_text(seed, 200 + seed % 90), "hot") for seed in range(100, 400)
    ]
    rows += [(500, generate_text(0, 900), "repeats")] * 40 + [(501, " ", "blank")]
    documents_df = create_corpus_df(spark, rows)
    plan_df = plan_mix(
        documents_df, carry=["doc_id", "text", "source"], **queries.MIX_OPTIONS
    )
    assert_meets_targets(plan_df)
    plan_rows = plan_df.collect()
    assert to_multiset(row.row for row in plan_rows) == to_multiset(rows)

    mixed_df = mix_documents(documents_df.repartition(5, "text"), **queries.MIX_OPTIONS)
    assert mixed_df.columns == documents_df.columns
    expected = [row.row for row in plan_rows for _ in range(row.copies)]
    assert to_multiset(row[:3] for row in mixed_df.collect()) == to_multiset(expected)


def test_documents_are_sampled_in_proportion_to_quality(spark, tight_limits):
    weights = lit([1.0, 3.0, 0.0, float("nan")])
    documents_df = spark.range(10_000).select(
        col("id").alias("doc_id"),
        lit("word").alias("text"),
        when(col("id") < 9000, "web").alias("source"),
        get(weights, col("id").cast("int") % 5).alias("quality"),
    )
    web_only_weights = weights_by_name({"web": 1})
    mixed_df = mix_documents(
        documents_df, web_only_weights, budget=0.03, quality=col("quality")
    )
    counts = {
        row[:2]: row[2]
        for row in mixed_df.groupBy("source", "quality").count().collect()
    }
    assert counts.keys() == {("web", 1.0), ("web", 3.0)} and sum(counts.values()) == 300
    assert counts["web", 3.0] / counts["web", 1.0] == pytest.approx(3, abs=0.8)
