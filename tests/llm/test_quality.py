from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from tasteloom.llm import queries
from tasteloom.llm.boosted_trees import fit_forest
from tasteloom.llm.quality import fit_quality_model, score_documents, filter_by_quality
from tasteloom.llm.text_statistics import count_statistics
from tests.helpers import get_query_plan
from tests.llm.samples import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    to_multiset,
    extract_words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def base_counts(text):
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, t in enumerate(trigrams)
        if trigram_counts[t] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def fails_base_rules(text):
    n_words, *_, n_repeat_words = base_counts(text)
    return n_words < 50 or 100 * n_repeat_words > 50 * n_words


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    strategies.lists(
        strategies.text("aé# \n\r\x0b\u00a0", max_size=30), min_size=1, max_size=5
    )
)
def test_batched_base_counts_match_reference(texts):
    stats = count_statistics(pa.array(["a a a", *texts])[1:]).to_pylist()
    assert [tuple(row.values())[:5] for row in stats] == list(map(base_counts, texts))


def test_forest_accuracy_and_monotonic_constraints():
    rng = np.random.default_rng(0)
    features = rng.random((4000, 3))
    # The sine term makes features 0 and 1 non-monotonic, violating the constraints.
    target = features[:, 0] - features[:, 1] + 0.3 * np.sin(12 * features).sum(axis=1)
    unconstrained = fit_forest(features[:3000], target[:3000] > 0, [0, 0, 0])
    constrained = fit_forest(features[:3000], target[:3000] > 0, [1, -1, 0])
    assert (
        np.mean(
            (unconstrained.probability(features[3000:]) > 0.5) == (target[3000:] > 0)
        )
        > 0.9
    )

    def compute_slopes(forest, feature_index):
        grid = np.repeat(features[:50], 200, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(0, 1, 200), 50)
        return np.diff(forest.probability(grid).reshape(50, 200))

    assert (
        compute_slopes(constrained, 0).min()
        > -1e-12
        > compute_slopes(unconstrained, 0).min()
    )
    assert (
        compute_slopes(constrained, 1).max()
        < 1e-12
        < compute_slopes(unconstrained, 1).max()
    )
    assert (
        compute_slopes(constrained, 2).min() < 0 < compute_slopes(constrained, 2).max()
    )


def test_accuracy_on_held_out_labels(spark, site_dir):
    documents_df, labels_df = (
        queries.read_corpus_table(spark, site_dir, t) for t in ("documents", "labels")
    )
    model = fit_quality_model(
        documents_df, labels_df.where("doc_id % 3 > 0"), max_training_rows=250
    )
    scored_df = score_documents(documents_df, model).join(
        labels_df.where("doc_id % 3 = 0"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.quality, row.score >= 0.5) for row in scored_df.collect()
    )
    assert confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 8 * confusion_matrix[0, True]


def test_document_quality_on_corpus(spark, small_dir):
    texts = dict(
        queries.read_corpus_table(spark, small_dir, "documents")[
            "doc_id", "text"
        ].collect()
    )
    scored_rows = queries.document_quality(spark, small_dir).collect()
    expected = [
        (i, *base_counts(text), fails_base_rules(text)) for i, text in texts.items()
    ]
    assert to_multiset(row[:7] for row in scored_rows) == to_multiset(expected)
    assert {(row.base_failed, row.kept) for row in scored_rows} == {
        (1, 0),
        (0, 0),
        (0, 1),
    }


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(20, 0), (21, 0)],
        [(20, 1), (20, 1), (None, 0), (21, None), (77, 0), (3, 9)],
    ],
)
def test_degenerate_labels_fall_back_to_base_rules_on_edge_cases(spark, labels):
    rows = [
        *make_edge_case_rows(),
        (20, generate_text(1, 50)),
        (21, generate_text(2, 49)),
        (None, generate_text(3, 80)),
    ]
    documents_df = create_documents_df(spark, rows)
    model = fit_quality_model(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    scored_rows = score_documents(documents_df, model).collect()
    expected = [(i, *base_counts(text), not fails_base_rules(text)) for i, text in rows]
    assert to_multiset((*row[:6], row.kept) for row in scored_rows) == to_multiset(
        expected
    )
    filtered_df = filter_by_quality(documents_df, model)
    assert (
        filtered_df.columns == documents_df.columns
        and "Exchange" not in get_query_plan(filtered_df)
    )
    assert to_multiset(row[:1] for row in filtered_df.collect()) == to_multiset(
        [[20], [None]]
    )
