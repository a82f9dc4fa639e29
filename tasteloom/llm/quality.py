"""Document quality filtering using two heuristic rules and boosted trees over text statistics."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from tasteloom.llm.boosted_trees import BoostingParams, Forest, fit_forest
from tasteloom.llm.sampling import bounded_sample
from tasteloom.llm.text_statistics import STATISTICS, count_statistics, text_statistics
from tasteloom.llm.texts import map_texts, to_struct_array

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Each feature is (numerator, denominator, monotonic constraint). With -1 a higher ratio can only
# lower the score and with 1 only raise it, regardless of label noise; 0 is unconstrained.
FEATURES = (
    ("n_symbols", "word_chars", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_top_word", "n_words", -1),
    ("n_digit_words", "n_words", -1),
    ("n_shouted_words", "n_words", -1),
    ("n_letter_words", "n_words", 1),
    ("n_short_words", "n_words", 0),
    ("n_distinct_words", "n_words", 0),
    ("n_sentences", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)


def _build_feature_matrix(statistics: pa.StructArray) -> np.ndarray:
    counts = {name: statistics.field(name).to_numpy() for name in STATISTICS}
    return np.column_stack(
        [counts[num] / np.maximum(counts[den], 1) for num, den, _ in FEATURES]
    )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    params: BoostingParams = BoostingParams(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> Forest:
    """Fit boosted trees to the labelled documents, hash-sampled to at most `max_training_rows`.

    The limit applies to both the broadcast ids and the rows collected to the driver. Labels other
    than 0 and 1, and labels with null or unknown ids, are ignored. Multiple labels for an id are
    averaged. Without examples of both classes, the model learns nothing and scores every document
    0.5.
    """
    mean_labels = (
        labels.where(col(label_column).isin(0, 1) & col(id_column).isNotNull())
        .groupBy(col(id_column).alias("doc_id"))
        .agg(avg(label_column).alias("label"))
    )
    examples = (
        documents.select(col(id_column).alias("doc_id"), col(text_column).alias("text"))
        .join(
            broadcast(bounded_sample(mean_labels, ["doc_id"], max_training_rows)),
            "doc_id",
        )
        .select("doc_id", "label", text_statistics("text").alias("statistics"))
        .orderBy(xxhash64("doc_id"), "statistics")
        .limit(max_training_rows)
        .toArrow()
    )
    features = _build_feature_matrix(examples["statistics"].combine_chunks())
    targets = examples["label"].to_numpy()
    if len(np.unique(targets)) < 2:
        features, targets = features[:0], targets[:0]
    return fit_forest(
        features, targets, [constraint for *_, constraint in FEATURES], params
    )


def quality_verdict(
    text: Column | str, model: Forest, threshold: float = 0.5
) -> Column:
    """Return a struct of the full text's `STATISTICS` plus `base_failed`, `kept` and `score`.

    A text fails the base rules if it has fewer than `MIN_WORDS` words (including null and empty
    text) or more than `MAX_REPEATED_PERCENT` of its words are in repeated windows. Otherwise, it is
    kept if its score, the predicted probability of good quality, is at least `threshold`.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        statistics = count_statistics(texts)
        counts = {name: statistics.field(name).to_numpy() for name in STATISTICS}
        repetitive = (
            100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
        )
        base_failed = (counts["n_words"] < MIN_WORDS) | repetitive
        score = model.probability(_build_feature_matrix(statistics))
        passes_filter = ~base_failed & (score >= threshold)
        return to_struct_array(
            **counts, base_failed=base_failed, kept=passes_filter, score=score
        )

    count_fields = "".join(f"{name}: long, " for name in STATISTICS)
    schema = f"struct<{count_fields}base_failed: boolean, kept: boolean, score: double>"
    return map_texts(text, schema, score_batch)


def score_documents(
    documents: DataFrame,
    model: Forest,
    threshold: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id` and the `quality_verdict` fields for each row.

    Rows are scored independently, so null and duplicate ids pass through and empty input produces
    empty output. Other columns are ignored.
    """
    verdict = quality_verdict(text_column, model, threshold).alias("verdict")
    return documents.select(col(id_column).alias("doc_id"), verdict).select(
        "doc_id", "verdict.*"
    )


def filter_by_quality(
    documents: DataFrame,
    model: Forest,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass `quality_verdict`, with columns unchanged and without a shuffle."""
    return documents.where(quality_verdict(text_column, model, threshold)["kept"])
