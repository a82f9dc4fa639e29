"""Mix sources to target weights using Efraimidis-Spirakis sampling within each source.

Each source first contributes as many full epochs as fit its target. To fill the remainder, every
document gets an exponentially distributed sampling key divided by its quality weight. Selecting
documents in ascending key order samples them without replacement in proportion to that weight, and
a prefix sum of their sizes determines the cutoff.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    create_map,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    monotonically_increasing_id,
    nanvl,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tasteloom.llm.texts import SYMBOL, WORD, sanitize_text
from tasteloom.operators.ranking import number_rows, add_exclusive_prefix_sum
from tasteloom.runtime import (
    broadcast_if_small,
    materialize_lookup_table,
    checkpoint_to_parquet,
)

# Adds a `weight` column to a DataFrame with one row per `source`.
SourceWeights = Callable[[DataFrame], DataFrame]

MIN_QUALITY = 1e-9


def weights_by_name(
    weights: Mapping[str, float], default: float = 0.0
) -> SourceWeights:
    """Return a transform that weights sources by name. Unlisted and null sources get `default`."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = create_map(*map(lit, chain(*weights.items()))).cast(
            "map<string, double>"
        )
        weight = coalesce(try_element_at(weight_map, col("source")), lit(default))
        return sources.withColumn("weight", weight)

    return add_weights


def round_robin_weights(pattern: Sequence[float]) -> SourceWeights:
    """Return a transform that cycles `pattern` over sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, [asc_nulls_last("source")], "weight")
        pattern_index = (col("weight") - 1) % len(pattern)
        return numbered.withColumn(
            "weight", get(lit([*map(float, pattern)]), pattern_index)
        )

    return add_weights


def word_count(text: Column | str = "text") -> Column:
    """Count the words in `text`. This is the default measure of document size."""
    return regexp_count(sanitize_text(text), lit(WORD))


def symbol_quality_weight(text: Column | str = "text") -> Column:
    """Compute a heuristic quality weight: 1 with no symbols, 0.5 when 2% of bytes are symbols."""
    text = sanitize_text(text)
    return 1 / (1 + 50 * regexp_count(text, lit(SYMBOL)) / (octet_length(text) + 1))


def compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add each source's `target` size, given its `source_size` and `weight`.

    Allocates `budget` times the total size by weight. Each target is capped at `max_epochs` times
    its source's size, and the excess is redistributed until no target exceeds its cap. If every
    source is capped, the remaining budget is unused.
    """
    sources = checkpoint_to_parquet(sources)
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= weight * per_weight
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * float(budget)
            - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * per_weight))
        per_weight = max(per_weight, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped


def plan_mix(
    documents: DataFrame,
    weights: SourceWeights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    *,
    size: Column | None = None,
    quality: Column | None = None,
    carry: Sequence[str] = ("doc_id",),
    identity: Sequence[str] = ("doc_id", "text"),
    source_column: str = "source",
    seed: int = 42,
) -> DataFrame:
    """Compute how many copies of each row go into a mix of `budget` times the corpus size.

    Returns `row` (the `carry` columns, nested in a struct to avoid name collisions), source, size,
    source_size, target, copies and taken. Each source deviates from its target by at most half a
    document. Sampling keys hash the seed and the `identity` columns, so results are reproducible.

    `size` defaults to the word count of the full text; null or negative sizes count as 0. `quality`
    defaults to `symbol_quality_weight`; rows with a null, NaN or non-positive weight are sampled
    last. Null is treated as a regular source. Duplicate rows share a key but count individually, so
    only some may be selected. A source of size 0 contributes nothing, and empty input produces an
    empty plan.
    """
    size = word_count() if size is None else size
    quality = (symbol_quality_weight() if quality is None else quality).cast("double")
    quality = greatest(nanvl(quality, lit(0.0)), lit(MIN_QUALITY))
    uniform_hash = (
        shiftrightunsigned(xxhash64(lit(seed), *identity), 12) + 0.5
    ) / 2.0**52
    keyed = checkpoint_to_parquet(
        documents.select(
            struct(*carry).alias("row"),
            # Wrap the source in a struct to make the join key null-safe.
            struct(col(source_column).cast("string").alias("source")).alias("origin"),
            greatest(size.cast("bigint"), lit(0)).alias("size"),
            (-log(uniform_hash) / quality).alias("key"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    sources = keyed.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = compute_source_targets(
        weights(sources.select("*", "origin.source")), budget, max_epochs
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    sources = sources.withColumn("epochs", epochs)

    sort_key = struct("key", "serial")
    remainder = col("target") - col("epochs") * col("source_size")
    cutoffs = (
        add_exclusive_prefix_sum(
            keyed.drop("row"), ["origin"], ["key", "serial"], "size", "before"
        )
        .join(broadcast_if_small(sources), "origin")
        .where(col("before") + col("size") / 2 < remainder)
        # Grouping by the join key itself would stop Spark from splitting skewed join partitions.
        .groupBy(struct("source").alias("origin"))
        .agg(F.max(sort_key).alias("last_drawn"))
    )
    copies = col("epochs") + when(sort_key <= col("last_drawn"), 1).otherwise(0)
    return keyed.join(
        materialize_lookup_table(sources.join(cutoffs, "origin", "left")), "origin"
    ).select(
        "row",
        "source",
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def mix_documents(documents: DataFrame, weights: SourceWeights, **options) -> DataFrame:
    """Return the mixed corpus, repeating each full row as many times as `plan_mix` specifies."""
    plan = plan_mix(documents, weights, carry=["*"], **options)
    return plan.select(inline(array_repeat("row", col("copies"))))
