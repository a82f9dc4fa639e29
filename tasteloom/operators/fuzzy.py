"""Fuzzy string matching using Spark's Levenshtein distance with lossless prefilters."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    col,
    explode,
    expr,
    flatten,
    greatest,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    shiftleft,
    sort_array,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from tasteloom.operators.ranking import top_k
from tasteloom.runtime import choose_join_hint, materialize, compute_num_partitions

ANCHOR_LENGTH = 3
SLICES_PER_WINDOW = 8

JoinHint = Callable[[DataFrame], DataFrame]


def fuzzy_match(
    queries: DataFrame, values: DataFrame, threshold: float, k: int = 5
) -> DataFrame:
    """Return the top `k` matches per distinct lowercase `query` as `(query, place, value, score)`.

    The score is the minimum edit distance to any query-length substring of the lowercased value,
    divided by the query length. Ties are broken by value length, then by value, both ascending.
    Queries are deduplicated, so each is searched only once.
    """
    if not 0 <= threshold < 1:
        raise ValueError(
            f"the threshold must be at least 0 and below 1, not {threshold}"
        )
    row_id = monotonically_increasing_id()
    spark = queries.sparkSession
    candidates = materialize(values.select(row_id, "value", lower("value")))
    candidates = candidates.toDF("value_no", "value", "text")
    distinct_queries = queries.select("query").dropna().distinct()
    indexed_queries = materialize(
        distinct_queries.withColumns({"query_no": row_id, "size": length("query")})
    )
    partitioning = (
        compute_num_partitions(spark, indexed_queries.count() * candidates.count()),
        "query_no",
    )
    # Base the join hint on the anchors, the largest table derived from the candidates.
    join_hint = choose_join_hint(_explode_anchors(candidates))
    budgeted_queries = _with_edit_budgets(
        indexed_queries.repartition(*partitioning), candidates, join_hint, threshold, k
    )
    matches = _match_within_budget(
        materialize(budgeted_queries).repartition(*partitioning), candidates, join_hint
    )
    top_matches = top_k(matches, ["query_no"], ["edits", length("value"), "value"], k)
    return top_matches.select(
        "query", "place", "value", (col("edits") / col("size")).alias("score")
    )


def _explode_anchors(candidates: DataFrame) -> DataFrame:
    """Explode each text into n-grams of up to `ANCHOR_LENGTH` characters, with their `offset`."""
    return (
        candidates.withColumn("offset", explode(sequence(lit(0), length("text"))))
        .withColumn("width", explode(sequence(lit(1), lit(ANCHOR_LENGTH))))
        .selectExpr("value_no", "offset", "substr(text, offset + 1, width) AS anchor")
    )


def _with_edit_budgets(
    queries: DataFrame,
    candidates: DataFrame,
    join_hint: JoinHint,
    threshold: float,
    k: int,
) -> DataFrame:
    """Add `most`, an upper bound on the edit distance of each query's top `k` matches.

    Substrings that share the query's prefix or suffix give an initial bound, which is usually much
    tighter than the threshold.
    """
    suffix_offset = f"greatest(size - {ANCHOR_LENGTH}, 0)"
    aligned_substring = "substr(text, 1 + greatest(least(offset - skipped, length(text) - size), 0), size)"
    upper_bounds = (
        queries.selectExpr(
            "*", f"explode(array_distinct(array(0, {suffix_offset}))) AS skipped"
        )
        .selectExpr("*", f"substr(query, skipped + 1, {ANCHOR_LENGTH}) AS anchor")
        .join(join_hint(_explode_anchors(candidates)), "anchor")
        .join(join_hint(candidates), "value_no")
        .groupBy("query_no", "value_no")
        .agg(expr(f"min(levenshtein(query, {aligned_substring})) AS guess"))
    )
    kth_bounds = top_k(upper_bounds, ["query_no"], ["guess"], k).where(
        col("place") == k
    )
    rounded_edits = F.round(col("size") * threshold).cast("int")
    max_edits = rounded_edits - (rounded_edits / col("size") > threshold).cast("int")
    return queries.join(kth_bounds.hint("shuffle_hash"), "query_no", "left").select(
        *queries.columns, least(max_edits, "guess").alias("most")
    )


def _encode_characters(text_col: str) -> Column:
    """Encode (character, occurrence) pairs so that texts share one token per common character."""
    sorted_chars = array_join(sort_array(split(text_col, "")), "")

    def encode_run(run: Column) -> Column:
        base = shiftleft(F.ascii(run).cast("bigint"), 32)
        return sequence(base + 1, base + length(run))

    runs = regexp_extract_all(sorted_chars, lit(r"(?s)(.)\1*+"), 0)
    return flatten(transform(runs, encode_run))


def _encode_bigrams(text_col: str) -> Column:
    """Hash each character bigram."""
    starts = sequence(lit(1), greatest(length(text_col) - 1, lit(1)))
    return transform(starts, lambda start: xxhash64(substring(text_col, start, 2)))


def _match_within_budget(
    queries: DataFrame, candidates: DataFrame, join_hint: JoinHint
) -> DataFrame:
    """Find all values within `most` edits of each query, prefiltering before comparing substrings.

    Count filter: an edit removes at most one of the query's characters and two of its bigrams, so a
    match must contain the rest. Bigrams are more selective, but only when enough must remain.

    Window filter: the distance to a window of several substrings is at most the distance to its
    best substring plus the number of characters outside that substring. If a text contains the
    query exactly, only that substring is compared.
    """
    step = SLICES_PER_WINDOW
    last_start = "greatest(length(text) - size, 0) + 1"
    window_starts = f"if(found > 0, array(found), sequence(1, last_start, {step}))"
    min_chars = expr("size - most")
    min_bigrams = expr("size - 1 - 2 * most")
    use_bigrams = 5 * min_bigrams >= col("size")
    min_overlap = when(use_bigrams, min_bigrams).otherwise(min_chars)
    query_tokens = when(use_bigrams, _encode_bigrams("query")).otherwise(
        _encode_characters("query")
    )
    candidate_tokens = array_union(_encode_characters("text"), _encode_bigrams("text"))
    return (
        queries.select(
            "query_no", min_overlap.alias("needed"), explode(query_tokens).alias("part")
        )
        .join(
            join_hint(
                candidates.select("value_no", explode(candidate_tokens).alias("part"))
            ),
            "part",
        )
        .groupBy("query_no", "needed", "value_no")
        .count()
        .where("count >= needed")
        .join(queries.hint("shuffle_hash"), "query_no")
        .join(join_hint(candidates), "value_no")
        .selectExpr("*", "instr(text, query) AS found", f"{last_start} AS last_start")
        .where("found > 0 OR most > 0")
        .selectExpr("*", f"explode({window_starts}) AS first")
        .selectExpr(
            "*", f"if(found > 0, 0, least({step - 1}, last_start - first)) AS outside"
        )
        .where(
            "levenshtein(query, substr(text, first, size + outside), most + outside) >= 0"
        )
        .selectExpr("*", "explode(sequence(first, first + outside)) AS start")
        .selectExpr("*", "levenshtein(query, substr(text, start, size), most) AS edits")
        .where("edits >= 0")
        .groupBy("query_no", "query", "size", "value")
        .agg(F.min("edits").alias("edits"))
    )
