"""Test search suggestions and title corrections against a pure-Python edit distance reference."""

import random
import re
from collections import Counter

import pytest

from tasteloom.operators.fuzzy import fuzzy_match
from tasteloom.operators.matching import find_frequent_searches
from tasteloom.plans import catalog, requests
from tests.brute_force import find_closest_matches
from tests.helpers import (
    assert_rows_equal,
    load_catalog,
    parse_genre_set,
    group_by_first_column,
    get_query_plan,
    collect_sorted_rows,
    fetch_sql_rows,
)


def expected_suggestions(data_dir, search_box, candidates, threshold):
    query_rows = fetch_sql_rows(
        f"SELECT query_id, typed, selected FROM typed_queries WHERE box = '{search_box}'",
        data_dir,
    )
    return [
        (query_id, rank, value, score)
        for query_id, query, selected in query_rows
        for rank, (value, score) in enumerate(
            find_closest_matches(query, candidates, threshold, 5), start=1
        )
        if value not in (selected or [])
    ]


def expected_title_suggestions(data_dir):
    titles = group_by_first_column(
        fetch_sql_rows("SELECT title FROM title_list WHERE title IS NOT NULL", data_dir)
    )
    return expected_suggestions(data_dir, "anime", titles, 0.5)


def test_exact_substrings_rank_first_and_shorter_values_win_ties(spark):
    candidates_df = spark.createDataFrame(
        [(name,) for name in ("Zeta", "Delta", "Beta", "Eta", "Gamma")], ["value"]
    )
    matches_df = fuzzy_match(
        spark.createDataFrame([("eta",), ("eta",)], ["query"]), candidates_df, 0.5
    )
    assert_rows_equal(
        matches_df.drop("query"),
        [(1, "Eta", 0), (2, "Beta", 0), (3, "Zeta", 0), (4, "Delta", 1 / 3)],
    )


@pytest.mark.parametrize("threshold, k", [(0.4, 5), (0.5, 200)])
def test_candidate_filters_have_no_false_negatives(spark, threshold, k):
    rng = random.Random(k)
    alphabet = "ab c\n\N{LATIN SMALL LETTER E WITH ACUTE}\N{CRESCENT MOON}"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 16))) for _ in range(200)]
    queries = {text.strip() for text in texts[:80]} - {""}
    candidates = set(texts[80:])
    expected = [
        (query, rank, *match)
        for query in queries
        for rank, match in enumerate(
            find_closest_matches(query, candidates, threshold, k), start=1
        )
    ]
    queries_df = spark.createDataFrame(zip(queries), ["query"])
    matches_df = fuzzy_match(
        queries_df, spark.createDataFrame(zip(candidates), ["value"]), threshold, k
    )
    assert_rows_equal(matches_df, expected)
    assert not re.search(
        "Arrow|Python|NestedLoop|Cartesian", get_query_plan(matches_df)
    )


def test_title_suggestions(spark, awkward_dir):
    assert_rows_equal(
        catalog.suggest_titles(spark, awkward_dir),
        expected_title_suggestions(awkward_dir),
    )


def test_title_suggestions_without_broadcasts(spark, awkward_dir, tight_limits):
    assert_rows_equal(
        catalog.suggest_titles(spark, awkward_dir),
        expected_title_suggestions(awkward_dir),
    )


def test_genre_suggestions(spark, data_dir):
    genres = {
        name
        for (genre,) in fetch_sql_rows("FROM genre_list", data_dir)
        for name in parse_genre_set(genre)
    }
    allowed_genres = [genre for genre in genres if genre.lower() != "hentai"]
    assert_rows_equal(
        catalog.suggest_genres(spark, data_dir),
        expected_suggestions(data_dir, "genre", allowed_genres, 0.4),
    )


def test_title_corrections(spark, data_dir):
    known_titles = {title for title, _ in load_catalog(data_dir).values()} - {None}
    expected = [
        (
            request_id,
            title,
            *next(
                iter(find_closest_matches(title, known_titles, 0.5, 1)), (None, None)
            ),
        )
        for request_id, titles in fetch_sql_rows(
            "SELECT request_id, anime FROM rec_requests", data_dir
        )
        for title in set(titles or []) - known_titles - {None}
    ]
    assert_rows_equal(requests.correct_unmatched_titles(spark, data_dir), expected)


def test_frequent_searches(spark, data_dir):
    counts_by_box = group_by_first_column(
        collect_sorted_rows(catalog.approx_frequent_searches(spark, data_dir))
    )
    for search_box, rows in group_by_first_column(
        fetch_sql_rows("SELECT box, typed FROM typed_queries", data_dir)
    ).items():
        assert dict(counts_by_box[search_box]) == Counter(
            query.strip().lower() for (query,) in rows if (query or "").strip()
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    query_expr = "CASE WHEN id % 200 = 0 THEN 'Enough ' WHEN id % 251 = 1 THEN 'too few' ELSE string(id) END"
    searches_df = spark.range(200_000).selectExpr(
        "'anime' AS box", f"{query_expr} AS typed"
    )
    ((_, query, n_searches),) = collect_sorted_rows(find_frequent_searches(searches_df))
    assert query == "enough" and abs(n_searches - 1000) <= 200
