from pyspark.sql.functions import col, format_string

from tasteloom.llm.queries import URL_RULES
from tasteloom.llm.url_filter import build_bloom_filter, canonicalize_url, classify_urls
from tests.helpers import get_query_plan
from tests.llm.samples import to_multiset, with_conflicting_columns

LISTED_URLS = [
    "https://spam.example/a?x=1&y=2",
    "http://a.org/fr/1",
    None,
    "no scheme",
    "http:///x",
]
# Each case is a URL followed by its expected host, path, rule and verdict.
CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("no scheme", "", "", None, "allow"),
    ("example.net/x", "", "", None, "allow"),
    ("http:///x", "", "/x", None, "allow"),
    ("http://NET/", "net", "/", "net/", "block"),
    ("http://a.net", "a.net", "", None, "allow"),
    ("http://a.net?/x", "a.net", "", None, "allow"),
    ("http://planet/", "planet", "/", None, "allow"),
    ("http://a.net:80/", "a.net:80", "/", None, "allow"),
    (
        "x://É.Example.NET/en/1#/de/",
        "É.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    (
        "a/b?c=http://example.com/de/x://y",
        "example.com",
        "/de/x://y",
        "example.com/de/",
        "block",
    ),
    (
        "http://a.net/%zz%\n" + "x" * 99_999,
        "a.net",
        "/%zz%\n" + "x" * 99_999,
        "net/",
        "block",
    ),
    ("http://a.org/fr/1", "a.org", "/fr/1", "org/fr/", "allow"),
    (
        "http://www.spam.example/%61/?y=2&x=1#top",
        "www.spam.example",
        "/%61/",
        None,
        "block",
    ),
    ("https://spam.example/a?x=1", "spam.example", "/a", None, "allow"),
]


def create_urls_df(spark, urls):
    return spark.createDataFrame([[url] for url in urls], "url string")


def test_rules_take_precedence_over_blocklist(spark):
    ids = [*range(len(CASES)), 5, None]
    cases = [*CASES, CASES[5], CASES[-2]]
    pages_df = spark.createDataFrame(
        zip(ids, (c[0] for c in cases)), "page_id long, url string"
    )
    blocklist_df = with_conflicting_columns(create_urls_df(spark, LISTED_URLS * 2))
    classified_df = classify_urls(
        with_conflicting_columns(pages_df), blocklist_df, URL_RULES
    )
    expected = [(page_id, *case[1:]) for page_id, case in zip(ids, cases)]
    assert to_multiset(row[:5] for row in classified_df.collect()) == to_multiset(
        expected
    )
    assert "HashJoin" in get_query_plan(
        classified_df
    ) and "Python" not in get_query_plan(classified_df)
    no_rules_df = (
        classify_urls(pages_df, create_urls_df(spark, []))
        .select("rule", "verdict")
        .distinct()
    )
    assert no_rules_df.collect() == [(None, "allow")]


def test_canonicalize_url(spark):
    expected_by_url = {
        " HTTPS://me:pw@WWW.Site.Example.:443//a/./b%2D%7e/?utm_source=x&&b=2&a=1#f ": (
            "site.example/a/b-~?a=1&b=2"
        ),
        "http://site.example:8080/A+b%2F%20%?gclid=1": "site.example:8080/A+b%2F%20%",
        "http://site.example/": "site.example",
        "file:///etc": None,
    }
    result_df = create_urls_df(spark, expected_by_url).select(
        "url", canonicalize_url(col("url"))
    )
    assert dict(result_df.collect()) == expected_by_url


def generate_urls_df(spark, n_rows):
    url = format_string("http://site.example/%d", "id").alias("url")
    return spark.range(n_rows).select(col("id").alias("page_id"), url)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    pages_df = generate_urls_df(spark, 50_000)
    bloom = build_bloom_filter(pages_df.where("page_id < 5000"), "url")
    candidates_df = bloom.probe(pages_df, "url", "possible").where("possible")
    assert candidates_df.where("page_id < 5000").count() == 5000
    assert 0 < candidates_df.where("page_id >= 5000").count() < 200


def test_exact_join_removes_false_positives_from_saturated_bloom_filter(
    spark, tight_limits
):
    pages_df = generate_urls_df(spark, 3000)
    blocklist_df = pages_df.where("page_id % 3 = 0")
    assert (
        build_bloom_filter(blocklist_df, "url")
        .probe(pages_df, "url", "hit")
        .where("hit")
        .count()
        > 2000
    )
    blocked_df = classify_urls(pages_df, blocklist_df).where("verdict = 'block'")
    assert sorted(row.page_id for row in blocked_df.collect()) == list(
        range(0, 3000, 3)
    )
