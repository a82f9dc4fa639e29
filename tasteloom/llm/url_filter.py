"""URL filtering by host/path rules and a blocklist, implemented entirely in Spark SQL.

The blocklist may be far too large to broadcast, so a blocked Bloom filter of it is broadcast
instead. The filter rules out nearly all unlisted URLs without a shuffle. Only candidate matches
are shuffled into an exact hash join with the blocklist, which removes the false positives.
"""

import math
import string
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    translate,
    trim,
    url_decode,
    when,
    xxhash64,
)

from tasteloom.runtime import get_broadcast_limit, checkpoint_to_parquet

ALLOW, BLOCK = "allow", "block"
# Captures the host, path and query of a URL.
URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
TRACKING_PARAMETER = r"(?i)^(utm_[a-z]*|gclid|fbclid|msclkid)(=|$)"
UNRESERVED_ESCAPE = r"(?i)2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E"

# Each Bloom filter block is one cache line. A key sets one bit in each word of its block.
WORDS_PER_BLOCK = 8
BLOCK_BITS = 64 * WORDS_PER_BLOCK
BLOCK_ROW_BYTES = 8 * (WORDS_PER_BLOCK + 1)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the path prefix `path`."""

    verdict: str
    host: str
    path: str = "/"


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url.cast("string"), lit("")), URL_PARTS, group)


def extract_host(url: Column) -> Column:
    """Extract the text from the first `://` to `/`, `?` or `#`, lowercasing A-Z; empty if none."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to `?` or `#`; empty if there is no path."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, default port, `www.`, the host's trailing dot, repeated and
    trailing slashes, `.` segments, tracking parameters and the fragment. Percent-decodes letters,
    digits and `-._~` in the path, and sorts the query parameters.
    """
    url = trim(url)
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443|:)?$", "")
    # Escape `+` and any `%` that does not encode an unreserved character, so decoding keeps them.
    escaped_path = regexp_replace(extract_path(url), f"%(?!{UNRESERVED_ESCAPE})", "%25")
    path = url_decode(replace(escaped_path, lit("+"), lit("%2B")))
    path = regexp_replace(path, r"/\.?(?=/|$)", "")
    query_params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER),
    )
    query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


class BloomFilter(NamedTuple):
    """A blocked Bloom filter with one row per non-empty block: its `block` index and words."""

    blocks: DataFrame
    n_blocks: int

    def probe(self, df: DataFrame, key: str, output_column: str) -> DataFrame:
        """Flag rows whose `key` may be in the filter. No false negatives; null keys give false."""
        masks = enumerate(_key_bit_masks(col(key)))
        all_bits_set = reduce(
            and_, (self.blocks[f"word{i}"].bitwiseAND(mask) != 0 for i, mask in masks)
        )
        join_condition = self.blocks["block"] == _block_index(col(key), self.n_blocks)
        might_contain = col(key).isNotNull() & coalesce(all_bits_set, lit(False))
        joined = df.join(broadcast(self.blocks), join_condition, "left")
        return joined.select(df["*"], might_contain.alias(output_column))


def _block_index(key: Column, n_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(n_blocks))


def _key_bit_masks(key: Column) -> list[Column]:
    """Return a single-bit mask per word, each positioned by six bits of a second hash."""
    key_hash = xxhash64(xxhash64(key))
    bit_positions = (
        shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63)
        for i in range(WORDS_PER_BLOCK)
    )
    return [
        call_function("shiftleft", lit(1).cast("long"), p.cast("int"))
        for p in bit_positions
    ]


def build_bloom_filter(
    keys: DataFrame, key: str, bits_per_key: int = 16
) -> BloomFilter:
    """Build a Bloom filter over a column, merging blocks map-side before the shuffle.

    The size is capped at the broadcast limit. Hitting the cap only raises the false positive rate.
    """
    max_blocks = get_broadcast_limit(keys.sparkSession) // BLOCK_ROW_BYTES
    n_blocks = max(
        1, min(math.ceil(keys.count() * bits_per_key / BLOCK_BITS), max_blocks)
    )
    words = [
        bit_or(mask).alias(f"word{i}")
        for i, mask in enumerate(_key_bit_masks(col(key)))
    ]
    blocks = keys.groupBy(_block_index(col(key), n_blocks).alias("block")).agg(*words)
    return BloomFilter(checkpoint_to_parquet(blocks), n_blocks)


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_key: int = 16,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Classify each URL, returning page_id, host, path, rule, verdict, canonical_url and listed.

    The longest matching rule applies; ties are broken by longer host, then by input order. If no
    rule matches, a URL is blocked when its canonical form equals that of a `url` in `blocklist`.
    A null URL, or one without `://`, has an empty host and path, is never listed and is allowed.
    URLs are never truncated. Null and duplicate ids pass through, null and duplicate blocklist
    entries have no effect, and either table may be empty. Other columns are ignored.
    """
    blocked_urls = blocklist.select(canonicalize_url(col("url")).alias("canonical_url"))
    blocked_urls = checkpoint_to_parquet(blocked_urls.dropna().distinct())
    url = col(url_column)
    parsed = pages.select(
        col(id_column).alias("page_id"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        canonicalize_url(url).alias("canonical_url"),
    )
    bloom = build_bloom_filter(blocked_urls, "canonical_url", bits_per_key)
    probed = checkpoint_to_parquet(bloom.probe(parsed, "canonical_url", "possible"))
    blocklist_lookup = blocked_urls.withColumn("listed", lit(True)).hint("shuffle_hash")
    candidates = probed.where("possible").join(
        blocklist_lookup, "canonical_url", "left"
    )
    all_urls = candidates.unionByName(
        probed.where("not possible"), allowMissingColumns=True
    )

    rule = _match_longest_rule(rules)
    is_listed = coalesce("listed", lit(False))
    verdict = coalesce(rule["verdict"], when(is_listed, BLOCK).otherwise(ALLOW))
    return all_urls.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        "canonical_url",
        is_listed.alias("listed"),
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest rule matching `host` and `path`, or null."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
    )
    dot_prefixed_host = concat(lit("."), "host")
    matches = (
        when(
            dot_prefixed_host.endswith(f".{host}") & col("path").startswith(path),
            struct(lit(host + path).alias("name"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted_rules
    )
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))
