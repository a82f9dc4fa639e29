"""Expressions over free text and string arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    btrim,
    coalesce,
    concat,
    exists,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    substring,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_space(text: Column | str) -> Column:
    """Strip Unicode whitespace from both ends; Spark's built-in `trim` strips only plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_search_text(search_text: Column | str) -> Column:
    """Trim and lowercase search input, returning null if the result is empty."""
    return nullif(lower(trim_space(search_text)), lit(""))


def is_in_array(value: Column, values: Column | str) -> Column:
    """Check whether the array contains the exact value. Null arrays and elements never match."""
    return coalesce(array_contains(values, value), lit(False))


def contains_any(text: Column, terms: Column | str) -> Column:
    """Check whether the text contains any of the terms (case-sensitive). Nulls never match."""
    return coalesce(exists(terms, lambda term: text.contains(term)), lit(False))


def prefix_ngram(term: Column | str) -> Column:
    """Return a term's first three characters, found in `char_ngrams` of any text containing it."""
    return substring(term, 1, 3)


def char_ngrams(text: str) -> Column:
    """Return distinct n-grams of up to three characters, used as join keys for substring search."""
    ngrams = (
        regexp_extract_all(text, lit(f"(?s)(?=(.{{{n}}}))."), 1) for n in (1, 2, 3)
    )
    return array_distinct(concat(array(lit("")), *ngrams))
