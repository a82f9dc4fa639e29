"""Expressions over genre strings, which are comma-separated lists such as "Noir, Heist"."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    lit,
    lower,
    regexp_extract_all,
    split,
    substring_index,
    transform,
)

from tasteloom.functions.text import trim_space

# The adult genre, which is never recommended to visitors.
BLOCKED_GENRES = ("Hentai",)


def split_genres(genre: Column | str) -> Column:
    """Split into trimmed genres, preserving order, empty entries and duplicates."""
    return transform(split(genre, ","), trim_space)


def distinct_genres(genre: Column | str) -> Column:
    """Return the distinct non-empty genres."""
    return array_distinct(array_remove(split_genres(genre), ""))


def genre_tokens(genre: Column | str) -> Column:
    """Extract lowercase tokens of ASCII letters, digits and underscores: "Sci-Fi" gives sci, fi."""
    return regexp_extract_all(lower(genre), lit(r"\w+"), 0)


def primary_genre(genre: Column | str) -> Column:
    """Return the first genre, even if it is empty."""
    return trim_space(substring_index(genre, ",", 1))


def format_genres(genre: Column | str) -> Column:
    """Normalize the separator between genres to a comma and one space."""
    return array_join(split_genres(genre), ", ")


def is_blocked(genre: Column, blocked_terms: Sequence[str] = BLOCKED_GENRES) -> Column:
    """Check whether the genre string contains a blocked term (case-sensitive)."""
    return reduce(or_, (genre.contains(term) for term in blocked_terms), lit(False))
