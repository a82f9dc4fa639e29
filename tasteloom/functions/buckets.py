"""Expressions that assign rows to numbered buckets."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, sequence, xxhash64


def get_hash_bucket(keys: Sequence[Column | str], n_buckets: Column | int) -> Column:
    """Hash the keys to a zero-based bucket id that is deterministic across task retries."""
    return pmod(xxhash64(*keys), lit(n_buckets)).cast("int")


def all_bucket_ids(n_buckets: int) -> Column:
    """Return an array of all bucket ids. Explode it to replicate a row to every bucket."""
    return sequence(lit(0), lit(n_buckets - 1))
