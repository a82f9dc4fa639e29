"""Size-bounded sampling for fitting models and indexes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64


def bounded_sample(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Return the `max_rows` rows with the lowest hash of `keys`, or all rows if there are fewer.

    Each partition is first filtered by a hash threshold, so no single task has to sort the whole
    table.
    """
    uniform_hash = shiftrightunsigned(xxhash64(*keys), 11) / 2.0**53
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.where(uniform_hash < fraction).orderBy(uniform_hash, *keys).limit(max_rows)
    )
