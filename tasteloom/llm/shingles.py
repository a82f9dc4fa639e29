"""Convert texts to sets of word shingles, sorted in a corpus-wide order with the rarest first.

A shingle is encoded as a non-negative 64-bit integer and ordered numerically. From the most
significant end, three bits hold its corpus frequency level, six its inverted length (longer
shingles tend to be rarer), and 54 a hash of its words. Any fixed order finds the same matching
pairs; a good one generates fewer candidates.
"""

from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, least, lit, log2
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tasteloom.kernels.arrays import splitmix64_hash
from tasteloom.llm.texts import (
    configure_arrow_batch_size,
    lengths_to_offsets,
    split_words,
    iter_text_slices,
    to_python,
    sanitize_text,
)
from tasteloom.runtime import checkpoint_to_parquet

HASH_BITS, LEVEL_SHIFT = 54, 60
LONGEST, TOP_LEVEL = 63, 7
COUNT_BATCH_SIZE = 4_000_000


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct `width`-word shingles of each text, after ASCII lowercasing.

    A text with fewer than `width` words forms a single shingle. A text with no words has none.
    """
    vocabulary, codes, offsets = split_words(pc.ascii_lower(texts))
    word_bytes = to_python(vocabulary.cast(pa.large_binary()))
    word_hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64)
    word_lengths = pc.binary_length(vocabulary).to_numpy()[codes]
    words_remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(codes))
    hashes = word_hashes[codes]
    lengths = word_lengths.copy()
    for shift in range(1, width):
        in_same_text = words_remaining[:-shift] > shift
        hashes[:-shift] += (
            splitmix64_hash(word_hashes + shift)[codes[shift:]] * in_same_text
        )
        lengths[:-shift] += word_lengths[shift:] * in_same_text
    inverted_lengths = LONGEST - np.minimum(lengths, LONGEST)
    shingles = inverted_lengths << HASH_BITS | (hashes >> (64 - HASH_BITS)).astype(
        np.int64
    )
    return [
        _distinct(shingles[start : max(end - width + 1, min(start + 1, end))])
        for start, end in pairwise(offsets.tolist())
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def fingerprint(shingles: np.ndarray) -> bytes:
    """Return a 128-bit hash of a sorted shingle set."""
    return xxh3_128_digest(shingles.tobytes())


class ShingleOrder(NamedTuple):
    """Corpus-wide shingle ordering.

    `ranking` holds the sorted common shingles and their frequency levels. All others have level 0.
    """

    width: int
    ranking: Broadcast

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return `shingle_sets` with the frequency level bits set, sorted rarest first."""
        sets, (common, levels) = shingle_sets(texts, self.width), self.ranking.value
        if not len(common):
            return sets
        shingles = np.concatenate(sets)
        offsets = lengths_to_offsets([len(s) for s in sets])
        positions = np.searchsorted(common[:-1], shingles)
        matched = np.flatnonzero(common[positions] == shingles)
        shingles[matched] |= levels[positions[matched]].astype(np.int64) << LEVEL_SHIFT
        return [
            np.sort(shingles[start:end]) for start, end in pairwise(offsets.tolist())
        ]


def fit_shingle_order(
    texts: DataFrame, width: int, max_common: int = 1_000_000
) -> ShingleOrder:
    """Rank the shingles in the `text` column by the number of distinct documents containing them.

    Tasks count shingles in batches of `COUNT_BATCH_SIZE` and emit only repeated ones, so the many
    unique shingles are never shuffled. At most `max_common` of the most frequent are collected. The
    rest are ranked by length and hash alone, which may be slower but never misses a matching pair.
    """

    def count_repeated(sets_by_fingerprint: dict[bytes, np.ndarray]) -> pa.RecordBatch:
        shingles = np.concatenate(
            [np.empty(0, np.int64), *sets_by_fingerprint.values()]
        )
        shingles.sort()
        repeated, n_repeats = np.unique(
            shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True
        )
        return pa.record_batch([repeated, n_repeats + 1], ["shingle", "n"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets_by_fingerprint, n_buffered = {}, 0
        for text_slice in iter_text_slices(batch["text"] for batch in batches):
            for shingles in shingle_sets(text_slice, width):
                sets_by_fingerprint[fingerprint(shingles)] = shingles
                n_buffered += len(shingles)
            if n_buffered >= COUNT_BATCH_SIZE:
                yield count_repeated(sets_by_fingerprint)
                sets_by_fingerprint, n_buffered = {}, 0
        yield count_repeated(sets_by_fingerprint)

    configure_arrow_batch_size()
    frequency_df = checkpoint_to_parquet(
        texts.select(sanitize_text("text").alias("text"))
        .mapInArrow(count_partition, "shingle long, n long")
        .groupBy("shingle")
        .agg(floor(log2(F.sum("n"))).alias("doublings"))
    )
    histogram = sorted(
        frequency_df.groupBy("doublings").count().collect(), reverse=True
    )
    running_totals = accumulate(size for _, size in histogram)
    top_buckets = [
        bucket for (bucket, _), n in zip(histogram, running_totals) if n <= max_common
    ]
    level = least(ceil(col("doublings") / 2), lit(TOP_LEVEL)).cast("tinyint")
    common_df = frequency_df.where(col("doublings").isin(top_buckets)).select(
        "shingle", level
    )
    ranking = [
        column.to_numpy() for column in common_df.toArrow().sort_by("shingle").columns
    ]
    return ShingleOrder(width, texts.sparkSession.sparkContext.broadcast(ranking))
