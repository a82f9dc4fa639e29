"""Per-task kernel for the signature search described in `operators.user_neighbours`.

Candidate user pairs are generated and filtered in chunks, so only neighbours become output rows.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tasteloom.kernels.arrays import concatenated_ranges, explode_lists, batch_by_cost
from tasteloom.kernels.sparse import CHUNK_CELLS

# Bitmap sizes in 64-bit words. Narrow bitmaps prune most pairs of short lists, wide of long lists.
NARROW_WORDS, WIDE_WORDS = 2, 16


class Tile:
    """A batch of users with `user_id`, sorted `ranks`, `smallest_overlap` and a `short` flag.

    Links are stored as matrix columns of (short user's row index, neighbour's row index, overlap).
    """

    def __init__(self, users: pa.Table, min_similarity: Fraction, k: int):
        users = users.sort_by("user_id")
        self.ids = users["user_id"]
        self.short = users["short"].to_numpy()
        self.smallest_overlap = users["smallest_overlap"].to_numpy()
        self.share = min_similarity / (1 + min_similarity)
        self.k = k
        self.owners, ranks = explode_lists(users["ranks"])
        self.ranks, self.sizes = np.asarray(ranks, dtype=np.int64), np.bincount(
            self.owners
        )
        self.starts, self.n_ranks = (
            self.sizes.cumsum() - self.sizes,
            self.ranks.max() + 1,
        )
        self.cells = self.owners * self.n_ranks + self.ranks
        wide = np.zeros((len(users), WIDE_WORDS), dtype=np.uint64)
        word_idx = self.owners * WIDE_WORDS + self.ranks // 64 % WIDE_WORDS
        np.bitwise_or.at(wide.ravel(), word_idx, (1 << self.ranks % 64).view(np.uint64))
        narrow = np.bitwise_or.reduce(
            wide.reshape(len(users), -1, NARROW_WORDS), axis=1
        )
        self.bitmaps = narrow, wide

    def neighbours(self, shard: int, n_shards: int) -> pa.Table:
        """Return up to `k` neighbours per short user, using signatures that start in this shard."""
        shard_entries = np.flatnonzero(self.ranks % n_shards == shard)
        links = np.empty((3, 0), dtype=np.int64)
        for level in range(int(self.sizes.max()).bit_length()):
            links = self._search(shard_entries, 1 << level, links)
        left, right, n_common = links
        return pa.table(
            {
                "user_id": self.ids.take(left),
                "other_id": self.ids.take(right),
                "n_common": n_common.astype(np.int32),
                "similarity": self._similarity(links),
            }
        )

    def _signatures(
        self, shard_entries: np.ndarray, min_overlap: int
    ) -> tuple[np.ndarray, ...]:
        """Return the user, id and maximum covered overlap of each signature in a level.

        Anime are assigned to groups round-robin by rank, which separates the most popular ones.
        For an overlap of one, each anime is its own signature.
        """
        n_groups = min_overlap // 2
        in_level = (self.smallest_overlap < 2 * min_overlap) & (
            self.sizes >= min_overlap
        )
        prefix_lengths = in_level * (
            self.sizes - np.maximum(self.smallest_overlap, min_overlap) + n_groups + 1
        )
        n_after = (
            (self.starts + prefix_lengths)[self.owners[shard_entries]]
            - shard_entries
            - 1
        )
        first = shard_entries[n_after >= 0]
        n_after = n_after[n_after >= 0]
        second = first
        if n_groups:
            first, second = np.repeat(first, n_after), concatenated_ranges(
                first + 1, n_after
            )
            same_group = (self.ranks[second] - self.ranks[first]) % n_groups == 0
            first = first[same_group]
            second = second[same_group]
        users = self.owners[first]
        _, signature_ids = np.unique_inverse(
            self.ranks[first] * self.n_ranks + self.ranks[second]
        )
        max_overlap = self.sizes[users] - np.maximum(
            second - self.starts[users] - n_groups, 0
        )
        return users, signature_ids, np.minimum(max_overlap, 2 * min_overlap - 1)

    def _search(
        self, shard_entries: np.ndarray, min_overlap: int, links: np.ndarray
    ) -> np.ndarray:
        """Add the links for the level that starts at `min_overlap`.

        Users sharing a signature are sorted by size, so those passing the size filter form a range.
        The range is scanned in growing steps until it is exhausted or the user has `k` neighbours.
        """
        users, signature_ids, max_overlap = self._signatures(shard_entries, min_overlap)
        n_sizes, (numerator, denominator) = (
            self.sizes.max() + 1,
            self.share.as_integer_ratio(),
        )
        order = np.argsort(signature_ids * n_sizes + self.sizes[users], kind="stable")
        users = users[order]
        base = signature_ids[order] * n_sizes
        sizes = self.sizes[users]
        min_sizes = (min_overlap - 1) * denominator // numerator + 1 - sizes
        max_sizes = max_overlap[order] * denominator // numerator - sizes
        bounds = base + np.clip([min_sizes, max_sizes + 1], 0, n_sizes)
        starts, stops = np.searchsorted(base + sizes, bounds)
        active = np.flatnonzero(self.short[users] & (starts < stops))
        step = 4 * self.k
        while len(active):
            lengths = np.minimum(stops[active] - starts[active], step)
            link_batches = [links]
            for batch in batch_by_cost(lengths, CHUNK_CELLS):
                probes = np.repeat(active[batch], lengths[batch])
                candidates = concatenated_ranges(starts[active[batch]], lengths[batch])
                eligible = (sizes[probes] <= max_sizes[candidates]) & (
                    probes != candidates
                )
                link_batches += map(
                    self._nearest,
                    self._verified(
                        users[probes[eligible]], users[candidates[eligible]]
                    ),
                )
            links = self._nearest(np.hstack(link_batches))
            starts[active] += lengths
            needs_neighbours = np.bincount(links[0], minlength=len(self.ids)) < self.k
            active = active[
                needs_neighbours[users[active]] & (starts[active] < stops[active])
            ]
            step *= 4
        return links

    def _verified(self, left: np.ndarray, right: np.ndarray) -> Iterator[np.ndarray]:
        """Yield links among candidate pairs: prune with bitmaps, then count overlaps exactly."""
        total_size = self.sizes[left] + self.sizes[right]
        min_overlap = -(-total_size * self.share.numerator // self.share.denominator)
        for bitmaps in self.bitmaps:
            differing_bits = np.bitwise_count(
                bitmaps.take(left, axis=0) ^ bitmaps.take(right, axis=0)
            )
            passed = np.flatnonzero(
                differing_bits.sum(axis=1, dtype=np.int16)
                <= total_size - 2 * min_overlap
            )
            left = left[passed]
            right = right[passed]
            total_size = total_size[passed]
            min_overlap = min_overlap[passed]
        for batch in batch_by_cost(total_size, 4 * CHUNK_CELLS):
            lengths = self.sizes[left[batch]]
            lookup_keys = self.ranks[
                concatenated_ranges(self.starts[left[batch]], lengths)
            ]
            lookup_keys += np.repeat(right[batch] * self.n_ranks, lengths)
            is_shared = (
                self.cells.take(np.searchsorted(self.cells, lookup_keys), mode="clip")
                == lookup_keys
            )
            n_common = np.add.reduceat(
                is_shared, lengths.cumsum() - lengths, dtype=np.int64
            )
            yield np.stack([left[batch], right[batch], n_common])[
                :, n_common >= min_overlap[batch]
            ]

    def _nearest(self, links: np.ndarray) -> np.ndarray:
        links = links[
            :, np.unique(links[0] * len(self.ids) + links[1], return_index=True)[1]
        ]
        links = links[:, np.lexsort([-self._similarity(links), links[0]])]
        return links[
            :, np.arange(links.shape[1]) - np.searchsorted(links[0], links[0]) < self.k
        ]

    def _similarity(self, links: np.ndarray) -> np.ndarray:
        left, right, n_common = links
        return n_common / (self.sizes[left] + self.sizes[right] - n_common)
