"""Exact Jaccard similarity join of two blocks of sorted sets using a prefix tree.

One block is indexed in a trie, so sets with a common prefix share a path. The other block's sets
probe the trie in batches, each tracking its overlap with the current path, so that overlap is
computed once per subtree. A probe is pruned from a subtree as soon as its remaining elements, or
the longest remaining path, cannot raise its overlap to what the subtree's smallest set requires.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tasteloom.llm.texts import lengths_to_offsets

# Probe sets are stored as bitsets. These limit their memory and the words read between prunings.
MAX_BITS_PER_BATCH = 1 << 27
WORDS_PER_STRIDE = 16


class Node(NamedTuple):
    """A compressed trie node: its path segment, the sets ending there, and subtree bounds."""

    run: np.ndarray
    ending: list[int]
    children: list["Node"]
    longest_rest: int
    smallest_set: int


def find_similar_sets(
    elements: np.ndarray,
    offsets: np.ndarray,
    indexed: np.ndarray,
    probes: np.ndarray,
    percent: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield `indexed` sets, each with the `probes` whose Jaccard similarity is at least `percent`.

    Set i is `elements[offsets[i]:offsets[i + 1]]`, sorted ascending. The `indexed` and `probes`
    masks may overlap, but self-matches are excluded.
    """
    _, codes, counts = np.unique(elements, return_inverse=True, return_counts=True)
    # An element unique to one set adds to its size but never to an overlap, so paths omit it.
    is_shared = (counts > 1)[codes]
    ranks = (np.cumsum(counts > 1) - 1)[codes[is_shared]]
    path_offsets = lengths_to_offsets(is_shared)[offsets]
    paths = [ranks[first:end] for first, end in pairwise(path_offsets.tolist())]
    sizes = np.diff(offsets)
    is_candidate = (sizes > 0) & (100 * np.diff(path_offsets) >= percent * sizes)
    indexed = np.flatnonzero(indexed & is_candidate)
    probes = np.flatnonzero(probes & is_candidate)
    if len(indexed) and len(probes):
        root = build_trie(paths, sizes, indexed)
        n_words = int(ranks.max()) // 64 + 1
        batch_size = max(1, MAX_BITS_PER_BATCH // (64 * n_words))
        for first in range(0, len(probes), batch_size):
            batch = probes[first : first + batch_size]
            bits = _to_bit_matrix([paths[set_id] for set_id in batch], n_words)
            for set_id, matches in _traverse_trie(
                root, sizes, bits, sizes[batch], percent
            ):
                yield set_id, batch[matches[batch[matches] != set_id]]


def build_trie(
    paths: Sequence[np.ndarray], sizes: np.ndarray, set_ids: np.ndarray
) -> Node:
    """Build a trie of the given sets' paths. Once sorted, each subtree is a contiguous range."""
    order = sorted(
        set_ids.tolist(), key=lambda set_id: paths[set_id].astype(">u4").tobytes()
    )
    lengths = np.array([len(paths[set_id]) for set_id in order])
    prefix_lengths = np.array(
        [
            _common_prefix_length(paths[left], paths[right])
            for left, right in pairwise(order)
        ]
    )
    roots: list[Node] = []
    stack = [(0, len(order), 0, roots)]
    while stack:
        first, end, depth, siblings = stack.pop()
        split_depth = int(prefix_lengths[first : end - 1].min(initial=lengths[first]))
        max_suffix = lengths[first:end].max() - split_depth
        min_size = sizes[order[first:end]].min()
        siblings.append(
            node := Node(
                paths[order[first]][depth:split_depth], [], [], max_suffix, min_size
            )
        )
        split_points = (
            first + 1 + np.flatnonzero(prefix_lengths[first : end - 1] == split_depth)
        )
        for start, stop in pairwise([first, *split_points.tolist(), end]):
            if lengths[start] == split_depth:
                node.ending.append(order[start])
            else:
                stack.append((start, stop, split_depth, node.children))
    return roots[0]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())


def _to_sparse_bitset(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert ascending ranks to the indices and bitmasks of their non-zero 64-bit words."""
    starts = np.flatnonzero(np.diff(ranks >> 6, prepend=-1))
    return ranks[starts] >> 6, np.bitwise_or.reduceat(
        1 << (ranks & 63).astype(np.uint64), starts
    )


def _to_bit_matrix(paths: Sequence[np.ndarray], n_words: int) -> np.ndarray:
    bits = np.zeros((len(paths), n_words), np.uint64)
    for row, (words, masks) in zip(bits, map(_to_sparse_bitset, paths)):
        row[words] = masks
    return bits


def _traverse_trie(
    root: Node,
    sizes: np.ndarray,
    bits: np.ndarray,
    probe_sizes: np.ndarray,
    percent: int,
) -> Iterator[tuple[int, np.ndarray]]:
    def meets_threshold(
        overlap: np.ndarray, probes: np.ndarray, indexed_size: int
    ) -> np.ndarray:
        return (100 + percent) * overlap >= percent * (
            probe_sizes[probes] + indexed_size
        )

    cumulative_counts = np.bitwise_count(bits).cumsum(axis=1, dtype=np.int32)
    suffix_counts = cumulative_counts[:, -1:] - cumulative_counts
    stack = [(root, np.arange(len(bits)), np.zeros(len(bits), np.int64))]
    while stack:
        node, probes, overlap = stack.pop()
        (words, masks), remaining = (
            _to_sparse_bitset(node.run),
            len(node.run) + node.longest_rest,
        )
        while len(words) and len(probes):
            stride = words[:WORDS_PER_STRIDE]
            mask = masks[:WORDS_PER_STRIDE]
            words = words[WORDS_PER_STRIDE:]
            masks = masks[WORDS_PER_STRIDE:]
            word_overlaps = np.bitwise_count(bits[probes[:, None], stride] & mask)
            overlap = overlap + word_overlaps.sum(axis=1, dtype=np.int64)
            remaining -= int(np.bitwise_count(mask).sum())
            n_high_bits = np.bitwise_count(
                bits[probes, stride[-1]] >> int(mask[-1]).bit_length()
            )
            max_overlap = overlap + np.minimum(
                n_high_bits + suffix_counts[probes, stride[-1]], remaining
            )
            can_match = meets_threshold(max_overlap, probes, node.smallest_set)
            probes, overlap = probes[can_match], overlap[can_match]
        if len(probes):
            for set_id in node.ending:
                yield set_id, probes[meets_threshold(overlap, probes, sizes[set_id])]
            stack += [(child, probes, overlap) for child in node.children]
