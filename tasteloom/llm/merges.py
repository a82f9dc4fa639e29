"""Token adjacency check for left-to-right byte-pair encoding (BPE) by dynamic programming.

A token sequence is the BPE encoding of its text if and only if every adjacent pair, encoded on its
own, yields the same two tokens (Berglund and van der Merwe, 2023). Of all tokens ending at a given
position, only one can therefore follow the last token of the preceding text.
"""

import math
from collections.abc import Callable, Sequence
from functools import lru_cache

PAIR_CACHE_SIZE = 1 << 18


def make_adjacency_check(
    ranks: dict[tuple[str, str], float],
    to_symbols: Callable[[str], Sequence[str]] = tuple,
) -> Callable[[str, str], bool]:
    """Return a cached predicate that checks whether token `right` can follow token `left`.

    `left` is empty at the start of a text. The lowest-ranked pair merges first, the leftmost on
    ties. `to_symbols` splits a token into its initial, unmerged symbols.
    """
    get_rank, no_merge = ranks.get, math.inf

    @lru_cache(PAIR_CACHE_SIZE)
    def is_valid_pair(left: str, right: str) -> bool:
        symbols = [*to_symbols(left), *to_symbols(right)]
        pair_ranks = [get_rank(pair, no_merge) for pair in zip(symbols, symbols[1:])]
        while pair_ranks and (min_rank := min(pair_ranks)) != no_merge:
            pos = pair_ranks.index(min_rank)
            symbols[pos] += symbols.pop(pos + 1)
            del pair_ranks[pos]
            if pos:
                pair_ranks[pos - 1] = get_rank(
                    (symbols[pos - 1], symbols[pos]), no_merge
                )
            if pos < len(pair_ranks):
                pair_ranks[pos] = get_rank((symbols[pos], symbols[pos + 1]), no_merge)
        return symbols == ([left, right] if left else [right])

    return is_valid_pair
