"""Split texts at guaranteed token boundaries so that each distinct word is tokenized once."""

import string
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tasteloom.llm.texts import buffers, to_string_array, to_python

MEMO_BYTES = 40 << 20


def word_boundary_pairs(special_tokens: Iterable[str]) -> np.ndarray:
    """Return a mask of the byte pairs that byte-level pre-tokenizers always split.

    These are a visible ASCII character before whitespace, and a letter before punctuation, unless
    the pair occurs in a special token.
    """
    split_mask = np.zeros((256, 256), bool)
    split_mask[0x21:0x7F, list(b" \t\r\n")] = True
    split_mask[np.ix_(list(string.ascii_letters.encode()), list(b'.,;:!?#$%&*()"'))] = (
        True
    )
    # Also split after the last byte of a multibyte character, unless it could end Unicode whitespace.
    space_end_bytes = {
        chr(codepoint).encode()[-1]
        for codepoint in range(0x80, 0x3001)
        if chr(codepoint).isspace()
    }
    split_mask[
        np.ix_(sorted(set(range(0x80, 0xC0)) - space_end_bytes), list(b" \t\r\n"))
    ] = True
    return split_mask & token_boundary_pairs(special_tokens)


def token_boundary_pairs(tokens: Iterable[str]) -> np.ndarray:
    """Return a mask of the byte pairs that span a character boundary and occur in no token."""
    split_mask = np.ones((256, 256), bool)
    split_mask[:, 0x80:0xC0] = False
    for first, second in {
        pair for raw in map(str.encode, tokens) for pair in zip(raw, raw[1:])
    }:
        split_mask[first, second] = False
    return split_mask


class ChunkCache:
    """Maps texts to lists of integers by concatenating the cached results of their chunks.

    `split_mask[a, b]` is true if a text may be split between bytes a and b. `compute` returns each
    uncached chunk's result as packed 32-bit integers. The cache is an Arrow table, a fifth the size
    of a dictionary, and evicting a chunk only costs recomputation time.
    """

    def __init__(
        self, split_mask: np.ndarray, compute: Callable[[list[str]], Iterable[bytes]]
    ):
        self.cuts = split_mask.ravel()
        self.compute = compute
        self.known = self._computed(pa.array([], pa.large_string()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        text_offsets, data = buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_string_array(chunk_offsets, data).dictionary_encode()
        result_offsets, result_data = buffers(
            self._results(chunks.dictionary).take(chunks.indices)
        )
        result_offsets = (
            result_offsets[np.searchsorted(chunk_offsets, text_offsets)] // 4
        )
        return pa.ListArray.from_arrays(
            result_offsets.astype(np.int32), result_data.view(np.int32)
        )

    def _results(self, chunks: pa.Array) -> pa.Array:
        positions = pc.index_in(self.known["chunk"], chunks)
        cached_results = self.known["result"].filter(positions.is_valid())
        hits = positions.drop_null()
        misses = np.delete(np.arange(len(chunks)), hits.to_numpy())
        new_entries = self._computed(chunks.take(misses))
        if self.known.nbytes + new_entries.nbytes > MEMO_BYTES:
            # Frequent words are cached early, so evict the newer half.
            self.known = self.known[: len(self.known) // 2]
        if len(new_entries):
            self.known = pa.concat_tables([self.known, new_entries])
        results = pa.concat_arrays(
            [*cached_results.chunks, *new_entries["result"].chunks]
        )
        return results.take(np.argsort(np.concatenate([hits.to_numpy(), misses])))

    def _computed(self, chunks: pa.Array) -> pa.Table:
        results = pa.array(self.compute(to_python(chunks)), pa.large_binary())
        return pa.table({"chunk": chunks, "result": results})
