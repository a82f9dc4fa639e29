"""Exact token counts for every prefix of a text, in one left-to-right dynamic programming pass.

Within a word, the count at a position is one more than the count at the start of its last token,
which is identified with `merges.make_adjacency_check`. Counts are summed across words. The
resulting table gives a text's token count and its truncation point for any token budget without
re-encoding. Counts are not monotonic: they can decrease when a prefix's last characters merge.
"""

import re
from array import array
from collections.abc import Sequence
from functools import cache
from itertools import accumulate
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    get,
    least,
    lit,
    octet_length,
    transform,
    when,
)
from tokenizers.pre_tokenizers import ByteLevel

from tasteloom.llm.chunks import ChunkCache, word_boundary_pairs
from tasteloom.llm.merges import make_adjacency_check
from tasteloom.llm.texts import (
    lengths_to_offsets,
    map_texts,
    broadcast_tokenizer,
    to_struct_array,
    sanitize_text,
)
from tasteloom.llm.token_ids import load_tokenizer, get_special_tokens

# Sequences a normaliser may combine: a whitespace run, or a character with its combining marks.
GRAPHEME_CLUSTER = regex.compile(r"\s+|\X")
ASCII_WORD = re.compile(r" ?[A-Za-z]+")
# Pre-tokenizer lookahead needed to tell `'re` from `'r` and a trailing space from a leading one.
LOOKAHEAD = 2


class PrefixCounter:
    """Prefix token counter for a byte-level BPE tokenizer with an optional end-of-word suffix."""

    def __init__(self, content: bytes):
        tokenizer, config = load_tokenizer(content)
        model = config["model"]
        special_tokens = get_special_tokens(tokenizer)
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        symbols = {
            symbol + end for symbol in ByteLevel.alphabet() for end in ("", suffix)
        }
        is_standard_bpe = not (
            model["continuing_subword_prefix"] or model.get("ignore_merges")
        )
        if not (is_standard_bpe and symbols <= vocabulary.keys()):
            raise ValueError(
                "prefix counts need a byte-level BPE that applies all its merges"
            )

        def split_symbols(token: str) -> Sequence[str]:
            last = len(token) - len(suffix) - 1
            return (
                [*token[:last], token[last:]]
                if suffix and token.endswith(suffix)
                else token
            )

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.may_follow = make_adjacency_check(
            {(*pair,): rank for rank, pair in enumerate(pairs)}, split_symbols
        )
        self.tokens = ahocorasick.Automaton()
        for text in {token.removesuffix(suffix) for token in vocabulary}:
            inner_token, final_token = (
                form if form in vocabulary else None for form in (text, text + suffix)
            )
            self.tokens.add_word(text, (len(text), inner_token, final_token))
        self.tokens.make_automaton()
        self.normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self.normalise_character = cache(self.normalise)
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        ascii_splits = (self.split(self.normalise(chr(code))) for code in range(128))
        self.ascii_symbols = [
            "".join(word for word, _ in words) for words in ascii_splits
        ]
        self.specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self.memo = ChunkCache(
            word_boundary_pairs(special_tokens), lambda chunks: map(self._steps, chunks)
        )

    def tables(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's prefix token counts, indexed by prefix length in characters."""
        deltas = self.memo(texts)
        totals = lengths_to_offsets(deltas.values.to_numpy())
        offsets = deltas.offsets.to_pylist()
        return [
            totals[start : end + 1] - totals[start]
            for start, end in zip(offsets, offsets[1:])
        ]

    def _steps(self, chunk: str) -> bytes:
        """Return the token count delta for each character of a chunk, packed as int32."""
        if ASCII_WORD.fullmatch(chunk):
            counts = self._word_counts(chunk.translate(self.ascii_symbols))
            counts[:0] = [0] * (len(chunk) + 1 - len(counts))
        else:
            counts, parts = [0], self.specials.split(chunk)
            for text, special_token in zip(parts[::2], [*parts[1::2], ""]):
                # An incomplete special token is counted as ordinary text.
                base_count, part_counts = counts[-1], self._raw_counts(
                    text + special_token[:-1]
                )
                counts += [base_count + count for count in part_counts[1:]]
                if special_token:
                    counts.append(base_count + part_counts[len(text)] + 1)
        return array("i", map(sub, counts[1:], counts)).tobytes()

    def _raw_counts(self, text: str) -> list[int]:
        normalised = self.normalise(text)
        counts = self._normalised_counts(normalised)
        widths = self._widths(text, normalised)
        if widths is None:
            widths = []
            for cluster in GRAPHEME_CLUSTER.findall(text):
                normalised_cluster = self.normalise(cluster)
                widths += self._widths(cluster, normalised_cluster) or [
                    len(normalised_cluster)
                ] + [0] * (len(cluster) - 1)
        prefix_ends = [*accumulate(widths, initial=0)][:-1]
        return [counts[min(end, len(normalised))] for end in prefix_ends] + counts[-1:]

    def _widths(self, text: str, normalised: str) -> list[int] | None:
        """Return each character's normalised length, or None if normalisation depends on context."""
        normalised_chars = list(map(self.normalise_character, text))
        return (
            list(map(len, normalised_chars))
            if "".join(normalised_chars) == normalised
            else None
        )

    def _normalised_counts(self, text: str) -> list[int]:
        counts, total, prev_start, prev_total = [0], 0, 0, 0
        for word, (start, end) in self.split(text):
            counts_by_byte = self._word_counts(word)
            counts += [total] * (start + 1 - len(counts))
            byte_ends = accumulate(map(len, map(str.encode, text[start:end])))
            counts += [total + counts_by_byte[n_bytes] for n_bytes in byte_ends]
            if text[start] == "'" or text[start].isspace():
                # A prefix ending here pre-tokenizes differently, so recount from the previous word.
                for stop in range(start + 1, min(start + LOOKAHEAD, end) + 1):
                    words = self.split(text[prev_start:stop])
                    counts[stop] = prev_total + sum(
                        self._word_counts(w)[-1] for w, _ in words
                    )
            prev_start, prev_total, total = start, total, total + counts_by_byte[-1]
        return counts + [total] * (len(text) + 1 - len(counts))

    def _word_counts(self, word: str) -> list[int]:
        """Return the token count of each prefix when encoded as a complete word.

        Each count adds a word-final token to a shorter prefix encoded with word-internal tokens.
        """
        may_follow, size = self.may_follow, len(word) + 1
        last_token = [""] * size
        inner_counts = [0] * size
        final_counts = [0] * size
        for end, (length, inner_token, final_token) in self.tokens.iter(word):
            end += 1
            start = end - length
            if (
                inner_token
                and not inner_counts[end]
                and may_follow(last_token[start], inner_token)
            ):
                last_token[end], inner_counts[end] = (
                    inner_token,
                    inner_counts[start] + 1,
                )
            if (
                final_token
                and not final_counts[end]
                and may_follow(last_token[start], final_token)
            ):
                final_counts[end] = inner_counts[start] + 1
        return final_counts


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    limit: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens`, `over_limit` and `chars_within_limit` for each row.

    `chars_within_limit` is the length of the longest prefix with at most `limit` tokens. No special
    tokens are added; any that appear in the text count as one token each. Null and empty texts have
    0 tokens, and long texts are not truncated. Rows are processed independently, so null and
    duplicate ids pass through, and empty input gives empty output. Other columns are ignored.
    """
    if limit < 0:
        raise ValueError("the limit must not be negative")
    get_counter = broadcast_tokenizer(PrefixCounter, tokenizer_path)

    def compute_stats(texts: pa.Array) -> pa.Array:
        tables = get_counter().tables(texts)
        return to_struct_array(
            n_tokens=np.array([table[-1] for table in tables]),
            chars_within_limit=np.array(
                [np.flatnonzero(table <= limit)[-1] for table in tables]
            ),
        )

    stats = map_texts(
        text_column, "struct<n_tokens: long, chars_within_limit: long>", compute_stats
    )
    return documents.select(
        col(id_column).alias("doc_id"),
        octet_length(sanitize_text(text_column)).cast("bigint").alias("n_bytes"),
        stats.alias("answers"),
    ).select(
        "doc_id",
        "n_bytes",
        "answers.n_tokens",
        (col("answers.n_tokens") > limit).alias("over_limit"),
        "answers.chars_within_limit",
    )


def prefix_token_counts(text: Column | str, tokenizer_path: str) -> Column:
    """Return a storable array column whose element i is the token count of the first i characters.

    Null is treated as empty. If a prefix ends between a letter and an accent that the normaliser
    combines, it is counted as including both, so truncating to a budget never separates them.
    """
    get_counter = broadcast_tokenizer(PrefixCounter, tokenizer_path)

    def compute_prefix_counts(texts: pa.Array) -> pa.Array:
        return pa.array(table.astype(np.int32) for table in get_counter().tables(texts))

    return map_texts(text, "array<int>", compute_prefix_counts)


def tokens_in_prefix(counts: Column, n_chars: Column | int) -> Column:
    """Look up the token count of the first `n_chars` characters in stored `prefix_token_counts`.

    Returns the total count if the text is shorter than `n_chars`.
    """
    return get(counts, least(lit(n_chars).cast("int"), F.size(counts) - 1))


def chars_within_budget(counts: Column, budget: Column | int) -> Column:
    """Return the maximum prefix length within `budget` tokens, from stored `prefix_token_counts`."""
    return array_max(
        transform(counts, lambda count, length: when(count <= budget, length))
    )
