"""Per-text statistics, vectorised over batches of dictionary-encoded words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tasteloom.llm.texts import SYMBOL, WORD, map_texts, split_words, to_struct_array

STATISTICS = {
    "n_words": "matches of `WORD`",
    "word_chars": "code points in words",
    "n_symbols": "matches of `SYMBOL`",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that occur twice or more, the first included",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
    "n_letter_words": "words with a letter",
    "n_digit_words": "words with a digit",
    "n_shouted_words": "words with two capitals in a row and no small letter",
    "n_short_words": "words of one to three letters, which in most languages are the stop words",
    "n_sentences": "words that end in one full stop, question mark or exclamation mark",
}
WORD_PATTERNS = {
    "n_letter_words": r"\pL",
    "n_digit_words": "[0-9]",
    "n_shouted_words": r"^\P{Ll}*\p{Lu}\p{Lu}\P{Ll}*$",
    "n_short_words": r"^\pL{1,3}$",
    "n_sentences": "[^.?!][.?!]$",
}


def text_statistics(text: Column | str) -> Column:
    """Return a struct column of `STATISTICS` for the full text, all 0 if it is null or empty."""
    fields = ", ".join(f"{name}: long" for name in STATISTICS)
    return map_texts(text, f"struct<{fields}>", count_statistics)


def count_statistics(texts: pa.Array) -> pa.StructArray:
    """Compute the `STATISTICS` for each text."""
    vocabulary, codes, offsets = split_words(texts)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))

    def sum_per_text(word_values: pa.Array) -> np.ndarray:
        return np.bincount(
            text_indices, np.asarray(word_values, np.float64)[codes], len(texts)
        )

    counts = {
        name: sum_per_text(pc.match_substring_regex(vocabulary, pattern))
        for name, pattern in WORD_PATTERNS.items()
    }
    counts["n_words"] = np.diff(offsets)
    counts["word_chars"] = sum_per_text(pc.utf8_length(vocabulary))
    counts["n_symbols"] = sum_per_text(pc.count_substring_regex(vocabulary, SYMBOL))
    counts |= _repetition_statistics(
        text_indices, codes, len(texts)
    ) | _line_statistics(texts)
    return to_struct_array(
        **{name: counts[name].astype(np.int64) for name in STATISTICS}
    )


def _factorize_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense code per pair of 32-bit integers, and each distinct pair's first element."""
    encoded = pa.array(first << 32 | second).dictionary_encode()
    return (
        encoded.indices.to_numpy().astype(np.int64),
        encoded.dictionary.to_numpy() >> 32,
    )


def _repetition_statistics(
    text_indices: np.ndarray, codes: np.ndarray, n_texts: int
) -> dict[str, np.ndarray]:
    # Word ids are never shared between texts, so a trigram spanning two texts occurs only once.
    word_ids, text_index_by_word = _factorize_pairs(text_indices, codes)
    bigrams, _ = _factorize_pairs(word_ids[:-2], word_ids[1:-1])
    trigrams, _ = _factorize_pairs(bigrams, word_ids[2:])
    repeat_starts = np.flatnonzero(np.bincount(trigrams)[trigrams] > 1)
    in_repeated_trigram = np.zeros(len(word_ids), bool)
    in_repeated_trigram[repeat_starts[:, None] + np.arange(3)] = True
    top_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_counts, text_index_by_word, np.bincount(word_ids))
    return {
        "n_repeat_words": np.bincount(
            text_indices[in_repeated_trigram], minlength=n_texts
        ),
        "n_distinct_words": np.bincount(text_index_by_word, minlength=n_texts),
        "n_top_word": top_word_counts,
    }


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), WORD)
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    n_lines = np.bincount(text_indices, minlength=len(texts))
    n_distinct = np.bincount(
        _factorize_pairs(text_indices, codes)[1], minlength=len(texts)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}
