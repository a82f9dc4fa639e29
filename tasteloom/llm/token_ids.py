"""Encode text to token ids with byte-level BPE tokenizers from the `tokenizers` package."""

import json
import re
from array import array
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tasteloom.llm.chunks import ChunkCache, word_boundary_pairs
from tasteloom.llm.texts import map_texts, broadcast_tokenizer

CHUNKS_PER_CALL = 2048
# Covers every kind of boundary that `word_boundary_pairs` splits on.
PROBE_TEXT = 'It\'s  one, (two)\tthree.\n\n Café 42 x! "Done"? a# b$ c% d& e* f; g:\r\n'
# Words that the byte-level pre-tokenizer never splits.
PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]*")
# A byte-level vocabulary maps non-printable bytes to characters starting at U+0100.
NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_CHARACTERS = [
    0x100 + NON_PRINTABLE_BYTES.index(b) if b in NON_PRINTABLE_BYTES else b
    for b in range(256)
]


def load_tokenizer(content: bytes) -> tuple[Tokenizer, dict]:
    """Load a tokenizer with truncation and padding disabled, and return it with its config.

    Raises ValueError unless it is a deterministic BPE that produces the same ids for `PROBE_TEXT`
    whether it is encoded in chunks or as a whole.
    """
    config = json.loads(content) | {"truncation": None, "padding": None}
    tokenizer = Tokenizer.from_str(json.dumps(config))
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_context_sensitive = any(
        token[flag]
        for token in added_tokens
        for flag in ("lstrip", "rstrip", "single_word")
    )
    chunked_ids = _build_chunk_cache(tokenizer)(
        pa.array([PROBE_TEXT])
    ).values.to_pylist()
    expected_ids = tokenizer.encode(PROBE_TEXT, add_special_tokens=False).ids
    if (
        model["type"] != "BPE"
        or model.get("dropout")
        or is_context_sensitive
        or chunked_ids != expected_ids
    ):
        raise ValueError(
            "only BPE tokenizers that encode each word on its own are supported"
        )
    return tokenizer, config


def get_special_tokens(tokenizer: Tokenizer) -> list[str]:
    """Return the added token strings, which always encode as a single token, longest first."""
    tokens = tokenizer.get_added_tokens_decoder().values()
    return sorted((token.content for token in tokens), key=len, reverse=True)


def _preserves_plain_words(tokenizer: Tokenizer) -> bool:
    """Return whether the bytes of every `PLAIN_WORD` reach the tokenizer's model unchanged."""
    return (
        tokenizer.normalizer is None
        and isinstance(tokenizer.pre_tokenizer, ByteLevel)
        and not tokenizer.pre_tokenizer.add_prefix_space
        and not any(map(PLAIN_WORD.fullmatch, get_special_tokens(tokenizer)))
    )


def _build_chunk_cache(tokenizer: Tokenizer) -> ChunkCache:
    def encode(chunks: list[str]) -> Iterator[bytes]:
        for batch in batched(chunks, CHUNKS_PER_CALL):
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            packed = np.array(encoding.ids, np.int32).tobytes()
            offsets = (
                4 * np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            ).tolist()
            yield from (packed[start:end] for start, end in zip(offsets, offsets[1:]))

    def encode_fast(chunks: list[str]) -> Iterator[bytes]:
        # Call the model directly on plain words: pre-tokenizing and aligning cost more than merging.
        tokenize = tokenizer.model.tokenize
        plain_mask = [bool(PLAIN_WORD.fullmatch(c)) for c in chunks]
        fallback_ids = encode(
            [chunk for chunk, is_plain in zip(chunks, plain_mask) if not is_plain]
        )
        for chunk, is_plain in zip(chunks, plain_mask):
            if is_plain:
                tokens = tokenize(
                    chunk.encode().decode("latin-1").translate(BYTE_CHARACTERS)
                )
                yield array("i", [token.id for token in tokens]).tobytes()
            else:
                yield next(fallback_ids)

    can_split = word_boundary_pairs(get_special_tokens(tokenizer))
    return ChunkCache(
        can_split, encode_fast if _preserves_plain_words(tokenizer) else encode
    )


def packed_token_ids(text: Column | str, tokenizer_path: str) -> Column:
    """Tokenize the full text and pack its ids into a binary value as little-endian 32-bit integers.

    Spark transfers binary values much faster than arrays. No special tokens are added, but any that
    appear in the text are encoded as their ids. Null and empty texts produce no ids.
    """
    get_encoder = broadcast_tokenizer(
        lambda content: _build_chunk_cache(load_tokenizer(content)[0]), tokenizer_path
    )

    def encode(texts: pa.Array) -> pa.Array:
        ids = get_encoder()(texts)
        arrow_buffers = [
            None,
            pa.py_buffer(ids.offsets.to_numpy() * 4),
            ids.values.buffers()[1],
        ]
        return pa.Array.from_buffers(pa.binary(), len(ids), arrow_buffers)

    return map_texts(text, "binary", encode)
