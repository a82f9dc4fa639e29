"""Utilities for processing a text column in size-bounded Arrow slices within a Spark task."""

import gc
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
SLICE_BYTES = 1 << 20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_TOKENIZER_BYTES = 64 << 20


def sanitize_text(text: Column | str) -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def map_texts(
    text: Column | str, return_type: str, func: Callable[[pa.Array], pa.Array]
) -> Column:
    """Apply `func` to slices of whole texts in an Arrow UDF, returning a `return_type` column."""

    @arrow_udf(return_type)
    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, iter_text_slices(batches))

    configure_arrow_batch_size()
    return map_slices(sanitize_text(text))


def configure_arrow_batch_size() -> None:
    """Limit Arrow batches to `SLICE_BYTES`, unless the session already sets a limit.

    With batches of the default size, the JVM and Python each hold several copies of tens of
    megabytes.
    """
    conf = SparkSession.active().conf
    if conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(ARROW_BATCH_BYTES_KEY, SLICE_BYTES)


def iter_text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield a task's texts in slices from `slice_by_bytes`.

    Python workers are reused, so this also releases memory left over from earlier tasks.
    """
    gc.collect()
    for batch in batches:
        pa.default_memory_pool().release_unused()
        yield from slice_by_bytes(batch, buffers(batch)[0])


def slice_by_bytes(
    batch: pa.Array | pa.RecordBatch, byte_offsets: np.ndarray
) -> Iterator:
    """Split on row boundaries into slices of about `SLICE_BYTES` to bound derived array sizes."""
    _, starts = np.unique(byte_offsets[:-1] // SLICE_BYTES, return_index=True)
    return (batch[start:end] for start, end in pairwise([*starts.tolist(), len(batch)]))


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets (rebased to 0) and data buffer of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def to_string_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow string array from `offsets` and a UTF-8 `data` buffer."""
    arrow_buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, arrow_buffers)


def to_python(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_struct_array(**fields: Any) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class EncodedWords(NamedTuple):
    """A batch's dictionary-encoded words, in order. Text i is `codes[bounds[i]:bounds[i + 1]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts into words matching `WORD` and dictionary-encode them."""
    offsets, data = buffers(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    can_start = np.concatenate([[True], ~in_word])
    can_start[offsets] = True
    is_start = can_start[:-1] & in_word
    word_offsets = np.flatnonzero(np.append(is_start[in_word], True))
    words = to_string_array(word_offsets, data[in_word]).dictionary_encode()
    codes = words.indices.to_numpy().astype(np.int64)
    return EncodedWords(
        words.dictionary, codes, np.searchsorted(np.flatnonzero(is_start), offsets)
    )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(
    factory: Callable[[bytes], Any], path: str
) -> Callable[[], Any]:
    """Broadcast a tokenizer file and return a getter that builds it once per Python worker.

    Only the driver needs the file. Raises ValueError if it exceeds `MAX_TOKENIZER_BYTES`.
    """
    content = Path(path).read_bytes()
    if len(content) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to copy to every executor")
    broadcast = SparkSession.active().sparkContext.broadcast({"content": content})

    def get_tokenizer() -> Any:
        # Workers keep broadcast values between tasks, so a tokenizer cached there is reused.
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["content"])
        return cache["built"]

    return get_tokenizer
