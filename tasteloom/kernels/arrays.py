"""NumPy array utilities, and conversions to and from Arrow columns and bytes."""

import io
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_matrix(list_column: ArrowColumn, dtype: type = np.float64) -> np.ndarray:
    """Convert a column of equal-length numeric lists to a matrix with one row per list."""
    values = np.asarray(pc.list_flatten(list_column), dtype=dtype)
    return values.reshape(len(list_column), len(values) // max(len(list_column), 1))


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list column."""
    n_rows, n_columns = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_columns, matrix.ravel()
    )


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize arrays to one binary value, which Spark transfers far faster than separate rows."""
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def deserialize_arrays(data: bytes) -> list[np.ndarray]:
    """Deserialize the arrays written by `serialize_arrays`."""
    buffer, arrays = io.BytesIO(data), []
    while buffer.tell() < len(data):
        arrays.append(np.load(buffer))
    return arrays


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that holds them."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def splitmix64_hash(ids: np.ndarray) -> np.ndarray:
    """Hash each integer to a well-distributed 64-bit value using the SplitMix64 finalizer."""
    bits = ids.astype(np.uint64)
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return bits ^ (bits >> 31)


def lookup_indices(values: ArrowColumn, value_set: ArrowColumn) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is not found."""
    return np.asarray(
        pc.index_in(values, value_set=value_set).fill_null(-1), dtype=np.intp
    )


def explode_lists(list_column: ArrowColumn) -> tuple[np.ndarray, ArrowColumn]:
    """Explode a list column into parent row indices and flattened values."""
    lengths = np.asarray(pc.list_value_length(list_column).fill_null(0))
    return np.repeat(np.arange(len(list_column)), lengths), pc.list_flatten(list_column)


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length pair."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())


def batch_by_cost(costs: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous batches, each costing under `limit` excluding its last item."""
    batch_starts = np.flatnonzero(
        np.diff((costs.cumsum() - costs) // limit, prepend=-1)
    )
    return [slice(*bounds) for bounds in pairwise([*batch_starts.tolist(), len(costs)])]


def pop_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's top `k` scores, leftmost first on ties.

    Modifies `scores` in place, setting the selected entries to -inf.
    """
    rows = np.arange(len(scores))
    columns = np.empty((len(scores), k), dtype=np.intp)
    values = np.empty((len(scores), k), dtype=scores.dtype)
    for rank in range(k):
        columns[:, rank] = max_indices = scores.argmax(axis=1)
        values[:, rank] = scores[rows, max_indices]
        scores[rows, max_indices] = -np.inf
    return columns, values
