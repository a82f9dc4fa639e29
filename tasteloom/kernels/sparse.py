"""Sparse matrix products computed in memory within a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tasteloom.kernels.arrays import concatenated_ranges, downcast_counts, batch_by_cost

# Approximate number of elements per chunk, sized to fit in the CPU cache.
CHUNK_CELLS = 1 << 16


class SparseRows(NamedTuple):
    """A compressed sparse row (CSR) matrix. Row r spans entries `offsets[r]` to `offsets[r + 1]`.

    Each entry has a column index, a value and a multiplicity (`repeats`).
    """

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    repeats: np.ndarray
    n_columns: int

    @classmethod
    def from_entries(
        cls,
        rows: np.ndarray,
        columns: np.ndarray,
        shape: tuple[int, int],
        values: np.ndarray | None = None,
        repeats: np.ndarray | None = None,
    ) -> "SparseRows":
        """Build the matrix from entries in any order. Values and repeats default to 1."""
        order = np.argsort(rows.astype(np.int64) * shape[1] + columns)
        offsets = np.append(0, np.bincount(rows, minlength=shape[0]).cumsum())
        ones = np.ones(len(order), dtype=np.uint8)
        values, repeats = (
            ones if array is None else array[order] for array in (values, repeats)
        )
        return cls(
            offsets,
            downcast_counts(columns[order]),
            values,
            downcast_counts(repeats),
            shape[1],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_dense(self) -> np.ndarray:
        dense = np.zeros((len(self.lengths), self.n_columns))
        dense[np.repeat(np.arange(len(dense)), self.lengths), self.columns] = (
            self.values
        )
        return dense

    def add_per_row(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row. All rows must be non-empty."""
        return np.add.reduceat(entry_values, self.offsets[:-1], dtype=np.float64)

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Return the submatrix of the given rows."""
        lengths = self.lengths[rows]
        entries = concatenated_ranges(self.offsets[rows], lengths)
        selected = (
            array[entries] for array in (self.columns, self.values, self.repeats)
        )
        return SparseRows(np.append(0, lengths.cumsum()), *selected, self.n_columns)

    def transposed(self, columns: np.ndarray) -> "SparseRows":
        """Return the transpose of the given columns, which must be in ascending order."""
        column_mask = np.zeros(self.n_columns, dtype=bool)
        column_mask[columns] = True
        entries = np.flatnonzero(column_mask[self.columns])
        return SparseRows.from_entries(
            np.searchsorted(columns, self.columns[entries]),
            np.searchsorted(self.offsets, entries, side="right") - 1,
            (len(columns), len(self.offsets) - 1),
            self.values[entries],
            self.repeats[entries],
        )

    def rows_by_length(self, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of equal-length rows, each with a matrix of its entry indices.

        Equal-length rows form a dense array, so ragged arithmetic becomes a few batched products.
        `width` is the number of elements the caller will fetch per entry.
        """
        lengths = self.lengths
        order = np.argsort(downcast_counts(lengths), kind="stable")
        for rows in filter(
            len, np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1)
        ):
            positions = np.arange(lengths[rows[0]])
            batch_size = max(1, CHUNK_CELLS // max(1, len(positions) * width))
            for start in range(0, len(rows), batch_size):
                batch = rows[start : start + batch_size]
                yield batch, self.offsets[batch, None] + positions

    def gather_sums(self, vectors: np.ndarray) -> np.ndarray:
        """For each row, sum the `vectors` at the column indices of its entries."""
        sums = np.empty((len(self.offsets) - 1, vectors.shape[1]))
        for rows, entries in self.rows_by_length(vectors.shape[1]):
            sums[rows] = np.ones(entries.shape[1]) @ vectors.take(
                self.columns.take(entries), axis=0
            )
        return sums

    def times(self, right: "SparseRows") -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Multiply by `right`, yielding batches of dense rows with each cell's term count."""
        width = int(right.n_columns)
        lengths = self.lengths
        fanout = right.lengths[self.columns]
        n_terms = np.diff(np.append(0, fanout.cumsum())[self.offsets])
        for rows in batch_by_cost(n_terms + width, CHUNK_CELLS):
            left_entries = slice(self.offsets[rows.start], self.offsets[rows.stop])
            size = (rows.stop - rows.start) * width
            row_starts = np.repeat(np.arange(0, size, width), lengths[rows])
            sums = np.zeros(size)
            counts = np.zeros(size, dtype=np.intp)
            # A single row may match nearly all of `right`, so its terms are batched too.
            for batch in batch_by_cost(fanout[left_entries], 2 * CHUNK_CELLS):
                batch_fanout = fanout[left_entries][batch]
                right_entries = concatenated_ranges(
                    right.offsets[self.columns[left_entries][batch]], batch_fanout
                )
                cells = np.repeat(row_starts[batch], batch_fanout) + right.columns.take(
                    right_entries
                )
                terms = np.repeat(
                    self.values[left_entries][batch].astype(np.float64), batch_fanout
                )
                terms *= right.values.take(right_entries)
                sums += np.bincount(cells, terms, size)
                counts += np.bincount(cells, minlength=size)
            yield sums.reshape(-1, width), counts.reshape(-1, width)
