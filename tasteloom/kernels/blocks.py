"""Per-task blocks of the rating matrix, and the per-anime vectors exchanged between tasks."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tasteloom.kernels.arrays import (
    serialize_arrays,
    lookup_indices,
    to_lists,
    to_matrix,
    deserialize_arrays,
)
from tasteloom.kernels.sparse import SparseRows


@dataclass(frozen=True)
class Block:
    """Ratings for a subset of users, stored as a sparse matrix and its transpose.

    `user_keys` has one row per user, with the user id in the last column.
    """

    user_keys: np.ndarray
    anime_ids: np.ndarray
    by_user: SparseRows
    by_anime: SparseRows

    @classmethod
    def from_cells(cls, ratings: pa.Table, key_columns: Sequence[str]) -> "Block":
        """Build a block from rows of user keys, `anime_id`, `my_score` and optional `repeats`."""
        keys = np.column_stack(
            [np.asarray(ratings[name], dtype=np.int64) for name in key_columns]
        )
        user_keys, user_indices = _distinct_rows(keys)
        anime_ids, anime_indices = np.unique_inverse(ratings["anime_id"])
        scores = ratings["my_score"].to_numpy()
        repeats = (
            ratings["repeats"].to_numpy() if "repeats" in ratings.column_names else None
        )
        shape = len(user_keys), len(anime_ids)
        by_user = SparseRows.from_entries(
            user_indices, anime_indices, shape, scores, repeats
        )
        by_anime = SparseRows.from_entries(
            anime_indices, user_indices, shape[::-1], scores, repeats
        )
        return cls(user_keys, anime_ids, by_user, by_anime)

    @classmethod
    def from_bytes(cls, data: bytes) -> "Block":
        user_keys, anime_ids, *sparse_arrays = deserialize_arrays(data)
        half = len(sparse_arrays) // 2
        return cls(
            user_keys,
            anime_ids,
            SparseRows(*sparse_arrays[:half]),
            SparseRows(*sparse_arrays[half:]),
        )

    def to_bytes(self) -> bytes:
        return serialize_arrays(
            self.user_keys, self.anime_ids, *self.by_user, *self.by_anime
        )


def _distinct_rows(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows and inverse indices. Much faster than `np.unique` with `axis`."""
    inverse_indices = np.unique_inverse(keys[:, 0]).inverse_indices
    for column in keys.T[1:]:
        composite_keys = (
            inverse_indices * len(keys) + np.unique_inverse(column).inverse_indices
        )
        inverse_indices = np.unique_inverse(composite_keys).inverse_indices
    distinct_keys = np.empty(
        (inverse_indices.max() + 1, keys.shape[1]), dtype=keys.dtype
    )
    distinct_keys[inverse_indices] = keys
    return distinct_keys, inverse_indices


@dataclass(frozen=True)
class AnimeVectors:
    """One vector per anime, plus an optional `overall` vector shared by all anime.

    The row format is `(anime_id, vector)`. Rows with a null id hold partial sums of `overall`.
    """

    ids: np.ndarray
    vectors: np.ndarray
    overall: np.ndarray | None = None

    @classmethod
    def from_rows(cls, rows: pa.Table) -> "AnimeVectors":
        anime_rows = rows.drop_null()
        partial_sums = rows["vector"].filter(rows["anime_id"].is_null())
        overall = to_matrix(partial_sums).sum(axis=0) if len(partial_sums) else None
        return cls(
            anime_rows["anime_id"].to_numpy(), to_matrix(anime_rows["vector"]), overall
        )

    def to_rows(self) -> pa.RecordBatch:
        ids = pa.array(self.ids)
        vectors = to_lists(self.vectors)
        if self.overall is not None:
            ids = pa.concat_arrays([ids, pa.nulls(1, ids.type)])
            vectors = pa.concat_arrays([vectors, to_lists(self.overall.reshape(1, -1))])
        return pa.record_batch({"anime_id": ids, "vector": vectors})

    def for_ids(self, ids: np.ndarray) -> np.ndarray:
        """Look up the vectors for the given anime ids in order, returning zeros for unknown ids."""
        if not len(self.ids):
            return np.zeros((len(ids), self.vectors.shape[1]))
        indices = lookup_indices(pa.array(ids), pa.array(self.ids))
        vectors = self.vectors[indices]
        vectors[indices < 0] = 0
        return vectors
