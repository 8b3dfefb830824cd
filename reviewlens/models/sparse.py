"""Sparse feature matrices for batches of reviews."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list array into (row indices, elements)."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten()


def unflatten(rows: np.ndarray, elements: pa.Array, n_rows: int) -> pa.ListArray:
    """Rebuild a list array from the output of ``flatten``; ``rows`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), elements
    )


def batch_rows_by_dataset(
    datasets: pa.Array, max_rows: int
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield (dataset, row indices) for each dataset in a batch, in chunks of at most ``max_rows``."""
    for dataset in datasets.drop_null().unique():
        rows = np.flatnonzero(pc.equal(datasets, dataset).fill_null(False))
        for start in range(0, len(rows), max_rows):
            yield dataset.as_py(), rows[start : start + max_rows]


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Column indices are ascending within each row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int
    width: int

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, height: int, width: int
    ) -> "SparseRows":
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        # Use int32 where possible because it sorts faster.
        dtype = np.int32 if max(height, 1) * width < 1 << 31 else np.int64
        flat_indices, counts = np.unique(
            rows.astype(dtype) * dtype(width) + columns.astype(dtype),
            return_counts=True,
        )
        row_indices = (flat_indices // max(width, 1)).astype(np.intp)
        return cls(
            row_indices,
            flat_indices - row_indices * width,
            counts.astype(float),
            height,
            width,
        )

    @classmethod
    def from_dense(cls, matrix: np.ndarray) -> "SparseRows":
        rows, columns = np.indices(matrix.shape).reshape(2, -1)
        return cls(rows, columns, matrix.ravel(), *matrix.shape)

    @classmethod
    def from_vectors(cls, vectors: pa.StructArray) -> "SparseRows":
        rows, columns = flatten(vectors.field("indices"))
        values = vectors.field("values").flatten().to_numpy()
        return cls(
            rows,
            columns.to_numpy(),
            values,
            len(vectors),
            vectors.field("size")[0].as_py(),
        )

    @classmethod
    def side_by_side(cls, blocks: Sequence["SparseRows"]) -> "SparseRows":
        if len(blocks) == 1:
            return blocks[0]
        offsets = np.cumsum([0, *(block.width for block in blocks)])
        return cls(
            np.concatenate([block.rows for block in blocks]),
            np.concatenate(
                [block.columns + offset for block, offset in zip(blocks, offsets)]
            ),
            np.concatenate([block.values for block in blocks]),
            blocks[0].height,
            int(offsets[-1]),
        )

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select the given rows, which must be distinct, and reindex them from 0."""
        if np.array_equal(rows, np.arange(self.height)):
            return self
        new_indices = np.full(self.height, -1)
        new_indices[rows] = np.arange(len(rows))
        new_indices = new_indices[self.rows]
        selected = new_indices >= 0
        return SparseRows(
            new_indices[selected],
            self.columns[selected],
            self.values[selected],
            len(rows),
            self.width,
        )

    def to_vectors(self) -> pa.StructArray:
        """Convert to the Arrow representation of Spark ML sparse vectors. Entries must be sorted by row."""
        fields = {
            "type": np.zeros(self.height, np.int8),
            "size": np.full(self.height, self.width, np.int32),
            "indices": unflatten(
                self.rows, pa.array(self.columns, pa.int32()), self.height
            ),
            "values": unflatten(self.rows, pa.array(self.values), self.height),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def to_dense(self, columns: np.ndarray) -> np.ndarray:
        """Return the given columns, which must be distinct, as a dense matrix."""
        new_indices = np.full(self.width, -1)
        new_indices[columns] = np.arange(len(columns))
        new_indices = new_indices[self.columns]
        selected = new_indices >= 0
        matrix = np.zeros((self.height, len(columns)))
        matrix[self.rows[selected], new_indices[selected]] = self.values[selected]
        return matrix

    def entry_numbers(self, columns: np.ndarray) -> np.ndarray:
        """Return the 1-based index into ``values`` of each (column, row), or 0 if absent. Columns must be distinct."""
        new_indices = np.full(self.width, -1)
        new_indices[columns] = np.arange(len(columns))
        new_indices = new_indices[self.columns]
        selected = np.flatnonzero(new_indices >= 0)
        entry_indices = np.zeros(
            (len(columns), self.height), np.min_scalar_type(len(self.values))
        )
        entry_indices[new_indices[selected], self.rows[selected]] = selected + 1
        return entry_indices

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by row, given one value per stored entry."""
        return np.bincount(self.rows, values, self.height)
