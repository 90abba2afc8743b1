"""Conversion of example batches to dense or sparse network input matrices."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from emberfit.batches import flat_values, lengths_to_offsets, to_matrix

_SLICE_VALUES = 1 << 17
_MAX_SLICE_ROWS = 1024
_DENSE_CELLS_PER_ENTRY = 64


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, in which duplicate entries are summed.

    Supports what an input layer needs: ``@``, ``.T`` and, if ``rows`` is sorted, row indexing.
    """

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def __len__(self) -> int:
        return self.shape[0]

    def __getitem__(self, row_indices: np.ndarray) -> SparseMatrix:
        starts = self._row_starts[row_indices]
        counts = self._row_starts[row_indices + 1] - starts
        rows = np.repeat(np.arange(len(row_indices)), counts)
        entries = (
            np.arange(len(rows)) + (starts - lengths_to_offsets(counts)[:-1])[rows]
        )
        shape = (len(row_indices), self.shape[1])
        return SparseMatrix(rows, self.columns[entries], self.values[entries], shape)

    @cached_property
    def _row_starts(self) -> np.ndarray:
        return lengths_to_offsets(np.bincount(self.rows, minlength=len(self)))

    @property
    def T(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def __matmul__(self, matrix: np.ndarray) -> np.ndarray:
        (height, width), units = self.shape, matrix.shape[1]
        if height * width <= len(self.values) * min(units, _DENSE_CELLS_PER_ENTRY):
            dense = np.bincount(
                self.rows * width + self.columns, self.values, height * width
            )
            return dense.astype(matrix.dtype).reshape(height, width) @ matrix
        flat_indices = self.rows[:, None] * units + np.arange(units)
        products = self.values[:, None] * matrix[self.columns]
        sums = np.bincount(flat_indices.ravel(), products.ravel(), height * units)
        return sums.astype(matrix.dtype).reshape(height, units)

    def compact(self) -> tuple[np.ndarray, SparseMatrix]:
        """Return the indices of the non-empty columns and a matrix of only those columns."""
        used_columns, columns = np.unique(self.columns, return_inverse=True)
        return used_columns, SparseMatrix(
            self.rows, columns, self.values, (len(self), len(used_columns))
        )


Inputs = np.ndarray | SparseMatrix


def to_inputs(columns: list[pa.Array], width: int) -> Inputs:
    """Build a matrix from one column of dense features, or two columns of sparse ids and values."""
    if len(columns) == 1:
        return to_matrix(columns[0], width)
    (ids, counts), (values, value_counts) = map(flat_values, columns)
    if (
        not np.array_equal(counts, value_counts)
        or not ((ids >= 0) & (ids < width)).all()
    ):
        raise ValueError(f"expected one value per id, and ids from 0 to {width - 1}")
    rows = np.repeat(np.arange(len(counts)), counts)
    return SparseMatrix(rows, ids.astype(np.int64), values, (len(counts), width))


def row_slices(x: Inputs) -> Iterator[np.ndarray]:
    """Yield all row indices in order, in small chunks to limit activation memory."""
    values_per_row = (
        x.shape[1] if isinstance(x, np.ndarray) else len(x.values) // max(len(x), 1)
    )
    chunk_size = min(max(_SLICE_VALUES // max(values_per_row, 1), 1), _MAX_SLICE_ROWS)
    for start in range(0, len(x), chunk_size):
        yield np.arange(start, min(start + chunk_size, len(x)))
