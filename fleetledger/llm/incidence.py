"""Sparse document-shingle incidence matrices and block multiplication."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetledger.llm import arrays
from fleetledger.llm.words import split_words

# Dense multiplication is cheaper for columns that affect more than this fraction of output cells.
_DENSITY_THRESHOLD = 1 / 256
_CELLS_PER_STEP = 1 << 19


@dataclass(frozen=True)
class IncidenceMatrix:
    """Binary CSR matrix whose rows hold each text's sorted, distinct 64-bit shingle hashes."""

    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray, width: int) -> IncidenceMatrix:
        """Build from ASCII-lowercased ``width``-word shingles. Shorter texts form one shingle."""
        words = split_words(pc.ascii_lower(texts))
        # Zero-pad each text so that short texts still fill one window.
        pad_width = width - 1
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], pad_width), 0)
        counts = np.maximum(words.counts - pad_width, words.counts > 0)
        starts = arrays.concat_ranges(
            words.offsets[:-1] + pad_width * np.arange(len(texts)), counts
        )
        shingles = arrays.splitmix64(arrays.window_hashes(padded, width)[starts])

        offsets = arrays.lengths_to_offsets(counts)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        is_first[offsets[:-1][counts > 0]] = True
        return cls(
            shingles[is_first],
            arrays.lengths_to_offsets(arrays.row_sums(is_first, offsets)),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each row."""
        return np.diff(self.offsets)

    def rows(self, start: int, end: int) -> IncidenceMatrix:
        """Return the submatrix of rows in ``[start, end)``."""
        offsets = self.offsets[start : end + 1]
        return IncidenceMatrix(
            self.shingles[offsets[0] : offsets[-1]], offsets - offsets[0]
        )

    def overlaps(self, other: IncidenceMatrix) -> np.ndarray:
        """Count the shared shingles for each pair of rows, equivalent to ``self @ other.T``."""
        left = _ColumnMajorMatrix.of(self)
        right = _ColumnMajorMatrix.of(other)
        _, left_cols, right_cols = np.intersect1d(
            left.shingles, right.shingles, True, True
        )
        product = np.zeros((left.height, right.height), np.int64)
        cell_counts = left.counts[left_cols] * right.counts[right_cols]
        is_dense = cell_counts > product.size * _DENSITY_THRESHOLD

        dense_indices = np.flatnonzero(is_dense)
        batch_size = max(_CELLS_PER_STEP // max(*product.shape, 1), 1)
        for start in range(0, len(dense_indices), batch_size):
            batch = dense_indices[start : start + batch_size]
            product += (
                left.dense(left_cols[batch]).T @ right.dense(right_cols[batch])
            ).astype(np.int64)

        sparse_indices = np.flatnonzero(~is_dense)
        batch_offsets = arrays.run_offsets(
            np.cumsum(cell_counts[sparse_indices]) // _CELLS_PER_STEP
        )
        for batch in np.split(sparse_indices, batch_offsets[1:-1]):
            paired_cols = np.repeat(right_cols[batch], left.counts[left_cols[batch]])
            left_rows = np.repeat(
                left.holders(left_cols[batch]), right.counts[paired_cols]
            )
            np.add.at(
                product.ravel(),
                left_rows * right.height + right.holders(paired_cols),
                1,
            )
        return product


def label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node id in its component."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels[labels], labels):
            labels = labels[labels]
        src, dst = labels[src], labels[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return labels


@dataclass(frozen=True)
class _ColumnMajorMatrix:
    """An incidence matrix in compressed sparse column (CSC) layout."""

    height: int
    shingles: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, matrix: IncidenceMatrix) -> _ColumnMajorMatrix:
        order = np.argsort(matrix.shingles)
        shingles = matrix.shingles[order]
        col_offsets = arrays.run_offsets(shingles)
        rows = arrays.offsets_to_row_indices(matrix.offsets)[order]
        return cls(
            len(matrix.sizes),
            shingles[col_offsets[:-1]],
            col_offsets[:-1],
            np.diff(col_offsets),
            rows,
        )

    def holders(self, columns: np.ndarray) -> np.ndarray:
        return self.rows[
            arrays.concat_ranges(self.starts[columns], self.counts[columns])
        ]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(columns), self.height), np.float32)
        matrix[
            np.repeat(np.arange(len(columns)), self.counts[columns]),
            self.holders(columns),
        ] = 1
        return matrix
