"""Sparse row batches with NumPy-style matrix multiplication."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from clustermill.kernels.arrays import (
    Rows,
    matrix,
    offsets,
    lookup_sorted,
    flatten_list_column,
    ranges,
)

# Measured break-even points between gathering individual entries and a dense BLAS product.
DENSE_ROW_FRACTION = 1 / 24
DENSE_PAIR_FRACTION = 1 / 256
GATHER_VALUES = 1 << 17


class SparseRows:
    """A CSR-style matrix with ``width`` columns, stored as row lengths and flat arrays of column indices and values."""

    def __init__(
        self, lengths: np.ndarray, cols: np.ndarray, vals: np.ndarray, width: int
    ):
        self.lengths = lengths
        self.cols = cols
        self.vals = vals
        self.shape = (len(lengths), width)
        self.starts = offsets(lengths)[:-1]
        self.rows = np.repeat(np.arange(len(lengths)), lengths)

    @classmethod
    def over(
        cls,
        columns: np.ndarray,
        lengths: np.ndarray,
        col_ids: np.ndarray,
        vals: np.ndarray | None = None,
    ):
        """Build sparse rows restricted to the sorted ids in ``columns``. Values default to 1 if ``vals`` is omitted."""
        indices, found = lookup_sorted(columns, col_ids)
        row_nnz = np.bincount(
            np.repeat(np.arange(len(lengths)), lengths)[found], minlength=len(lengths)
        )
        return cls(
            row_nnz,
            indices[found],
            np.ones(row_nnz.sum()) if vals is None else vals[found],
            len(columns),
        )

    def __len__(self) -> int:
        return self.shape[0]

    def __getitem__(self, rows: np.ndarray | slice) -> "SparseRows":
        entries = ranges(self.starts[rows], self.lengths[rows])
        return SparseRows(
            self.lengths[rows], self.cols[entries], self.vals[entries], self.shape[1]
        )

    @cached_property
    def T(self) -> "SparseRows":
        order = np.argsort(
            self.cols.astype(np.min_scalar_type(self.shape[1])), kind="stable"
        )
        lengths = np.bincount(self.cols, minlength=self.shape[1])
        return SparseRows(lengths, self.rows[order], self.vals[order], len(self))

    def narrowed(self) -> tuple["SparseRows", np.ndarray]:
        """Return the matrix without its empty columns, and the original indices of the remaining columns."""
        is_used = np.zeros(self.shape[1], bool)
        is_used[self.cols] = True
        used_cols = np.flatnonzero(is_used)
        return (
            SparseRows(
                self.lengths,
                np.cumsum(is_used)[self.cols] - 1,
                self.vals,
                len(used_cols),
            ),
            used_cols,
        )

    def dense(self, column_mask: np.ndarray | None = None) -> np.ndarray:
        """Convert to a dense array, optionally selecting only the columns in ``column_mask``."""
        column_mask = (
            np.ones(self.shape[1], bool) if column_mask is None else column_mask
        )
        keep = column_mask[self.cols]
        result = np.zeros((len(self), np.count_nonzero(column_mask)))
        result[self.rows[keep], np.cumsum(column_mask)[self.cols[keep]] - 1] = (
            self.vals[keep]
        )
        return result

    def __sub__(self, other: "SparseRows") -> "SparseRows":
        width = max(self.shape[1], 1)
        flat_idx = np.concatenate(
            (self.rows * width + self.cols, other.rows * width + other.cols)
        )
        flat_idx, inverse = np.unique(flat_idx, return_inverse=True)
        vals = np.bincount(inverse, np.concatenate((self.vals, -other.vals)))
        return SparseRows(
            np.bincount(flat_idx // width, minlength=len(self)),
            flat_idx % width,
            vals,
            self.shape[1],
        )

    @cached_property
    def _by_length(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Non-empty rows grouped by entry count into rectangular (rows, cols, vals) arrays."""
        groups = []
        for length in np.unique(self.lengths[self.lengths > 0]):
            rows = np.flatnonzero(self.lengths == length)
            entries = self.starts[rows, None] + np.arange(length)
            groups.append((rows, self.cols[entries], self.vals[entries][:, None, :]))
        return groups

    @cached_property
    def _long_and_short(self) -> tuple[np.ndarray, np.ndarray, "SparseRows"]:
        is_dense = self.lengths > self.shape[1] * DENSE_ROW_FRACTION
        return is_dense, self[is_dense].dense(), self[~is_dense]

    def row_by_row(self, other: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix so that each row's result is independent of the other rows in the batch."""
        other = np.ascontiguousarray(other)
        result = np.zeros((len(self), other.shape[1]))
        for rows, cols, vals in self._by_length:
            chunk_size = max(1, GATHER_VALUES // max(1, cols.shape[1] * other.shape[1]))
            for start in range(0, len(rows), chunk_size):
                chunk = slice(start, start + chunk_size)
                result[rows[chunk]] = (vals[chunk] @ other[cols[chunk]])[:, 0]
        return result

    def __matmul__(self, other: np.ndarray) -> np.ndarray:
        is_dense, dense_rows, sparse_rows = self._long_and_short
        if is_dense.all():
            return dense_rows @ other
        result = np.empty((len(self), other.shape[1]))
        result[is_dense] = dense_rows @ other
        result[~is_dense] = sparse_rows.row_by_row(other)
        return result

    def dots(self, other: "SparseRows") -> np.ndarray:
        """Compute the dot product of every row with every row of ``other``."""
        product = SparseProduct(self, other)
        result = product.dense_parts[0] @ product.dense_parts[1].T
        chunk_size = max(1, 8 * GATHER_VALUES // max(len(other), 1))
        for start in range(0, len(self), chunk_size):
            product.add_rest(
                result[start : start + chunk_size], slice(start, start + chunk_size)
            )
        return result


class SparseProduct:
    """Pairwise dot products of two sets of sparse rows, split into a dense and a sparse part.

    Columns shared by many pairs are multiplied with BLAS as ``dense_parts``; the rest use an inverted index.
    """

    def __init__(self, left: SparseRows, right: SparseRows, dtype: type = float):
        self._index = right.T
        n_products = (
            np.bincount(left.cols, minlength=left.shape[1]) * self._index.lengths
        )
        is_dense = n_products > len(left) * len(right) * DENSE_PAIR_FRACTION
        dense = right.dense(is_dense).astype(dtype, copy=False)
        self.dense_parts = (
            dense if left is right else left.dense(is_dense).astype(dtype, copy=False),
            dense,
        )
        is_sparse_entry = ~is_dense[left.cols]
        self._rows = left.rows[is_sparse_entry]
        self._cols = left.cols[is_sparse_entry]
        self._vals = left.vals[is_sparse_entry]
        self._right = right

    def add_rest(
        self, result: np.ndarray, rows: slice, offset: int = 0, factor: float = 1
    ) -> None:
        """Add the sparse part, scaled by ``factor``, to ``result`` for ``left[rows]`` against ``right[offset:]``."""
        index = self._index
        right = self._right
        chunk = slice(*np.searchsorted(self._rows, (rows.start, rows.stop)))
        cols = self._cols[chunk]
        n_skipped = (
            np.bincount(right.cols[: right.starts[offset]], minlength=len(index))[cols]
            if offset
            else 0
        )
        n_postings = index.lengths[cols] - n_skipped
        entries = ranges(index.starts[cols] + n_skipped, n_postings)
        row_stride, col_stride = (
            stride // result.itemsize for stride in result.strides
        )
        row_offsets = (
            self._rows[chunk] - rows.start
        ) * row_stride - offset * col_stride
        flat_idx = (index.cols if col_stride == 1 else index.cols * col_stride).take(
            entries
        )
        flat_idx += np.repeat(row_offsets, n_postings)
        products = index.vals.astype(result.dtype, copy=False).take(entries)
        products *= np.repeat(
            (factor * self._vals[chunk]).astype(result.dtype, copy=False), n_postings
        )
        np.add.at(result.ravel("K"), flat_idx, products)


Block = np.ndarray | SparseRows


def read_block(rows: Rows, columns: np.ndarray | None) -> Block:
    """Read a batch's vectors: dense ``x`` if ``columns`` is None, else ``col_ids`` and ``vals`` in those columns."""
    if columns is None:
        return matrix(rows)
    return SparseRows.over(
        columns,
        *flatten_list_column(rows, "col_ids"),
        flatten_list_column(rows, "vals")[1]
    )


def read_block_pair(left: Rows, right: Rows) -> tuple[Block, Block]:
    """Read the vectors of two batches, which may be the same object. Sparse blocks use the union of their columns."""
    if "x" in left.column_names and left.column("x").null_count == 0:
        return matrix(left), matrix(right)
    batches = [left] if left is right else [left, right]
    lengths, col_ids = zip(*(flatten_list_column(rows, "col_ids") for rows in batches))
    columns = pa.array(np.concatenate(col_ids)).dictionary_encode()
    cols = np.split(columns.indices.to_numpy().astype(np.int64), [len(col_ids[0])])
    vals = [flatten_list_column(rows, "vals")[1] for rows in batches]
    blocks = [
        SparseRows(*parts, len(columns.dictionary))
        for parts in zip(lengths, cols, vals)
    ]
    return blocks[0], blocks[-1]


def squared_norms(block: Block) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    if isinstance(block, np.ndarray):
        return np.square(block).sum(axis=1)
    return np.bincount(block.rows, np.square(block.vals), len(block)).astype(float)


def as_dense(block: Block) -> np.ndarray:
    """Return a dense or sparse block as a dense array. Intended for blocks with few rows."""
    return block if isinstance(block, np.ndarray) else block.dense()
