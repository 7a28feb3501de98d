"""Arrow/NumPy column conversion and indexing utilities for ragged arrays."""

import numpy as np
import pyarrow as pa

Rows = pa.Table | pa.RecordBatch


def column(rows: Rows, name: str) -> np.ndarray:
    """Return a scalar column as a read-only NumPy array."""
    return rows.column(name).to_numpy(zero_copy_only=False)


def flatten_list_column(rows: Rows, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-row lengths and flattened values of a list column."""
    list_array = rows.column(name)
    if isinstance(list_array, pa.ChunkedArray):
        list_array = (
            list_array.chunk(0)
            if list_array.num_chunks == 1
            else list_array.combine_chunks()
        )
    lengths = np.diff(list_array.offsets.to_numpy()).astype(np.int64)
    return lengths, list_array.flatten().to_numpy(zero_copy_only=False)


def matrix(rows: Rows, name: str = "x") -> np.ndarray:
    """Return a column of equal-length vectors as a 2-D array."""
    lengths, values = flatten_list_column(rows, name)
    width = int(lengths.max(initial=0))
    if len(values) != len(lengths) * width:
        raise ValueError(f"The vectors in column '{name}' differ in length.")
    return values.reshape(len(lengths), width)


def to_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from lengths and flattened values. Inverse of :func:`flatten_list_column`."""
    return pa.ListArray.from_arrays(
        pa.array(offsets(lengths), pa.int32()), pa.array(values)
    )


def to_arrow_table(**columns: np.ndarray | pa.Array | pa.ChunkedArray) -> pa.Table:
    """Build an Arrow table, converting 2-D arrays to list columns."""

    def convert(values):
        if isinstance(values, np.ndarray) and values.ndim == 2:
            return to_list_array(np.full(len(values), values.shape[1]), values.ravel())
        return values

    return pa.table({name: convert(values) for name, values in columns.items()})


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` of all segments."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the true entries in a 2-D mask.

    Bit packing skips eight false entries at a time, which is faster than ``np.nonzero`` on sparse masks.
    """
    if not mask.flags.c_contiguous and mask.flags.f_contiguous:
        return nonzero_indices(mask.T)[::-1]
    packed = np.packbits(mask)
    byte_indices = np.flatnonzero(packed != 0)
    bit_indices = np.flatnonzero(np.unpackbits(packed[byte_indices]).view(bool))
    return np.divmod(
        8 * byte_indices[bit_indices >> 3] + (bit_indices & 7), max(mask.shape[1], 1)
    )


def lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's index in ``sorted_keys`` and a mask of the values that were found."""
    if not len(sorted_keys):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == values


def splitmix64(keys: np.ndarray, seed: int) -> np.ndarray:
    """Hash each integer key to 64 bits using the SplitMix64 finaliser and its published constants."""
    state = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return state ^ (state >> np.uint64(31))


def hash_to_uniform(keys: np.ndarray, seed: int) -> np.ndarray:
    """Hash each key to a uniform value in the open interval (0, 1), deterministically across tasks."""
    return ((splitmix64(keys, seed) >> np.uint64(12)) + 0.5) / 2.0**52


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets containing ``a[i]`` and ``b[i]``. ``roots`` maps each node to the minimum node in its set."""
    while True:
        a, b = roots[a], roots[b]
        is_disjoint = a != b
        if not is_disjoint.any():
            return roots
        a = a[is_disjoint]
        b = b[is_disjoint]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
