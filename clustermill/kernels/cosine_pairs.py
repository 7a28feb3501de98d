"""Cosine similarity join for sparse unit vectors that share a key column, pruned to avoid an all-pairs product.

A pair is emitted only if the join key is its rarest shared column. Unless the key alone meets the threshold, a similar
pair must share a second column. Its cosine is then bounded by the product of the two vectors' norms over the key, that
second column and all more frequent columns.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from clustermill.kernels.arrays import offsets, ranges, splitmix64
from clustermill.kernels.sparse import SparseRows

N_MASKS = 3
PAIRS_PER_STEP = 1 << 16
MOST_PAIRS = 1 << 22
LOOKUP_VALUES = 1 << 19
# Costs of enumerating, filtering and scoring one candidate pair, relative to the per-pair cost of a full block product.
LISTING_COST = 2
FILTERING_COST = 8
SINGLE_PAIR_COST = 32
_MARGIN = 1e-6

Pairs = tuple[np.ndarray, np.ndarray]


class KeyedVectors(NamedTuple):
    """Sparse vectors with entries sorted by descending column frequency.

    ``n_frequent`` is the number of entries before the join key; ``n_counted`` also includes the key.
    """

    vectors: SparseRows
    n_frequent: np.ndarray
    n_counted: np.ndarray

    def first(self, lengths: np.ndarray) -> SparseRows:
        """Return the first ``lengths[i]`` entries of each vector ``i``."""
        indices = ranges(self.vectors.starts, lengths)
        return SparseRows(
            lengths,
            self.vectors.cols[indices],
            self.vectors.vals[indices],
            self.vectors.shape[1],
        )


def find_similar_pairs(
    left: KeyedVectors, right: KeyedVectors, similarity: float
) -> Pairs | None:
    """Return this key's (left, right) row pairs that meet ``similarity`` within a tolerance, sorted by left row.

    In a self-join, the left row has the lower index. Return None if an all-pairs product would be cheaper.
    """
    is_self_join = left is right
    threshold = similarity - _MARGIN
    n_right = len(right.vectors)
    right_rows, right_cols, right_bounds, right_rarer = entries = _second_columns(
        right, threshold
    )
    left_rows, left_cols, left_bounds, left_rarer = (
        entries if is_self_join else _second_columns(left, threshold)
    )
    starts = (
        np.arange(len(left_cols)) + 1
        if is_self_join
        else np.searchsorted(right_cols, left_cols)
    )
    stops = np.searchsorted(
        2 * right_cols - right_bounds,
        2 * left_cols - max(threshold, 0) / left_bounds,
        "right",
    )
    counts = np.maximum(stops - starts, 0)
    cost_budget = (
        len(left.vectors) * n_right / (1 + is_self_join) - LISTING_COST * counts.sum()
    )
    if (pair_budget := min(cost_budget / FILTERING_COST, MOST_PAIRS)) <= 0:
        return None

    is_common = (
        np.bincount(right.vectors.cols, minlength=right.vectors.shape[1]) > n_right / 4
    )
    right_masks = _build_masks(right, is_common)
    left_masks = right_masks if is_self_join else _build_masks(left, is_common)
    left_bits = left_masks[-1].bits[left_rows]
    left_min_overlap = left_masks[-1].needed(threshold)[left_rows]
    right_bits = right_masks[-1].bits[right_rows]
    right_min_overlap = right_masks[-1].needed(threshold)[right_rows]
    (left_l1, left_max), (right_l1, right_max) = _l1_and_max_norms(
        left
    ), _l1_and_max_norms(right)
    candidates = [np.empty(0, np.int64)]
    for batch in _batch_slices(counts, PAIRS_PER_STEP):
        i = np.repeat(np.arange(batch.start, batch.stop), counts[batch])
        j = ranges(starts[batch], counts[batch])
        n_shared = np.bitwise_count(left_bits.take(i) & right_bits.take(j))
        keep = np.flatnonzero(
            n_shared >= np.minimum(left_min_overlap.take(i), right_min_overlap.take(j))
        )
        i, j = i.take(keep), j.take(keep)
        for left_mask, right_mask, left_excluded, right_excluded in zip(
            left_masks, right_masks, left_rarer, right_rarer
        ):
            is_candidate = (
                left_mask.bound(left_rows.take(i), right_mask, right_rows.take(j))
                >= threshold
            )
            i, j = i[is_candidate], j[is_candidate]
            is_candidate = (
                (column := left_excluded.take(i)) != right_excluded.take(j)
            ) | (column < 0)
            i, j = i[is_candidate], j[is_candidate]
        a, b = left_rows.take(i), right_rows.take(j)
        keep = (
            np.minimum(
                left_l1.take(a) * right_max.take(b), left_max.take(a) * right_l1.take(b)
            )
            >= threshold
        )
        a, b = a[keep], b[keep]
        if (pair_budget := pair_budget - len(a)) < 0:
            return None
        candidates.append(
            np.minimum(a, b) * n_right + np.maximum(a, b)
            if is_self_join
            else a * n_right + b
        )
    pair_ids = np.sort(np.concatenate(candidates))
    rows, cols = np.divmod(pair_ids[np.diff(pair_ids, prepend=-1) > 0], n_right)
    if SINGLE_PAIR_COST * len(rows) > cost_budget:
        return None
    is_similar = _paired_cosines(left, rows, right.vectors, cols) >= threshold
    return rows[is_similar], cols[is_similar]


def _batch_slices(
    sizes: np.ndarray, capacity: int, groups: np.ndarray | int = 0
) -> Iterator[slice]:
    """Return slices whose ``sizes`` sum to at most roughly ``capacity``, also split where sorted ``groups`` change."""
    starts = np.flatnonzero(
        np.diff(offsets(sizes)[:-1] // capacity + groups, prepend=-1)
    )
    return map(slice, starts, [*starts[1:], len(sizes)])


def _second_columns(side: KeyedVectors, threshold: float) -> tuple[np.ndarray, ...]:
    """Return candidate second columns as (row, column, bound, rarer), sorted by column and descending bound.

    A column index one past the last is a sentinel for no second column. ``rarer`` holds three columns (-1 if absent)
    that a pair must not share if it is to be emitted for this key and column.
    """
    prefix = side.first(side.n_counted)
    squares = np.square(prefix.vals)
    key_offset = (
        np.arange(len(squares)) - (prefix.starts + side.n_frequent)[prefix.rows]
    )
    cumulative = np.concatenate(([0], np.cumsum(squares)))
    key_squares = np.bincount(prefix.rows, squares * (key_offset >= 0))[prefix.rows]
    bounds = np.sqrt(
        key_squares
        + (cumulative[1:] - cumulative[prefix.starts][prefix.rows]) * (key_offset < 0)
        + 1e-8
    )
    columns = np.where(key_offset < 0, prefix.cols, prefix.shape[1])
    indices = np.flatnonzero((bounds >= threshold) & (key_offset <= 0))
    indices = indices[np.argsort((2 * columns - bounds)[indices])]
    rows, vectors = prefix.rows[indices], side.vectors
    suffix_starts = side.n_counted[rows]
    lengths = vectors.lengths[rows]
    next_positions = np.where(
        key_offset[indices] < -1, indices - prefix.starts[rows] + 1, suffix_starts
    )
    positions = np.stack(
        (next_positions, np.maximum(lengths - 1, suffix_starts), suffix_starts)
    )
    rarer = np.where(
        positions < lengths,
        vectors.cols.take(vectors.starts[rows] + positions, mode="clip"),
        -1,
    )
    return rows, columns[indices], bounds[indices], rarer


class _Mask(NamedTuple):
    """Bitmap signatures for bounding cosine similarity.

    ``bits`` holds each vector's columns hashed to a 64-bit mask. ``lengths[i, k]`` is the maximum L2 norm of vector
    ``i`` over any ``k`` of those bits plus the common columns.
    """

    bits: np.ndarray
    lengths: np.ndarray

    def needed(self, threshold: float) -> np.ndarray:
        """Return the minimum bit overlap to meet ``threshold``, if this vector has the larger norm over those bits."""
        return (np.square(self.lengths) < threshold).sum(axis=1, dtype=np.uint8)

    def bound(self, rows: np.ndarray, other: "_Mask", cols: np.ndarray) -> np.ndarray:
        """Return an upper bound on the cosine similarity of each pair."""
        n_shared = np.bitwise_count(self.bits.take(rows) & other.bits.take(cols))
        left_idx = rows * self.lengths.shape[1] + n_shared
        right_idx = cols * other.lengths.shape[1] + n_shared
        return self.lengths.take(left_idx) * other.lengths.take(right_idx)


def _build_masks(side: KeyedVectors, is_common: np.ndarray) -> list[_Mask]:
    """Build bitmap signatures with independent hashes. Common columns are not hashed and always count as shared."""
    prefix, masks = side.first(side.n_counted), []
    squares = np.square(prefix.vals)
    is_hashed = ~is_common[prefix.cols]
    common_weights = np.bincount(prefix.rows, squares * ~is_hashed)
    for seed in range(N_MASKS):
        column_to_bit = (
            splitmix64(np.arange(prefix.shape[1]), seed) >> np.uint64(58)
        ).view(np.int64)
        flat_indices = (64 * prefix.rows + column_to_bit[prefix.cols])[is_hashed]
        bit_weights = np.bincount(
            flat_indices, squares[is_hashed], 64 * len(prefix)
        ).reshape(-1, 64)
        top_weights = np.sort(bit_weights, axis=1)[:, ::-1][:, : prefix.lengths.max()]
        norms = np.sqrt(
            np.column_stack((common_weights, top_weights))
            .cumsum(axis=1)
            .astype(np.float32)
        )
        masks.append(_Mask(np.packbits(bit_weights > 0).view(np.uint64), norms))
    return masks


def _l1_and_max_norms(side: KeyedVectors) -> Pairs:
    """Return the L1 and max norms of each vector's prefix, for the bound ``cosine(a, b) <= l1(a) * max(b)``."""
    prefix = side.first(side.n_counted)
    abs_vals = np.abs(prefix.vals)
    return np.add.reduceat(abs_vals, prefix.starts), np.maximum.reduceat(
        abs_vals, prefix.starts
    )


def _paired_cosines(
    left: KeyedVectors, rows: np.ndarray, right: SparseRows, cols: np.ndarray
) -> np.ndarray:
    """Compute cosines for pairs sorted by left row, returning NaN for pairs sharing a column rarer than the key."""
    vectors, width = left.vectors, right.shape[1]
    is_rarer = (
        np.arange(len(vectors.vals)) >= (vectors.starts + left.n_counted)[vectors.rows]
    )
    masked = SparseRows(
        vectors.lengths, vectors.cols, np.where(is_rarer, np.nan, vectors.vals), width
    )
    n_rows = max(1, LOOKUP_VALUES // width)
    lookup = np.zeros(n_rows * width)
    cosines = np.empty(len(rows))
    for batch in _batch_slices(right.lengths[cols], LOOKUP_VALUES, rows // n_rows):
        start = rows[batch.start]
        a = masked[start : rows[batch.stop - 1] + 1]
        b = right[cols[batch]]
        lookup[a.rows * width + a.cols] = a.vals
        products = (
            lookup.take(((rows[batch] - start) * width).take(b.rows) + b.cols) * b.vals
        )
        cosines[batch] = np.add.reduceat(products, b.starts)
        lookup[a.rows * width + a.cols] = 0
    return cosines
