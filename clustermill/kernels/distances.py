"""Numerically stable pairwise Euclidean distances between two blocks, using matrix multiplication.

The expansion |a|^2 + |b|^2 - 2ab suffers from catastrophic cancellation when the distance is small relative to the
norms. Where that could affect the result, the distance is recomputed from the element-wise differences.
"""

from collections.abc import Callable, Iterator

import numpy as np

from clustermill.kernels.arrays import nonzero_indices, hash_to_uniform
from clustermill.kernels.sparse import Block, SparseProduct, squared_norms

CHUNK_CELLS = 1 << 19
MIN_CHUNK_ROWS = 128
# Squared distances below this fraction of the squared norm lose too much precision to cancellation.
CANCELLATION_RATIO = 1e-5

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]
Scores = Callable[[np.ndarray, np.ndarray], np.ndarray]


def row_chunks(n_rows: int, width: int, chunk_size: int = 0) -> Iterator[slice]:
    """Split an ``n_rows`` by ``width`` matrix into row slices of a few megabytes, or ``chunk_size`` rows if set."""
    chunk_size = chunk_size or max(MIN_CHUNK_ROWS, CHUNK_CELLS // max(width, 1))
    return (
        slice(start, min(start + chunk_size, n_rows))
        for start in range(0, n_rows, chunk_size)
    )


def paired_squared_distances(
    left: Block, rows: np.ndarray, right: Block, cols: np.ndarray
) -> np.ndarray:
    """Compute the squared distance between ``left[rows[i]]`` and ``right[cols[i]]`` by direct subtraction."""
    result = np.empty(len(rows))
    for chunk in row_chunks(len(rows), 4 * min(left.shape[1], 128)):
        result[chunk] = squared_norms(left[rows[chunk]] - right[cols[chunk]])
    return result


def _factors(
    a: np.ndarray,
    a_norms: np.ndarray,
    b: np.ndarray,
    b_norms: np.ndarray,
    dtype: type = float,
) -> tuple[np.ndarray, np.ndarray]:
    """Build two augmented matrices whose pairwise row dot products equal ``a_norms + b_norms - 2ab``."""
    a_augmented = np.ones((len(a), a.shape[1] + 2), dtype)
    b_augmented = np.ones((len(b), b.shape[1] + 2), dtype)
    a_augmented[:, 2:] = -2 * a
    a_augmented[:, 0] = a_norms
    b_augmented[:, 2:] = b
    b_augmented[:, 1] = b_norms
    return a_augmented, b_augmented


def robust_centre(vectors: np.ndarray) -> np.ndarray:
    """Return the per-axis median of a subsample for centring vectors. Unlike the mean, it is robust to outliers."""
    return np.median(vectors[:: max(1, len(vectors) // 15)], axis=0)


def squared_distance_strips(
    left: Block,
    right: Block,
    *,
    from_diagonal: bool = False,
    column_major: bool = False,
    strip_rows: int = 0,
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the pairwise squared distances between ``left`` and ``right`` in row chunks.

    Values are accurate to about ten digits, and exactly 0 for equal vectors. Use ``from_diagonal`` when comparing a
    block with itself: a chunk starting at row i then covers only columns i and above.
    """
    if isinstance(left, np.ndarray):
        product, origin = None, robust_centre(right)
        a, b = left - origin, right - origin
        left_norms = squared_norms(a)
        right_norms = squared_norms(b)
    else:
        product = SparseProduct(left, right)
        a, b = product.dense_parts
        left_norms = squared_norms(left)
        right_norms = squared_norms(right)
    a, b = _factors(a, left_norms, b, right_norms)
    for chunk in row_chunks(len(left), len(right), strip_rows):
        col_offset = chunk.start if from_diagonal else 0
        sq_distances = (
            (b[col_offset:] @ a[chunk].T).T
            if column_major
            else a[chunk] @ b[col_offset:].T
        )
        if product:
            product.add_rest(sq_distances, chunk, col_offset, factor=-2)
        recompute_threshold = CANCELLATION_RATIO * left_norms[chunk, None]
        if (
            from_diagonal
            or not sq_distances.min(initial=np.inf) >= recompute_threshold.max()
        ):
            rows, cols = nonzero_indices(sq_distances < recompute_threshold)
            if from_diagonal:
                np.fill_diagonal(sq_distances, 0)
                rows, cols = rows[rows != cols], cols[rows != cols]
            sq_distances[rows, cols] = paired_squared_distances(
                left, rows + chunk.start, right, cols + col_offset
            )
        yield chunk, sq_distances


def distinct_rows(block: Block) -> tuple[Block, np.ndarray]:
    """Return the deduplicated block and each input row's index in it."""
    projection = hash_to_uniform(np.arange(block.shape[1]), 0)[:, None]
    _, first_indices, inverse = np.unique(
        (block @ projection)[:, 0], return_index=True, return_inverse=True
    )
    canonical_rows = first_indices[inverse]
    duplicates = np.flatnonzero(canonical_rows != np.arange(len(block)))
    collisions = duplicates[
        paired_squared_distances(block, duplicates, block, canonical_rows[duplicates])
        > 0
    ]
    canonical_rows[collisions] = collisions
    unique_rows, positions = np.unique(canonical_rows, return_inverse=True)
    return block[unique_rows], positions


def find_k_nearest(
    left: np.ndarray,
    right: np.ndarray,
    k: int = 1,
    *,
    limits: np.ndarray | None = None,
    adjust: Callable[[slice, np.ndarray], None] | None = None,
    exact: Scores | None = None,
) -> Matches:
    """Return the ``k`` nearest neighbours in ``right`` of each ``left`` row, as (row, column, squared distance).

    Matches are sorted by row, distance and column; those exceeding the row's entry in ``limits`` are dropped.
    ``adjust`` may scale a chunk of squared distances in place, or exclude pairs by setting them to infinity; ``exact``
    must then compute the scaled score for given pairs. Pairs are pruned with cheap lower bounds, then scored exactly.
    """
    matches = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if not len(left) or not len(right):
        return matches[0]
    exact = exact or (
        lambda rows, cols: paired_squared_distances(left, rows, right, cols)
    )
    limits = np.full(len(left), np.inf) if limits is None else limits
    bounds = LowerBounds(left, right)
    for chunk in row_chunks(len(left), len(right)):
        for lower in bounds.of(chunk):
            if adjust:
                adjust(chunk, lower)
            mask = _candidate_mask(
                lower,
                k,
                limits[chunk],
                lambda i, j, offset=chunk.start: exact(i + offset, j),
            )
            if np.count_nonzero(mask) <= 16 * k * len(lower):
                break
        rows, cols = nonzero_indices(mask)
        rows += chunk.start
        scores = exact(rows, cols)
        order = np.lexsort((scores, rows))
        order = order[
            (np.arange(len(rows)) - np.searchsorted(rows, rows) < k)
            & (scores[order] <= limits[rows])
        ]
        matches.append((rows[order], cols[order], scores[order]))
    return tuple(map(np.concatenate, zip(*matches)))


class LowerBounds:
    """Tight lower bounds on squared distances that allow for rounding error in the matrix product and the inputs."""

    def __init__(self, left: Block, right: Block):
        if isinstance(left, np.ndarray):
            self._product, origin = None, robust_centre(right)
            self._a, self._b = left - origin, right - origin
            self._a_norms, self._b_norms = (
                np.einsum("ij,ij->i", rows, rows) for rows in (self._a, self._b)
            )
            self._n_terms = left.shape[1]
            self._last_bits = 1e-22 * np.einsum("ij,ij->i", left, left)
        else:
            self._product = SparseProduct(left, right)
            self._a, self._b = self._product.dense_parts
            self._a_norms = squared_norms(left)
            self._b_norms = squared_norms(right)
            self._n_terms = min(left.lengths.max(), right.lengths.max())
            self._last_bits = 0
        fits_float32 = 1e-20 < max(self._a_norms.max(), self._b_norms.max()) < 1e20
        self._factors = dict.fromkeys(
            (np.float32, np.float64) if fits_float32 else (np.float64,)
        )

    def of(self, chunk: slice) -> Iterator[np.ndarray]:
        """Yield a chunk's bounds in float32 if the norms fit, then in float64 if the caller needs tighter bounds."""
        for dtype, factors in self._factors.items():
            if factors is None:
                scale = 1 - 2 * (self._n_terms + 8) * float(np.finfo(dtype).eps)
                a_norms = (
                    scale * self._a_norms
                    - self._last_bits
                    - 1e3 * float(np.finfo(dtype).tiny)
                )
                factors = self._factors[dtype] = _factors(
                    self._a, a_norms, self._b, scale * self._b_norms, dtype
                )
            lower = factors[0][chunk] @ factors[1].T
            if self._product:
                self._product.add_rest(lower, chunk, factor=-2)
            yield lower


def _candidate_mask(
    lower: np.ndarray, k: int, limits: np.ndarray, exact: Scores
) -> np.ndarray:
    """Return a mask of the pairs whose lower bound does not exclude them from their row's top ``k``."""

    def at_most(cutoffs: np.ndarray) -> np.ndarray:
        return (
            lower
            <= np.minimum(cutoffs * (1 + 1e-6), np.finfo(lower.dtype).max).astype(
                lower.dtype
            )[:, None]
        )

    if k > lower.shape[1]:
        return at_most(limits)
    if np.isfinite(limits).all() and np.count_nonzero(
        within_limits := at_most(limits)
    ) <= 4 * k * len(lower):
        return within_limits
    top_k_cols = (
        lower.argmin(axis=1)
        if k == 1
        else np.argpartition(lower, k - 1, axis=1)[:, :k].ravel()
    )
    rows = np.repeat(np.arange(len(lower)), k)
    scores = np.where(lower[rows, top_k_cols] < np.inf, exact(rows, top_k_cols), np.inf)
    return at_most(np.minimum(limits, scores.reshape(-1, k).max(axis=1)))
