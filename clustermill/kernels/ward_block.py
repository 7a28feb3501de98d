"""Ward linkage merges for the clusters local to one task."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from clustermill.kernels.arrays import Rows, column, matrix, to_arrow_table
from clustermill.kernels.distances import Matches, find_k_nearest, row_chunks
from clustermill.kernels.sparse import squared_norms

MIN_ID = np.iinfo(np.int64).min
MAX_ID = np.iinfo(np.int64).max
# Stale nearest neighbours are refreshed immediately for clusters whose last merge cost is at or below this quantile.
DUE_FRACTION = 0.3


def centroids(rows: Rows) -> np.ndarray:
    """Compute cluster centroids from the ``size`` and ``total`` columns."""
    return matrix(rows, "total") / column(rows, "size")[:, None]


def find_cheapest_merges(
    sizes: np.ndarray,
    totals: np.ndarray,
    other_sizes: np.ndarray,
    other_totals: np.ndarray,
    exclude_pairs: Callable[[slice, np.ndarray], None],
    limits: np.ndarray | None = None,
) -> Matches:
    """Find each cluster's merge with the lowest Ward cost (increase in sum of squares), if within ``limits``.

    ``exclude_pairs`` sets the costs of disallowed pairs in a chunk to infinity. Costs are computed from the clusters'
    vector sums rather than their means, so ties are preserved whenever the sums are exact.
    """
    inv_sizes = (1 / sizes).astype(np.float32)
    other_inv_sizes = (1 / other_sizes).astype(np.float32)

    def apply_ward_weights(chunk: slice, sq_distances: np.ndarray) -> None:
        sq_distances /= inv_sizes[chunk, None] + other_inv_sizes
        exclude_pairs(chunk, sq_distances)

    def compute_exact_costs(rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
        costs = np.empty(len(rows))
        for chunk in row_chunks(len(rows), 4 * totals.shape[1]):
            m = sizes[rows[chunk]]
            n = other_sizes[cols[chunk]]
            scaled_diffs = (
                n[:, None] * totals[rows[chunk]]
                - m[:, None] * other_totals[cols[chunk]]
            )
            costs[chunk] = squared_norms(scaled_diffs) / (m * n * (m + n))
        return costs

    means = totals / sizes[:, None]
    other_means = other_totals / other_sizes[:, None]
    return find_k_nearest(
        means,
        other_means,
        limits=limits,
        adjust=apply_ward_weights,
        exact=compute_exact_costs,
    )


class WardBlock:
    """A block of clusters (id, size, total), sorted by id, that repeatedly merges reciprocal nearest neighbours.

    The optional ``limit`` and ``limit_id`` columns bound each cluster's merges with clusters outside the block: no
    external merge costs less than ``limit``, or costs exactly ``limit`` and has an id lower than ``limit_id``.
    """

    def __init__(self, rows: pa.Table):
        n_clusters = len(rows)
        has_limits = "limit" in rows.column_names
        self.ids = column(rows, "id")
        self.sizes = column(rows, "size").astype(float)
        self.totals = matrix(rows, "total").copy()
        self.limits = (
            column(rows, "limit").copy() if has_limits else np.full(n_clusters, np.inf)
        )
        self.limit_ids = (
            column(rows, "limit_id").copy()
            if has_limits
            else np.full(n_clusters, MAX_ID)
        )
        self.partners = np.arange(n_clusters)
        self.costs = np.full(n_clusters, np.inf)
        self.alive = np.ones(n_clusters, bool)
        self.into_sizes = np.zeros(n_clusters)
        self._find_partners(np.arange(n_clusters))

    def _find_partners(self, rows: np.ndarray) -> None:
        active = np.flatnonzero(self.alive)

        def exclude_self_pairs(chunk: slice, costs: np.ndarray) -> None:
            costs[np.arange(len(costs)), np.searchsorted(active, rows[chunk])] = np.inf

        matched, neighbours, costs = find_cheapest_merges(
            self.sizes[rows],
            self.totals[rows],
            self.sizes[active],
            self.totals[active],
            exclude_self_pairs,
        )
        self.partners[rows[matched]] = active[neighbours]
        self.costs[rows[matched]] = costs

    def prefers_inside(self) -> np.ndarray:
        """Return a mask of clusters whose local nearest neighbour is provably the global one, breaking ties by id."""
        wins_tie = (self.costs == self.limits) & (
            self.ids[self.partners] < self.limit_ids
        )
        return (self.costs < self.limits) | wins_tie

    def merge_all(self) -> None:
        """Apply every merge that the limits guarantee to be globally correct.

        Ward linkage is reducible: a merge never lowers another cluster's minimum merge cost. Only clusters whose
        nearest neighbour was merged need a refresh, and high-cost ones are deferred until the cheaper merges are done.
        """
        indices = np.arange(len(self.ids))
        is_stale = np.zeros(len(self.ids), bool)
        all_refreshed = True
        while True:
            is_ready = self.alive & ~is_stale & self.prefers_inside()
            is_reciprocal = (
                is_ready
                & is_ready[self.partners]
                & (self.partners[self.partners] == indices)
            )
            left = np.flatnonzero(is_reciprocal & (indices < self.partners))
            if len(left):
                self._merge(left, self.partners[left])
                is_stale = (
                    self.alive
                    & (is_stale | is_reciprocal[self.partners])
                    & (self.costs <= self.limits)
                )
                needs_refresh = self.costs <= np.quantile(
                    self.costs[self.alive], DUE_FRACTION
                )
                needs_refresh[self.partners[is_ready & ~is_stale]] = True
                needs_refresh &= is_stale
            elif is_stale.any():
                needs_refresh = is_stale
            elif np.array_equal(is_ready, self.alive) and not all_refreshed:
                # Rounding made a merged cluster slightly cheaper than its parts, creating a nearest-neighbour cycle.
                needs_refresh = self.alive
            else:
                return
            self._find_partners(np.flatnonzero(needs_refresh))
            is_stale = is_stale & ~needs_refresh
            all_refreshed = np.array_equal(needs_refresh, self.alive)

    def _merge(self, left: np.ndarray, right: np.ndarray) -> None:
        m, n = self.sizes[left], self.sizes[right]
        # Lance-Williams update assuming a singleton external cluster, which gives the lowest possible cost.
        limits = (
            (m + 1) * self.limits[left]
            + (n + 1) * self.limits[right]
            - self.costs[left]
        ) / (m + n + 1)
        self.limits[left] = limits * (1 - 1e-12)
        self.limit_ids[left] = MIN_ID
        self.alive[right], self.into_sizes[right] = False, m
        self.sizes[left] += n
        self.totals[left] += self.totals[right]

    def to_table(self) -> pa.Table:
        """Return one row per cluster. Merged clusters record their target (``into``), its size and the merge cost."""
        return to_arrow_table(
            id=self.ids,
            size=self.sizes.astype(np.int64),
            total=self.totals,
            into=pa.array(self.ids[self.partners], mask=self.alive),
            into_size=self.into_sizes.astype(np.int64),
            cost=self.costs,
        )
