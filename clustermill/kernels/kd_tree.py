"""A k-d tree used by tasks to partition dense vectors into spatial cells."""

import numpy as np

# Allows for rounding error in point-to-cell distances, so that no cell within the search radius is missed.
REACH_MARGIN = 1 + 1e-9


class KdTree:
    """A complete binary tree of splits. Node 1 is the root, node i has children 2i and 2i + 1, and leaves are cells."""

    def __init__(self, axes: np.ndarray, cuts: np.ndarray):
        self.axes, self.cuts = axes, cuts
        self.n_cells = len(axes)
        self.depth = self.n_cells.bit_length() - 1
        # Bounds of each node along its split axis, as constrained by its ancestors.
        self._lower = np.full(self.n_cells, -np.inf)
        self._upper = np.full(self.n_cells, np.inf)
        child = np.arange(self.n_cells)
        for _ in range(self.depth):
            parent = child // 2
            same_axis = (parent > 0) & (axes[parent] == axes)
            np.maximum(
                self._lower,
                cuts[parent],
                out=self._lower,
                where=same_axis & (child % 2 == 1),
            )
            np.minimum(
                self._upper,
                cuts[parent],
                out=self._upper,
                where=same_axis & (child % 2 == 0),
            )
            child = parent

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int, seed: int) -> "KdTree":
        """Fit ``depth`` levels to a sample, splitting each node near the median of the axis with the largest spread."""
        axes = np.zeros(1 << depth, np.int32)
        cuts = np.zeros(1 << depth)
        quantiles = np.random.default_rng(seed).uniform(0.45, 0.55, 1 << depth)
        node_points = {1: sample}
        for node in range(1, 1 << depth):
            points = node_points.pop(node, ())
            if len(points):
                axes[node] = (
                    np.abs(points - np.median(points, axis=0)).sum(axis=0).argmax()
                )
                cuts[node] = np.quantile(points[:, axes[node]], quantiles[node])
                is_right = points[:, axes[node]] > cuts[node]
                node_points[2 * node] = points[~is_right]
                node_points[2 * node + 1] = points[is_right]
        return cls(axes, cuts)

    def locate(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        node = np.ones(len(vectors), np.int64)
        rows = np.arange(len(vectors))
        for _ in range(self.depth):
            node = 2 * node + (vectors[rows, self.axes[node]] > self.cuts[node])
        return node - self.n_cells

    def within(
        self, vectors: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, cell) pairs, sorted by row, for all cells within each row's search radius."""
        rows = np.arange(len(vectors))
        node = np.ones(len(vectors), np.int64)
        sq_distance = np.zeros(len(vectors))
        for _ in range(self.depth):
            value = vectors[rows, self.axes[node]]
            axis_offset = value - np.clip(value, self._lower[node], self._upper[node])
            far_sq_distance = sq_distance + np.maximum(
                np.square(value - self.cuts[node]) - np.square(axis_offset), 0
            )
            in_radius = far_sq_distance <= squared_radii[rows] * REACH_MARGIN
            near_child = 2 * node + (value > self.cuts[node])
            rows = np.concatenate((rows, rows[in_radius]))
            node = np.concatenate((near_child, near_child[in_radius] ^ 1))
            sq_distance = np.concatenate((sq_distance, far_sq_distance[in_radius]))
        order = np.argsort(rows, kind="stable")
        return rows[order], node[order] - self.n_cells
