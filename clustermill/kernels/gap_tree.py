"""Binary space partitioning with arbitrarily oriented hyperplanes placed in the gaps between clusters."""

from collections.abc import Iterator

import numpy as np

from clustermill.kernels.kd_tree import REACH_MARGIN

N_STARTS = 3
N_ITERATIONS = 8
# Minimum fraction of points on each side of a split, so that cells are not wasted on outliers.
MIN_SPLIT_FRACTION = 1 / 8


class GapTree:
    """A binary space partitioning tree with oblique splits.

    Split i moves the points of leaf ``parents[i]`` whose projection onto the unit vector ``normals[i]`` exceeds
    ``cuts[i]`` to leaf i + 1. Cell ids number the leaves from left to right to preserve spatial locality.
    """

    def __init__(self, parents: np.ndarray, normals: np.ndarray, cuts: np.ndarray):
        self.parents = parents
        self.normals = normals
        self.cuts = cuts
        self.n_cells = len(cuts) + 1
        leaves = [0]
        for leaf, parent in enumerate(parents.tolist(), 1):
            leaves.insert(leaves.index(parent) + 1, leaf)
        self._cell_of = np.argsort(leaves)

    @classmethod
    def fit(cls, sample: np.ndarray, n_cells: int, seed: int) -> "GapTree":
        """Fit ``n_cells`` cells by repeatedly splitting the cell with the most sample points using 2-means."""
        rng = np.random.default_rng(seed)
        leaf_points = [sample]
        parents = np.zeros(n_cells - 1, int)
        cuts = np.zeros(n_cells - 1)
        normals = np.zeros((n_cells - 1, sample.shape[1]))
        for i in range(n_cells - 1):
            parent = parents[i] = np.argmax(list(map(len, leaf_points)))
            points = leaf_points[parent]
            candidate_splits = (_two_means_split(points, rng) for _ in range(N_STARTS))
            _, normals[i], cuts[i] = max(candidate_splits, key=lambda split: split[0])
            is_right = points @ normals[i] > cuts[i]
            leaf_points[parent] = points[~is_right]
            leaf_points.append(points[is_right])
        return cls(parents, normals, cuts)

    def _heights(self, vectors: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Return each split's left leaf, right leaf and the vectors' signed distances to its hyperplane."""
        return zip(
            self.parents,
            range(1, self.n_cells),
            self.normals @ vectors.T - self.cuts[:, None],
        )

    def locate(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        leaves = np.zeros(len(vectors), np.int64)
        for left, right, signed_distances in self._heights(vectors):
            leaves[(leaves == left) & (signed_distances > 0)] = right
        return self._cell_of[leaves]

    def within(
        self, vectors: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, cell) pairs, sorted by row, where no split puts the cell outside the row's search radius."""
        lower_bounds = np.zeros((self.n_cells, len(vectors)))
        for left, right, signed_distances in self._heights(vectors):
            lower_bounds[right] = np.maximum(lower_bounds[left], -signed_distances)
            lower_bounds[left] = np.maximum(lower_bounds[left], signed_distances)
        tolerance = (
            4
            * (vectors.shape[1] + 2)
            * np.finfo(float).eps
            * np.abs(vectors).sum(axis=1)
        )
        rows, leaves = np.nonzero(
            ~(lower_bounds > np.sqrt(squared_radii) * REACH_MARGIN + tolerance).T
        )
        return rows, self._cell_of[leaves]


def _two_means_split(
    vectors: np.ndarray, rng: np.random.Generator
) -> tuple[float, np.ndarray, float]:
    """Run randomly initialised 2-means and return the split's separation score, unit normal and threshold."""
    separation = 0.0
    normal = np.zeros(vectors.shape[1])
    cut = 0.0
    midpoint = vectors.mean(axis=0)
    direction = vectors[rng.integers(len(vectors))] - midpoint
    for _ in range(N_ITERATIONS):
        max_abs = np.abs(direction).max(initial=0)
        if not 0 < max_abs < np.inf:
            break
        normal = direction / max_abs / np.linalg.norm(direction / max_abs)
        projections = vectors @ normal
        cut = np.clip(
            midpoint @ normal,
            *np.quantile(projections, (MIN_SPLIT_FRACTION, 1 - MIN_SPLIT_FRACTION)),
        )
        side_masks = np.stack((projections <= cut, projections > cut))
        if not (sizes := side_masks.sum(axis=1)).all():
            return 0.0, normal, cut
        left_mean, right_mean = side_masks / sizes[:, None] @ vectors
        direction = right_mean - left_mean
        midpoint = (right_mean + left_mean) / 2
        separation = direction @ normal * np.sqrt(sizes.prod())
    return separation, normal, cut
