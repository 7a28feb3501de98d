"""Brute-force reference implementations of the algorithms and metrics on in-memory arrays. Rows are ordered by id."""

from collections import Counter
from math import comb, log

import numpy as np
import pandas as pd

from clustermill.scoring.evaluation import MEASURES


def load_dense(folder: str, rep: str) -> tuple[np.ndarray, np.ndarray]:
    pdf = (
        pd.read_parquet(f"{folder}/dense_points.parquet")
        .query("rep == @rep")
        .drop_duplicates("row_id")
    )
    rank = int(rep.removeprefix("svd_"))
    pdf = pdf[
        [x is not None and len(x) == rank and np.isfinite(x).all() for x in pdf.x]
    ].sort_values("row_id")
    return pdf.row_id.to_numpy(), np.stack(pdf.x)


def load_sparse(
    folder: str,
    cells_table: str = "sparse_points",
    targets_table: str = "point_targets",
) -> pd.DataFrame:
    """Load the matrix indexed by row_id, with a column for each col_id that has a non-zero cell."""
    ids = np.sort(pd.read_parquet(f"{folder}/{targets_table}.parquet").row_id)
    pdf = pd.read_parquet(f"{folder}/{cells_table}.parquet").drop_duplicates(
        ["row_id", "col_id"]
    )
    pdf = pdf[np.isfinite(pdf.value) & (pdf.value != 0) & pdf.row_id.isin(ids)]
    return (
        pdf.pivot(index="row_id", columns="col_id", values="value")
        .reindex(ids)
        .fillna(0.0)
    )


def load_scaled(folder: str) -> pd.DataFrame:
    matrix = load_sparse(folder, "matrix_cells", "matrix_targets")
    return matrix / matrix.abs().max()


def load_classes(folder: str, table: str = "point_targets") -> pd.Series:
    return pd.read_parquet(f"{folder}/{table}.parquet").set_index("row_id").y.dropna()


def load_centres(folder: str, rep: str, k: int) -> np.ndarray:
    pdf = pd.read_parquet(f"{folder}/saved_centres.parquet").query(
        "rep == @rep and n_clusters == @k"
    )
    return np.stack(pdf.sort_values("label").centre)


def distances(a: np.ndarray, b: np.ndarray | None = None) -> np.ndarray:
    b = a if b is None else b
    if a.shape[1] <= 20:
        return np.stack([np.linalg.norm(b - row, axis=1) for row in a])
    squared = np.square(a).sum(axis=1)[:, None] + np.square(b).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.where(squared < 1e-11, 0, squared))


def cosine_distances(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    unit_vectors = vectors / np.where(norms == 0, 1, norms)
    result = 1 - unit_vectors @ unit_vectors.T
    np.fill_diagonal(result, 0)
    return result


def svd(vectors: np.ndarray, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all singular values and the top right singular vectors, each with its largest-magnitude entry positive."""
    _, singular_values, components = np.linalg.svd(
        np.linalg.qr(vectors, mode="r"), full_matrices=False
    )
    components = components[:rank].T
    return singular_values, components * np.sign(
        components[np.abs(components).argmax(axis=0), np.arange(rank)]
    )


def dbscan(
    dist_matrix: np.ndarray, eps: float, min_samples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return DBSCAN labels and neighbour counts, expanding one cluster at a time."""
    adjacency = dist_matrix <= eps + 1e-9
    counts = adjacency.sum(axis=1)
    labels = np.full(len(adjacency), -1)
    for seed in np.flatnonzero(counts >= min_samples):
        if labels[seed] == -1:
            labels[seed], frontier = labels.max() + 1, [seed]
            while frontier:
                neighbours = np.flatnonzero(adjacency[frontier.pop()] & (labels == -1))
                labels[neighbours] = labels[seed]
                frontier.extend(neighbours[counts[neighbours] >= min_samples])
    return labels, counts


def ward(vectors: np.ndarray) -> list[tuple[int, int, int, int, float]]:
    """Return the Ward linkage merges (right, left, n_left, n_right, height), merging the lowest-cost pair each step."""
    n_points = len(vectors)
    sums = vectors.copy()
    sizes = np.ones(n_points)
    active = np.ones(n_points, bool)
    min_costs = np.full(n_points, np.inf)
    nearest = np.zeros(n_points, int)
    merges = []

    def update_nearest_neighbour(i: int) -> None:
        others = np.flatnonzero(active[i + 1 :]) + i + 1
        diffs = sizes[others, None] * sums[i] - sizes[i] * sums[others]
        costs = np.square(diffs).sum(axis=1) / (
            sizes[i] * sizes[others] * (sizes[i] + sizes[others])
        )
        min_costs[i], nearest[i] = (
            (costs.min(), others[costs.argmin()]) if len(others) else (np.inf, -1)
        )

    for row in range(n_points):
        update_nearest_neighbour(row)
    for _ in range(n_points - 1):
        left = int(min_costs.argmin())
        right = int(nearest[left])
        merges.append(
            (
                right,
                left,
                int(sizes[left]),
                int(sizes[right]),
                float(np.sqrt(2 * min_costs[left])),
            )
        )
        sums[left] += sums[right]
        sizes[left] += sizes[right]
        active[right], min_costs[right] = False, np.inf
        for row in np.flatnonzero(active & ((nearest == left) | (nearest == right))):
            update_nearest_neighbour(row)
    return merges


def cut_dendrogram(merges: list[tuple], k: int) -> np.ndarray:
    cluster_ids = np.arange(len(merges) + 1)
    for right, left, *_ in merges[: max(len(cluster_ids) - k, 0)]:
        cluster_ids[cluster_ids == right] = left
    return np.unique(cluster_ids, return_inverse=True)[1]


def lloyd(
    vectors: np.ndarray, centres: np.ndarray, max_iter: int
) -> tuple[np.ndarray, np.ndarray]:
    labels = distances(centres, vectors).argmin(axis=0)
    for _ in range(max_iter):
        centres = np.stack(
            [
                vectors[labels == i].mean(axis=0) if i in labels else c
                for i, c in enumerate(centres)
            ]
        )
        previous_labels = labels
        labels = distances(centres, vectors).argmin(axis=0)
        if np.array_equal(previous_labels, labels):
            break
    return centres, labels


def best_between_ss(vectors: np.ndarray, k: int) -> float:
    """Return the highest between-cluster sum of squares over ten converged k-means runs with k-means++ seeding."""
    rng, results = np.random.default_rng(0), []
    for _ in range(10):
        seeds = vectors[rng.choice(len(vectors), 1)]
        while len(seeds) < k:
            weights = np.square(distances(seeds, vectors).min(axis=0))
            seeds = np.vstack(
                (seeds, vectors[rng.choice(len(vectors), p=weights / weights.sum())])
            )
        results.append(between_ss(vectors, lloyd(vectors, seeds, 300)[1]))
    return max(results)


def cluster_means(
    vectors: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cluster means in label order and each point's index into them."""
    unique_labels, cluster_idx = np.unique(labels, return_inverse=True)
    return (
        np.stack(
            [vectors[cluster_idx == i].mean(axis=0) for i in range(len(unique_labels))]
        ),
        cluster_idx,
    )


def between_ss(vectors: np.ndarray, labels: np.ndarray) -> float:
    means, cluster_idx = cluster_means(vectors, labels)
    return np.square(means[cluster_idx] - vectors.mean(axis=0)).sum()


def stable_label_fraction(vectors: np.ndarray, labels: np.ndarray) -> float:
    means, cluster_idx = cluster_means(vectors, labels)
    return np.mean(distances(means, vectors).argmin(axis=0) == cluster_idx)


def fit_gaussians(
    vectors: np.ndarray, responsibilities: np.ndarray
) -> list[tuple[float, np.ndarray, np.ndarray]]:
    reg_covar = 1e-6 * np.eye(vectors.shape[1])
    return [
        (
            w.mean(),
            np.average(vectors, axis=0, weights=w),
            np.cov(vectors.T, aweights=w, bias=True) + reg_covar,
        )
        for w in responsibilities.T
    ]


def mixture_responsibilities(
    vectors: np.ndarray, gaussians: list
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's component membership probabilities and log density."""
    log_probs = []
    for weight, mean, covariance in gaussians:
        mahalanobis_sq = (
            (vectors - mean) * np.linalg.solve(covariance, (vectors - mean).T).T
        ).sum(axis=1)
        log_probs.append(
            np.log(weight)
            - (np.linalg.slogdet(2 * np.pi * covariance)[1] + mahalanobis_sq) / 2
        )
    log_densities = np.logaddexp.reduce(log_probs, axis=0)
    return np.exp(log_probs - log_densities).T, log_densities


def count_birch_subclusters(vectors: np.ndarray, threshold: float = 0.5) -> int:
    members, means = [], np.empty_like(vectors)
    for vector in vectors:
        if members:
            nearest = np.linalg.norm(means[: len(members)] - vector, axis=1).argmin()
            merged = np.vstack((members[nearest], vector))
            if merged.var(axis=0).sum() <= threshold**2:
                members[nearest] = merged
                means[nearest] = merged.mean(axis=0)
                continue
        means[len(members)] = vector
        members.append(vector[None])
    return len(members)


def silhouettes(dist_matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
    membership = labels[:, None] == np.unique(labels)
    dist_sums = dist_matrix @ membership
    sizes = membership.sum(axis=0)
    n_other_members = membership @ sizes - 1
    a = dist_sums[membership] / np.maximum(n_other_members, 1)
    b = np.where(membership, np.inf, dist_sums / sizes).min(axis=1)
    return np.divide(
        b - a,
        np.maximum(a, b),
        out=np.zeros(len(a)),
        where=(n_other_members > 0) & (a + b > 0),
    )


def internal_scores(
    vectors: np.ndarray, dist_matrix: np.ndarray, labels: np.ndarray
) -> list[float]:
    """Return the silhouette, Davies-Bouldin and Calinski-Harabasz scores."""
    n, k = len(labels), len(set(labels))
    if len(set(labels) - {-1}) < 2 or k >= n:
        return [np.nan] * 3
    means, cluster_idx = cluster_means(vectors, labels)
    dists = np.linalg.norm(vectors - means[cluster_idx], axis=1)
    scatter = np.bincount(cluster_idx, dists) / np.bincount(cluster_idx)
    separation = distances(means)
    ratios = (scatter[:, None] + scatter) / np.where(
        separation == 0, np.inf, separation
    )
    calinski_harabasz = (
        between_ss(vectors, labels) / (k - 1) / (dists @ dists) * (n - k)
        if dists.any()
        else 1.0
    )
    return [
        silhouettes(dist_matrix, labels).mean(),
        ratios.max(axis=1).mean(),
        calinski_harabasz,
    ]


def agreement_scores(a, b) -> list[float]:
    """Return the ARI and NMI between two labellings."""
    n = len(a)
    counters = (Counter(zip(a, b)), Counter(a), Counter(b))
    if n == 0:
        return [np.nan] * 2
    if len(set(map(len, counters))) == 1:
        return [1.0, 1.0]
    pairs_ab, pairs_a, pairs_b = (
        sum(comb(size, 2) for size in counter.values()) for counter in counters
    )
    h_ab, h_a, h_b = (
        -sum(size / n * log(size / n) for size in counter.values())
        for counter in counters
    )
    expected = pairs_a * pairs_b / comb(n, 2)
    return [
        (pairs_ab - expected) / ((pairs_a + pairs_b) / 2 - expected),
        2 * (h_a + h_b - h_ab) / (h_a + h_b),
    ]


def all_measures(points_folder: str, labels: pd.DataFrame) -> pd.DataFrame:
    """Compute all seven metrics for each run in ``labels``, indexed by run_id."""
    classes, rows = load_classes(points_folder), []
    for rep, rep_labels in labels.drop_duplicates().groupby("rep"):
        ids, vectors = np.empty(0), np.empty((0, 30))
        if rep == "full_sparse":
            matrix = load_sparse(points_folder)
            ids, vectors = matrix.index, matrix.to_numpy()
        elif rep.startswith("svd_"):
            ids, vectors = load_dense(points_folder, rep)
        dist_matrix = distances(vectors)
        for run_id, run in rep_labels.groupby("run_id", observed=True):
            run_labels = run.set_index("row_id").label
            mask = np.isin(ids, run_labels.index)
            matched_labels = run_labels[run_labels.index.isin(classes.index)]
            internal = internal_scores(
                vectors[mask],
                dist_matrix[mask][:, mask],
                run_labels[ids[mask]].to_numpy(),
            )
            internal[1:] = [np.nan] * 2 if rep == "full_sparse" else internal[1:]
            counts = run_labels[run_labels != -1].nunique(), (run_labels == -1).sum()
            rows.append(
                (
                    run_id,
                    *counts,
                    *internal,
                    *agreement_scores(matched_labels, classes[matched_labels.index]),
                )
            )
    return (
        pd.DataFrame(rows, columns=["run_id", *MEASURES])
        .set_index("run_id")
        .sort_index()
    )
