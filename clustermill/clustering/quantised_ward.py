"""Approximate Ward clustering in linear time, by running exact Ward on a fixed number of micro-clusters."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.clustering.kmeans import Centres, assign, compute_cluster_stats
from clustermill.clustering.ward import cut_tree, merge_clusters
from clustermill.execution import broadcast_if_small, checkpoint, create_small_frame
from clustermill.kernels.arrays import column, matrix, to_arrow_table, hash_to_uniform
from clustermill.kernels.distances import find_k_nearest
from clustermill.operators.points import PointSet

N_PIVOTS = 1024


def quantised_ward(
    points: PointSet,
    cluster_counts: Sequence[int],
    n_pivots: int = N_PIVOTS,
    seed: int = 42,
) -> DataFrame:
    """Return hierarchical labels (n_clusters, row_id, label) for dense points, without shuffling the points.

    Each point is assigned to its nearest pivot. Ward linkage then merges the resulting micro-clusters using their
    actual sizes and means.
    """
    if points.count == 0:
        return create_small_frame(
            points.spark, [], "n_clusters int, row_id bigint, label int"
        )
    pivots = Centres(
        _sample_pivots(points, max(n_pivots // 2, 1), max(cluster_counts), seed)
    )
    (stats,) = compute_cluster_stats(points, [pivots])
    used_ids = np.flatnonzero(stats.counts)
    clusters = to_arrow_table(
        id=used_ids,
        size=stats.counts[used_ids].astype(np.int64),
        total=stats.sums[used_ids],
    )
    clusters = points.spark.createDataFrame(clusters)
    tree = checkpoint(merge_clusters(clusters, len(used_ids)))
    labels = cut_tree(
        tree, clusters.selectExpr("id AS row_id"), len(used_ids), cluster_counts
    )
    labels = broadcast_if_small(
        labels.withColumnRenamed("row_id", "pivot"), len(used_ids) * len(cluster_counts)
    )
    assignments = assign(points.frame, {len(used_ids): pivots}).selectExpr(
        "row_id", "bigint(label) AS pivot"
    )
    return assignments.join(labels, "pivot").select("n_clusters", "row_id", "label")


def _sample_pivots(
    points: PointSet, sample_size: int, min_pivots: int, seed: int
) -> np.ndarray:
    """Sample distinct pivots: uniformly first, then weighted by squared distance to the nearest to cover outliers."""
    initial_sample = points.frame.orderBy(F.xxhash64(F.lit(seed), "row_id")).limit(
        sample_size
    )
    pivots = np.unique(matrix(initial_sample.toArrow()), axis=0)
    while True:

        def sample_batch(batch: pa.RecordBatch, pivots=pivots):
            vectors = matrix(batch)
            exponential_noise = -np.log(
                hash_to_uniform(column(batch, "row_id"), seed + len(pivots))
            )
            priorities = find_k_nearest(vectors, pivots)[2] / exponential_noise
            top_indices = np.argsort(-priorities)[:sample_size]
            yield to_arrow_table(bid=priorities[top_indices], x=vectors[top_indices])

        candidates = points.map(sample_batch, "bid double, x array<double>").filter(
            "bid > 0"
        )
        sampled = candidates.orderBy(F.desc("bid")).limit(sample_size).toArrow()
        if len(sampled):
            pivots = np.unique(np.vstack((pivots, matrix(sampled))), axis=0)
        if len(sampled) < sample_size or len(pivots) >= min_pivots:
            return pivots
