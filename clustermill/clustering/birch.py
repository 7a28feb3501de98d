"""BIRCH (Zhang, Ramakrishnan and Livny, 1996): condense points into compact subclusters, then cluster those.

Each subcluster is stored as a summary (id, size, x, scatter): its minimum row_id, point count, centroid and sum of
squared distances to the centroid. Summaries are mergeable, so spatial cells replace the paper's CF tree: each cell
is condensed independently, and later passes use different cell boundaries to merge subclusters split across cells.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.clustering.ward import cut_tree, build_ward_tree
from clustermill.execution import (
    broadcast_if_small,
    checkpoint_and_count,
    scratch_table,
)
from clustermill.kernels.arrays import column, to_list_array, matrix, to_arrow_table
from clustermill.kernels.distances import robust_centre, find_k_nearest
from clustermill.operators.nearest import nearest_neighbours
from clustermill.operators.points import PointSet
from clustermill.operators.spatial import Cells, Granularity
from clustermill.operators.tiles import MIN_ROWS_PER_TASK

# Maximum subcluster radius, defined as the root mean squared distance from its points to its centroid.
THRESHOLD = 0.5
# Run another pass only if the previous one retained less than this fraction of its input summaries.
MAX_RETAINED_FRACTION = 0.8
MIN_CELLS = 8

SUMMARY_SCHEMA = "id bigint, size bigint, x array<double>, scatter double"


def to_singleton_subclusters(points: DataFrame) -> DataFrame:
    """Convert each dense point to a single-point subcluster summary."""
    return points.selectExpr("row_id AS id", "1L AS size", "x", "0D AS scatter")


@dataclass(frozen=True)
class CondenseResult:
    """``count`` subclusters, plus ``members`` (id, subcluster) mapping each input summary to its subcluster."""

    subclusters: DataFrame
    count: int
    members: DataFrame


def build_condense_cells(
    summaries: DataFrame, count: int, granularity: Granularity = Granularity()
) -> Cells:
    """Build the spatial cells for one pass. Cells affect the result, so they must not depend on the CPU core count."""
    min_cells = min(MIN_CELLS, count // MIN_ROWS_PER_TASK + 1)
    return Cells.fit(
        summaries, count, granularity, seed=count % 2**31, least_cells=min_cells
    )


def condense(
    summaries: DataFrame,
    count: int,
    threshold: float = THRESHOLD,
    granularity: Granularity = Granularity(),
) -> CondenseResult:
    """Iteratively merge ``count`` summaries, keeping each merged subcluster's radius within ``threshold``."""
    members = None
    while True:
        cells = build_condense_cells(summaries, count, granularity)
        schema = f"{SUMMARY_SCHEMA}, subcluster bigint"
        assignments, n_remaining = checkpoint_and_count(
            cells.apply(
                summaries,
                count,
                lambda partition: _assign_subclusters(partition, threshold),
                schema,
            ),
            F.expr("count_if(id = subcluster)"),
            save=scratch_table,
        )
        if members is None:
            members = assignments.select("id", "subcluster")
        else:
            id_mapping = broadcast_if_small(
                assignments.selectExpr("id AS earlier", "subcluster"), count
            )
            members = (
                members.toDF("id", "earlier")
                .join(id_mapping, "earlier")
                .select("id", "subcluster")
            )
        summaries = assignments.filter("id = subcluster").drop("subcluster")
        is_single_tile = cells.tree.n_cells == 1 and count <= granularity.tile_rows
        if is_single_tile or n_remaining >= MAX_RETAINED_FRACTION * count:
            return CondenseResult(summaries, n_remaining, members)
        count = n_remaining


def _assign_subclusters(table: pa.Table, threshold: float) -> pa.Table:
    """Assign rows in ID order to the nearest subcluster, creating a new one if the radius would exceed ``threshold``.

    Returns every row with its subcluster ID. Each subcluster's first row holds its summary; the rest have empty ones.
    """
    ids, vectors = column(table, "id"), matrix(table)
    origin = robust_centre(vectors)
    means = np.empty_like(vectors)
    shifted_means = np.empty_like(vectors)
    half_sq_norms = np.empty(len(ids))
    sizes = []
    scatters = []
    first_rows = []
    assignments = []
    for row, (vector, size, scatter) in enumerate(
        zip(vectors, table["size"].to_pylist(), table["scatter"].to_pylist())
    ):
        target_idx = n_subclusters = len(first_rows)
        if n_subclusters:
            nearest = int(
                (
                    half_sq_norms[:n_subclusters]
                    - shifted_means[:n_subclusters] @ (vector - origin)
                ).argmin()
            )
            delta = vector - means[nearest]
            merged_size = sizes[nearest] + size
            merged_scatter = (
                scatters[nearest]
                + scatter
                + float(delta @ delta) * sizes[nearest] * size / merged_size
            )
            if merged_scatter <= merged_size * threshold**2:
                target_idx = nearest
                vector = means[nearest] + delta * (size / merged_size)
                sizes[target_idx], scatters[target_idx] = merged_size, merged_scatter
        if target_idx == n_subclusters:
            first_rows.append(row)
            sizes.append(size)
            scatters.append(scatter)
        means[target_idx], shifted_means[target_idx] = vector, vector - origin
        half_sq_norms[target_idx] = (
            shifted_means[target_idx] @ shifted_means[target_idx] / 2
        )
        assignments.append(target_idx)

    is_first_row = np.isin(np.arange(len(ids)), first_rows)
    return to_arrow_table(
        id=ids,
        size=np.array(sizes)[assignments] * is_first_row,
        x=to_list_array(
            is_first_row * vectors.shape[1], means[: len(first_rows)].ravel()
        ),
        scatter=np.array(scatters)[assignments] * is_first_row,
        subcluster=ids[first_rows][assignments],
    )


@dataclass(frozen=True)
class BirchModel:
    """A fitted model: ``count`` subcluster summaries and their ``groups`` (n_clusters, id, label) per cluster count."""

    subclusters: DataFrame
    count: int
    groups: DataFrame

    SCHEMA = f"n_clusters int, {SUMMARY_SCHEMA}, label int"

    def to_frame(self) -> DataFrame:
        """Serialise the model to a DataFrame with one row per cluster count and subcluster."""
        return self.groups.join(self.subclusters, "id").select(
            "n_clusters", *self.subclusters.columns, "label"
        )

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> "BirchModel":
        """Load a model from the output of :meth:`to_frame`."""
        subclusters, count = checkpoint_and_count(
            model_df.select("id", "size", "x", "scatter").dropDuplicates(["id"])
        )
        return cls(subclusters, count, model_df.select("n_clusters", "id", "label"))

    def predict(
        self, points: PointSet, granularity: Granularity = Granularity()
    ) -> DataFrame:
        """Assign each point the label of its nearest subcluster centroid, returning (n_clusters, row_id, label)."""
        if self.count <= granularity.tile_rows:
            centroids = self.subclusters.select("id", "x").toArrow().sort_by("id")
            ids = column(centroids, "id")
            means = matrix(centroids)

            def find_nearest_subcluster(batch: pa.RecordBatch):
                yield to_arrow_table(
                    row_id=batch.column("row_id"),
                    id=ids[find_k_nearest(matrix(batch), means)[1]],
                )

            nearest = points.map(find_nearest_subcluster, "row_id bigint, id bigint")
        else:
            query_points = points.frame.selectExpr(
                "row_id AS id", "x", "true AS is_seeker", "false AS is_candidate"
            )
            rows = query_points.union(
                self.subclusters.selectExpr("id", "x", "false", "true")
            )
            cells = Cells.fit(self.subclusters, self.count, granularity)
            neighbours = nearest_neighbours(rows, points.count + self.count, cells)
            nearest = neighbours.selectExpr("id AS row_id", "neighbour AS id")
        groups = broadcast_if_small(*checkpoint_and_count(self.groups))
        return nearest.join(groups, "id").select("n_clusters", "row_id", "label")


def group_subclusters(
    subclusters: DataFrame,
    cluster_counts: Sequence[int],
    granularity: Granularity = Granularity(),
) -> BirchModel:
    """Cluster the subcluster centroids with Ward linkage, without weighting by subcluster size."""
    means = PointSet(subclusters.selectExpr("id AS row_id", "x"))
    groups = cut_tree(
        build_ward_tree(means, granularity), means.frame, means.count, cluster_counts
    )
    return BirchModel(
        subclusters, means.count, groups.withColumnRenamed("row_id", "id")
    )


def fit_birch(
    points: PointSet,
    cluster_counts: Sequence[int],
    threshold: float = THRESHOLD,
    granularity: Granularity = Granularity(),
) -> tuple[BirchModel, DataFrame]:
    """Fit BIRCH on dense points and return the model and the subcluster assignments (row_id, subcluster)."""
    condensed = condense(
        to_singleton_subclusters(points.frame), points.count, threshold, granularity
    )
    model = group_subclusters(condensed.subclusters, cluster_counts, granularity)
    return model, condensed.members.withColumnRenamed("id", "row_id")
