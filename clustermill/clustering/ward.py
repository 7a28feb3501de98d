"""Exact Ward clustering.

Ward linkage always merges the two clusters whose union least increases the within-cluster sum of squares. A cluster's
id is its lowest row_id, and ties are broken by lowest id. Reciprocal nearest neighbours (by merge cost) will merge
regardless of any other merges (Murtagh, 1983), so many merges can run in parallel.

Each pass partitions the active clusters into spatial groups and finds each cluster's nearest neighbour outside its
group. That cost is a lower bound on any cross-group merge, so each group applies all merges below these bounds,
including merges of newly formed clusters. Reciprocal nearest neighbours in different groups are merged afterwards.
The remaining clusters are routed to their next groups in the same job, so a pass writes its vectors only once. When
clusters must search many cells, the neighbour search stores one extra copy instead of shuffling a copy to each cell.
"""

import logging
import math
from collections.abc import Iterable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clustermill.execution import (
    broadcast_if_small,
    checkpoint,
    checkpoint_and_count,
    scratch_table,
    create_small_frame,
    union_all,
)
from clustermill.kernels.arrays import Rows, column, matrix, splitmix64, to_arrow_table
from clustermill.kernels.gap_tree import GapTree
from clustermill.kernels.kd_tree import KdTree
from clustermill.kernels.ward_block import (
    MAX_ID,
    WardBlock,
    centroids,
    find_cheapest_merges,
)
from clustermill.operators.cell_search import (
    list_cells_to_visit,
    intersects_bounding_box,
    search_cells,
)
from clustermill.operators.components import connected_components
from clustermill.operators.points import PointSet, map_batches
from clustermill.operators.ranking import add_row_number
from clustermill.operators.spatial import Cells, Granularity
from clustermill.operators.tiles import apply_to_groups, apply_to_parts, tasks_for_rows

log = logging.getLogger(__name__)

# A cluster's cross-group search bound (horizon) is this multiple of its lowest in-group merge cost. A higher value
# makes each pass more expensive but allows more merges per pass; the resulting tree is the same.
HORIZON_FACTOR = 2.0
# Approximate fraction of clusters still active after a pass. The next cells are sized for that many clusters,
# because smaller cells yield fewer merges.
SURVIVAL_FRACTION = 0.6

_CLUSTER_SCHEMA = "id bigint, size bigint, total array<double>"
_OUTCOME_SCHEMA = f"{_CLUSTER_SCHEMA}, into bigint, into_size bigint, cost double"
_ROUTED_SCHEMA = f"{_OUTCOME_SCHEMA}, group bigint, horizon double, hosts array<bigint>, visits array<bigint>"
_CANDIDATE_SCHEMA = "id bigint, cost double, other bigint"
_NON_FINITE_COST_MESSAGE = (
    "The points lie too far apart for the costs of their merges to be finite numbers."
)


def build_ward_tree(
    points: PointSet, granularity: Granularity = Granularity()
) -> DataFrame:
    """Build the merge tree for dense points, with one row (right_id, left_id, n_left, n_right, height) per merge.

    ``left_id`` is the lower id and becomes the id of the merged cluster. The height is the square root of twice the
    increase in the sum of squares, so two singletons merge at their distance. Duplicate vectors merge first, in id
    order.
    """
    sites = points.sites
    duplicates = add_row_number(
        sites.copies(), ["id"], ["row_id"], "n_left", at_most=points.count - sites.count
    )
    zero_cost_merges = duplicates.selectExpr(
        "row_id AS right_id", "id AS left_id", "n_left", "1L AS n_right", "0D AS height"
    )
    clusters = sites.frame.selectExpr(
        "id", "weight AS size", "transform(x, v -> v * weight) AS total"
    )
    return checkpoint(
        zero_cost_merges.union(merge_clusters(clusters, sites.count, granularity))
    )


def merge_clusters(
    clusters: DataFrame, count: int, granularity: Granularity = Granularity()
) -> DataFrame:
    """Build the merge tree for ``count`` clusters (id, size, total); ``total`` is the sum of a cluster's vectors."""
    results, min_size = [], 1
    if count > granularity.cell_rows:
        null_merge_columns = (
            "bigint(NULL) AS into",
            "bigint(NULL) AS into_size",
            "double(NULL) AS cost",
        )
        unmerged = clusters.selectExpr("id", "size", "total", *null_merge_columns)
        clusters = _active_clusters(
            checkpoint(
                _route_clusters(
                    unmerged, clusters, count, 1.0, min_size, granularity, seed=0
                )
            )
        )

    # Later passes find few merges, so after the first pass, finish in a single task once the clusters fit in a tile.
    single_task_rows = max(granularity.cell_rows, granularity.tile_rows)
    while count > (single_task_rows if results else granularity.cell_rows):
        result = _merge_pass(clusters, count, granularity)
        if count > single_task_rows:
            result = _route_clusters(
                result,
                clusters,
                count,
                SURVIVAL_FRACTION,
                min_size,
                granularity,
                seed=len(results) + 1,
            )
        result, n_remaining, min_size = checkpoint_and_count(
            result,
            F.expr("count_if(into IS NULL)"),
            F.expr("min(if(into IS NULL, size, NULL))"),
            save=scratch_table,
        )
        log.debug(
            "Ward pass %d: %d clusters became %d.", len(results) + 1, count, n_remaining
        )
        if n_remaining == count:
            raise OverflowError(_NON_FINITE_COST_MESSAGE)
        results.append(result)
        clusters = _active_clusters(result)
        count = n_remaining

    final_block = clusters.selectExpr("id", "size", "total", "0 AS group")
    results.append(
        apply_to_groups(
            final_block,
            ["group"],
            F.col("group"),
            1,
            _merge_unconstrained,
            _OUTCOME_SCHEMA,
        )
    )
    merges = (
        result.filter("into IS NOT NULL").selectExpr(
            "id AS right_id",
            "into AS left_id",
            "into_size AS n_left",
            "size AS n_right",
            "sqrt(2 * cost) AS height",
        )
        for result in results
    )
    return union_all(merges)


def _active_clusters(result: DataFrame) -> DataFrame:
    return result.filter("into IS NULL").drop("into", "into_size", "cost")


def _merge_unconstrained(rows: pa.Table) -> pa.Table:
    block = WardBlock(rows.sort_by("id"))
    block.merge_all()
    if block.alive.sum() > 1:
        raise OverflowError(_NON_FINITE_COST_MESSAGE)
    return block.to_table()


def _merge_pass(routed: DataFrame, count: int, granularity: Granularity) -> DataFrame:
    candidates = search_cells(
        routed,
        _find_merge_candidates,
        _CANDIDATE_SCHEMA,
        n_rows=count,
        tile_rows=granularity.tile_rows,
        vector="total",
    )
    best_candidates = candidates.groupBy("id").agg(
        F.expr("min(struct(cost, other)) AS offer")
    )
    bounded = routed.join(
        broadcast_if_small(best_candidates, count), "id", "left"
    ).selectExpr(
        "group",
        "id",
        "size",
        "total",
        "coalesce(offer.cost, horizon) AS limit",
        f"coalesce(offer.other, {MAX_ID}) AS limit_id",
        "offer IS NOT NULL AS has_offer",
    )
    n_tasks = tasks_for_rows(routed.sparkSession, count)
    schema = f"{_OUTCOME_SCHEMA}, wanted bigint, wanted_cost double"
    return _merge_across_groups(
        apply_to_groups(
            bounded, ["group"], F.col("group"), n_tasks, _merge_within_group, schema
        )
    )


def _route_clusters(
    result: DataFrame,
    previous: DataFrame,
    count: int,
    active_fraction: float,
    smallest: int,
    granularity: Granularity,
    seed: int,
) -> DataFrame:
    """Assign each active cluster in ``result`` a group and the cells to search.

    Absorbed clusters are hash-partitioned by id and passed through.

    The choice of cells does not affect the merge tree. Cells are therefore fitted and sized on the ``count``
    materialised pre-merge clusters in ``previous``, of which about ``active_fraction`` are still active, so that
    ``result`` is computed only once. A boundary through a dense region delays merges on both sides, so cells are
    split along gaps, and never just to increase parallelism.
    """
    means = previous.selectExpr("id", "transform(total, v -> v / size) AS x")
    cells = Cells.fit(
        means,
        math.ceil(count * active_fraction),
        granularity,
        seed,
        least_cells=2,
        along_gaps=True,
    )
    tree = cells.tree

    def assign_cells(batch: pa.RecordBatch):
        cell_ids = (splitmix64(column(batch, "id"), seed) % tree.n_cells).astype(
            np.int64
        )
        active = _active_row_indices(batch)
        cell_ids[active] = tree.locate(centroids(batch.take(active)))
        yield pa.table(batch).append_column("cell", [cell_ids])

    return apply_to_parts(
        map_batches(result, assign_cells, f"{_OUTCOME_SCHEMA}, cell bigint"),
        "cell",
        partial(_route_to_candidate_cells, tree=tree, smallest=smallest),
        _ROUTED_SCHEMA,
        n_rows=count,
        tile_rows=math.ceil(granularity.tile_rows / active_fraction),
        counted=cells.locate(previous.select("size", "total"), centroids),
    )


def _active_row_indices(result: Rows) -> np.ndarray:
    return np.flatnonzero(result["into"].is_null())


def _route_to_candidate_cells(
    part: pa.Table, tree: KdTree | GapTree, smallest: int
) -> pa.Table:
    """Route each active cluster to the cells that could contain a merge candidate within its search bound."""
    active = _active_row_indices(part)
    count = len(part)
    clusters = part.take(active)
    block = WardBlock(clusters)
    cell, part_index, n_parts = (
        part[name][0].as_py() for name in ("cell", "part", "n_parts")
    )
    horizon = np.zeros(count)
    horizon[active] = HORIZON_FACTOR * block.costs
    squared_radii = horizon[active] * (1 / block.sizes + 1 / smallest)
    return to_arrow_table(
        **{
            name: part[name]
            for name in ("id", "size", "total", "into", "into_size", "cost")
        },
        group=np.full(count, cell + part_index * (tree.n_cells + 1)),
        horizon=horizon,
        hosts=np.full((count, 1), cell),
        visits=list_cells_to_visit(
            tree,
            count,
            active,
            centroids(clusters),
            squared_radii,
            skipped=cell if n_parts == 1 else -1,
        ),
    )


def _find_merge_candidates(queries: pa.Table, cells: Iterable[pa.Table]) -> pa.Table:
    """Find each query cluster's nearest neighbour in another group, if the merge cost is within its ``horizon``.

    Each candidate found tightens that query's search bound for the remaining cells.
    """
    sizes = column(queries, "size").astype(float)
    totals = matrix(queries, "total")
    means = centroids(queries)
    groups = column(queries, "group")
    costs = column(queries, "horizon").copy()
    best_ids = np.full(len(queries), MAX_ID)
    has_candidate = np.zeros(len(queries), bool)
    for targets in cells:
        target_sizes, target_groups = column(targets, "size").astype(float), column(
            targets, "group"
        )
        shares_group = np.isin(groups, cell_groups := np.unique(target_groups))
        is_near = intersects_bounding_box(
            means, costs * (1 / sizes + 1 / target_sizes.min()), centroids(targets)
        )
        eligible = np.flatnonzero(is_near & (~shares_group | (len(cell_groups) > 1)))

        def mask_same_group(chunk: slice, pair_costs: np.ndarray) -> None:
            if shares_group[eligible[chunk]].any():
                np.putmask(
                    pair_costs, groups[eligible[chunk], None] == target_groups, np.inf
                )

        rows, cols, new_costs = find_cheapest_merges(
            sizes[eligible],
            totals[eligible],
            target_sizes,
            matrix(targets, "total"),
            mask_same_group,
            limits=costs[eligible],
        )
        rows = eligible[rows]
        new_ids = column(targets, "id")[cols]
        is_better = (new_costs < costs[rows]) | (new_ids <= best_ids[rows])
        costs[rows[is_better]], best_ids[rows[is_better]], has_candidate[rows] = (
            new_costs[is_better],
            new_ids[is_better],
            True,
        )
    return to_arrow_table(id=queries["id"], cost=costs, other=best_ids).filter(
        has_candidate
    )


def _merge_within_group(rows: pa.Table) -> pa.Table:
    """Merge within one group. ``wanted`` is a cluster's nearest neighbour if in another group, otherwise its own id."""
    rows = rows.sort_by("id")
    block = WardBlock(rows)
    nearest_is_external = column(rows, "has_offer") & ~block.prefers_inside()
    block.merge_all()
    unchanged = block.alive & (block.sizes == column(rows, "size"))
    target_ids = np.where(nearest_is_external & unchanged, block.limit_ids, block.ids)
    return (
        block.to_table()
        .append_column("wanted", [target_ids])
        .append_column("wanted_cost", rows["limit"])
    )


def _merge_across_groups(result: DataFrame) -> DataFrame:
    """Merge reciprocal nearest neighbours. Only such pairs share a window partition, so each has at most two rows."""
    pair_window = Window.partitionBy(
        F.least("id", "wanted"), F.greatest("id", "wanted")
    ).orderBy("id")
    neighbour_columns = {
        "left_size": F.lag("size").over(pair_window),
        "right_size": F.lead("size").over(pair_window),
        "right_total": F.lead("total").over(pair_window),
    }
    pruned = result.withColumn("total", F.expr("if(into IS NULL, total, NULL)"))
    return pruned.withColumns(neighbour_columns).selectExpr(
        "id",
        "size + coalesce(right_size, 0) AS size",
        "coalesce(zip_with(total, right_total, (a, b) -> a + b), total) AS total",
        "if(left_size IS NULL, into, wanted) AS into",
        "coalesce(left_size, into_size) AS into_size",
        "if(left_size IS NULL, cost, wanted_cost) AS cost",
    )


def cut_tree(
    tree: DataFrame, leaves: DataFrame, n_leaves: int, cluster_counts: Sequence[int]
) -> DataFrame:
    """Label the ``leaves`` (row_id) of a merge tree for each cluster count, returning (n_clusters, row_id, label).

    Labels start at 0 in ascending order of cluster id. The tree is cut once, at the highest count; the few merges
    above that cut determine which subtrees are combined at the lower counts.
    """
    sorted_merges = tree.orderBy(
        F.desc("height"), F.desc("left_id"), F.desc("right_id")
    )
    top_merges = sorted_merges.select("right_id", "left_id").take(
        max(cluster_counts) - 1
    )
    if not top_merges:
        counts = F.explode(F.lit(sorted(set(cluster_counts))))
        return leaves.select(
            counts.alias("n_clusters"), "row_id", F.lit(0).alias("label")
        )

    merges_below_cut = tree.filter(
        ~F.col("right_id").isin([right for right, _ in top_merges])
    )
    edges = merges_below_cut.selectExpr("0 AS graph", "right_id AS a", "left_id AS b")
    components = checkpoint(
        connected_components(
            edges.union(leaves.selectExpr("0", "row_id", "row_id")), 2 * n_leaves
        )
    )
    root_by_id = dict(
        components.filter(F.col("id").isin([left for _, left in top_merges]))
        .select("id", "root")
        .collect()
    )

    labels = []
    for k in set(cluster_counts):
        cluster_ids = sorted(
            {min(root_by_id.values()), *(right for right, _ in top_merges[: k - 1])}
        )
        label_by_root = {
            cluster_id: label for label, cluster_id in enumerate(cluster_ids)
        }
        for right, left in sorted(top_merges[k - 1 :]):
            label_by_root[right] = label_by_root[root_by_id[left]]
        labels += [(k, root, label) for root, label in label_by_root.items()]
    lookup = create_small_frame(
        tree.sparkSession, labels, "n_clusters int, root bigint, label int"
    )
    labelled = components.join(broadcast_if_small(lookup, len(labels)), "root")
    return labelled.selectExpr("n_clusters", "id AS row_id", "label")
