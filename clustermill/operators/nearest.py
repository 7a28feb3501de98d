"""Exact k-nearest-neighbour search for dense points, with no distance limit."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clustermill.execution import checkpoint
from clustermill.kernels.arrays import (
    column,
    matrix,
    flatten_list_column,
    to_arrow_table,
)
from clustermill.kernels.distances import Matches, find_k_nearest
from clustermill.kernels.sparse import SparseRows
from clustermill.operators.cell_search import (
    list_cells_to_visit,
    intersects_bounding_box,
    search_cells,
)
from clustermill.operators.points import PointSet, schema_of
from clustermill.operators.spatial import Cells, Granularity, group_keys_by_row


def nearest_neighbours(
    rows: DataFrame, n_rows: int, cells: Cells, k: int = 1
) -> DataFrame:
    """Return each query's ``k`` nearest candidates as (id, tag, neighbour, weight, distance); ties go to the lowest id.

    ``rows`` has columns (id, x, is_seeker, is_candidate), where ``is_seeker`` marks the queries, and ``cells`` is
    fitted on the candidates. Optional columns: a candidate's ``weight``, which is passed through; a query's ``tag``;
    and ``closed_to``, the query tags for which a candidate is excluded.

    The distance to the k-th nearest candidate in a query's own cell bounds its search radius. The query then visits
    every cell within that radius, or all cells if its own has too few candidates.
    """
    defaults = {"weight": F.lit(1).cast("bigint"), "tag": F.lit(0)}
    rows = rows.withColumns(
        {name: value for name, value in defaults.items() if name not in rows.columns}
    )
    input_columns, tree = rows.columns, cells.tree

    def plan_visits(partition: pa.Table) -> pa.Table:
        queries = np.flatnonzero(column(partition, "is_seeker"))
        candidates = np.flatnonzero(column(partition, "is_candidate"))
        query_idx, _, sq_dists = _find_nearest_candidates(
            partition.take(queries), partition.take(candidates), k
        )
        is_kth = _rank_within_query(query_idx) == k - 1
        sq_radii = np.full(len(partition), np.inf)
        sq_radii[queries[query_idx[is_kth]]] = sq_dists[is_kth]
        return to_arrow_table(
            **{name: partition[name] for name in input_columns},
            reach=sq_radii,
            hosts=group_keys_by_row(
                len(partition), candidates, column(partition, "cell")[candidates]
            ),
            visits=list_cells_to_visit(
                tree,
                len(partition),
                queries,
                matrix(partition)[queries],
                sq_radii[queries],
            ),
        )

    def search(guests: pa.Table, visited_cells: Iterable[pa.Table]) -> pa.Table:
        queries = guests.filter(guests["is_seeker"])
        vectors = matrix(queries)
        sq_radii = column(queries, "reach").copy()
        top_k = [np.empty(0, dtype) for dtype in (np.int64, float, np.int64, np.int64)]
        for candidates in visited_cells if len(queries) else ():
            active = np.flatnonzero(
                intersects_bounding_box(vectors, sq_radii, matrix(candidates))
            )
            query_idx, cols, sq_dists = _find_nearest_candidates(
                queries.take(active), candidates, k, sq_radii[active]
            )
            new_matches = (
                active[query_idx],
                sq_dists,
                column(candidates, "id")[cols],
                column(candidates, "weight")[cols],
            )
            query_idx, sq_dists, neighbours, _ = top_k = list(
                map(np.concatenate, zip(top_k, new_matches))
            )
            order = np.lexsort((neighbours, sq_dists, query_idx))
            ranks = _rank_within_query(query_idx[order])
            kth = order[ranks == k - 1]
            sq_radii[query_idx[kth]] = sq_dists[kth]
            top_k = [values[order[ranks < k]] for values in top_k]
        query_idx, sq_dists, neighbours, weights = top_k
        return to_arrow_table(
            id=column(queries, "id")[query_idx],
            tag=column(queries, "tag")[query_idx],
            neighbour=neighbours,
            weight=weights,
            distance=np.sqrt(sq_dists),
        )

    routed = cells.apply(
        rows,
        n_rows,
        plan_visits,
        f"{schema_of(rows)}, reach double, hosts array<bigint>, visits array<bigint>",
    )
    schema = "id bigint, tag int, neighbour bigint, weight bigint, distance double"
    matches = search_cells(
        checkpoint(routed),
        search,
        schema,
        n_rows=n_rows,
        tile_rows=cells.granularity.tile_rows,
    )
    return (
        matches.withColumn("turn", F.row_number().over(_nearest_first_window()))
        .filter(F.col("turn") <= k)
        .drop("turn")
    )


def _rank_within_query(query_idx: np.ndarray) -> np.ndarray:
    """Return each match's zero-based rank within its query. Matches must be sorted by query."""
    return np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)


def _nearest_first_window():
    return Window.partitionBy("id", "tag").orderBy("distance", "neighbour")


def _find_nearest_candidates(
    queries: pa.Table, candidates: pa.Table, k: int, limits: np.ndarray | None = None
) -> Matches:
    if "closed_to" not in candidates.column_names:
        return find_k_nearest(matrix(queries), matrix(candidates), k, limits=limits)
    tags, query_tag_idx = np.unique(column(queries, "tag"), return_inverse=True)
    excluded_by_tag = SparseRows.over(
        tags, *flatten_list_column(candidates, "closed_to")
    ).T

    def mask_excluded(query_slice: slice, sq_dists: np.ndarray) -> None:
        excluded = excluded_by_tag[query_tag_idx[query_slice]]
        sq_dists[excluded.rows, excluded.cols] = np.inf

    return find_k_nearest(
        matrix(queries), matrix(candidates), k, limits=limits, adjust=mask_excluded
    )


def core_distances(
    points: PointSet,
    min_samples: tuple[int, ...],
    granularity: Granularity = Granularity(),
) -> DataFrame:
    """Compute each point's distance to its m-th nearest point, including itself, as ``core_distance_<m>``.

    This is the smallest eps at which it is a DBSCAN core point. The distance is null if there are fewer than m points.
    """
    sites = points.sites
    rows = sites.frame.withColumns(
        {"is_seeker": F.lit(True), "is_candidate": F.lit(True)}
    )
    matches = nearest_neighbours(
        rows,
        sites.count,
        Cells.fit(sites.frame, sites.count, granularity),
        max(min_samples),
    )
    site_distances = (
        matches.withColumn("n_reached", F.sum("weight").over(_nearest_first_window()))
        .groupBy("id", "tag")
        .agg(
            *(
                F.expr(
                    f"min(if(n_reached >= {m}, distance, NULL)) AS core_distance_{m}"
                )
                for m in min_samples
            )
        )
    )
    return sites.spread(site_distances.drop("tag"))
