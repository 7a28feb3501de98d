"""DBSCAN for multiple parameter settings using a single neighbour search.

A point counts as its own neighbour and is a core point if it has at least ``min_samples`` neighbours. Clusters are
the connected components of the core points, numbered from 0 by their lowest core row_id. A non-core point takes
the lowest label among its core neighbours, or is noise if it has none. The result is independent of row order.

Points are deduplicated into weighted *sites*, and the full set of neighbour pairs is never materialised. Each tile
emits neighbour counts, a spanning forest of its known core sites, and the edges of sites still below the core
threshold. This output is linear in the tile's row count, even when all rows are neighbours of each other.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.execution import (
    broadcast_if_small,
    checkpoint,
    checkpoint_and_count,
    create_small_frame,
    union_all,
)
from clustermill.functions.names import NOISE
from clustermill.functions.numbers import unit_vector
from clustermill.kernels.arrays import (
    Rows,
    column,
    to_arrow_table,
    nonzero_indices,
    union_sets,
)
from clustermill.kernels.distances import squared_distance_strips
from clustermill.kernels.sparse import read_block_pair
from clustermill.operators import radius_search
from clustermill.operators.components import connected_components
from clustermill.operators.points import PointSet, Sites, map_batches
from clustermill.operators.radius_search import RADIUS_TOLERANCE, iter_distance_blocks
from clustermill.operators.ranking import add_row_number
from clustermill.operators.spatial import Granularity
from clustermill.operators.tiles import (
    Tile,
    apply_to_cells,
    apply_to_parts,
    apply_to_tiles,
    count_pairs,
)

METRICS = ("euclidean", "cosine")
WITNESSES_PER_NEIGHBOUR = 20
MAX_WITNESSES = 10_000
POOLED_ROWS = 1 << 20
# Sparse cosine runs first probe for a majority cluster when the sites fill more than this many tiles.
PROBE_TILES = 8
# MinHash buckets find only some of a site's neighbours, so most sites must exceed the core threshold by this factor.
PROBE_SURPLUS_FACTOR = 6
PROBE_WITNESSES = 128

_SUMMARY_SCHEMA = "level int, id bigint, other bigint, weight bigint"


class DbscanParams(NamedTuple):
    """Parameters for a single DBSCAN run."""

    eps: float
    min_samples: int


class _Run(NamedTuple):
    number: int
    squared_radius: float
    min_samples: int


def dbscan(
    points: PointSet,
    settings: Sequence[DbscanParams],
    metric: str = "euclidean",
    *,
    approximate: bool = False,
    granularity: Granularity = Granularity(),
) -> DataFrame:
    """Run DBSCAN and return one row (run, row_id, label, is_core) per setting and point.

    ``run`` is the index into ``settings``. The Euclidean metric adds an ``n_neighbours`` column. With the cosine
    metric, a zero vector is at distance 1 from every other point. With ``approximate``, sparse cosine runs may
    miss a few neighbours but never produce false positives.
    """
    if metric not in METRICS:
        raise ValueError(
            f"Unknown metric '{metric}'; choose from {', '.join(METRICS)}."
        )
    if metric == "cosine":
        return _cosine_dbscan(points, settings, approximate, granularity)
    runs = [
        _Run(i, (eps + RADIUS_TOLERANCE) ** 2, min_samples)
        for i, (eps, min_samples) in enumerate(settings)
    ]
    return _cluster_sites(
        points.sites,
        _route_sites(points.sites.frame, points.sites.count, runs, granularity),
        runs,
        granularity,
    )


def summarise_runs(labels: DataFrame, settings: Sequence[DbscanParams]) -> DataFrame:
    """Aggregate :func:`dbscan` output into cluster, core and noise counts and the largest cluster size per setting."""
    sizes = labels.groupBy("run", "label").agg(
        F.count("*").alias("size"), F.count_if("is_core").alias("n_core")
    )
    totals = sizes.groupBy("run").agg(
        F.expr(f"int(count_if(label != {NOISE})) AS n_clusters_found"),
        F.sum("n_core").alias("n_core"),
        F.expr(f"sum(if(label = {NOISE}, size, 0)) AS n_noise"),
        F.expr(f"max(if(label = {NOISE}, 0, size)) AS largest_cluster"),
    )
    settings_rows = [(i, *setting) for i, setting in enumerate(settings)]
    settings_df = create_small_frame(
        labels.sparkSession, settings_rows, "run int, eps double, min_samples int"
    )
    return (
        settings_df.join(broadcast_if_small(totals, len(settings)), "run", "left")
        .fillna(0)
        .drop("run")
    )


def _route_sites(
    sites: DataFrame, n_sites: int, runs: list[_Run], granularity: Granularity
) -> DataFrame:
    max_squared_radius = max(run.squared_radius for run in runs)
    if "x" in sites.columns:
        return radius_search.route_by_cell(
            sites, n_sites, max_squared_radius, granularity
        )
    by_length = radius_search.route_by_length(sites, max_squared_radius)
    if n_sites <= granularity.tile_rows:
        return by_length
    by_columns = radius_search.route_by_unshared_columns(sites, max_squared_radius)
    return min(by_length, by_columns, key=partial(count_pairs, among_hosts=True))


def _cosine_dbscan(
    points: PointSet,
    settings: Sequence[DbscanParams],
    approximate: bool,
    granularity: Granularity,
) -> DataFrame:
    """Run cosine DBSCAN on unit vectors, whose squared Euclidean distance is twice their cosine distance."""
    runs = [
        _Run(i, 2 * (eps + RADIUS_TOLERANCE), min_samples)
        for i, (eps, min_samples) in enumerate(settings)
    ]
    unit_vectors = points.frame.withColumn(
        points.vector[-1], unit_vector(points.vector[-1])
    )
    results = []
    if small_eps_runs := [run for run in runs if run.squared_radius < 2]:
        results.append(
            _cosine_dbscan_small_eps(
                unit_vectors, points.vector, small_eps_runs, approximate, granularity
            )
        )
    if large_eps_runs := [run for run in runs if run.squared_radius >= 2]:
        results.append(
            _cosine_dbscan_large_eps(
                unit_vectors, points.vector, large_eps_runs, granularity
            )
        )
    return union_all(results).drop("n_neighbours")


def _cosine_dbscan_small_eps(
    unit_vectors: DataFrame,
    vector_cols: list[str],
    runs: list[_Run],
    approximate: bool,
    granularity: Granularity,
) -> DataFrame:
    """Run cosine DBSCAN for eps < 1.

    Zero vectors are not neighbours of any other point, so they are excluded from deduplication and the search.
    """
    is_nonzero = F.exists(vector_cols[-1], lambda value: value != 0)
    sites = Sites(
        unit_vectors.withColumn(
            "apart", F.when(is_nonzero, 0).otherwise(F.col("row_id"))
        ),
        [*vector_cols, "apart"],
    )
    nonzero_sites = sites.frame.filter(is_nonzero).drop("apart")
    if "x" in vector_cols:
        routed = _route_sites(nonzero_sites, sites.count, runs, granularity)
    elif approximate:
        routed = radius_search.route_by_minhash(nonzero_sites, sites.count)
    else:
        return _label_points(
            sites,
            _search_rare_columns(nonzero_sites, sites.count, runs, granularity),
            runs,
        )
    return _cluster_sites(sites, routed, runs, granularity)


def _search_rare_columns(
    sites: DataFrame, n_sites: int, runs: list[_Run], granularity: Granularity
) -> DataFrame:
    """Search sparse unit vectors and return neighbour summaries that yield exact labels.

    Neighbour counts are exact up to the highest ``min_samples``.

    At a large radius, most sites are core members of a single cluster. Proven members are marked ``settled``, and
    comparisons between them are skipped because they cannot change a label. They are routed only as guests, so
    the remaining sites are still compared with all their neighbours.
    """
    radii, core_threshold = _get_search_thresholds(runs)
    is_large = n_sites > PROBE_TILES * granularity.tile_rows
    should_probe = (
        is_large
        and _estimate_median_neighbours(sites, radii[-1])
        >= PROBE_SURPLUS_FACTOR * core_threshold
    )
    settled_by_level = (
        _find_proven_core_sites(sites, n_sites, radii, core_threshold)
        if should_probe
        else {}
    )

    def search_levels(routed: DataFrame, levels: list[int]) -> DataFrame:
        summary = _search_neighbours(
            routed,
            n_sites,
            [radii[level] for level in levels],
            core_threshold,
            granularity,
        )
        return summary.withColumn("level", F.lit(levels)[F.col("level")])

    summaries = list(settled_by_level.values())
    if remaining_levels := [
        level for level in range(len(radii)) if level not in settled_by_level
    ]:
        summaries.append(
            search_levels(
                radius_search.route_by_rare_columns(
                    sites, 1 - radii[remaining_levels[-1]] / 2
                ),
                remaining_levels,
            )
        )
    for level, members in settled_by_level.items():
        settled_flags = broadcast_if_small(
            members.selectExpr("id", "true AS settled"), n_sites
        )
        flagged_sites = sites.join(settled_flags, "id", "left").fillna(
            {"settled": False}
        )
        routed = radius_search.route_by_rare_columns(
            flagged_sites, 1 - radii[level] / 2
        )
        routing_cols = {
            "hosts": F.expr("if(settled, array(), hosts)"),
            "visits": F.expr("if(settled, hosts, array())"),
        }
        summaries.append(search_levels(routed.withColumns(routing_cols), [level]))
    return union_all(summaries)


def _estimate_median_neighbours(sites: DataFrame, squared_radius: float) -> float:
    """Estimate the median number of neighbouring sites from a sample. Used only to choose between exact searches."""
    sample = sites.orderBy(F.xxhash64("id")).limit(PROBE_WITNESSES).toArrow()

    def count_batch_neighbours(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        distances = squared_distance_strips(*read_block_pair(batch, sample))
        counts = sum(
            (sq_dists <= squared_radius).sum(axis=0) for _, sq_dists in distances
        )
        yield to_arrow_table(witness=np.arange(len(sample)), n=counts)

    totals = (
        map_batches(sites, count_batch_neighbours, "witness bigint, n bigint")
        .groupBy("witness")
        .agg(F.sum("n").alias("n"))
    )
    return totals.agg(F.median("n")).first()[0] or 0


def _find_proven_core_sites(
    sites: DataFrame, n_sites: int, radii: list[float], enough: int
) -> dict[int, DataFrame]:
    """Find the levels where most sites form one connected core component, and return a summary row per member.

    Only neighbours within small MinHash buckets are used, so the cost is linear in the number of sites.
    """

    def summarise_bucket(bucket: pa.Table) -> pa.Table:
        return _summarise_tile(
            Tile(bucket["key"][0].as_py(), bucket, bucket), radii, enough
        )

    bucketed = checkpoint(radius_search.route_by_minhash(sites, n_sites)).withColumn(
        "key", F.explode("hosts")
    )
    size_kwargs = {
        "n_rows": n_sites * radius_search.MINHASH_BANDS,
        "tile_rows": 2 * radius_search.MINHASH_BUCKET_ROWS,
    }
    summaries = checkpoint(
        apply_to_parts(
            bucketed.drop("hosts"),
            "key",
            summarise_bucket,
            _SUMMARY_SCHEMA,
            **size_kwargs,
        )
    )
    cores = checkpoint(
        _count_neighbours(sites, summaries, len(radii))
        .filter(F.col("n_neighbours") >= enough)
        .select("level", "id")
    )
    settled_by_level = {}
    for level, _ in (
        cores.groupBy("level").count().filter(F.col("count") > n_sites / 2).collect()
    ):
        core_ids = broadcast_if_small(
            cores.filter(F.col("level") == level).select("id"), n_sites
        )
        core_pairs = (
            summaries.filter(f"level = {level} AND id != other")
            .join(core_ids, "id")
            .join(core_ids.toDF("other"), "other")
        )
        edges_and_count = checkpoint_and_count(
            core_pairs.selectExpr("level AS graph", "id AS a", "other AS b")
        )
        roots = checkpoint(connected_components(*edges_and_count))
        for root, _ in (
            roots.groupBy("root").count().filter(F.col("count") > n_sites / 2).collect()
        ):
            members = roots.filter(F.col("root") == root)
            settled_by_level[level] = members.selectExpr(
                "graph AS level", "id", "root AS other", f"{enough}L AS weight"
            )
    return settled_by_level


def _cosine_dbscan_large_eps(
    unit_vectors: DataFrame,
    vector_cols: list[str],
    runs: list[_Run],
    granularity: Granularity,
) -> DataFrame:
    """Run cosine DBSCAN for eps >= 1, where points with no shared column are neighbours and no pair can be pruned.

    The result is almost always a single cluster, which a small sample of witness points can confirm in one pass.
    Only runs that fail this check fall back to a full search.
    """
    n_witnesses = min(
        WITNESSES_PER_NEIGHBOUR * max(run.min_samples for run in runs), MAX_WITNESSES
    )
    min_neighbours = _min_witness_neighbours(
        unit_vectors, n_witnesses, min(run.squared_radius for run in runs)
    )
    results = []
    if single_cluster_runs := [
        run.number for run in runs if run.min_samples <= min_neighbours
    ]:
        single_cluster_df = unit_vectors.select(
            F.explode(F.lit(single_cluster_runs)).alias("run"), "row_id"
        )
        results.append(
            single_cluster_df.withColumns({"label": F.lit(0), "is_core": F.lit(True)})
        )
    if remaining_runs := [run for run in runs if run.min_samples > min_neighbours]:
        sites = Sites(unit_vectors, vector_cols)
        results.append(
            _cluster_sites(
                sites,
                _route_sites(sites.frame, sites.count, remaining_runs, granularity),
                remaining_runs,
                granularity,
            )
        )
    return union_all(results)


def _min_witness_neighbours(
    points: DataFrame, n_witnesses: int, squared_radius: float
) -> int:
    """Return the minimum number of sampled witnesses that neighbour a point, or 0 if the witnesses are disconnected."""
    witnesses = points.orderBy(F.xxhash64("row_id")).limit(n_witnesses).toArrow()

    def iter_witness_adjacency(rows: Rows) -> Iterator[tuple[slice, np.ndarray]]:
        distances = squared_distance_strips(*read_block_pair(rows, witnesses))
        return ((strip, sq_dists <= squared_radius) for strip, sq_dists in distances)

    def compute_batch_min(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        yield to_arrow_table(
            n=np.array(
                [
                    adjacency.sum(axis=1).min()
                    for _, adjacency in iter_witness_adjacency(batch)
                ]
            )
        )

    if not len(witnesses):
        return 0
    roots = np.arange(len(witnesses))
    for strip, adjacency in iter_witness_adjacency(witnesses):
        rows, cols = nonzero_indices(adjacency)
        roots = union_sets(roots, rows + strip.start, cols)
    return (
        0
        if roots.any()
        else map_batches(points, compute_batch_min, "n bigint")
        .agg(F.min("n"))
        .first()[0]
    )


def _cluster_sites(
    sites: Sites, routed: DataFrame, runs: list[_Run], granularity: Granularity
) -> DataFrame:
    """Search the ``routed`` sites once and label every point in every run."""
    return _label_points(
        sites,
        _search_neighbours(
            routed, sites.count, *_get_search_thresholds(runs), granularity
        ),
        runs,
    )


def _get_search_thresholds(runs: list[_Run]) -> tuple[list[float], int]:
    """Return the sorted distinct squared radii, indexed by ``level``, and the highest ``min_samples``."""
    return sorted({run.squared_radius for run in runs}), max(
        run.min_samples for run in runs
    )


def _search_neighbours(
    routed: DataFrame,
    n_sites: int,
    radii: list[float],
    enough: int,
    granularity: Granularity,
) -> DataFrame:
    search = (
        partial(apply_to_cells, pool=partial(_merge_summaries, enough=enough))
        if "x" in routed.columns
        else apply_to_tiles
    )
    summarise = partial(_summarise_tile, radii=radii, enough=enough)
    return search(
        routed,
        summarise,
        _SUMMARY_SCHEMA,
        n_rows=n_sites,
        among_hosts=True,
        tile_rows=granularity.tile_rows,
    )


def _count_neighbours(
    sites: DataFrame, summaries: DataFrame, n_levels: int
) -> DataFrame:
    self_counts = sites.selectExpr(
        f"explode(sequence(0, {n_levels - 1})) AS level", "id", "weight"
    )
    return (
        self_counts.union(
            summaries.filter("weight > 0").select("level", "id", "weight")
        )
        .groupBy("level", "id")
        .agg(F.sum("weight").alias("n_neighbours"))
    )


def _label_points(sites: Sites, summaries: DataFrame, runs: list[_Run]) -> DataFrame:
    radii, _ = _get_search_thresholds(runs)
    summaries = checkpoint(summaries)
    neighbour_counts = checkpoint(_count_neighbours(sites.frame, summaries, len(radii)))
    runs_expr = _explode_runs_expr(runs, radii)
    core_flags = neighbour_counts.selectExpr(
        "id", "n_neighbours", runs_expr
    ).selectExpr("run", "id", "n_neighbours >= min_samples AS is_core", "n_neighbours")
    edges = _get_core_edges(
        summaries,
        broadcast_if_small(neighbour_counts, sites.count * len(radii)),
        runs_expr,
    )
    labels = _label_sites(
        core_flags.filter("is_core"), *checkpoint_and_count(edges), sites.count
    )
    labelled_sites = core_flags.join(
        broadcast_if_small(labels, sites.count * len(runs)), ["run", "id"], "left"
    )
    return sites.spread(labelled_sites.fillna(NOISE, "label")).select(
        "run", "row_id", "label", "is_core", "n_neighbours"
    )


def _explode_runs_expr(runs: list[_Run], radii: list[float]) -> str:
    """Build a SQL expression that explodes a row into one row per (run, min_samples) at its ``level``."""
    run_structs = (
        [f"({r.number}, {r.min_samples})" for r in runs if r.squared_radius == radius]
        for radius in radii
    )
    level_arrays = ", ".join(f"array({', '.join(structs)})" for structs in run_structs)
    return f"inline(array({level_arrays})[level]) AS (run, min_samples)"


def _get_core_edges(
    summaries: DataFrame, neighbour_counts: DataFrame, runs_expr: str
) -> DataFrame:
    """Return (run, core, reached, both_core) for edges with at least one core endpoint."""
    return (
        summaries.filter("id != other")
        .join(neighbour_counts, ["level", "id"])
        .join(neighbour_counts.toDF("level", "other", "n_other"), ["level", "other"])
        .selectExpr("id", "other", "n_neighbours", "n_other", runs_expr)
        .filter("greatest(n_neighbours, n_other) >= min_samples")
        .selectExpr(
            "run",
            "if(n_neighbours >= min_samples, id, other) AS core",
            "if(n_neighbours >= min_samples, other, id) AS reached",
            "least(n_neighbours, n_other) >= min_samples AS both_core",
        )
    )


def _label_sites(
    cores: DataFrame, edges: DataFrame, n_edges: int, n_sites: int
) -> DataFrame:
    """Return (run, id, label) for every core and border site."""
    core_edges = edges.filter("both_core").selectExpr(
        "run AS graph", "core AS a", "reached AS b"
    )
    components = connected_components(
        core_edges.union(cores.select("run", "id", "id")), n_edges + n_sites
    )
    roots, n_cores, n_clusters = checkpoint_and_count(
        components.withColumnRenamed("graph", "run"),
        F.count("*"),
        F.expr("count_if(id = root)"),
    )
    borders = (
        edges.filter("NOT both_core")
        .join(
            broadcast_if_small(roots.withColumnRenamed("id", "core"), n_cores),
            ["run", "core"],
        )
        .groupBy("run", "reached")
        .agg(F.min("root"))
    )
    cluster_numbers = add_row_number(
        roots.filter("id = root").drop("id"),
        ["run"],
        ["root"],
        "number",
        at_most=n_clusters,
    )
    labelled = roots.union(borders).join(
        broadcast_if_small(cluster_numbers, n_clusters), ["run", "root"]
    )
    return labelled.selectExpr("run", "id", "int(number - 1) AS label")


def _summarise_tile(tile: Tile, radii: list[float], enough: int) -> pa.Table:
    """Summarise a tile's neighbour counts and edges as rows (level, id, other, weight).

    Each row adds ``weight`` to the neighbour count of site ``id`` at that level and, if ``other`` differs from
    ``id``, records an edge between them. A site with at least ``enough`` neighbours is core in every run. Guests
    marked ``settled`` are already known to be core and connected, so the first one represents them all.
    """
    sides = [tile.hosts] if tile.diagonal else [tile.hosts, tile.guests]
    ids, weights = (
        np.concatenate([column(side, name) for side in sides])
        for name in ("id", "weight")
    )
    weights = weights.astype(float)
    guest_offset = len(ids) - len(tile.guests)
    counts = np.zeros((len(radii), len(ids)))
    roots = np.tile(np.arange(len(ids)), (len(radii), 1))
    is_settled = (
        column(tile.guests, "settled") if "settled" in tile.guests.column_names else []
    )
    settled_indices = guest_offset + np.flatnonzero(is_settled)
    counts[:, settled_indices], roots[:, settled_indices] = enough, settled_indices[:1]
    pending_edges = []

    for rows, cols, sq_dists in iter_distance_blocks(tile, radii[-1]):
        rows = rows + guest_offset
        for level, squared_radius in enumerate(radii):
            adjacency = sq_dists <= squared_radius
            if not adjacency.any():
                continue
            counts[level, rows] += _weighted_counts(adjacency, weights[cols])
            counts[level, cols] += _weighted_counts(adjacency.T, weights[rows])
            is_known_core = counts[level] + weights >= enough
            roots[level], src, dst = _union_core_sites(
                roots[level], rows, cols, adjacency, is_known_core
            )
            pending_edges.append(
                np.stack(
                    (np.full(len(src), level), src, dst, np.zeros(len(src), np.int64))
                )
            )

    counts[:, settled_indices[1:]] = 0
    levels, nodes = nonzero_indices(counts > 0)
    node_summaries = np.stack(
        (levels, nodes, roots[levels, nodes], counts[levels, nodes].astype(np.int64))
    )
    levels, src, dst, neighbour_counts = np.concatenate(
        [node_summaries, *pending_edges], axis=1
    )
    return to_arrow_table(
        level=levels.astype(np.int32),
        id=ids[src],
        other=ids[dst],
        weight=neighbour_counts,
    )


def _merge_summaries(summaries: Iterator[pa.Table], enough: int) -> list[pa.Table]:
    """Merge tile summaries so that a site with neighbours in multiple tiles is reported only once."""
    merged, buffer, n_buffered = [], [], 0
    for summary in summaries:
        buffer.append(summary)
        if (n_buffered := n_buffered + len(summary)) > max(
            POOLED_ROWS, sum(map(len, merged))
        ):
            merged = list(_compact_summaries(pa.concat_tables(merged + buffer), enough))
            buffer = []
            n_buffered = 0
    return (
        list(_compact_summaries(pa.concat_tables(merged + buffer), enough))
        if buffer
        else merged
    )


def _compact_summaries(summaries: pa.Table, enough: int) -> Iterator[pa.Table]:
    """Sum the neighbour counts per site and replace the edges between known core sites with a spanning forest."""
    for level in np.unique(column(summaries, "level")):
        rows = summaries.filter(column(summaries, "level") == level)
        ids, endpoints = np.unique(
            np.stack((column(rows, "id"), column(rows, "other"))), return_inverse=True
        )
        src, dst = endpoints.reshape(2, -1)
        counts = np.bincount(src, column(rows, "weight"), len(ids)).astype(np.int64)
        both_core = np.minimum(counts[src], counts[dst]) + 1 >= enough
        roots = union_sets(np.arange(len(ids)), src[both_core], dst[both_core])
        src, dst = np.divmod(
            np.unique((roots[src] * len(ids) + roots[dst])[roots[src] != roots[dst]]),
            len(ids),
        )
        yield to_arrow_table(
            level=np.full(len(ids) + len(src), level),
            id=np.append(ids, ids[src]),
            other=ids[np.append(roots, dst)],
            weight=np.pad(counts, (0, len(src))),
        )


def _weighted_counts(adjacency: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum the neighbour weights per row. Nearly all weights are 1, so only the larger ones need a multiplication."""
    has_duplicates = weights > 1
    return adjacency.view(np.uint8).sum(axis=1, dtype=np.int32) + adjacency[
        :, has_duplicates
    ] @ (weights[has_duplicates] - 1)


def _union_core_sites(
    roots: np.ndarray,
    rows: np.ndarray,
    cols: np.ndarray,
    adjacency: np.ndarray,
    is_known_core: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Union neighbouring sites that are known to be core. Return the updated roots and the unresolved edges."""
    # One edge per row and per column connects most of a dense strip, leaving few pairs to enumerate.
    core_adjacency = adjacency & is_known_core[cols]
    core_adjacency[~is_known_core[rows]] = False
    connected_rows = np.flatnonzero(core_adjacency.any(axis=1))
    if len(connected_rows):
        pivot = connected_rows[0]
        roots = union_sets(
            roots,
            rows[connected_rows],
            cols[core_adjacency.argmax(axis=1)[connected_rows]],
        )
        roots = union_sets(
            roots,
            np.full(np.count_nonzero(core_adjacency[pivot]), rows[pivot]),
            cols[core_adjacency[pivot]],
        )
    i, j = nonzero_indices(
        adjacency & (roots[rows, None].astype(np.int32) != roots[cols].astype(np.int32))
    )
    src, dst = rows[i], cols[j]
    both_core = is_known_core[src] & is_known_core[dst]
    return (
        union_sets(roots, src[both_core], dst[both_core]),
        src[~both_core],
        dst[~both_core],
    )
