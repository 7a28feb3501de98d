"""Connected components of several graphs at once."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.execution import (
    checkpoint,
    checkpoint_and_count,
    lookup_side,
    scratch_table,
)
from clustermill.kernels.arrays import column, to_arrow_table, union_sets

TASK_EDGES = 1_000_000


def connected_components(
    edges: DataFrame, n_edges: int, max_task_edges: int = TASK_EDGES
) -> DataFrame:
    """Return (graph, id, root) for each node, where the root is the lowest id in the node's component.

    ``edges`` has columns (graph, a, b) and at most ``n_edges`` rows.

    Graphs shrink by randomised contraction (Bögeholz, Brand and Todor, 2020), which takes a logarithmic number
    of steps even on long chains and uses only aggregations and joins, so a high-degree node's edges are never
    collected in one task. Once every graph has at most ``max_task_edges`` edges, each is finished with union-find.
    """
    if _graphs_fit_in_tasks(edges, n_edges, max_task_edges):
        return _union_find(edges)

    leaders_by_step = []
    while not leaders_by_step or not _graphs_fit_in_tasks(
        edges, n_edges, max_task_edges
    ):
        leaders_by_step.append(
            checkpoint(_find_leaders(edges, seed=len(leaders_by_step)))
        )
        edges, n_edges = checkpoint_and_count(
            _contract_edges(edges, leaders_by_step[-1]), save=scratch_table
        )
    components = checkpoint(_union_find(edges))
    for leaders in reversed(leaders_by_step):
        joined = leaders.join(
            components.withColumnRenamed("id", "leader"), ["graph", "leader"], "left"
        )
        components = scratch_table(
            joined.selectExpr("graph", "id", "coalesce(root, leader) AS root")
        )
    min_ids = lookup_side(
        components.groupBy("graph", "root").agg(F.min("id").alias("lowest"))
    )
    return components.join(min_ids, ["graph", "root"]).selectExpr(
        "graph", "id", "lowest AS root"
    )


def _graphs_fit_in_tasks(edges: DataFrame, n_edges: int, max_task_edges: int) -> bool:
    return (
        n_edges <= max_task_edges
        or edges.groupBy("graph")
        .count()
        .filter(F.col("count") > max_task_edges)
        .isEmpty()
    )


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's leader: the node with the lowest hash among itself and its neighbours."""
    min_endpoint = f"least(struct(xxhash64({seed}, a) AS draw, a AS id), struct(xxhash64({seed}, b) AS draw, b AS id))"
    endpoints = edges.selectExpr(
        "graph", f"{min_endpoint} AS first", "explode(array(a, b)) AS id"
    )
    return endpoints.groupBy("graph", "id").agg(
        F.expr("min_by(first.id, first.draw) AS leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(
            leaders.withColumnRenamed("id", endpoint), ["graph", endpoint]
        )
        edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
    return (
        edges.filter("a != b")
        .selectExpr("graph", "least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _union_find(edges: DataFrame) -> DataFrame:
    def find_roots(rows: pa.Table) -> pa.Table:
        ids, endpoints = np.unique(
            np.stack((column(rows, "a"), column(rows, "b"))), return_inverse=True
        )
        roots = union_sets(np.arange(len(ids)), *endpoints.reshape(2, -1))
        return to_arrow_table(
            graph=pa.repeat(rows["graph"][0], len(ids)), id=ids, root=ids[roots]
        )

    return (
        edges.select("graph", "a", "b")
        .groupBy("graph")
        .applyInArrow(find_roots, "graph int, id bigint, root bigint")
    )
