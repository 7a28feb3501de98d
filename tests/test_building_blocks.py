from collections import Counter
from itertools import combinations, product
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clustermill.errors import InvalidInputError, TooLargeError
from clustermill.execution import (
    collect_bounded,
    run_concurrently,
    lookup_side,
    new_scratch_folder,
    get_shared_folder,
)
from clustermill.kernels.arrays import matrix
from clustermill.operators.components import connected_components
from clustermill.operators.points import PointSet
from clustermill.operators.ranking import add_row_number
from clustermill.operators.tiles import apply_to_tiles
from tests.frames import dense_frame, count_size_estimate_digits, collect_as_pandas


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = new_scratch_folder(spark, "x")
    second = new_scratch_folder(spark, "x")
    assert first != second and first.startswith(get_shared_folder(spark))
    assert get_shared_folder(spark) == spark.conf.get(
        "spark.checkpoint.dir", get_shared_folder(spark)
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_row_limits_are_checked_before_collect_or_broadcast(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(TooLargeError, match="more than 4 rows"):
        collect_bounded(spark.range(5), 4, "rows")
    plans = [
        str(lookup_side(spark.range(5), limit)._jdf.queryExecution().analyzed())
        for limit in (5, 4)
    ]
    assert ["broadcast" in plan for plan in plans] == [True, False]


@pytest.mark.parametrize("limit", [1, 3])
def test_run_concurrently_preserves_order_and_propagates_errors(spark, limit):
    assert run_concurrently(
        spark, *(spark.range(n).count for n in range(5)), limit=limit
    ) == list(range(5))
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0, limit=limit)


def test_add_row_number_handles_skewed_group_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(3000).selectExpr(
        "if(id % 2 = 0, 0, id % 7) AS key", "xxhash64(id) AS value"
    )
    numbered = collect_as_pandas(
        add_row_number(df, ["key"], [F.desc("value")], "number", window_rows=100)
    )
    ordered = numbered.sort_values("value", ascending=False)
    assert (ordered.groupby("key").cumcount() + 1).equals(ordered.number)


@pytest.mark.parametrize("task_edges", [10_000, 60])
def test_connected_components_handles_paths_stars_and_cycles(spark, task_edges):
    chain = np.random.default_rng(0).permutation(400).tolist()
    edges = [(0, a, b) for a, b in zip(chain, chain[1:])] + [
        (1, 900, leaf) for leaf in range(5, 300)
    ]
    edges += [(1, 1, 1), (1, 3, 2), (1, 2, 3)]
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges)), ["graph", "a", "b"]), "graph int, a long, b long"
    )
    result_df = connected_components(edges_df, len(edges), task_edges)
    assert count_size_estimate_digits(result_df) < 20
    expected = [(0, node, 0) for node in range(400)] + [
        (1, node, 5) for node in (*range(5, 300), 900)
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(
        [*expected, (1, 1, 1), (1, 2, 2), (1, 3, 2)]
    )


@pytest.mark.parametrize("tile_rows", [1000, 10])
def test_tiles_cover_each_pair_once_and_have_bounded_size(spark, tile_rows):
    rows = [
        (i, [0] if i < 60 else [i % 3 + 1], [] if i < 60 else [0, 9]) for i in range(90)
    ]

    def list_pairs(tile):
        host_ids = tile.hosts["id"].to_pylist()
        guest_ids = tile.guests["id"].to_pylist()
        pairs = (
            combinations(host_ids, 2) if tile.diagonal else product(host_ids, guest_ids)
        )
        records = [
            [tile.key, *sorted(pair), max(len(host_ids), len(guest_ids))]
            for pair in pairs
        ]
        return pa.table({"met": pa.array(records, pa.list_(pa.int64()))})

    df = spark.createDataFrame(rows, "id long, hosts array<long>, visits array<long>")
    result = collect_as_pandas(
        apply_to_tiles(
            df,
            list_pairs,
            "met array<long>",
            n_rows=90,
            among_hosts=True,
            tile_rows=tile_rows,
        )
    )
    expected = [
        (a[1][0], a[0], b[0])
        for a, b in combinations(rows, 2)
        if a[1][0] in b[1] + b[2]
    ]
    assert Counter(tuple(row[:3]) for row in result.met) == Counter(expected)
    assert max(row[3] for row in result.met) <= 2 * tile_rows


def test_sum_tree_aggregates_across_many_partitions(spark):
    vectors = np.arange(600.0).reshape(200, 3)
    points = PointSet(dense_frame(spark, vectors).repartition(70))
    total, count = points.sum(
        lambda batch: (matrix(batch).sum(axis=0), len(batch)), (3,), ()
    )
    assert total.tolist() == vectors.sum(axis=0).tolist() and count == 200
    with pytest.raises(TooLargeError):
        points.sum(lambda batch: (), (1 << 20, 1 << 20))


def test_dense_points_must_have_equal_dimensions(spark):
    with pytest.raises(InvalidInputError, match="equally long"):
        PointSet(
            spark.createDataFrame(
                [(1, [1.0]), (2, [1.0, 2.0])], "row_id long, x array<double>"
            )
        )
