from collections import Counter

import numpy as np
import pytest

from clustermill.clustering import ward
from clustermill.clustering.quantised_ward import quantised_ward
from clustermill.clustering.ward import cut_tree, build_ward_tree
from clustermill.operators.spatial import Granularity
from clustermill.queries import clustering
from tests import brute_force
from tests.frames import (
    make_clustered_vectors,
    count_size_estimate_digits,
    collect_as_pandas,
    make_point_set,
    make_ids_with_gaps,
)

LATTICE = np.random.default_rng(0).permutation(
    np.indices((13, 12)).reshape(2, -1).T / 2
)


def assert_same_tree(tree, ids, merges):
    actual = collect_as_pandas(tree, "right_id")
    expected = sorted(merges)
    assert actual.iloc[:, :4].to_numpy().tolist() == [
        [ids[right], ids[left], m, n] for right, left, m, n, _ in expected
    ]
    np.testing.assert_allclose(
        actual.height, [merge[4] for merge in expected], atol=1e-9
    )


def collect_labels_by_n_clusters(labels) -> dict[int, np.ndarray]:
    return {
        k: rows.label.to_numpy()
        for k, rows in collect_as_pandas(labels, "row_id").groupby("n_clusters")
    }


@pytest.mark.parametrize(
    "vectors", [make_clustered_vectors(330, 5), LATTICE], ids=["copies", "ties"]
)
def test_distributed_tree_matches_brute_force_ward(spark, vectors):
    points = make_point_set(spark, vectors)
    merges = brute_force.ward(vectors)
    tree = build_ward_tree(points, Granularity(cell_rows=40, tile_rows=32))
    assert_same_tree(tree, make_ids_with_gaps(len(vectors)), merges)
    assert count_size_estimate_digits(tree) < 20
    k_values = (1, 2, 7, 100, len(vectors) - 3)
    actual = collect_labels_by_n_clusters(
        cut_tree(tree, points.frame, points.count, k_values)
    )
    assert [actual[k].tolist() for k in k_values] == [
        brute_force.cut_dendrogram(merges, k).tolist() for k in k_values
    ]


def test_merge_pass_materialises_vectors_once(spark, monkeypatch):
    calls = Counter()

    def count_calls(name):
        original_func = getattr(ward, name)
        monkeypatch.setattr(
            ward, name, lambda *args: calls.update([name]) or original_func(*args)
        )

    for name in ("checkpoint", "scratch_table", "_merge_pass"):
        count_calls(name)
    clusters = make_point_set(spark, LATTICE).frame.selectExpr(
        "row_id AS id", "1L AS size", "x AS total"
    )
    tree = ward.merge_clusters(
        clusters, len(LATTICE), Granularity(cell_rows=40, tile_rows=70)
    )
    assert_same_tree(tree, make_ids_with_gaps(len(LATTICE)), brute_force.ward(LATTICE))
    assert (
        calls["checkpoint"] == 1 and calls["scratch_table"] == calls["_merge_pass"] > 1
    )


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [([[1]], [0]), ([[1], [1]], [0, 1]), ([[1]] * 4, [0, 0, 1, 2])],
)
def test_cut_tree_splits_by_id_with_few_or_duplicate_points(spark, vectors, expected):
    points = make_point_set(spark, vectors)
    assert (
        collect_labels_by_n_clusters(
            cut_tree(build_ward_tree(points), points.frame, points.count, [3])
        )[3].tolist()
        == expected
    )


def test_queries_match_brute_force_ward(spark, odd_folder):
    ids, vectors = brute_force.load_dense(odd_folder, "svd_20")
    merges = brute_force.ward(vectors)
    assert_same_tree(clustering.ward_merge_tree(spark, odd_folder), ids, merges)
    actual = collect_labels_by_n_clusters(clustering.ward_labels(spark, odd_folder))
    assert {k: v.tolist() for k, v in actual.items()} == {
        k: brute_force.cut_dendrogram(merges, k).tolist() for k in (2, 3, 5, 7)
    }


def test_approximate_clusters_are_nested_and_close_to_exact(spark, odd_folder):
    _, vectors = brute_force.load_dense(odd_folder, "svd_100")
    merges = brute_force.ward(vectors)
    actual = collect_labels_by_n_clusters(
        clustering.ward_approximate(spark, odd_folder)
    )
    for coarse_k, k in [(2, 2), (2, 3), (3, 5), (5, 7)]:
        assert (
            set(actual[k]) == set(range(k))
            and len(set(zip(actual[k], actual[coarse_k]))) == k
        )
        exact_between_ss = brute_force.between_ss(
            vectors, brute_force.cut_dendrogram(merges, k)
        )
        assert brute_force.between_ss(vectors, actual[k]) >= 0.9 * exact_between_ss


def test_quantised_ward_isolates_single_outlier_among_duplicates(spark):
    vectors = np.zeros((500, 2))
    vectors[17], vectors[300] = 1000, 1
    actual = collect_labels_by_n_clusters(
        quantised_ward(make_point_set(spark, vectors), [2, 3, 5], n_pivots=4)
    )
    assert [sorted(np.bincount(labels)) for labels in actual.values()] == [
        [1, 499],
        [1, 1, 498],
        [1, 1, 498],
    ]


def test_merge_pass_shuffles_clusters_per_region_not_per_cell(spark, tiled_rows):
    vectors = np.random.default_rng(0).normal(size=(500, 20))
    granularity = Granularity(cell_rows=16, tile_rows=32)
    clusters = make_point_set(spark, vectors).frame.selectExpr(
        "row_id AS id", "1L AS size", "x AS total"
    )
    unmerged = clusters.selectExpr(
        "*", "bigint(NULL) AS into", "bigint(NULL) AS into_size", "double(NULL) AS cost"
    )
    routed = ward.checkpoint(
        ward._route_clusters(unmerged, clusters, 500, 1.0, 1, granularity, seed=0)
    )
    merged = collect_as_pandas(
        ward._merge_pass(routed, 500, granularity).where("into IS NOT NULL")
    )
    expected = {
        tuple(make_ids_with_gaps(500)[[right, left]])
        for right, left, *_ in brute_force.ward(vectors)
    }
    assert len(merged) > 50 and set(zip(merged.id, merged.into)) <= expected
    assert sum(tiled_rows) < 10 * 500


def test_clusters_overlapping_all_cells_are_shuffled_once_per_search(
    spark, tiled_rows, monkeypatch
):
    cluster_counts, merge_pass = [], ward._merge_pass
    monkeypatch.setattr(
        ward,
        "_merge_pass",
        lambda *args: cluster_counts.append(args[1]) or merge_pass(*args),
    )
    vectors = np.random.default_rng(0).integers(2, size=(200, 20)).astype(float)
    tree = build_ward_tree(
        make_point_set(spark, vectors), Granularity(cell_rows=16, tile_rows=110)
    )
    assert_same_tree(tree, make_ids_with_gaps(200), brute_force.ward(vectors))
    assert tiled_rows == cluster_counts and len(cluster_counts) > 1


def test_imbalanced_clusters_are_fully_merged_in_one_pass(spark, monkeypatch):
    cluster_counts, merge_pass = [], ward._merge_pass
    monkeypatch.setattr(
        ward,
        "_merge_pass",
        lambda *args: cluster_counts.append(args[1]) or merge_pass(*args),
    )
    rng = np.random.default_rng(0)
    vectors = np.repeat(
        rng.normal(0, 1, (4, 200)), (130, 60, 110, 100), axis=0
    ) + rng.normal(size=(400, 200))
    tree = build_ward_tree(
        make_point_set(spark, vectors), Granularity(cell_rows=100, tile_rows=130)
    )
    assert_same_tree(tree, make_ids_with_gaps(400), brute_force.ward(vectors))
    assert cluster_counts == [400]
