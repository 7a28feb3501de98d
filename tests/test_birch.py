import numpy as np
from pyspark import SparkContext

from clustermill.clustering.birch import to_singleton_subclusters, condense, fit_birch
from clustermill.operators.spatial import Granularity
from clustermill.queries import clustering
from tests import brute_force
from tests.frames import (
    FINE_GRANULARITY,
    make_clustered_vectors,
    collect_as_pandas,
    make_point_set,
)


def assert_valid_birch_labels(vectors, actual):
    sequential_count = brute_force.count_birch_subclusters(vectors)
    assert (actual.groupby("row_id").subcluster.nunique() == 1).all()
    centroids, assignments = brute_force.cluster_means(
        vectors, actual.groupby("row_id").subcluster.first().to_numpy()
    )
    assert (
        np.bincount(
            assignments, np.square(vectors - centroids[assignments]).sum(axis=1)
        )
        / np.bincount(assignments)
    ).max() <= 0.25 + 1e-9
    assert len(centroids) <= 1.5 * sequential_count

    merges = brute_force.ward(centroids)
    distances = brute_force.distances(vectors, centroids)
    is_nearest = distances <= distances.min(axis=1, keepdims=True) + 1e-9
    for k, rows in actual.groupby("n_clusters"):
        assert (
            (
                is_nearest
                & (
                    rows.label.to_numpy()[:, None]
                    == brute_force.cut_dendrogram(merges, k)
                )
            )
            .any(axis=1)
            .all()
        )


def test_query_returns_valid_birch_labels(spark, odd_folder):
    actual = collect_as_pandas(clustering.birch_labels(spark, odd_folder), "row_id")
    assert set(actual.n_clusters) == {2, 3, 5, 7}
    assert_valid_birch_labels(brute_force.load_dense(odd_folder, "svd_20")[1], actual)


def test_many_cells_and_a_model_too_large_to_broadcast(spark):
    vectors = make_clustered_vectors(500, 3)
    vectors[5] = 1e12
    points = make_point_set(spark, vectors)
    granularity = Granularity(cell_rows=100, tile_rows=50)
    model, assignments = fit_birch(points, [4], granularity=granularity)
    assert model.count > granularity.tile_rows
    assert_valid_birch_labels(
        vectors,
        collect_as_pandas(
            model.predict(points, granularity).join(assignments, "row_id"), "row_id"
        ),
    )


def test_dense_cluster_yields_one_subcluster_regardless_of_partitioning(spark):
    points = make_point_set(spark, np.random.default_rng(0).normal(0, 0.05, (600, 4)))
    model, _ = fit_birch(points, [3], granularity=FINE_GRANULARITY)
    assert model.count == 1
    assert collect_as_pandas(model.predict(points)).label.tolist() == [0] * 600


def test_subclusters_do_not_depend_on_the_number_of_cores(spark, monkeypatch):
    points = make_point_set(spark, np.random.default_rng(0).normal(size=(9_000, 5)))
    results = []
    for n_cores in (4, 32):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        results.append(
            sorted(
                condense(
                    to_singleton_subclusters(points.frame), points.count
                ).subclusters.collect()
            )
        )
    assert results[0] == results[1]
