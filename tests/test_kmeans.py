import numpy as np
import pytest

from clustermill.clustering.algorithms import Run
from clustermill.clustering.centre_table import CentreTable
from clustermill.clustering.kmeans import assign, fit_kmeans
from clustermill.clustering.models import predict_with_saved, save_models
from clustermill.operators.points import PointSet
from clustermill.queries import clustering, matrix
from tests import brute_force
from tests.frames import (
    make_clustered_vectors,
    dense_frame,
    make_sparse_vectors,
    collect_as_pandas,
    make_point_set,
)


def fit_predict_labels(points, k, **options):
    return collect_as_pandas(
        assign(points.frame, fit_kmeans(points, [k], **options)), "row_id"
    ).label.to_numpy()


def test_dense_query_quality_is_close_to_best_of_ten_runs(spark, odd_folder):
    ids, vectors = brute_force.load_dense(odd_folder, "svd_100")
    result = collect_as_pandas(clustering.kmeans_dense(spark, odd_folder), "row_id")
    assert result.row_id.tolist() == ids.tolist()
    assert brute_force.stable_label_fraction(vectors, result.label) >= 0.98
    assert brute_force.between_ss(
        vectors, result.label
    ) >= 0.95 * brute_force.best_between_ss(vectors, 7)


def test_sparse_query_quality_is_close_to_best_of_ten_runs(spark, odd_folder):
    vectors = brute_force.load_sparse(odd_folder).to_numpy()
    labels = collect_as_pandas(
        clustering.kmeans_sparse(spark, odd_folder), "row_id"
    ).label
    assert brute_force.stable_label_fraction(vectors, labels) >= 0.98
    assert brute_force.between_ss(
        vectors, labels
    ) >= 0.75 * brute_force.best_between_ss(vectors, 7)


def test_full_matrix_is_reduced_and_clustered(spark, odd_folder):
    scaled = brute_force.load_scaled(odd_folder).to_numpy()
    vectors = scaled @ np.linalg.eigh(scaled.T @ scaled)[1][:, -20:]
    result = collect_as_pandas(
        matrix.reduce_and_cluster_matrix(spark, odd_folder), "row_id"
    )
    assert brute_force.between_ss(
        vectors, result.label
    ) >= 0.85 * brute_force.best_between_ss(vectors, 7)
    with_targets = result.dropna(subset="y")
    np.testing.assert_allclose(
        result.ari, brute_force.agreement_scores(with_targets.label, with_targets.y)[0]
    )


def test_warm_start_matches_lloyds_algorithm(spark, odd_folder):
    _, vectors = brute_force.load_dense(odd_folder, "svd_20")
    result = collect_as_pandas(clustering.kmeans_warm_start(spark, odd_folder), "label")
    assert len(result) == 17
    for k, rows in result.groupby("n_clusters"):
        centres, labels = brute_force.lloyd(
            vectors, brute_force.load_centres(odd_folder, "svd_20", k), 20
        )
        np.testing.assert_allclose(np.stack(rows.centre), centres, atol=1e-9)
        np.testing.assert_allclose(
            rows.cost,
            np.bincount(labels, np.square(vectors - centres[labels]).sum(axis=1), k),
        )
        assert rows.n_points.tolist() == np.bincount(labels, minlength=k).tolist()


def test_choose_k_selects_highest_silhouette(spark, odd_folder):
    distances = brute_force.distances(brute_force.load_dense(odd_folder, "svd_50")[1])
    result = collect_as_pandas(clustering.kmeans_choose_k(spark, odd_folder), "row_id")
    for _, rows in result.groupby("n_clusters"):
        np.testing.assert_allclose(
            rows.silhouette,
            brute_force.silhouettes(distances, rows.label.values).mean(),
            atol=0.02,
        )
    assert result.chosen.equals(result.silhouette == result.silhouette.max())


def test_labels_are_independent_of_partitioning(spark):
    df = dense_frame(spark, make_clustered_vectors(2000, 6))
    first, second = (
        fit_predict_labels(PointSet(df.repartition(n)), 5, batch_size=64)
        for n in (1, 7)
    )
    assert first.tolist() == second.tolist()


def test_outliers_get_their_own_cluster_with_small_batches(spark):
    vectors = np.random.default_rng(0).normal(size=(5000, 2))
    vectors[:2] += 1e4
    assert sorted(
        np.bincount(
            fit_predict_labels(make_point_set(spark, vectors), 2, batch_size=16)
        )
    ) == [2, 4998]


def test_extreme_outlier_does_not_degrade_other_clusters(spark):
    vectors = make_clustered_vectors(500, 4)
    vectors[5] = 1e12
    assert (
        brute_force.stable_label_fraction(
            vectors, fit_predict_labels(make_point_set(spark, vectors), 5)
        )
        >= 0.99
    )


@pytest.mark.parametrize("sparse", [False, True])
def test_more_clusters_than_distinct_vectors(spark, sparse):
    labels = fit_predict_labels(
        make_point_set(spark, [[0, 0], [0, 0], [0, 1]], sparse=sparse), 5
    )
    assert labels[0] == labels[1] != labels[2]
    assert fit_predict_labels(
        make_point_set(spark, [[0, 0]] * 3, sparse=sparse), 2
    ).tolist() == [0, 0, 0]


def test_centre_table_matches_broadcast_centres_before_and_after_reload(
    spark, tmp_path
):
    points = make_point_set(
        spark,
        make_sparse_vectors(300) * np.random.default_rng(0).random((300, 60)),
        sparse=True,
    )
    options = {"n_starts": 3, "batch_size": 40, "max_passes": 3}
    model = fit_kmeans(points, [4], max_values=0, **options)[4]
    assert isinstance(model, CentreTable)
    run = Run.of("minibatch_kmeans", "full_sparse", n_clusters=4)
    save_models(model.to_frame(spark).selectExpr("*", "0 AS run"), [run], str(tmp_path))
    expected = fit_predict_labels(points, 4, **options).tolist()
    for labels_df in (
        assign(points.frame, {4: model}),
        predict_with_saved(points, run, str(tmp_path)),
    ):
        assert collect_as_pandas(labels_df, "row_id").label.tolist() == expected
