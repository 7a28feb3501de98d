import numpy as np

from clustermill.clustering.mixture import (
    Mixture,
    fit_mixtures,
    refine_mixtures,
    memberships,
)
from clustermill.queries import clustering
from tests import brute_force
from tests.frames import collect_as_pandas, make_point_set


def test_warm_start_matches_expectation_maximisation(spark, odd_folder):
    _, vectors = brute_force.load_dense(odd_folder, "svd_20")
    gaussians = [
        (1 / 3, centre, np.eye(20))
        for centre in brute_force.load_centres(odd_folder, "svd_20", 3)
    ]
    for _ in range(10):
        gaussians = brute_force.fit_gaussians(
            vectors, brute_force.mixture_responsibilities(vectors, gaussians)[0]
        )
    result = collect_as_pandas(clustering.gmm_warm_start(spark, odd_folder), "label")
    for row, (weight, mean, covariance) in zip(
        result.itertuples(), gaussians, strict=True
    ):
        np.testing.assert_allclose(
            [row.weight, *row.mean, *row.variances],
            [weight, *mean, *covariance.diagonal()],
        )


def test_mixture_converges_and_outperforms_single_gaussian(spark, odd_folder):
    _, vectors = brute_force.load_dense(odd_folder, "svd_20")
    result = collect_as_pandas(clustering.gmm_labels(spark, odd_folder), "row_id")
    responsibilities = np.stack(result.probabilities)

    def refit_and_score(weights):
        return brute_force.mixture_responsibilities(
            vectors, brute_force.fit_gaussians(vectors, weights)
        )[1].mean()

    np.testing.assert_allclose(responsibilities.sum(axis=1), 1)
    assert (
        result.label.tolist() == responsibilities.argmax(axis=1).tolist()
        and 1 <= result.n_rounds[0] < 100
    )
    assert abs(refit_and_score(responsibilities) - result.log_density.mean()) < 0.02
    assert result.log_density.mean() > refit_and_score(np.ones((len(vectors), 1)))
    assert (
        result.groupby(
            np.unique(vectors, axis=0, return_inverse=True)[1]
        ).log_density.nunique()
        == 1
    ).all()


def test_empty_component_keeps_initial_mean_and_covariance(spark):
    initial = Mixture.around(np.array([[0.0], [1e4]]))
    fitted = refine_mixtures(make_point_set(spark, [[-1], [1], [3]]), {2: initial}, 3)[
        2
    ]
    assert fitted.weights.tolist() == [1, 0] and fitted.means.tolist() == [[1], [1e4]]
    np.testing.assert_allclose(fitted.covariances.ravel(), [8 / 3 + 1e-6, 1])


def test_identical_points_have_finite_density(spark):
    points = make_point_set(spark, [[2, 2]] * 5)
    result = collect_as_pandas(memberships(points.frame, fit_mixtures(points, [3])))
    np.testing.assert_allclose(result.log_density, -np.log(2 * np.pi * 1e-6))
