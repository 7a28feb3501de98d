import numpy as np
import pytest
from clustermill.operators.projection import project_rows
from clustermill.queries import matrix
from clustermill.sources.files import list_child_names
from tests import brute_force
from tests.frames import make_sparse_vectors, collect_as_pandas, sparse_frame

STRATEGY_OPTIONS = {
    "gram": {},
    "broadcast": {"gram_columns": 0},
    "table": {"gram_columns": 0, "max_values": 0},
}


def collect_components(components):
    rows = collect_as_pandas(components)
    weights = rows.pivot(
        index="col_id", columns="component", values="weight"
    ).to_numpy()
    return rows.groupby("component").singular_value.first().to_numpy(), weights


@pytest.fixture(scope="module")
def scaled(odd_folder):
    return brute_force.load_scaled(odd_folder).to_numpy()


@pytest.fixture(scope="module")
def exact(scaled):
    return brute_force.svd(scaled, 20)


def test_spectrum_matches_exact_svd(spark, odd_folder, exact):
    actual = collect_as_pandas(matrix.svd_spectrum(spark, odd_folder), "component")
    ratios = exact[0] ** 2 / np.sum(exact[0] ** 2)
    np.testing.assert_allclose(
        actual.T,
        [np.arange(1, 101), exact[0][:100], ratios[:100], ratios.cumsum()[:100]],
    )


def test_components_match_exact_svd(spark, odd_folder, exact):
    singular_values, components = collect_components(
        matrix.svd_components(spark, odd_folder)
    )
    np.testing.assert_allclose(singular_values, exact[0][:20])
    np.testing.assert_allclose(components, exact[1], atol=1e-9)


def test_projection_matches_exact_svd(spark, odd_folder, scaled, exact):
    actual = collect_as_pandas(matrix.svd_project(spark, odd_folder), "row_id")
    np.testing.assert_allclose(np.stack(actual.x), scaled @ exact[1], atol=1e-9)


def test_approximate_svd_retains_nearly_all_energy(spark, odd_folder, scaled, exact):
    singular_values, components = collect_components(
        matrix.svd_approximate(spark, odd_folder)
    )
    np.testing.assert_allclose(components.T @ components, np.eye(100), atol=1e-9)
    np.testing.assert_allclose(singular_values, exact[0][:100], rtol=0.03)
    assert (
        np.square(scaled @ components).sum() >= 0.99 * np.square(exact[0][:100]).sum()
    )


def test_projection_join_fallback_matches_broadcast(spark):
    rows = sparse_frame(spark, make_sparse_vectors(100))
    model = spark.range(1, 40).selectExpr(
        "shiftleft(id, 33) AS col_id", "array(id / 4, -1D) AS weights"
    )
    broadcast, joined = (
        sorted(project_rows(rows, model, 2, max_values=n).collect()) for n in (1000, 0)
    )
    assert broadcast == joined
