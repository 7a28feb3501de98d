import numpy as np
import pytest

from clustermill.clustering.dbscan import DbscanParams, _route_sites, _Run, dbscan
from clustermill.kernels.arrays import to_arrow_table
from clustermill.kernels.distances import squared_distance_strips
from clustermill.operators import radius_search
from clustermill.operators.nearest import core_distances, nearest_neighbours
from clustermill.operators.radius_search import find_pairs_within_radius
from clustermill.operators.spatial import Cells, Granularity
from clustermill.operators.tiles import Tile, apply_to_tiles, count_pairs
from clustermill.queries import clustering
from tests import brute_force
from tests.frames import (
    FINE_GRANULARITY,
    make_clustered_vectors,
    make_sparse_vectors,
    collect_as_pandas,
    make_point_set,
    make_ids_with_gaps,
)


def assert_matches_brute_force(result, distances, settings):
    result = collect_as_pandas(result, "run", "row_id")
    assert len(result) == len(distances) * len(settings)
    for run_index, rows in result.groupby("run"):
        labels, counts = brute_force.dbscan(distances, *settings[run_index])
        assert rows.label.tolist() == labels.tolist(), settings[run_index]
        assert (
            rows.is_core.tolist()
            == (counts >= settings[run_index].min_samples).tolist()
        )
        assert (
            "n_neighbours" not in rows or rows.n_neighbours.tolist() == counts.tolist()
        )


def test_shared_border_point_gets_lowest_cluster_label(spark):
    points = make_point_set(spark, [[0], [0.5], [1], [2], [3], [3.5], [4], [10]])
    result = collect_as_pandas(dbscan(points, [DbscanParams(1.0, 4)]), "row_id")
    assert result.label.tolist() == [0, 0, 0, 0, 1, 1, 1, -1]
    assert np.flatnonzero(result.is_core).tolist() == [2, 4]


@pytest.mark.parametrize("sparse", [False, True])
def test_euclidean_runs_are_exact_across_many_tiles(spark, sparse):
    vectors = make_clustered_vectors(600, 3)
    settings = [
        DbscanParams(0.25, 3),
        DbscanParams(0.5, 1),
        DbscanParams(0.5, 8),
        DbscanParams(1.0, 25),
        DbscanParams(9.0, 450),
    ]
    result_df = dbscan(
        make_point_set(spark, vectors, sparse=sparse),
        settings,
        granularity=FINE_GRANULARITY,
    )
    assert_matches_brute_force(result_df, brute_force.distances(vectors), settings)


@pytest.mark.parametrize("sparse", [False, True])
def test_cosine_runs_are_exact_with_skewed_columns_and_zero_vectors(spark, sparse):
    vectors = make_sparse_vectors(400)
    settings = [
        DbscanParams(0.1, 1),
        DbscanParams(0.3, 5),
        DbscanParams(0.5, 10),
        DbscanParams(0.7, 120),
        DbscanParams(1.0, 5),
    ]
    result_df = dbscan(
        make_point_set(spark, vectors, sparse=sparse),
        settings,
        "cosine",
        granularity=FINE_GRANULARITY,
    )
    assert_matches_brute_force(
        result_df, brute_force.cosine_distances(vectors), settings
    )


def test_cosine_runs_are_exact_with_mixed_signs(spark):
    vectors = make_sparse_vectors(150) * np.random.default_rng(0).choice(
        [-1, 1], (150, 60)
    )
    settings = [
        DbscanParams(0.6, 3),
        DbscanParams(1.0, 2),
        DbscanParams(1.0, 100),
        DbscanParams(1.5, 146),
        DbscanParams(2.0, 151),
    ]
    result_df = dbscan(
        make_point_set(spark, vectors, sparse=True),
        settings,
        "cosine",
        granularity=FINE_GRANULARITY,
    )
    assert_matches_brute_force(
        result_df, brute_force.cosine_distances(vectors), settings
    )


def test_opposite_directions_form_separate_clusters_at_cosine_eps_one(spark):
    vectors = np.array([[sign, 0.01 * step] for step in range(30) for sign in (1, -1)])
    result_df = dbscan(
        make_point_set(spark, vectors, sparse=True), [DbscanParams(1.0, 2)], "cosine"
    )
    assert collect_as_pandas(result_df, "row_id").label.tolist() == [0, 1] * 30


def test_unknown_metric_is_rejected(spark):
    with pytest.raises(ValueError, match="manhattan"):
        dbscan(make_point_set(spark, [[0]]), [DbscanParams(1, 1)], "manhattan")


def test_radius_search_returns_each_pair_of_distinct_vectors_once(spark):
    vectors = make_clustered_vectors(400, 3)
    unique_vectors, first_indices, counts = np.unique(
        vectors, axis=0, return_index=True, return_counts=True
    )
    ids = make_ids_with_gaps(400)[first_indices]
    expected_pairs = zip(
        *np.nonzero(
            (brute_force.distances(unique_vectors) <= 0.5) & (ids[:, None] < ids)
        )
    )
    result = (
        find_pairs_within_radius(
            make_point_set(spark, vectors).sites, 0.5, FINE_GRANULARITY
        )
        .drop("distance")
        .collect()
    )
    assert sorted(map(tuple, result)) == sorted(
        (ids[a], ids[b], counts[a] * counts[b]) for a, b in expected_pairs
    )


def test_core_distances_are_exact_across_cell_boundaries(spark):
    vectors = make_clustered_vectors(300, 4)
    vectors[5] = 1e6
    result = collect_as_pandas(
        core_distances(make_point_set(spark, vectors), (1, 5, 40), FINE_GRANULARITY),
        "row_id",
    ).drop(columns="row_id")
    np.testing.assert_allclose(
        result, np.sort(brute_force.distances(vectors))[:, [0, 4, 39]]
    )


def test_core_distance_is_null_with_too_few_points(spark):
    result = (
        core_distances(make_point_set(spark, [[0], [0], [3]]), (3, 4))
        .drop("row_id")
        .collect()
    )
    assert list(map(tuple, result)) == [(3.0, None)] * 3


def test_cosine_grid_summary_matches_brute_force(spark, odd_folder):
    distances = brute_force.cosine_distances(
        brute_force.load_sparse(odd_folder).to_numpy()
    )
    result = clustering.dbscan_cosine_grid(spark, odd_folder).collect()
    assert len(result) == 8
    for eps, min_samples, *summary in result:
        labels, counts = brute_force.dbscan(distances, eps, min_samples)
        sizes = np.bincount(labels + 1)
        assert summary == [
            len(sizes) - 1,
            np.sum(counts >= min_samples),
            sizes[0],
            sizes[1:].max(initial=0),
        ]


def test_dense_cosine_and_sparse_euclidean_queries_match_brute_force(spark, odd_folder):
    dense = brute_force.load_dense(odd_folder, "svd_100")[1]
    sparse = brute_force.load_sparse(odd_folder).to_numpy()
    for query, distances, params in (
        (
            clustering.dbscan_dense_cosine,
            brute_force.cosine_distances(dense),
            DbscanParams(0.01, 5),
        ),
        (
            clustering.dbscan_sparse_euclidean,
            brute_force.distances(sparse),
            DbscanParams(1.5, 10),
        ),
    ):
        assert_matches_brute_force(
            query(spark, odd_folder).selectExpr("*", "0 AS run"), distances, [params]
        )


@pytest.mark.parametrize("diagonal", [False, True])
def test_tile_prunes_most_pairs_and_finds_all_within_radius(monkeypatch, diagonal):
    rng = np.random.default_rng(0)
    distance_counts = []
    vectors = (
        rng.normal(0, 3, (4_000, 4)) @ np.linalg.qr(rng.normal(size=(100, 4)))[0].T
    )

    def spy_distance_strips(left, right, **kwargs):
        for strip, sq_distances in squared_distance_strips(left, right, **kwargs):
            distance_counts.append(sq_distances.size)
            yield strip, sq_distances

    monkeypatch.setattr(radius_search, "squared_distance_strips", spy_distance_strips)
    hosts = to_arrow_table(x=vectors)
    blocks = radius_search.iter_distance_blocks(
        Tile(0, hosts, hosts if diagonal else to_arrow_table(x=vectors)), 1.0
    )
    n_found = sum(np.count_nonzero(sq_distances <= 1) for _, _, sq_distances in blocks)
    n_within_radius = sum(
        np.count_nonzero(sq_distances <= 1)
        for _, sq_distances in squared_distance_strips(vectors, vectors)
    )
    assert n_found == (
        (n_within_radius - len(vectors)) // 2 if diagonal else n_within_radius
    )
    assert sum(distance_counts) < 0.2 * len(vectors) ** 2 / (1 + diagonal)


@pytest.mark.parametrize(("sparse", "metric"), [(False, "euclidean"), (True, "cosine")])
def test_block_pruning_preserves_all_neighbours(spark, monkeypatch, sparse, metric):
    monkeypatch.setattr(radius_search, "BLOCK_ROWS", 3)
    monkeypatch.setattr(radius_search, "PRUNED_ROWS", 1)
    vectors = make_sparse_vectors(300) if sparse else make_clustered_vectors(400, 3)
    settings = [DbscanParams(0.3, 3), DbscanParams(0.5, 10)]
    result_df = dbscan(
        make_point_set(spark, vectors, sparse=sparse),
        settings,
        metric,
        granularity=FINE_GRANULARITY,
    )
    assert_matches_brute_force(
        result_df,
        (brute_force.cosine_distances if sparse else brute_force.distances)(vectors),
        settings,
    )


def test_approximate_dbscan_has_high_recall_and_no_false_positives(
    spark, odd_folder, monkeypatch
):
    # Use enough buckets to avoid chance collisions, so every pair found comes from a MinHash match.
    monkeypatch.setattr(radius_search, "MINHASH_BUCKET_ROWS", 1e-6)
    distances = brute_force.cosine_distances(
        brute_force.load_sparse(odd_folder).to_numpy()
    )
    labels, counts = brute_force.dbscan(distances, 0.3, 5)
    result = collect_as_pandas(
        clustering.dbscan_approximate(spark, odd_folder), "row_id"
    ).assign(exact=labels, core=counts >= 5)
    core_points = result[result.is_core]
    assert (
        core_points.core.all()
        and (core_points.label >= 0).all()
        and len(core_points) >= 0.97 * result.core.sum()
    )
    assert (core_points.groupby("label").exact.nunique() == 1).all()
    assert (result.label[labels == -1] == -1).all()
    assert brute_force.agreement_scores(result.label, labels)[0] >= 0.95


def test_sparse_euclidean_routing_by_rare_columns_is_exact_and_prunes_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(radius_search, "BLOCK_ROWS", 3)
    monkeypatch.setattr(radius_search, "PRUNED_ROWS", 8)
    rng = np.random.default_rng(0)
    templates = rng.permuted(np.tile(np.arange(120) < 12, (40, 1)), axis=1)
    vectors = (
        templates[rng.integers(40, size=400)] * 0.75
        + (rng.random((400, 120)) < 0.015) * -0.5
    )
    vectors[:40] = (rng.random((40, 120)) < 0.025) * 0.5
    vectors[40], vectors[41, 7] = 0, 1e12
    points = make_point_set(spark, vectors, sparse=True)
    settings = [DbscanParams(0.5, 2), DbscanParams(1.0, 5)]
    assert_matches_brute_force(
        dbscan(points, settings, granularity=FINE_GRANULARITY),
        brute_force.distances(vectors),
        settings,
    )
    routed_df = _route_sites(
        points.sites.frame, points.sites.count, [_Run(0, 1.0, 5)], FINE_GRANULARITY
    )
    assert count_pairs(routed_df, among_hosts=True) < 0.2 * points.sites.count**2 / 2


def test_large_radius_shuffles_points_per_region_not_per_cell(
    spark, tiled_rows, monkeypatch
):
    monkeypatch.setattr("clustermill.clustering.dbscan.POOLED_ROWS", 50)
    vectors = make_clustered_vectors(900, 6)
    settings = [
        DbscanParams(0.5, 4),
        DbscanParams(2.0, 3),
        DbscanParams(2.0, 12),
        DbscanParams(9.0, 12),
    ]
    result_df = dbscan(
        make_point_set(spark, vectors),
        settings,
        granularity=Granularity(cell_rows=20, tile_rows=18),
    )
    assert_matches_brute_force(result_df, brute_force.distances(vectors), settings)
    assert sum(tiled_rows) < 8 * len(np.unique(vectors, axis=0))


def test_query_points_are_shuffled_per_region_not_per_cell(spark, tiled_rows):
    vectors = np.random.default_rng(0).normal(size=(600, 20))
    ids = make_ids_with_gaps(600)
    role_exprs = "row_id < 0 AS is_seeker", "row_id >= 0 AS is_candidate"
    points_df = make_point_set(spark, vectors).frame.selectExpr(
        "row_id AS id", "x", *role_exprs
    )
    cells = Cells.fit(
        points_df.where("is_candidate"), 400, Granularity(cell_rows=12, tile_rows=24)
    )
    result = collect_as_pandas(nearest_neighbours(points_df, 600, cells), "id")
    expected = brute_force.distances(vectors[ids < 0], vectors[ids >= 0]).argmin(axis=1)
    assert result.neighbour.tolist() == ids[ids >= 0][expected].tolist()
    assert sum(tiled_rows) < 3 * 600


@pytest.mark.parametrize("k", [1, 3])
def test_query_points_that_search_every_cell_are_shuffled_once(spark, tiled_rows, k):
    vectors = np.random.default_rng(0).integers(2, size=(600, 20)).astype(float)
    ids = make_ids_with_gaps(600)
    vectors[-100:] = vectors[0]
    role_exprs = "row_id < 0 AS is_seeker", "row_id >= 0 AS is_candidate"
    points_df = make_point_set(spark, vectors).frame.selectExpr(
        "row_id AS id", "x", *role_exprs
    )
    cells = Cells.fit(
        points_df.where("is_candidate"), 400, Granularity(cell_rows=12, tile_rows=24)
    )
    result = collect_as_pandas(
        nearest_neighbours(points_df, 600, cells, k), "id", "distance", "neighbour"
    )
    expected = brute_force.distances(vectors[ids < 0], vectors[ids >= 0]).argsort(
        axis=1, kind="stable"
    )[:, :k]
    assert result.neighbour.tolist() == ids[ids >= 0][expected].ravel().tolist()
    assert tiled_rows == [600]


@pytest.mark.parametrize("most_pairs", [0, 10**6])
@pytest.mark.parametrize("diagonal", [False, True])
def test_cosine_tiles_prune_most_pairs_and_find_each_match_once(
    spark, monkeypatch, diagonal, most_pairs
):
    monkeypatch.setattr("clustermill.kernels.cosine_pairs.MOST_PAIRS", most_pairs)
    for name in ("LISTING_COST", "FILTERING_COST", "SINGLE_PAIR_COST"):
        monkeypatch.setattr(f"clustermill.kernels.cosine_pairs.{name}", 1e-3)
    monkeypatch.setattr("clustermill.kernels.cosine_pairs.LOOKUP_VALUES", 500)
    rng = np.random.default_rng(0)
    distance_counts = []
    vectors = rng.permuted(np.tile(np.arange(50) < 4, (1_500, 1)), axis=1) * rng.choice(
        [-0.5, 0.5], (1_500, 50)
    )
    routed = radius_search.route_by_rare_columns(
        make_point_set(spark, vectors, sparse=True).frame, 0.75 - 1e-9
    )
    routed = routed.toArrow().sort_by("row_id")

    def spy_distance_strips(left, right, **kwargs):
        distance_counts.append(len(left) * len(right))
        return squared_distance_strips(left, right, **kwargs)

    monkeypatch.setattr(radius_search, "squared_distance_strips", spy_distance_strips)
    for name, value in {"PRUNED_ROWS": 1, "INDEXED_ROWS": 20, "BLOCK_ROWS": 4}.items():
        monkeypatch.setattr(radius_search, name, value)
    keys_per_row = routed["hosts"].to_pylist()
    match_counts = np.zeros((1_500, 1_500), int)
    n_candidate_pairs = 0
    for key in set().union(*keys_per_row):
        members = np.flatnonzero([key in keys for keys in keys_per_row])
        hosts = routed.take(members)
        n_candidate_pairs = n_candidate_pairs + len(members) ** 2
        tile = Tile(key, hosts, hosts if diagonal else hosts[:])
        for rows, cols, sq_distances in radius_search.iter_distance_blocks(
            tile, 0.5 + 2e-9
        ):
            match_counts[np.ix_(members[rows], members[cols])] += (
                sq_distances <= 0.5 + 2e-9
            )
    match_counts = (
        match_counts + match_counts.T + np.eye(1_500) if diagonal else match_counts
    )
    assert np.array_equal(match_counts, vectors @ vectors.T >= 0.75)
    assert sum(distance_counts) < 0.1 * n_candidate_pairs


def test_column_key_collisions_preserve_all_neighbours(spark, monkeypatch):
    monkeypatch.setattr(radius_search, "_rarity", lambda sites: np.zeros_like)
    monkeypatch.setattr(radius_search, "PRUNED_ROWS", 1)
    for name in ("LISTING_COST", "FILTERING_COST", "SINGLE_PAIR_COST"):
        monkeypatch.setattr(f"clustermill.kernels.cosine_pairs.{name}", 1e-3)
    points = make_point_set(spark, [[0.6, 0.8], [0.8, 0.6]], sparse=True)
    routed = radius_search.route_by_rare_columns(points.frame, 0.7).toArrow()
    assert routed["n_unlisted"].to_pylist() == [0, 0]
    [(_, _, sq_distances)] = radius_search.iter_distance_blocks(
        Tile(0, routed, routed), 0.6
    )
    assert sq_distances.min() == pytest.approx(0.08)


def test_skips_pairs_of_known_core_points_in_same_cluster(spark, monkeypatch):
    rng, pair_counts = np.random.default_rng(0), []
    vectors = np.zeros((700, 100))
    vectors[:560, :14] = rng.random((560, 14)) * (rng.random((560, 14)) < 0.4)
    vectors[560:620] = rng.random((60, 100)) * (rng.random((60, 100)) < 0.06)
    vectors[620:, 40:] = make_sparse_vectors(80)

    def spy_apply_to_tiles(routed_df, *args, **kwargs):
        if "settled" in routed_df.columns:
            pair_counts.append(count_pairs(routed_df, among_hosts=True))
        return apply_to_tiles(routed_df, *args, **kwargs)

    monkeypatch.setattr(
        "clustermill.clustering.dbscan.apply_to_tiles", spy_apply_to_tiles
    )
    settings = [DbscanParams(0.02, 2), DbscanParams(0.5, 3), DbscanParams(0.5, 10)]
    result_df = dbscan(
        make_point_set(spark, vectors, sparse=True),
        settings,
        "cosine",
        granularity=Granularity(tile_rows=64),
    )
    assert_matches_brute_force(
        result_df, brute_force.cosine_distances(vectors), settings
    )
    assert len(pair_counts) == 1 and pair_counts[0] < 0.1 * 700**2 / 2
