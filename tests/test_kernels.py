import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from clustermill.kernels.arrays import (
    matrix,
    to_arrow_table,
    hash_to_uniform,
    union_sets,
)
from clustermill.kernels.distances import find_k_nearest, squared_distance_strips
from clustermill.kernels.gap_tree import GapTree
from clustermill.kernels.kd_tree import KdTree
from clustermill.kernels.sparse import SparseRows
from clustermill.kernels.ward_block import WardBlock
from tests import brute_force

HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def matrix_strategy(n_cols: int, values=(0, 0, 0, 1, -2, 0.5)):
    return arrays(
        float,
        st.tuples(st.integers(1, 40), st.just(n_cols)),
        elements=st.sampled_from(values),
    )


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    return SparseRows(
        np.count_nonzero(dense, axis=1),
        dense.nonzero()[1],
        dense[dense != 0],
        dense.shape[1],
    )


def compute_squared_distances(left, right) -> np.ndarray:
    return np.vstack(
        [
            sq_distances.copy()
            for _, sq_distances in squared_distance_strips(left, right)
        ]
    )


@HYPOTHESIS_SETTINGS
@given(matrix_strategy(70), matrix_strategy(70))
def test_sparse_operations_match_dense_equivalents(a, b):
    np.testing.assert_array_equal(to_sparse_rows(a) @ b.T, a @ b.T)
    np.testing.assert_array_equal(to_sparse_rows(a).T.dense(), a.T)
    np.testing.assert_array_equal(to_sparse_rows(a).dots(to_sparse_rows(b)), a @ b.T)
    np.testing.assert_allclose(
        compute_squared_distances(to_sparse_rows(a), to_sparse_rows(b)),
        brute_force.distances(a, b) ** 2,
    )


def test_distances_stay_accurate_with_extreme_outliers():
    vectors = np.random.default_rng(0).normal(size=(200, 5))
    vectors[:50] += 1e9
    np.testing.assert_allclose(
        compute_squared_distances(vectors, vectors),
        brute_force.distances(vectors) ** 2,
        rtol=1e-9,
    )


@HYPOTHESIS_SETTINGS
@given(matrix_strategy(3), matrix_strategy(3), st.integers(1, 4))
def test_find_k_nearest_breaks_ties_by_index(a, b, k):
    expected = np.argsort(brute_force.distances(a, b), axis=1, kind="stable")[:, :k]
    np.testing.assert_array_equal(find_k_nearest(a, b, k)[1], expected.ravel())


@HYPOTHESIS_SETTINGS
@given(matrix_strategy(3, range(-4, 5)), st.sampled_from([0, 1, 2.5]))
def test_kd_tree_radius_query_returns_cell_of_every_neighbour(vectors, radius):
    tree = KdTree.fit(vectors, 5, seed=0)
    row_cell_pairs = set(zip(*tree.within(vectors, np.full(len(vectors), radius**2))))
    rows, neighbours = np.nonzero(brute_force.distances(vectors) <= radius)
    assert set(zip(rows, tree.locate(vectors)[neighbours])) <= row_cell_pairs


def test_kd_tree_is_balanced_and_prunes_cells():
    vectors = np.random.default_rng(0).random((20_000, 3))
    tree = KdTree.fit(vectors[:4000], 6, seed=0)
    assert np.bincount(tree.locate(vectors)).max() < 2 * len(vectors) / 64
    assert len(tree.within(vectors, np.full(len(vectors), 0.01**2))[0]) < 1.5 * len(
        vectors
    )


@HYPOTHESIS_SETTINGS
@given(matrix_strategy(2, range(6)))
def test_ward_block_matches_greedy_merges_with_ties(vectors):
    block = WardBlock(
        to_arrow_table(
            id=np.arange(len(vectors)),
            size=np.ones(len(vectors), np.int64),
            total=vectors,
        )
    )
    block.merge_all()
    merged = [row for row in block.to_table().to_pylist() if row["into"] is not None]
    expected = sorted(merge[:4] for merge in brute_force.ward(vectors))
    assert [
        (row["id"], row["into"], row["into_size"], row["size"]) for row in merged
    ] == expected


@pytest.mark.parametrize("seed", range(8))
def test_ward_block_merges_everything_when_points_differ_only_by_rounding(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(1, 8, 300)
    vectors = 0.7 + rng.integers(6, size=(300, 4)) * np.spacing(0.7)
    block = WardBlock(
        to_arrow_table(id=np.arange(300), size=sizes, total=vectors * sizes[:, None])
    )
    block.merge_all()
    assert block.alive.sum() == 1 and block.sizes[0] == sizes.sum()


def test_union_sets_merges_long_shuffled_chain():
    chain = np.random.default_rng(0).permutation(5000)
    assert union_sets(np.arange(5001), chain[:-1], chain[1:]).tolist() == [0] * 5000 + [
        5000
    ]


def test_hash_to_uniform_is_uniform_and_uncorrelated_across_seeds():
    first, second = (
        hash_to_uniform(np.arange(-50_000, 50_000), seed) for seed in (0, 1)
    )
    assert np.histogram(first, 10, (0, 1))[0].min() > 9_600
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.02


def test_vectors_are_read_from_sliced_and_chunked_columns():
    vectors = np.arange(12.0).reshape(6, 2)
    chunked = pa.concat_tables(
        [to_arrow_table(x=vectors[:2]), to_arrow_table(x=vectors[2:])]
    )
    np.testing.assert_array_equal(matrix(chunked[1:5]), vectors[1:5])


@pytest.mark.parametrize(
    ("scale", "offset"), [(1, 0), (1, 1e12), (1e-120, 0), (1e120, 0), (0, 1)]
)
def test_gap_tree_radius_query_returns_cell_of_every_neighbour(scale, offset):
    vectors = scale * np.random.default_rng(0).integers(9, size=(300, 3)) + float(
        offset
    )
    tree = GapTree.fit(vectors[::2], 13, seed=0)
    sq_distances = np.square(vectors[:, None] - vectors).sum(axis=2)
    sq_radii = np.sort(sq_distances)[:, 5]
    cell_mask = np.zeros((300, 13), bool)
    rows, cells = tree.within(vectors, sq_radii)
    cell_mask[rows, cells] = True
    assert (
        cell_mask[:, tree.locate(vectors)][sq_distances <= sq_radii[:, None]].all()
        and (np.diff(rows) >= 0).all()
    )
    assert scale == 0 or cell_mask.mean() < 0.4
