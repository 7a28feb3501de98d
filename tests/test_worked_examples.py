"""Tests on small synthetic inputs with hand-computed expected results."""

import pytest
from clustermill.analysis.alignment import check_alignment
from clustermill.execution import create_small_frame
from clustermill.operators import profiling
from clustermill.sources.matrix import LabelledMatrix, distinct_finite_cells
from clustermill.sources.metrics import RECORD_TYPES
from clustermill.sources.tables import SCHEMAS

CELLS = [
    (1, 0, 2.0),
    (1, 0, 2.0),
    (2, 0, 2.0),
    (2, 1, 0.0),
    (3, 0, 1.0),
    (3, 1, 4.0),
    (4, 0, 0.0),
    (4, 2, None),
]
TARGETS = [(1, "a"), (2, "b"), (3, "a"), (4, None)]
COLUMNS = [(0, "always"), (1, "rare"), (2, "never")]
LABELS = [
    ("r", "svd_2", 1, 0),
    ("r", "svd_2", 2, 0),
    ("r", "svd_2", 2, 0),
    ("r", "svd_2", 3, -1),
    ("r", "svd_2", 9, 0),
]
POINTS = [
    ("svd_2", 1, [0.5, -0.1]),
    ("svd_2", 2, [0.0, 0.0]),
    ("svd_2", 3, [0.9, -0.5]),
]


@pytest.fixture
def table(spark):
    return lambda name, rows: create_small_frame(spark, rows, SCHEMAS[name])


@pytest.fixture
def matrix(table):
    return LabelledMatrix(
        table("matrix_cells", CELLS), table("matrix_targets", TARGETS)
    )


def make_records_df(spark, algorithm: str, column_names: str, *rows: tuple):
    defaults = {"study_id": 1, "algorithm": algorithm, "representation": "svd_20"}
    records = [
        defaults | {"run_seq": i} | dict(zip(column_names.split(), row))
        for i, row in enumerate(rows)
    ]
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in RECORD_TYPES.items()
    )
    return create_small_frame(
        spark, [tuple(map(record.get, RECORD_TYPES)) for record in records], schema
    )


def collect_row_set(df, column_names: str = "*") -> set:
    return set(map(tuple, df.select(*column_names.split()).collect()))


def test_matrix_profile_statistics(matrix, table):
    columns = table("matrix_columns", COLUMNS)
    shape = {
        "rows": 4,
        "columns": 3,
        "stored_entries": 6,
        "nonzero_entries": 4,
        "sparsity": 0.5,
    }
    counts = {
        "empty_columns": 1,
        "full_columns": 1,
        "unique_rows": 3,
        "duplicate_rows": 1,
    }
    class_counts = {"class:a": 2, "class:b": 1, "unlabelled_rows": 1}
    assert (
        dict(collect_row_set(profiling.profile_matrix(matrix, columns)))
        == shape | counts | class_counts
    )
    activity = profiling.column_activity(
        distinct_finite_cells(matrix.cells), columns, 4
    )
    assert collect_row_set(activity, "col_id n_stored n_nonzero share") == {
        (0, 4, 3, 1),
        (1, 2, 1, 0.5),
        (2, 0, 0, 0),
    }
    distribution = collect_row_set(
        profiling.class_distribution(matrix, 4), "y share n_entries sparsity"
    )
    assert distribution == {
        ("a", 0.5, 3, 0.625),
        ("b", 0.25, 2, 0.5),
        (None, 0.25, 1, 0.75),
    }
    assert collect_row_set(
        profiling.duplicate_row_groups(matrix), "first_row_id last_row_id n_classes"
    ) == {(1, 2, 2)}


def test_alignment_counts_each_mismatch_type(table):
    vectors = table("dense_points", [*POINTS, ("svd_2", 4, [1.0])])
    actual = check_alignment(
        vectors, table("run_labels", LABELS), table("point_targets", TARGETS)
    )
    assert collect_row_set(actual) == {
        ("representation", "svd_2", 4, 0, 0, 0, 1, False),
        ("labels", "r", 4, 1, 1, 1, 0, False),
    }
