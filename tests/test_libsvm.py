import numpy as np
import pandas as pd
import pytest

from clustermill.execution import create_small_frame
from clustermill.plans.ingest import ingest_libsvm
from clustermill.queries import matrix, sql_statement
from clustermill.sources.matrix import LabelledMatrix
from clustermill.sources.tables import SCHEMAS, write_table
from tests import brute_force
from tests.comparison import run_sql
from tests.frames import collect_as_pandas

# Synthetic LIBSVM files that include intentionally malformed lines.
FILES = [
    (9, "test", "+1 1:0 3:-2.5e1 # note\r\n\n-1\n1 2:1 2:1"),
    (5, "test", "# only a comment\nx 1:1\n2 0:1\n2 1:1 2:1\n+0.5\t007:+1\n"),
    (7, None, None),
]


def test_ingest_validates_lines_and_assigns_row_ids_by_position(spark, tmp_path):
    for _ in range(2):
        result_df = ingest_libsvm(
            spark,
            create_small_frame(spark, FILES, SCHEMAS["libsvm_files"]),
            str(tmp_path),
        )
    null_fields = (None,) * 4
    assert sorted(map(tuple, result_df.collect())) == [
        (5, 2, "bad_label", *null_fields),
        (5, 3, "bad_pair", *null_fields),
        (5, 4, "bad_pair", *null_fields),
        (5, 5, "stored", 0, "0.5", [6], [1]),
        (9, 1, "stored", 1, "1", [0, 2], [0, -25]),
        (9, 3, "stored", 2, "-1", [], []),
        (9, 4, "bad_order", *null_fields),
    ]
    assert collect_as_pandas(
        LabelledMatrix.read(spark, str(tmp_path)).rows(), "row_id"
    ).y.tolist() == ["0.5", "1", "-1"]
    assert (
        len(
            pd.read_parquet(
                tmp_path / "rejected_lines.parquet",
                columns=["file_id", "line_no", "reason"],
            )
        )
        == 4
    )


def test_holdout_rows_are_projected_and_labelled_by_trained_model(spark, small_folder):
    lines = (
        run_sql(sql_statement("ingest_libsvm"), small_folder)
        .to_pandas()
        .query("status == 'stored'")
    )
    lines = lines.merge(
        pd.read_parquet(f"{small_folder}/libsvm_files.parquet")
    ).sort_values("row_id")
    columns, col_indices = np.unique(
        np.concatenate(lines.col_ids.tolist()), return_inverse=True
    )
    cells = np.full((len(lines), len(columns)), np.nan)
    cells[np.repeat(np.arange(len(lines)), lines.col_ids.map(len)), col_indices] = (
        np.concatenate(lines.vals.tolist())
    )
    is_train = (lines.split == "train").to_numpy()
    is_stored = ~np.isnan(cells)
    values = np.nan_to_num(cells)
    max_abs = np.abs(values[is_train]).max(axis=0)
    scaled = values / np.where(max_abs > 0, max_abs, 1)

    result = collect_as_pandas(
        matrix.libsvm_holdout_clusters(spark, small_folder), "file_id", "line_no"
    )
    points = np.stack(result.x)
    centres = np.stack(result.centre)
    np.testing.assert_allclose(
        points, scaled @ brute_force.svd(scaled[is_train], 20)[1], rtol=1e-9, atol=1e-8
    )
    assert result.held_out.tolist() == (~is_train).tolist() and set(
        result.label
    ) == set(range(7))
    assert (
        result.n_unknown.tolist()
        == is_stored[:, ~is_stored[is_train].any(axis=0)].sum(axis=1).tolist()
    )
    min_distances = brute_force.distances(np.unique(centres, axis=0), points).min(
        axis=0
    )
    np.testing.assert_allclose(
        np.linalg.norm(points - centres, axis=1), min_distances, atol=1e-7
    )
    for _, split in result.groupby("held_out"):
        assert [split.ari.mean(), split.nmi.mean()] == pytest.approx(
            brute_force.agreement_scores(split.label, split.y)
        )


def test_holdout_query_is_empty_without_training_rows(spark, tmp_path):
    write_table(
        create_small_frame(spark, FILES, SCHEMAS["libsvm_files"]),
        str(tmp_path),
        "libsvm_files",
    )
    assert matrix.libsvm_holdout_clusters(spark, str(tmp_path)).collect() == []
