import numpy as np
import pandas as pd
import pytest

from clustermill.errors import InvalidInputError, MissingInputError
from clustermill.operators.sampling import stratified_sample
from clustermill.plans.ingest import ingest_feed, merge_feed
from clustermill.queries import matrix
from clustermill.sources.matrix import LabelledMatrix
from tests import brute_force
from tests.frames import collect_as_pandas


def targets(spark, classes):
    return spark.createDataFrame(list(enumerate(classes)), "row_id long, y string")


def read_stored_rows(spark, folder):
    return sorted(LabelledMatrix.read(spark, str(folder)).rows().collect())


def test_quota_remainder_tie_goes_to_lowest_class(spark):
    result = collect_as_pandas(
        stratified_sample(targets(spark, [*"AAAAAAABBB", None]), 5)
    )
    assert len(result) == 10 and result.groupby("y").sampled.sum().to_dict() == {
        "A": 4,
        "B": 1,
    }


def test_sample_is_exact_uniform_and_independent_of_partitioning(spark):
    df = spark.range(40_000).selectExpr(
        "id AS row_id", "if(id = 7, 'rare', if(id % 10 = 0, '', 'hot')) AS y"
    )
    first, second = (
        collect_as_pandas(stratified_sample(df.repartition(n)), "row_id")
        for n in (1, 7)
    )
    assert first.equals(second)
    assert first.groupby("y").sampled.sum().to_dict() == {
        "": 1500,
        "hot": 13_500,
        "rare": 0,
    }
    np.testing.assert_allclose(
        first.groupby(first.row_id // 10_000).sampled.mean(), 0.375, atol=0.02
    )
    assert not first.equals(collect_as_pandas(stratified_sample(df, seed=1), "row_id"))


def test_sample_query_fills_each_class_quota(spark, odd_folder):
    result = collect_as_pandas(matrix.stratified_sample(spark, odd_folder))
    size = 15_000 if len(result) > 15_000 else len(result) // 2
    class_stats = result.groupby("y").agg(
        n=("row_id", "size"), quota=("quota", "first"), drawn=("sampled", "sum")
    )
    quotas, remainders = divmod(class_stats.n * size, len(result))
    quotas[
        remainders.sort_values(ascending=False, kind="stable").index[
            : size - quotas.sum()
        ]
    ] += 1
    assert class_stats.quota.tolist() == class_stats.drawn.tolist() == quotas.tolist()


@pytest.mark.parametrize(
    ("classes", "size"), [("AAAB", 2), ("AABB", 4), ("AABBCC", 2), ("AABBCC", 5)]
)
def test_strict_sampling_rejects_infeasible_splits(spark, classes, size):
    with pytest.raises(InvalidInputError):
        stratified_sample(targets(spark, classes), size, strict=True)


def test_sample_size_may_equal_but_not_exceed_row_count(spark):
    assert collect_as_pandas(stratified_sample(targets(spark, "AAB"), 3)).sampled.all()
    with pytest.raises(InvalidInputError, match="sample of 4"):
        stratified_sample(targets(spark, "AAB"), 4)


def test_duplicate_estimate_is_within_tolerance(spark, odd_folder):
    rows = brute_force.load_sparse(odd_folder, "matrix_cells", "matrix_targets")
    estimate = matrix.duplicate_rows_estimate(spark, odd_folder).first()
    assert (
        estimate.n_rows == len(rows) == estimate.unique_rows + estimate.duplicate_rows
    )
    assert estimate.unique_rows == pytest.approx(
        len({row.tobytes() for row in rows.to_numpy()}), rel=0.005, abs=1
    )


def test_inspection_reports_all_missing_tables(spark, tmp_path):
    with pytest.raises(
        MissingInputError, match="matrix_cells.*matrix_targets.*matrix_columns"
    ):
        matrix.inspect_raw_matrix(spark, str(tmp_path))


def test_ingest_stores_only_latest_valid_lines_and_is_idempotent(
    spark, small_folder, tmp_path
):
    for _ in range(2):
        lines = collect_as_pandas(
            ingest_feed(spark, small_folder, str(tmp_path)), "row_id"
        )
    stored = lines[lines.status == "stored"]
    actual = [
        (row.row_id, row.y, len(row.vals)) for row in read_stored_rows(spark, tmp_path)
    ]
    assert actual == list(zip(stored.row_id, stored.y, stored.n_entries))

    rejected = pd.read_parquet(tmp_path / "rejected_lines.parquet")
    is_invalid = ~lines.status.isin(["stored", "superseded"])
    assert sorted(zip(rejected.line_id, rejected.reason)) == sorted(
        zip(lines.line_id[is_invalid], lines.status[is_invalid])
    )
    summary = (
        pd.read_parquet(tmp_path / "matrix_summary.parquet").set_index("measure").value
    )
    profile = (
        collect_as_pandas(matrix.inspect_raw_matrix(spark, str(tmp_path)))
        .set_index("measure")
        .value
    )
    assert summary["rows"] == len(stored) and summary.equals(profile[summary.index])


def test_merge_feed_is_idempotent(spark, small_folder, tmp_path):
    first_output = str(tmp_path / "once")
    second_output = str(tmp_path / "twice")
    merge_feed(spark, small_folder, small_folder, first_output)
    assert set(
        collect_as_pandas(
            merge_feed(spark, first_output, small_folder, second_output)
        ).action
    ) == {"kept", "replaced"}
    assert read_stored_rows(spark, first_output) == read_stored_rows(
        spark, second_output
    )
    with pytest.raises(InvalidInputError, match="own folder"):
        merge_feed(spark, first_output, small_folder, f"file:{first_output}/")
