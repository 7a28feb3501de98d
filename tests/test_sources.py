import pandas as pd
import pytest
from pyspark.errors import PySparkException

from clustermill.errors import InvalidInputError, MissingInputError
from clustermill.sources.labels import read_labels, save_labels
from clustermill.sources.metrics import (
    METRICS_CSV,
    read_metrics_csv,
    read_records,
    write_metrics_csv,
)
from clustermill.sources.representations import (
    load_representation,
    store_representations,
)
from clustermill.sources.tables import SCHEMAS, read_table
from clustermill.sources.versions import UpsertTable


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_saving_a_run_overwrites_only_that_run(spark, tmp_path):
    initial_rows = [("a", "r", 1, 0), ("a", "r", 2, 0), ("007", "r", 1, 5)]
    replacement_rows = [("a", "r", 3, 1)]
    for rows in (initial_rows, replacement_rows, replacement_rows):
        save_labels(spark.createDataFrame(rows, SCHEMAS["run_labels"]), str(tmp_path))
    assert collect_sorted_rows(read_labels(spark, str(tmp_path))) == [
        ("007", "r", 1, 5),
        ("a", "r", 3, 1),
    ]


def test_load_representation_reads_only_requested_partition(
    spark, small_folder, tmp_path
):
    statuses = store_representations(
        read_table(spark, small_folder, "dense_points"), str(tmp_path)
    )
    for path in (tmp_path / "dense_points.parquet" / "rep=svd_100").glob("*.parquet"):
        path.write_bytes(b"made-up damage: reading this file would fail")
    n_stored = statuses.where("rep = 'svd_3' AND status = 'stored'").count()
    assert load_representation(spark, str(tmp_path), "svd_3").count() == n_stored
    with pytest.raises(MissingInputError, match="svd_7"):
        load_representation(spark, str(tmp_path), "svd_7")


def test_metrics_csv_preserves_integer_params_and_requires_all_columns(
    spark, small_folder, tmp_path
):
    write_metrics_csv(read_records(spark, small_folder), f"{tmp_path}/written")
    part_files = (tmp_path / "written" / METRICS_CSV).glob("*.csv")
    raw_metrics = pd.concat(
        pd.read_csv(part, dtype=str, keep_default_na=False) for part in part_files
    )
    assert {"", "5", "10"} <= set(raw_metrics.param_min_samples) and "NaN" not in set(
        raw_metrics.ari
    )

    raw_metrics.replace({"param_min_samples": {"5": "5.0"}}).iloc[:, ::-1].to_csv(
        tmp_path / METRICS_CSV, index=False
    )
    assert collect_sorted_rows(
        read_metrics_csv(spark, str(tmp_path))
    ) == collect_sorted_rows(read_metrics_csv(spark, f"{tmp_path}/written"))
    raw_metrics.drop(columns="nmi").to_csv(tmp_path / METRICS_CSV, index=False)
    with pytest.raises(InvalidInputError, match="nmi"):
        read_metrics_csv(spark, str(tmp_path))


@pytest.mark.parametrize("compact_every", [2, 32])
def test_upsert_handles_late_rows_duplicates_and_failed_merge(
    spark, tmp_path, compact_every
):
    schema = "key string, version int, value string"
    table = UpsertTable(
        spark, str(tmp_path), schema, ["key"], ["version"], compact_every
    )
    assert table.read().isEmpty()
    new_rows = [("a", 2, "new"), (None, 1, "x"), (None, 2, None)]
    late_rows = [("a", 1, "late"), ("b", 1, "b")]
    for batch in (new_rows, late_rows, late_rows):
        table.merge(spark.createDataFrame(batch, schema))
    failing_df = spark.range(1).selectExpr(
        "'a' AS key", "9 AS version", "string(raise_error('stop')) AS value"
    )
    with pytest.raises(PySparkException):
        table.merge(failing_df, one_per_key=True)
    assert collect_sorted_rows(table.read()) == [
        ("a", 2, "new"),
        ("b", 1, "b"),
        (None, 2, None),
    ]
    table.merge(spark.createDataFrame([("b", 3, "next")], schema))
    assert ("b", 3, "next") in collect_sorted_rows(table.read())
