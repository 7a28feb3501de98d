"""Tests for physical plan properties that cannot be verified from query results alone."""

import re
from functools import partial

import numpy as np
import pytest

from clustermill.clustering.kmeans import Centres, assign
from clustermill.execution import lookup_side, scratch_table
from clustermill.operators import scaling
from clustermill.operators.projection import weighted_sums
from clustermill.queries import matrix, reports
from clustermill.sources.labels import distinct_labels, read_labels, save_labels
from clustermill.sources.representations import read_points
from tests.frames import make_point_set


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_representation_filter_is_pushed_down(spark, small_folder, plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(rep,svd_20\)",
        plan_of(read_points(spark, small_folder, "svd_20")),
    )


def test_run_id_filter_prunes_partitions(spark, small_folder, tmp_path, plan_of):
    save_labels(
        read_labels(spark, small_folder).filter("run_id LIKE 'birch_svd_20%'"),
        str(tmp_path),
    )
    assert re.search(
        r"PartitionFilters: .*run_id",
        plan_of(read_labels(spark, str(tmp_path)).filter("run_id = 'a'")),
    )


def test_reports_prune_unused_columns(spark, small_folder, plan_of):
    (schema,) = re.findall(
        r"ReadSchema: (.*)", plan_of(reports.runtime_quantiles(spark, small_folder))
    )
    assert (
        schema
        == "struct<run_seq:bigint,algorithm:string,representation:string,runtime_sec:double>"
    )


def test_cluster_assignment_does_not_shuffle(spark, plan_of):
    assert (
        count_shuffles(
            plan_of(
                assign(
                    make_point_set(spark, [[0], [1]]).frame,
                    {1: Centres(np.zeros((1, 1)))},
                )
            )
        )
        == 0
    )


def test_matrix_projection_shuffles_once(spark, small_folder, plan_of):
    assert (
        count_shuffles(plan_of(matrix.project_with_saved_model(spark, small_folder)))
        == 1
    )


def test_uses_skew_join_when_model_is_too_large_to_broadcast(
    spark, plan_of, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for conf_key in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{conf_key}", "16k")
    monkeypatch.setattr(scaling, "lookup_side", partial(lookup_side, max_rows=0))
    skewed_key_expr = "if(id % 3 > 0, 0, id % 997) AS col_id"
    cells_df = session.range(0, 60_000, 1, 8).selectExpr(
        "id AS row_id", skewed_key_expr, "1D AS value"
    )
    model_df = scratch_table(
        session.range(997).selectExpr("id AS col_id", "2D AS divisor", "array(1D) AS x")
    )
    for joined_df in (
        scaling.apply_scaler(cells_df, model_df),
        weighted_sums(cells_df, model_df, "col_id", "row_id", 1),
    ):
        assert joined_df.toArrow().num_rows == 60_000 and "skew=true" in plan_of(
            joined_df
        )


@pytest.fixture
def assert_bounded_tasks(spark, small_folder, plan_of, monkeypatch):
    """Return a function asserting that a plan splits the stored labels into enough partitions for their row count."""
    monkeypatch.setattr("clustermill.sources.labels.LEAST_TASK_ROWS", 1)
    monkeypatch.setattr(
        "clustermill.sources.labels.MOST_TASK_ROWS",
        read_labels(spark, small_folder).count() // 30,
    )

    def check_partition_count(df) -> None:
        (n_partitions,) = re.findall(
            r"partitioning\(.*row_id.*, (\d+)\), REPARTITION_BY_NUM", plan_of(df)
        )
        assert int(n_partitions) >= 30

    return check_partition_count


def test_distinct_labels_bounds_partition_size(
    spark, small_folder, assert_bounded_tasks
):
    assert_bounded_tasks(distinct_labels(read_labels(spark, small_folder)))


def test_save_labels_deduplicates_in_bounded_partitions(
    spark, small_folder, assert_bounded_tasks, plan_of, monkeypatch
):
    written_dfs = []
    monkeypatch.setattr(
        "clustermill.sources.labels.replace_partitions",
        lambda df, *_: written_dfs.append(df),
    )
    labels_df = read_labels(spark, small_folder)
    save_labels(labels_df.union(labels_df), "unused", distinct=True)
    assert_bounded_tasks(written_dfs[0])
    assert (
        count_shuffles(plan_of(written_dfs[0])) == 1
        and written_dfs[0].count() == labels_df.distinct().count()
    )
