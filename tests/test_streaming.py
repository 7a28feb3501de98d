from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from clustermill.clustering.kmeans import Centres
from clustermill.clustering.models import RowModel
from clustermill.queries import sql_statement, streams
from clustermill.sources.matrix import LabelledMatrix
from clustermill.sources.tables import SCHEMAS
from clustermill.streaming.feed import ColumnProfile, MatrixIngest, RowScoring
from clustermill.streaming.models import BirchSummary, MiniBatchKMeans
from tests import brute_force
from tests.comparison import run_sql
from tests.frames import collect_as_pandas

EARLY = datetime(2025, 3, 1)
LATE = datetime(2025, 3, 20)
# Synthetic feed: the second batch includes a duplicate line, a stale version and a malformed line.
LIBSVM_BATCHES = [
    [(1, 7, LATE, "a 1:2 2:0")],
    [
        (1, 7, LATE, "a 1:2 2:0"),
        (2, 7, EARLY, "b 1:-8"),
        (3, 7, LATE, "c 1:x"),
        (4, 8, EARLY, "?"),
    ],
]
POINT_BATCHES = [
    [("svd_1", 1, [0.0]), ("svd_1", 2, [9.0])],
    [("svd_1", 2, [9.0]), ("svd_1", 3, [0.5]), ("svd_1", 4, None)],
]
CENTRES = Centres(np.array([[1.0], [8.0], [-7.0]]))


def run_with_batch_replay(job, batches):
    """Run the job, forcing a replay of the last batch by failing after it is written but before Spark commits it."""
    input_dir = f"{job.folder}/inbox"
    original_store = job.store

    def append_batch(rows):
        job.spark.createDataFrame(rows, SCHEMAS[job.source]).coalesce(1).write.parquet(
            input_dir, mode="append"
        )

    def store_then_fail(batch_df, batch_id):
        original_store(batch_df, batch_id)
        raise InterruptedError

    append_batch(batches[0])
    job.catch_up(input_dir)
    append_batch(batches[1])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(job, "store", store_then_fail)
        job.catch_up(input_dir)
    job.catch_up(input_dir)
    return sorted(map(tuple, job.result().collect()))


def test_ingest_keeps_latest_valid_line(spark, tmp_path):
    job = MatrixIngest(spark, str(tmp_path))
    assert run_with_batch_replay(job, LIBSVM_BATCHES) == [
        (7, 1, "a", [1, 2], [2, 0]),
        (8, 4, None, [], []),
    ]
    assert [(row.line_id, row.reason) for row in job.rejected.read().collect()] == [
        (3, "bad_pair")
    ]
    job.publish(f"{tmp_path}/raw")
    published = LabelledMatrix.read(spark, f"{tmp_path}/raw").rows()
    assert sorted(published.collect()) == sorted(job.result().drop("line_id").collect())


def test_aggregates_count_each_line_exactly_once(spark, tmp_path):
    assert run_with_batch_replay(
        ColumnProfile(spark, str(tmp_path)), LIBSVM_BATCHES
    ) == [(1, 2, 2, 8), (2, 1, 0, 1)]
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_each_line_is_scored_exactly_once(spark, tmp_path):
    projection = spark.createDataFrame([(1, 2.0, [2.0])], SCHEMAS["saved_projection"])
    actual = run_with_batch_replay(
        RowScoring(spark, str(tmp_path), RowModel(projection, CENTRES)), LIBSVM_BATCHES
    )
    assert actual == [
        (1, 7, 0, 1, 1, [2], [1]),
        (2, 7, 2, 1, 0, [-8], [-7]),
        (4, 8, 0, 1, 0, [0], [1]),
    ]


def test_minibatch_kmeans_processes_each_point_exactly_once(spark, tmp_path):
    actual = run_with_batch_replay(
        MiniBatchKMeans(spark, str(tmp_path), "svd_1", CENTRES), POINT_BATCHES
    )
    assert actual == [(0, 2, [0.25]), (1, 1, [9]), (2, 0, [-7])]


def test_birch_processes_each_point_exactly_once(spark, tmp_path):
    actual = run_with_batch_replay(
        BirchSummary(spark, str(tmp_path), "svd_1"), POINT_BATCHES
    )
    assert actual == [(1, 2, [0.5], 0.25, 0.25), (2, 1, [9], 81, 0)]
    assert [
        row.id for row in spark.read.parquet(f"{tmp_path}/model/v0000000001").collect()
    ] == [1]


def test_merged_subcluster_stays_deleted_after_full_snapshot(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("clustermill.streaming.models.FULL_SAVE_EVERY", 2)
    job = BirchSummary(spark, str(tmp_path), "svd_1")
    for batch_id, rows in enumerate(
        [[(5, [0.0]), (6, [9.0])], [(1, [0.5])], [(7, [20.0])]]
    ):
        job.store(spark.createDataFrame(rows, "row_id long, x array<double>"), batch_id)
    assert collect_as_pandas(job.result(), "subcluster").iloc[
        :, :2
    ].to_numpy().tolist() == [[1, 2], [6, 1], [7, 1]]


def test_study_scores_sample_and_feed_with_its_fitted_models(spark, small_folder):
    actual = collect_as_pandas(
        streams.study_score_feed(spark, small_folder), "source", "id"
    )
    points = np.stack(actual.x)
    centres = np.stack(actual.centre)
    np.testing.assert_allclose(
        actual.distance, np.linalg.norm(points - centres, axis=1)
    )
    np.testing.assert_allclose(
        actual.distance,
        brute_force.distances(np.unique(centres, axis=0), points).min(axis=0),
    )
    sample = actual[actual.source == "sample"]
    scaled = brute_force.load_scaled(small_folder).loc[sample.id].to_numpy()
    np.testing.assert_allclose(
        np.stack(sample.x), scaled @ brute_force.svd(scaled, 20)[1], atol=1e-8
    )
    valid_line_ids = run_sql(sql_statement("stream_score_rows"), small_folder)[
        "line_id"
    ].to_pylist()
    assert (
        actual.id[actual.source == "feed"].tolist() == sorted(valid_line_ids)
        and not sample.n_unknown.any()
    )


def test_streaming_kmeans_preserves_totals_with_cost_close_to_batch(spark, odd_folder):
    _, vectors = brute_force.load_dense(odd_folder, "svd_20")
    actual = collect_as_pandas(
        streams.stream_minibatch_kmeans(spark, odd_folder), "label"
    )
    assert actual.n_points.sum() == len(vectors)
    np.testing.assert_allclose(
        actual.n_points @ np.stack(actual.centre), vectors.sum(axis=0)
    )
    batch_centres, _ = brute_force.lloyd(
        vectors, brute_force.load_centres(odd_folder, "svd_20", 7), 1
    )
    costs = [
        np.square(brute_force.distances(c, vectors).min(axis=0)).sum()
        for c in (np.stack(actual.centre), batch_centres)
    ]
    assert costs[0] <= 1.2 * costs[1]


def test_streaming_birch_preserves_totals_with_bounded_subcluster_count(
    spark, odd_folder
):
    _, vectors = brute_force.load_dense(odd_folder, "svd_20")
    actual = collect_as_pandas(streams.stream_birch_summary(spark, odd_folder))
    sums = np.stack(actual.linear_sum)
    assert actual.n_points.sum() == len(vectors) and actual.radius.max() <= 0.5
    np.testing.assert_allclose(
        [*sums.sum(axis=0), actual.squared_sum.sum()],
        [*vectors.sum(axis=0), np.sum(vectors**2)],
    )
    variances = (
        actual.squared_sum / actual.n_points
        - np.square(sums).sum(axis=1) / actual.n_points**2
    )
    np.testing.assert_allclose(actual.radius**2, variances, atol=1e-9)
    assert len(actual) <= 1.2 * brute_force.count_birch_subclusters(vectors)
