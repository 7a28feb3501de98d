import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from clustermill.kernels.arrays import to_arrow_table
from clustermill.scoring.agreement import agreement_scores
from clustermill.scoring.evaluation import evaluate
from tests import brute_force
from tests.frames import dense_frame, collect_as_pandas, make_ids_with_gaps

N_ROWS = 400
RNG = np.random.default_rng(1)
LABELS_BY_RUN = {
    "few": RNG.integers(3, size=N_ROWS),
    "many": np.where(RNG.random(N_ROWS) < 0.4, -1, RNG.integers(150, size=N_ROWS)),
    "short": RNG.integers(-1, 5, size=N_ROWS - 90),
    "tiny": RNG.integers(2, size=70),
    "tiny too": RNG.integers(4, size=60),
}


def make_scoring_inputs(spark, points_df):
    rows = [
        (name, "r", int(i), int(label))
        for name, labels in LABELS_BY_RUN.items()
        for i, label in zip(make_ids_with_gaps(N_ROWS), labels)
    ]
    labels = spark.createDataFrame(
        rows, "run_id string, rep string, row_id long, label int"
    )
    return labels, points_df.withColumn("rep", F.lit("r"))


def assert_silhouettes(actual_df, distances):
    expected = [
        brute_force.silhouettes(distances[: len(labels), : len(labels)], labels)
        for labels in LABELS_BY_RUN.values()
    ]
    np.testing.assert_allclose(
        collect_as_pandas(actual_df, "run", "row_id").silhouette,
        np.concatenate(expected),
        atol=1e-9,
    )


@pytest.fixture(scope="module")
def stored_measures(odd_folder):
    return brute_force.all_measures(
        odd_folder, pd.read_parquet(f"{odd_folder}/run_labels.parquet")
    )


@pytest.mark.parametrize("wave_runs", [3, 1_000])
def test_evaluate_matches_hand_computed_scores(spark, monkeypatch, wave_runs):
    monkeypatch.setattr("clustermill.scoring.runs.WAVE_RUNS", wave_runs)
    runs = {
        "pairs": [0, 0, 1, 1],
        "renamed": [7, 7, 3, 3],
        "split": [0, 0, 1, 2],
        "one and noise": [0, 0, 0, -1],
    }
    rows = [
        (name, "r", i, label)
        for name, labels in (runs | {"noise": [-1] * 4}).items()
        for i, label in enumerate(labels)
    ]
    scores = evaluate(
        spark.createDataFrame(
            rows, "run_id string, rep string, row_id long, label int"
        ),
        dense_frame(spark, [[0], [1], [10], [11]], range(4)).withColumn(
            "rep", F.lit("r")
        ),
        spark.createDataFrame(list(enumerate("aabb")), "row_id long, y string"),
    )
    scores = {row.run_id: row[2:] for row in scores.collect()}
    assert (
        scores["pairs"]
        == scores["renamed"]
        == pytest.approx((2, 0, 0.899749, 0.1, 200, 1, 1))
    )
    assert scores["split"][-2:] == pytest.approx((4 / 7, 0.8))
    assert scores["one and noise"][:5] == (1, 1, None, None, None)
    assert scores["noise"] == (0, 4, None, None, None, 0, 0)


def test_agreement_scores_handle_pair_counts_exceeding_64_bits(spark):
    counts = [
        (0, "a", 3 * 10**12),
        (0, "b", 10**12),
        (1, "a", 10**12),
        (1, "b", 3 * 10**12),
    ]
    scores = agreement_scores(
        spark.createDataFrame(counts, "label int, y string, n long"), []
    ).first()
    assert (scores.ari, scores.nmi) == pytest.approx((0.25, 0.75 * np.log2(1.5) - 0.25))
