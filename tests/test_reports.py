from pathlib import Path

import pandas as pd
import pytest

from clustermill.errors import InvalidInputError, MissingInputError
from clustermill.queries import reports
from clustermill.sources.tables import read_table


def read_csv(folder: Path) -> pd.DataFrame:
    return pd.concat(
        [pd.read_csv(part) for part in sorted(folder.glob("*.csv"))], ignore_index=True
    )


def test_report_errors_list_missing_inputs_and_columns(spark, small_folder, tmp_path):
    with pytest.raises(
        MissingInputError,
        match="dense_points.*point_targets.*run_labels.*clustering_metrics",
    ):
        reports.report_all_figures(spark, str(tmp_path))
    run_metrics = pd.read_parquet(f"{small_folder}/run_metrics.parquet")
    run_metrics.drop(columns="param_eps").to_parquet(tmp_path / "run_metrics.parquet")
    with pytest.raises(InvalidInputError, match="param_eps"):
        reports.report_dbscan_parameters(spark, str(tmp_path))


def test_runtime_quantiles_are_within_rank_tolerance(spark, odd_folder):
    records = pd.read_parquet(f"{odd_folder}/run_metrics.parquet").drop_duplicates(
        "run_seq"
    )
    groups = (
        records[records.runtime_sec.abs() < float("inf")]
        .groupby(["algorithm", "representation"])
        .runtime_sec
    )
    actual = reports.runtime_quantiles(spark, odd_folder).collect()
    assert len(actual) == groups.ngroups
    for row in actual:
        runtimes = groups.get_group((row.algorithm, row.representation))
        assert (row.n_runs, row.max_sec) == (len(runtimes), runtimes.max())
        for q, value in zip((0.5, 0.9, 0.99), (row.p50_sec, row.p90_sec, row.p99_sec)):
            assert (
                value in set(runtimes)
                and (runtimes < value).mean() - 0.005
                <= q
                <= (runtimes <= value).mean() + 0.005
            )
