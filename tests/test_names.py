import numpy as np
from pyspark.sql import functions as F

from clustermill.clustering.algorithms import Run
from clustermill.clustering.grid import runs_to_frame, build_standard_grid
from clustermill.functions.names import (
    file_safe,
    four_decimals,
    plain_decimal,
    plot_title,
    run_name,
)


def apply_column_function(spark, function, values, data_type="double"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_file_safe_sanitises_names(spark):
    assert apply_column_function(
        spark, file_safe, ["__a b/c", "é.x-1__y?", "??"], "string"
    ) == ["a_b_c", ".x-1__y", ""]


def test_four_decimals_matches_python_rounding_near_ties(spark):
    values = [step / 100_000 for step in range(-3005, 3005, 10)] + [
        -0.0,
        -1e-9,
        0.03125,
        1234.5,
    ]
    assert apply_column_function(spark, four_decimals, values) == [
        f"{value:.4f}" for value in values
    ]


def test_plain_decimal_uses_shortest_form_without_exponent(spark):
    values = [
        1.0,
        0.3,
        0.1 + 0.2,
        1e-4,
        -2.5e-7,
        1e7,
        12_345_678.25,
        2e23,
        1 / 3e10,
        0.0,
    ]
    assert apply_column_function(spark, plain_decimal, values) == [
        np.format_float_positional(v, trim="0") for v in values
    ]


def test_plot_title_omits_null_fields(spark):
    rows = [("dbscan", "svd_20", 0.12344, 2, 7), ("gmm", "svd_50", -0.00001, None, 0)]
    df = spark.createDataFrame(
        rows, ["algorithm", "representation", "ari", "n_clusters_found", "n_noise"]
    )
    assert [row[0] for row in df.select(plot_title()).collect()] == [
        "dbscan on svd_20 | ARI=0.1234 | clusters=2 | noise=7",
        "gmm on svd_50 | ARI=-0.0000 | noise=0",
    ]


def test_run_name_is_reconstructed_from_run_record(spark):
    runs = [
        *build_standard_grid(),
        Run.of("dbscan", "svd_3", min_samples=1, eps=0.00002),
    ]
    assert [
        row[0] for row in runs_to_frame(spark, runs).select(run_name()).collect()
    ] == [run.name for run in runs]
    assert runs[88].name == "dbscan_full_sparse_eps-1.0_min_samples-5_metric-cosine"
