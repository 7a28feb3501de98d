"""Standard parameter grid for a study: 26 runs on each of three dense representations and 12 on the sparse one."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from clustermill.clustering.algorithms import ALGORITHMS, COUNTED_ALGORITHMS, Run
from clustermill.execution import create_small_frame
from clustermill.functions.names import PARAMETER_ORDER, SPARSE_REPRESENTATION
from clustermill.sources.metrics import RECORD_TYPES

# Parameter values for the grid search.
DENSE_REPRESENTATIONS = ("svd_100", "svd_50", "svd_20")
CLUSTER_COUNTS = (2, 3, 5, 7)
EUCLIDEAN_EPS = (0.3, 0.5, 0.7, 1.0, 1.5)
COSINE_EPS = (0.3, 0.5, 0.7, 1.0)
MIN_SAMPLES = (5, 10)

_PARAMETERS = ", ".join(
    f"param_{name} {RECORD_TYPES[f'param_{name}']}" for name in PARAMETER_ORDER
)
SETTINGS_SCHEMA = f"run_id string, algorithm string, representation string, input_type string, {_PARAMETERS}"


def build_cluster_count_runs(representation: str) -> list[Run]:
    """Build a run for each cluster count and each algorithm that takes one and supports the representation."""
    is_dense = representation != SPARSE_REPRESENTATION
    algorithms = [
        name for name in COUNTED_ALGORITHMS if is_dense or ALGORITHMS[name].takes_sparse
    ]
    return [
        Run.of(name, representation, n_clusters=k)
        for k, name in product(CLUSTER_COUNTS, algorithms)
    ]


def build_dbscan_runs(representation: str) -> list[Run]:
    """Build the DBSCAN parameter sweep: Euclidean for dense representations, cosine for the sparse one."""
    is_sparse = representation == SPARSE_REPRESENTATION
    eps_values, extra_params = (
        (COSINE_EPS, {"metric": "cosine"}) if is_sparse else (EUCLIDEAN_EPS, {})
    )
    return [
        Run.of("dbscan", representation, eps=eps, min_samples=m, **extra_params)
        for eps, m in product(eps_values, MIN_SAMPLES)
    ]


def build_standard_grid() -> list[Run]:
    """Build all 90 runs in the order of the metrics table."""
    representations = (*DENSE_REPRESENTATIONS, SPARSE_REPRESENTATION)
    return [
        run
        for rep in representations
        for run in build_cluster_count_runs(rep) + build_dbscan_runs(rep)
    ]


def to_settings_row(run: Run) -> tuple:
    """Return a run's name and settings as a row matching ``SETTINGS_SCHEMA``."""
    return (
        run.name,
        run.algorithm,
        run.representation,
        run.input_type,
        *map(run.params.get, PARAMETER_ORDER),
    )


def runs_to_frame(spark: SparkSession, runs: Sequence[Run]) -> DataFrame:
    """Convert runs to a DataFrame with a zero-based ``run`` index, ``run_id`` and the settings columns."""
    rows = [(i, *to_settings_row(run)) for i, run in enumerate(runs)]
    return create_small_frame(spark, rows, f"run int, {SETTINGS_SCHEMA}")
