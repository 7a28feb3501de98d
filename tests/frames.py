"""Helpers for building small test inputs and collecting results."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from clustermill.operators.points import PointSet
from clustermill.operators.spatial import Granularity

# Small enough that a few hundred points trigger tree refinement, cell splitting and tile counting.
FINE_GRANULARITY = Granularity(cell_rows=48, tile_rows=24, levels_per_step=2)


def make_ids_with_gaps(count: int) -> np.ndarray:
    """Generate increasing, non-contiguous ids that span negative and positive values and exceed 32 bits."""
    return (np.arange(count) - count // 3) * 5_000_000_007


def dense_frame(spark, vectors, ids=None) -> DataFrame:
    ids = make_ids_with_gaps(len(vectors)) if ids is None else ids
    x = pa.array(np.asarray(vectors, float).tolist(), pa.list_(pa.float64()))
    return spark.createDataFrame(
        pa.table({"row_id": pa.array(ids, pa.int64()), "x": x})
    ).repartition(3)


def sparse_frame(spark, vectors) -> DataFrame:
    columns = {
        "row_id": make_ids_with_gaps(len(vectors)),
        "col_ids": pa.array(
            [np.flatnonzero(row) << 33 for row in vectors], pa.list_(pa.int64())
        ),
        "vals": pa.array([row[row != 0] for row in vectors], pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def make_point_set(spark, vectors, *, sparse: bool = False) -> PointSet:
    return PointSet(
        (sparse_frame if sparse else dense_frame)(spark, np.asarray(vectors, float))
    )


def make_clustered_vectors(n_rows: int, n_dims: int, seed: int = 0) -> np.ndarray:
    """Generate clusters and outliers on a 1/8 grid to force distance ties. About a third duplicate one vector."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 3, (8, n_dims))[rng.integers(8, size=n_rows)]
    vectors = (
        np.round(
            8
            * (
                centres
                + rng.normal(size=(n_rows, n_dims))
                * rng.choice([0.2, 1.2], (n_rows, 1))
            )
        )
        / 8
    )
    vectors[rng.random(n_rows) < 1 / 3] = vectors[0]
    return vectors


def make_sparse_vectors(n_rows: int, n_dims: int = 60, seed: int = 0) -> np.ndarray:
    """Generate sparse rows from noisy templates, including a nearly dense column, scalar multiples and zero vectors."""
    rng = np.random.default_rng(seed)
    templates = (rng.random((12, n_dims)) < 0.12)[rng.integers(12, size=n_rows)]
    nonzero_mask = templates ^ (
        rng.random((n_rows, n_dims)) < rng.choice([0.01, 0.1], (n_rows, 1))
    )
    nonzero_mask[:, 0] = rng.random(n_rows) < 0.9
    vectors = nonzero_mask * rng.integers(1, 3, (n_rows, n_dims)).astype(float)
    vectors[::7] = vectors[0] * rng.integers(1, 4, (len(vectors[::7]), 1))
    vectors[3::50] = 0
    return vectors


def count_size_estimate_digits(df: DataFrame) -> int:
    """Count the digits in Catalyst's size estimate. If it grows across iterations, planning soon dominates runtime."""
    return len(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def collect_as_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf
