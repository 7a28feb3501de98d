"""Dense representations: one vector per representation and point, partitioned by representation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.errors import MissingInputError
from clustermill.execution import checkpoint, run_concurrently
from clustermill.functions.names import (
    SPARSE_REPRESENTATION,
    representation_name,
    representation_rank,
)
from clustermill.functions.numbers import is_vector
from clustermill.sources.matrix import PREPARED_TABLES, LabelledMatrix
from clustermill.sources.tables import read_table, table_path, write_table

# SVD ranks used in a study: three for clustering and two for plotting.
RANKS = (100, 50, 20, 3, 2)


def get_valid_points(vectors: DataFrame) -> DataFrame:
    """Return deduplicated (rep, row_id, x) rows where ``x`` has exactly R finite values for ``svd_R``."""
    return vectors.filter(is_vector("x", representation_rank("rep"))).dropDuplicates(
        ["row_id", "rep"]
    )


def read_dense_points(spark: SparkSession, folder: str, *rep_names: str) -> DataFrame:
    """Read the valid points (rep, row_id, x) of the given representations (all by default)."""
    vectors = read_table(spark, folder, "dense_points")
    return get_valid_points(
        vectors.filter(F.col("rep").isin(*rep_names)) if rep_names else vectors
    )


def read_sparse_points(spark: SparkSession, folder: str) -> DataFrame:
    """Read one sparse point (row_id, col_ids, vals) per target, keeping only non-zero entries."""
    return (
        LabelledMatrix.read(spark, folder, PREPARED_TABLES)
        .without_zeros()
        .rows()
        .drop("y")
    )


def read_points(spark: SparkSession, folder: str, rep_name: str) -> DataFrame:
    """Read the points of a dense or sparse representation. The result is empty if it has no points."""
    if rep_name == SPARSE_REPRESENTATION:
        return read_sparse_points(spark, folder)
    return read_dense_points(spark, folder, rep_name).drop("rep")


def load_representation(spark: SparkSession, folder: str, rep_name: str) -> DataFrame:
    """Read only the partition of one dense representation, raising ``MissingInputError`` if it has no rows."""
    vectors = read_table(spark, folder, "dense_points").filter(F.col("rep") == rep_name)
    if vectors.isEmpty():
        raise MissingInputError(
            f"Representation '{rep_name}' is not stored in {table_path(folder, 'dense_points')}."
        )
    return vectors


def store_representations(
    vectors: DataFrame, folder: str, ranks: Sequence[int] = RANKS
) -> DataFrame:
    """Deduplicate vectors, then write valid ones to ``dense_points`` and invalid ones to ``rejected_points``.

    Returns (rep, row_id, status, n_copies). The status is the first of ``bad_rep``, ``no_vector``,
    ``wrong_length`` and ``not_finite`` that applies, otherwise ``stored``.
    """
    rank = representation_rank("rep")
    status = (
        F.when(~F.col("rep").isin([representation_name(r) for r in ranks]), "bad_rep")
        .when(F.col("x").isNull(), "no_vector")
        .when(F.size("x") != rank, "wrong_length")
        .when(~is_vector("x", rank), "not_finite")
        .otherwise("stored")
    )
    deduplicated = vectors.groupBy("row_id", "rep").agg(
        F.first("x").alias("x"), F.count("*").alias("n_copies")
    )
    validated = checkpoint(deduplicated.withColumn("status", status))
    accepted = validated.filter("status = 'stored'").select("rep", "row_id", "x")
    rejected = validated.filter("status != 'stored'").selectExpr(
        "rep", "row_id", "x", "status AS reason"
    )
    run_concurrently(
        vectors.sparkSession,
        lambda: write_table(accepted, folder, "dense_points", "rep"),
        lambda: write_table(rejected, folder, "rejected_points"),
    )
    return validated.select("rep", "row_id", "status", "n_copies")
