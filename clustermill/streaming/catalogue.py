"""Registry of streaming jobs with default settings. Each factory takes a session, a job folder and a data folder."""

from collections.abc import Callable

from pyspark.sql import SparkSession

from clustermill.clustering.models import RowModel, read_saved_model
from clustermill.functions.names import representation_name
from clustermill.sources.tables import read_table
from clustermill.streaming.base import StreamJob
from clustermill.streaming.feed import (
    ClassBalance,
    ColumnProfile,
    MatrixIngest,
    RowScoring,
)
from clustermill.streaming.models import BirchSummary, MiniBatchKMeans
from clustermill.streaming.runs import BestRuns, ExternalScores

# Identifies the saved model used for initialisation and scoring.
RANK, N_CLUSTERS = 20, 7
REPRESENTATION = representation_name(RANK)


def _build_row_scoring_job(spark: SparkSession, folder: str, tables: str) -> StreamJob:
    return RowScoring(spark, folder, RowModel.read(spark, tables, RANK, N_CLUSTERS))


def _build_external_scores_job(
    spark: SparkSession, folder: str, tables: str
) -> StreamJob:
    return ExternalScores(spark, folder, read_table(spark, tables, "point_targets"))


def _build_kmeans_job(spark: SparkSession, folder: str, tables: str) -> StreamJob:
    return MiniBatchKMeans(
        spark,
        folder,
        REPRESENTATION,
        read_saved_model(spark, tables, REPRESENTATION, N_CLUSTERS),
    )


STREAM_JOBS: dict[str, Callable[[SparkSession, str, str], StreamJob]] = {
    "ingest": lambda spark, folder, _: MatrixIngest(spark, folder),
    "column-profile": lambda spark, folder, _: ColumnProfile(spark, folder),
    "class-balance": lambda spark, folder, _: ClassBalance(spark, folder),
    "score-rows": _build_row_scoring_job,
    "best-runs": lambda spark, folder, _: BestRuns(spark, folder),
    "external-scores": _build_external_scores_job,
    "kmeans": _build_kmeans_job,
    "birch": lambda spark, folder, _: BirchSummary(spark, folder, REPRESENTATION),
}
