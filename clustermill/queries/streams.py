"""Queries that backfill a streaming job from a stored table and return the job's result."""

from pyspark.sql import DataFrame, SparkSession

from clustermill.clustering.algorithms import Run
from clustermill.clustering.models import RowModel
from clustermill.execution import new_scratch_folder, choose_task_count
from clustermill.plans.experiments import run_experiments
from clustermill.plans.preprocess import preprocess
from clustermill.plans.study import StudyFolders
from clustermill.sources.matrix import LabelledMatrix
from clustermill.sources.tables import read_table
from clustermill.streaming.catalogue import (
    N_CLUSTERS,
    RANK,
    REPRESENTATION,
    STREAM_JOBS,
)

# Minimum and maximum number of row IDs to track per state store partition.
STATE_ROWS_PER_PARTITION = (4096, 4_000_000)


def _backfill(
    spark: SparkSession, folder: str, job_name: str, model_folder: str | None = None
) -> DataFrame:
    job = STREAM_JOBS[job_name](
        spark, new_scratch_folder(spark, job_name), model_folder or folder
    )
    table = read_table(spark, folder, job.source)
    return job.backfill(
        table,
        state_partitions=choose_task_count(
            spark, table.count(), *STATE_ROWS_PER_PARTITION
        ),
    )


def stream_ingest_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each matrix row in the feed."""
    return _backfill(spark, folder, "ingest")


def stream_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute column activity and max-abs scaling divisors for the feed."""
    return _backfill(spark, folder, "column-profile")


def stream_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily class balance and row density for the feed."""
    return _backfill(spark, folder, "class-balance")


def stream_score_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each valid feed line to a cluster using the saved projection and centres."""
    return _backfill(spark, folder, "score-rows").drop("x", "centre")


def study_score_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Preprocess and run k-means, then score the study's sample and the streamed feed with the saved models."""
    study = StudyFolders.under(new_scratch_folder(spark, "study"))
    preprocess(spark, folder, study.processed, study.models)
    run = Run.of("minibatch_kmeans", REPRESENTATION, n_clusters=N_CLUSTERS)
    run_experiments(spark, study.processed, study.results, study.models, [run])

    targets = read_table(spark, study.processed, "point_targets")
    sample_matrix = LabelledMatrix(read_table(spark, folder, "matrix_cells"), targets)
    scored_sample = RowModel.read(spark, study.models, RANK, N_CLUSTERS).score(
        sample_matrix.rows()
    )
    score_cols = ("x", "n_unknown", "label", "centre", "distance")
    scored_feed = _backfill(spark, folder, "score-rows", study.models).selectExpr(
        "'feed'", "line_id", *score_cols
    )
    return scored_sample.selectExpr(
        "'sample' AS source", "row_id AS id", *score_cols
    ).union(scored_feed)


def stream_best_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best run per study, algorithm and representation from the run records."""
    return _backfill(spark, folder, "best-runs")


def stream_external_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's cluster counts, ARI and NMI from its label stream."""
    return _backfill(spark, folder, "external-scores")


def stream_minibatch_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Update the saved k-means model with each micro-batch of points and return the result."""
    return _backfill(spark, folder, "kmeans")


def stream_birch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally summarise the points as BIRCH subclusters."""
    return _backfill(spark, folder, "birch")
