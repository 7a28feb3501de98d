"""Queries over the run history and the reports built from it."""

from pyspark.sql import DataFrame, SparkSession

from clustermill.analysis import best_runs, history, parameters
from clustermill.analysis.best_runs import METRICS, MODEL
from clustermill.analysis.scatter import density_bins
from clustermill.clustering.grid import build_standard_grid
from clustermill.execution import checkpoint, new_scratch_folder
from clustermill.plans import reports
from clustermill.sources.labels import read_labels
from clustermill.sources.metrics import (
    distinct_records,
    read_metrics_csv,
    read_records,
    read_run_history,
    write_metrics_csv,
    write_record_tables,
)
from clustermill.sources.representations import read_dense_points
from clustermill.sources.tables import read_table
from clustermill.streaming.base import split_into_batches


def report_true_class_scatter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data for the 2-D and 3-D scatter plots by true class."""
    vectors = read_table(spark, folder, "dense_points")
    targets = read_table(spark, folder, "point_targets")
    return reports.report_classes(
        vectors, targets, new_scratch_folder(spark, "reports")
    ).rows


def report_cluster_scatter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data for the 2-D and 3-D scatter plots by cluster, for the runs with the best ARI."""
    inputs = (
        read_records(spark, folder),
        read_labels(spark, folder),
        read_table(spark, folder, "dense_points"),
    )
    return reports.report_clusters(*inputs, new_scratch_folder(spark, "reports")).rows


def report_metric_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Rank algorithms and representations by their best ARI, NMI and silhouette, and by runtime."""
    return reports.report_metrics(
        read_records(spark, folder), new_scratch_folder(spark, "reports")
    ).rows


def report_dbscan_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the heatmap data for DBSCAN's eps and min_samples."""
    return reports.report_dbscan(
        read_records(spark, folder), new_scratch_folder(spark, "reports")
    ).rows


def report_k_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ARI, NMI and silhouette curves by number of clusters."""
    return reports.report_cluster_counts(
        read_records(spark, folder), new_scratch_folder(spark, "reports")
    ).rows


def report_all_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Write all five reports and return the row count of each figure."""
    return reports.write_all_reports(
        spark, folder, folder, folder, new_scratch_folder(spark, "reports")
    )


def scatter_density_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Count points per run, cluster and ``svd_2`` grid cell, for datasets too large to plot point by point."""
    return density_bins(
        read_dense_points(spark, folder, "svd_2"), read_labels(spark, folder)
    )


def selected_models(spark: SparkSession, folder: str) -> DataFrame:
    """Return the runs to plot for each study, with selection flags, plot titles and file names."""
    flags = ("best_sparse", "best_reduced", "best_of_algorithm")
    selected = best_runs.select_models(read_records(spark, folder))
    return selected.select(
        "run_seq", "study_id", *MODEL, "ari", *flags, "title", "file_stem"
    )


def parameter_grid_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sorted grid tables as CSV and return each record's table name and position."""
    tables = checkpoint(parameters.grid_tables(read_records(spark, folder)))
    write_record_tables(
        tables, new_scratch_folder(spark, "reports"), "tables", ["study_id", "position"]
    )
    return tables.select("run_seq", "study_id", "table_name", "position", *METRICS)


def dbscan_heatmap_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot DBSCAN results with min_samples as rows and the grid's eps values as columns."""
    return parameters.heatmap_pivot(read_records(spark, folder))


def best_k_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best number of clusters for each metric, and the ARI lost by selecting on silhouette."""
    return parameters.best_cluster_counts(read_records(spark, folder))


def sparse_versus_reduced(spark: SparkSession, folder: str) -> DataFrame:
    """Compare clustering quality and runtime of sparse and reduced representations across all studies."""
    return best_runs.sparse_versus_reduced(read_records(spark, folder))


def grid_missing_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standard grid runs missing from each study."""
    return history.missing_runs(read_records(spark, folder), build_standard_grid())


def labels_locate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each record's run ID and whether labels are stored for it."""
    label_status = history.locate_labels(
        read_records(spark, folder), read_labels(spark, folder)
    )
    return label_status.select("run_seq", "run_id", "status", "n_labels")


def model_save_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise model save failures by algorithm, with counts and reasons."""
    return history.save_failures(read_records(spark, folder))


def runtime_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the median, p90, p99 and maximum fit time per algorithm and representation."""
    return history.runtime_quantiles(read_records(spark, folder))


def metrics_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deduplicated run records to CSV and read them back."""
    export_folder = new_scratch_folder(spark, "export")
    write_metrics_csv(distinct_records(read_records(spark, folder)), export_folder)
    return read_metrics_csv(spark, export_folder)


def metrics_upsert_reruns(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the run history into a stored table in batches and return the latest record for each run."""
    current_table = history.current_records(spark, new_scratch_folder(spark, "metrics"))
    for batch in split_into_batches(read_run_history(spark, folder)):
        current_table.merge(batch)
    current_table.compact()
    return current_table.read().select(
        "run_seq", "study_id", *MODEL, "ari", "runtime_sec"
    )
