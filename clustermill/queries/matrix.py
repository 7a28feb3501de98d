"""Queries that ingest, profile, scale and sample the raw matrix, and reduce its dimensionality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.clustering.kmeans import assign, fit_kmeans
from clustermill.execution import run_concurrently, lookup_side, new_scratch_folder
from clustermill.functions.numbers import squared_norm
from clustermill.operators import profiling, sampling, scaling
from clustermill.operators.points import PointSet
from clustermill.operators.projection import fold_divisors, project_rows
from clustermill.operators.svd import fit_svd
from clustermill.plans import ingest
from clustermill.plans.holdout import cluster_with_holdout
from clustermill.plans.preprocess import preprocess, projection_model, scaled_rows
from clustermill.scoring.agreement import agreement_scores
from clustermill.sources.libsvm import POSITION, parse_libsvm, split_bodies
from clustermill.sources.matrix import LabelledMatrix, distinct_finite_cells
from clustermill.sources.tables import read_table, write_table

RANK = 20
SPECTRUM_RANK = 100


def ingest_raw_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the text feed as a matrix and return each line's status."""
    return ingest.ingest_feed(spark, folder, new_scratch_folder(spark, "raw"))


def ingest_libsvm(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the LIBSVM files as a matrix with rows numbered by position, and return each line's status."""
    return ingest.ingest_libsvm(
        spark,
        read_table(spark, folder, "libsvm_files"),
        new_scratch_folder(spark, "raw"),
    )


def matrix_upsert_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed into the stored matrix and return the merge action for each row."""
    return ingest.merge_feed(spark, folder, folder, new_scratch_folder(spark, "merged"))


def matrix_export_sparse_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Export the matrix as one sparse record per row and read it back."""
    export_folder = new_scratch_folder(spark, "export")
    write_table(LabelledMatrix.read(spark, folder).rows(), export_folder, "matrix_rows")
    return read_table(spark, export_folder, "matrix_rows")


def inspect_raw_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Profile shape, sparsity, duplicate rows, empty and full columns and class counts, with one row per measure."""
    return ingest.inspect_matrix(spark, folder)


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the class distribution and the row sparsity of each class."""
    n_columns = read_table(spark, folder, "matrix_columns").count()
    return profiling.class_distribution(LabelledMatrix.read(spark, folder), n_columns)


def column_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that use each column and flag empty or fully populated columns."""
    matrix = LabelledMatrix.read(spark, folder)
    columns = read_table(spark, folder, "matrix_columns")
    return profiling.column_activity(
        distinct_finite_cells(matrix.cells), columns, matrix.targets.count()
    )


def duplicate_row_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return all groups of duplicate rows, with the number of classes in each."""
    return profiling.duplicate_row_groups(LabelledMatrix.read(spark, folder))


def duplicate_rows_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Return a fast estimate of the number of duplicate rows."""
    return profiling.estimate_duplicate_rows(LabelledMatrix.read(spark, folder))


def drop_empty_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Drop empty columns, save the column mask, and return the entries with contiguous column IDs."""
    cells = read_table(spark, folder, "matrix_cells")
    mask = scaling.column_mask(
        read_table(spark, folder, "matrix_columns"),
        scaling.get_non_empty_columns(cells),
    )
    id_map = (
        write_table(mask, new_scratch_folder(spark, "mask"), "column_mask")
        .filter("kept")
        .select("col_id", "new_col_id")
    )
    return (
        distinct_finite_cells(cells)
        .join(lookup_side(id_map), "col_id")
        .select("row_id", "col_id", "new_col_id", "value")
    )


def maxabs_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Scale each column's entries to [-1, 1] and save the scaler."""
    cells = read_table(spark, folder, "matrix_cells")
    scaler = write_table(
        scaling.fit_scaler(cells), new_scratch_folder(spark, "models"), "scaler"
    )
    return scaling.apply_scaler(distinct_finite_cells(cells), scaler).withColumnRenamed(
        "value", "scaled"
    )


def saved_scaler_update(spark: SparkSession, folder: str) -> DataFrame:
    """Extend the saved scaler to cover the current matrix, flag out-of-range columns, and save the new scaler."""
    saved_model = read_table(spark, folder, "saved_projection")
    cells = read_table(spark, folder, "matrix_cells")
    updated = scaling.update_scaler(saved_model, cells).withColumnRenamed(
        "new_divisor", "divisor"
    )
    return write_table(
        updated, new_scratch_folder(spark, "models"), "scaler"
    ).withColumnRenamed("divisor", "new_divisor")


def stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each row's stratified sample membership and class quota, and save the sampled targets."""
    targets = sampling.stratified_sample(read_table(spark, folder, "matrix_targets"))
    write_table(
        targets.filter("sampled").select("row_id", "y"),
        new_scratch_folder(spark, "sample"),
        "point_targets",
    )
    return targets


def preprocess_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Scale, sample and reduce the matrix, and return the sample in all five dense representations."""
    output = new_scratch_folder(spark, "preprocessing")
    return preprocess(spark, folder, f"{output}/processed", f"{output}/models")


def svd_spectrum(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 singular values of the full scaled matrix and the energy fraction retained at each rank."""
    rows, _ = scaled_rows(LabelledMatrix.read(spark, folder))
    svd_model, total_energy = run_concurrently(
        spark,
        lambda: fit_svd(rows, SPECTRUM_RANK),
        lambda: rows.frame.agg(F.sum(squared_norm("vals"))).first()[0],
    )
    return svd_model.spectrum(total_energy or 1.0)


def svd_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each column's weights in the top 20 components, and save the scaler and components as one model."""
    rows, scaler = scaled_rows(LabelledMatrix.read(spark, folder))
    svd_model = fit_svd(rows, RANK)
    write_table(
        projection_model(scaler, svd_model, RANK),
        new_scratch_folder(spark, "models"),
        "saved_projection",
    )
    return svd_model.components()


def svd_project(spark: SparkSession, folder: str) -> DataFrame:
    """Project every row of the scaled matrix onto the top 20 SVD components."""
    rows, _ = scaled_rows(LabelledMatrix.read(spark, folder))
    return fit_svd(rows, RANK).project(rows.frame.drop("y"), RANK)


def svd_approximate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 100 approximate SVD components in a few passes, using the solver for very wide matrices."""
    rows, _ = scaled_rows(LabelledMatrix.read(spark, folder))
    return fit_svd(rows, SPECTRUM_RANK, approximate=True).components()


def project_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Project all raw rows with the saved scaler and SVD components, without refitting."""
    weights = fold_divisors(read_table(spark, folder, "saved_projection"))
    return project_rows(
        LabelledMatrix.read(spark, folder).rows().drop("y"), weights, RANK
    )


def reduce_and_cluster_matrix(
    spark: SparkSession, folder: str, n_clusters: int = 7
) -> DataFrame:
    """Run scaling, SVD and k-means, save the models and labels, and compute the ARI against the true classes."""
    output = new_scratch_folder(spark, "clustered")
    rows, scaler = scaled_rows(LabelledMatrix.read(spark, folder))
    svd_model = fit_svd(rows, RANK)
    points = PointSet(svd_model.project(rows.frame, RANK))
    models = fit_kmeans(points, [n_clusters])
    labels, *_ = run_concurrently(
        spark,
        lambda: write_table(
            assign(points.frame, models).select("row_id", "y", "label"),
            output,
            "labels",
        ),
        lambda: write_table(
            projection_model(scaler, svd_model, RANK), output, "saved_projection"
        ),
        lambda: write_table(
            models[n_clusters].to_frame(spark).coalesce(1), output, "centres"
        ),
    )
    ari = (
        agreement_scores(labels.groupBy("label", "y").agg(F.count("*").alias("n")), [])
        .first()
        .ari
    )
    return labels.withColumn("ari", F.lit(ari).cast("double"))


def libsvm_holdout_clusters(
    spark: SparkSession, folder: str, n_clusters: int = 7
) -> DataFrame:
    """Reduce and cluster the LIBSVM training files, then evaluate the clusters on the holdout files."""
    valid = parse_libsvm(
        split_bodies(read_table(spark, folder, "libsvm_files"))
    ).filter("status = 'stored'")
    lines = valid.selectExpr(
        *POSITION, "NOT split <=> 'train' AS held_out", "y", "col_ids", "vals"
    )
    return cluster_with_holdout(
        lines, new_scratch_folder(spark, "holdout"), RANK, n_clusters
    )
