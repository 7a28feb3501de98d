"""Queries that cluster the preprocessed points."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.clustering import kmeans, mixture
from clustermill.clustering.birch import fit_birch
from clustermill.clustering.dbscan import DbscanParams, dbscan, summarise_runs
from clustermill.clustering.grid import (
    CLUSTER_COUNTS,
    DENSE_REPRESENTATIONS,
    MIN_SAMPLES,
    build_dbscan_runs,
)
from clustermill.clustering.models import read_saved_centres, read_saved_model
from clustermill.clustering.quantised_ward import quantised_ward
from clustermill.clustering.ward import cut_tree, build_ward_tree
from clustermill.execution import (
    checkpoint,
    run_concurrently,
    new_scratch_folder,
    create_small_frame,
    union_all,
)
from clustermill.functions.names import SPARSE_REPRESENTATION
from clustermill.operators import nearest
from clustermill.operators.points import PointSet, Sites
from clustermill.operators.radius_search import find_pairs_within_radius
from clustermill.plans.experiments import named_labels
from clustermill.scoring.evaluation import choose_by_silhouette
from clustermill.sources.labels import save_labels
from clustermill.sources.representations import read_dense_points, read_points
from clustermill.sources.tables import write_table


def _points(spark: SparkSession, folder: str, representation: str) -> PointSet:
    return PointSet(read_points(spark, folder, representation))


def _save_model(model: DataFrame, name: str) -> DataFrame:
    return write_table(model, new_scratch_folder(model.sparkSession, "models"), name)


def eps_neighbour_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find all pairs of distinct ``svd_50`` vectors within a distance of 0.3."""
    return find_pairs_within_radius(
        Sites(read_points(spark, folder, "svd_50"), ["x"]), 0.3
    )


def core_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the smallest eps that makes each ``svd_20`` point a core point, for each min_samples in the grid."""
    return nearest.core_distances(_points(spark, folder, "svd_20"), MIN_SAMPLES)


def _kmeans_labels(points: PointSet, n_clusters: int) -> DataFrame:
    models = kmeans.fit_kmeans(points, [n_clusters])
    _save_model(models[n_clusters].to_frame(points.spark), "centres")
    return kmeans.assign(points.frame, models).select("row_id", "label")


def kmeans_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Run k-means with k=7 on ``svd_100`` and save the centres."""
    return _kmeans_labels(_points(spark, folder, "svd_100"), 7)


def kmeans_sparse(spark: SparkSession, folder: str) -> DataFrame:
    """Run k-means with k=7 on the sparse representation and save the centres."""
    return _kmeans_labels(_points(spark, folder, SPARSE_REPRESENTATION), 7)


def kmeans_warm_start(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Warm-start from the saved ``svd_20`` k-means models and run 20 more iterations on the current points."""
    saved_models = list(
        read_saved_centres(spark, model_folder or folder).get("svd_20", {}).values()
    )
    rows = [
        (
            len(model.vectors),
            label,
            int(stats.counts[label]),
            float(stats.costs[label]),
            centre,
        )
        for model, stats in kmeans.refit(
            _points(spark, folder, "svd_20"), saved_models, iterations=20
        )
        for label, centre in enumerate(model.vectors.tolist())
    ]
    return create_small_frame(
        spark,
        rows,
        "n_clusters int, label int, n_points bigint, cost double, centre array<double>",
    )


def kmeans_choose_k(spark: SparkSession, folder: str) -> DataFrame:
    """Run k-means on ``svd_50`` for each cluster count in the grid and choose the best by silhouette score."""
    points = _points(spark, folder, "svd_50")
    return choose_by_silhouette(
        points, kmeans.assign(points.frame, kmeans.fit_kmeans(points, CLUSTER_COUNTS))
    )


def assign_nearest_centre(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every dense point to its nearest centre in each saved k-means model for its representation."""
    models = read_saved_centres(spark, folder)
    return kmeans.assign_by_representation(
        read_dense_points(spark, folder, *models), models
    ).select("rep", "n_clusters", "row_id", "label", "distance")


def gmm_labels(spark: SparkSession, folder: str, n_clusters: int = 5) -> DataFrame:
    """Fit a Gaussian mixture on ``svd_20``, save the model, and return each point's memberships."""
    points = _points(spark, folder, "svd_20")
    models = mixture.fit_mixtures(points, [n_clusters])
    _save_model(models[n_clusters].to_frame(spark).coalesce(1), "mixture")
    labels = mixture.memberships(points.frame, models).drop("n_clusters")
    return labels.withColumn("n_rounds", F.lit(models[n_clusters].n_iterations))


def gmm_warm_start(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Warm-start a mixture from the saved k=3 ``svd_20`` model and run up to ten iterations on the current points."""
    initial_model = mixture.Mixture.around(
        read_saved_model(spark, model_folder or folder, "svd_20", 3).vectors
    )
    fitted_model = mixture.refine_mixtures(
        _points(spark, folder, "svd_20"), {3: initial_model}, max_iterations=10
    )[3]
    variances_expr = (
        "transform(mean, (element, i) -> covariance[i * (size(mean) + 1)]) AS variances"
    )
    return fitted_model.to_frame(spark).selectExpr(
        "label", "weight", "mean", variances_expr
    )


def ward_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact Ward cluster labels for ``svd_20`` at each cluster count in the grid."""
    points = _points(spark, folder, "svd_20")
    return cut_tree(build_ward_tree(points), points.frame, points.count, CLUSTER_COUNTS)


def ward_merge_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Build, save and return the full Ward merge tree for ``svd_20``."""
    return _save_model(build_ward_tree(_points(spark, folder, "svd_20")), "merge_tree")


def ward_approximate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute nested approximate Ward clusters for ``svd_100`` in time linear in the number of points."""
    return quantised_ward(_points(spark, folder, "svd_100"), CLUSTER_COUNTS)


def birch_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Fit BIRCH on ``svd_20``, save the model, and return each point's subcluster and label per cluster count."""
    points = _points(spark, folder, "svd_20")
    model, assignments = fit_birch(points, CLUSTER_COUNTS)
    labels, _ = run_concurrently(
        spark,
        partial(model.predict, points),
        partial(_save_model, model.to_frame(), "birch"),
    )
    return labels.join(assignments, "row_id").select(
        "n_clusters", "row_id", "subcluster", "label"
    )


def dbscan_euclidean(spark: SparkSession, folder: str) -> DataFrame:
    """Run DBSCAN on ``svd_20`` with eps 0.5 and min_samples 5."""
    return dbscan(_points(spark, folder, "svd_20"), [DbscanParams(0.5, 5)]).drop("run")


def dbscan_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Run cosine DBSCAN on the sparse representation with eps 0.5 and min_samples 5."""
    return dbscan(
        _points(spark, folder, SPARSE_REPRESENTATION), [DbscanParams(0.5, 5)], "cosine"
    ).drop("run")


def dbscan_dense_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """Run cosine DBSCAN on ``svd_100`` with eps 0.01 and min_samples 5."""
    return dbscan(
        _points(spark, folder, "svd_100"), [DbscanParams(0.01, 5)], "cosine"
    ).drop("run")


def dbscan_sparse_euclidean(spark: SparkSession, folder: str) -> DataFrame:
    """Run DBSCAN on the sparse representation with its defaults: Euclidean, eps 1.5 and min_samples 10."""
    return dbscan(
        _points(spark, folder, SPARSE_REPRESENTATION), [DbscanParams(1.5, 10)]
    ).drop("run", "n_neighbours")


def dbscan_approximate(spark: SparkSession, folder: str) -> DataFrame:
    """Run cosine DBSCAN with eps 0.3 and min_samples 5 using hash-based search, which may miss a few neighbours."""
    points = _points(spark, folder, SPARSE_REPRESENTATION)
    return dbscan(points, [DbscanParams(0.3, 5)], "cosine", approximate=True).drop(
        "run"
    )


def _run_dbscan_grid(
    spark: SparkSession, folder: str, representation: str, results_folder: str
) -> DataFrame:
    runs = build_dbscan_runs(representation)
    param_grid = [DbscanParams(run["eps"], run["min_samples"]) for run in runs]
    labels = checkpoint(
        dbscan(_points(spark, folder, representation), param_grid, runs[0]["metric"])
    )
    save_labels(named_labels(labels, runs), results_folder)
    return summarise_runs(labels, param_grid).select(
        F.lit(representation).alias("rep"), "*"
    )


def dbscan_euclidean_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Run the grid's 30 DBSCAN configurations on the dense representations and save the labels."""
    output = new_scratch_folder(spark, "results")
    sweeps = (
        partial(_run_dbscan_grid, spark, folder, representation, output)
        for representation in DENSE_REPRESENTATIONS
    )
    return union_all(run_concurrently(spark, *sweeps))


def dbscan_cosine_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Run the grid's 8 cosine DBSCAN configurations on the sparse representation and save the labels."""
    return _run_dbscan_grid(
        spark, folder, SPARSE_REPRESENTATION, new_scratch_folder(spark, "results")
    ).drop("rep")
