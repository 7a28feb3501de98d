"""Compute all seven quality metrics for any number of runs."""

from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.execution import (
    checkpoint,
    run_concurrently,
    create_small_frame,
    union_all,
)
from clustermill.operators.points import PointSet
from clustermill.scoring.agreement import external_scores
from clustermill.scoring.centroids import (
    Centroids,
    calinski_harabasz,
    davies_bouldin,
    davies_bouldin_ratios,
)
from clustermill.scoring.runs import (
    CLUSTER_KEY_EXPR,
    CLUSTER_LABEL_EXPR,
    CLUSTER_RUN_EXPR,
    ClusteredPoints,
    Labellings,
)
from clustermill.scoring.silhouette import (
    estimated_silhouettes,
    mean_silhouettes,
    point_silhouettes,
)

INTERNAL_MEASURES = ("silhouette", "davies_bouldin", "calinski_harabasz")
MEASURES = ("n_clusters_found", "n_noise", *INTERNAL_MEASURES, "ari", "nmi")


def iter_clustered_points(
    labels: DataFrame, vectors: DataFrame
) -> Iterator[tuple[ClusteredPoints, DataFrame]]:
    """Yield each run batch's labels joined to ``vectors`` (rep, row_id, ...) and its lookup (run, run_id, rep)."""
    for batch in Labellings.waves(labels):
        yield ClusteredPoints(
            checkpoint(batch.frame.join(vectors, ["row_id", "rep"]))
        ), batch.names


def _join_measures(runs: DataFrame, *metric_dfs: DataFrame) -> DataFrame:
    """Left-join metric tables, each with at most one row per run, to a batch of ``runs``."""
    return reduce(
        lambda joined, metric_df: joined.join(F.broadcast(metric_df), "run", "left"),
        metric_dfs,
        runs,
    )


def _internal_scores(
    points: ClusteredPoints, silhouette_tolerance: float | None = None
) -> list[DataFrame]:
    """Return one materialised (run, metric) DataFrame per internal metric, covering the runs it applies to."""

    def compute_silhouettes() -> DataFrame:
        if silhouette_tolerance:
            return estimated_silhouettes(points, silhouette_tolerance)
        return checkpoint(mean_silhouettes(point_silhouettes(points)))

    def compute_centroid_scores() -> list[DataFrame]:
        if "x" not in points.frame.columns:
            return [
                create_small_frame(
                    points.spark,
                    [],
                    "run int, calinski_harabasz double, davies_bouldin double",
                )
            ]
        centroids = Centroids(points)
        ch_scores = calinski_harabasz(centroids).select("run", "calinski_harabasz")
        db_scores = davies_bouldin(davies_bouldin_ratios(centroids))
        return run_concurrently(
            points.spark, partial(checkpoint, ch_scores), partial(checkpoint, db_scores)
        )

    silhouettes, centroid_scores = run_concurrently(
        points.spark, compute_silhouettes, compute_centroid_scores
    )
    return [silhouettes, *centroid_scores]


def evaluate(
    labels: DataFrame,
    vectors: DataFrame,
    targets: DataFrame,
    *,
    silhouette_tolerance: float | None = None,
) -> DataFrame:
    """Return run_id, rep and the seven metrics for each run in ``labels`` (run_id, rep, row_id, label).

    ``vectors`` has one row per (rep, row_id), with either ``x`` (dense) or ``col_ids`` and ``vals`` (sparse).
    Counts use all rows of a run, internal metrics use rows with a vector, and ARI and NMI use rows with a class.
    Metrics that do not apply are null. If ``silhouette_tolerance`` is set, the silhouette is estimated.
    """
    return union_all(
        _evaluate_run_batch(batch, vectors, targets, silhouette_tolerance)
        for batch in Labellings.waves(labels)
    )


def _evaluate_run_batch(
    labellings: Labellings,
    vectors: DataFrame,
    targets: DataFrame,
    silhouette_tolerance: float | None,
) -> DataFrame:
    flagged_vectors = vectors.withColumn("has_vector", F.lit(True))
    points = checkpoint(
        labellings.frame.join(flagged_vectors, ["row_id", "rep"], "left")
    )
    contingency = (
        points.join(targets, "row_id", "left")
        .selectExpr("explode(clusters) AS cluster", "y")
        .groupBy("cluster", "y")
        .count()
        .selectExpr(
            f"{CLUSTER_RUN_EXPR} AS run",
            f"{CLUSTER_LABEL_EXPR} AS label",
            "y",
            "count AS n",
        )
    )
    external, internal = run_concurrently(
        points.sparkSession,
        lambda: checkpoint(external_scores(contingency, ["run"])),
        lambda: _internal_scores(
            ClusteredPoints(points.filter("has_vector")), silhouette_tolerance
        ),
    )
    return _join_measures(labellings.names, external, *internal).select(
        "run_id", "rep", *MEASURES
    )


def choose_by_silhouette(points: PointSet, labels: DataFrame) -> DataFrame:
    """Add each clustering's estimated ``silhouette`` to ``labels`` (n_clusters, row_id, label) and flag the
    highest as ``chosen``, breaking ties by fewest clusters."""
    labels = checkpoint(labels.select("n_clusters", "row_id", "label"))
    per_point = labels.withColumnRenamed("n_clusters", "run").groupBy("row_id")
    per_point = per_point.agg(
        F.expr(f"collect_set({CLUSTER_KEY_EXPR}) AS clusters")
    ).withColumn("rep", F.lit("points"))
    clustered = ClusteredPoints(checkpoint(per_point.join(points.frame, "row_id")))
    scores = dict(estimated_silhouettes(clustered).collect())
    best_k = max(sorted(scores), key=scores.get, default=None)
    candidates = [
        (shape.run, scores.get(shape.run), shape.run == best_k)
        for shape in clustered.shapes
    ]
    candidates = create_small_frame(
        points.spark, candidates, "n_clusters int, silhouette double, chosen boolean"
    )
    return labels.join(F.broadcast(candidates), "n_clusters")


def class_separation(points: DataFrame) -> DataFrame:
    """Return one row of internal metrics for dense points (row_id, x) with true class ``label``, including -1."""
    single_run = points.withColumn("run", F.lit(0))
    clustered = single_run.selectExpr(
        "'points' AS rep", "row_id", "x", f"array({CLUSTER_KEY_EXPR}) AS clusters"
    )
    clustered = ClusteredPoints(checkpoint(clustered), has_noise=False)
    scores = _join_measures(clustered.shape_frame(), *_internal_scores(clustered))
    count_exprs = (
        "coalesce(max(n_points), 0) AS n_points",
        "coalesce(max(n_groups), 0) AS n_classes",
    )
    return scores.selectExpr(
        *count_exprs, *(f"max({name}) AS {name}" for name in INTERNAL_MEASURES)
    )
