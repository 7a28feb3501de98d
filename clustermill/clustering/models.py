"""Save and load fitted models as Parquet tables in a model folder.

Each run's model is stored under ``<representation>/<algorithm>/params=<parameters>``. Streaming jobs and warm starts
read two additional tables: ``saved_projection``, written by preprocessing, and ``saved_centres``, which holds the
latest k-means centres for each dense representation and cluster count.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.clustering.algorithms import Run
from clustermill.clustering.birch import BirchModel
from clustermill.clustering.centre_table import CentreTable
from clustermill.clustering.kmeans import Centres, assign
from clustermill.clustering.mixture import Mixture, memberships
from clustermill.errors import InvalidRunError, MissingInputError
from clustermill.execution import collect_bounded
from clustermill.functions.names import representation_name
from clustermill.operators.points import PointSet
from clustermill.operators.projection import fold_divisors, project_rows
from clustermill.sources import files
from clustermill.sources.tables import read_table, replace_partitions, table_path

log = logging.getLogger(__name__)

MAX_SAVED_CENTRES = 100_000


def model_path(folder: str, run: Run) -> str:
    """Return the path of a run's saved model."""
    return f"{_family_path(folder, run)}/params={run.suffix}"


def _family_path(folder: str, run: Run) -> str:
    return f"{folder}/{run.representation}/{run.algorithm}"


def save_models(models: DataFrame, runs: Sequence[Run], folder: str) -> None:
    """Save one family of models, overwriting their partitions. The ``run`` column is an index into ``runs``."""
    with_params = models.withColumn(
        "params", F.lit([run.suffix for run in runs])[F.col("run")]
    ).drop("run")
    replace_partitions(
        with_params.hint("rebalance", "params"), _family_path(folder, runs[0]), "params"
    )
    if (runs[0].algorithm, runs[0].input_type) == ("minibatch_kmeans", "dense"):
        upsert_centres(models, runs[0].representation, folder)


def upsert_centres(centres: DataFrame, representation: str, folder: str) -> None:
    """Upsert models (n_clusters, label, centre) into ``saved_centres``, keyed by representation and cluster count."""
    df = (
        centres.coalesce(1)
        .dropDuplicates(["n_clusters", "label"])
        .withColumn("rep", F.lit(representation))
    )
    df = df.selectExpr(
        "xxhash64(rep, n_clusters, label) AS centre_id",
        "rep",
        "n_clusters",
        "label",
        "centre",
    )
    replace_partitions(df, table_path(folder, "saved_centres"), "rep", "n_clusters")


def try_save_models(models: DataFrame, runs: Sequence[Run], folder: str) -> str:
    """Save models and return the Spark error message (empty on success), so a failed save does not lose the run."""
    try:
        save_models(models, runs, folder)
    except (Py4JJavaError, PySparkException) as error:
        message = (
            str(error.java_exception if isinstance(error, Py4JJavaError) else error)
            or type(error).__name__
        )
        log.warning("Could not save %s: %s", _family_path(folder, runs[0]), message)
        return message
    return ""


def predict_with_saved(points: PointSet, run: Run, folder: str) -> DataFrame:
    """Predict (row_id, label) for each point using only the run's saved model."""
    schemas = {
        "minibatch_kmeans": Centres.SCHEMA,
        "gmm": Mixture.SCHEMA,
        "birch": BirchModel.SCHEMA,
    }
    if run.algorithm not in schemas:
        raise InvalidRunError(
            f"'{run.algorithm}' has no model that labels new points; extend its labels instead."
        )
    run.require_input(sparse=points.sparse)
    files.require_paths(points.spark, model_path(folder, run))
    model_df = points.spark.read.schema(schemas[run.algorithm]).parquet(
        model_path(folder, run)
    )
    k = run["n_clusters"]
    if run.algorithm == "birch":
        labels = BirchModel.from_frame(model_df).predict(points)
    elif run.algorithm == "gmm":
        labels = memberships(
            points.frame,
            {k: Mixture.from_table(collect_bounded(model_df, k, "components"))},
        )
    elif points.sparse and model_df.count() > k:
        labels = CentreTable.from_frame(model_df, k).assign(points.frame)
    else:
        labels = assign(
            points.frame,
            {k: Centres.from_table(collect_bounded(model_df, k, "centres"))},
        )
    return labels.select("row_id", "label")


def read_saved_centres(
    spark: SparkSession, folder: str
) -> dict[str, dict[int, Centres]]:
    """Load the k-means models from ``saved_centres``, keyed by representation and cluster count."""
    table = collect_bounded(
        read_table(spark, folder, "saved_centres"), MAX_SAVED_CENTRES, "saved centres"
    )
    return {
        rep: {
            k: Centres.from_table(model_rows)
            for k, model_rows in _split_by(rep_rows, "n_clusters").items()
        }
        for rep, rep_rows in _split_by(table, "rep").items()
    }


def read_saved_model(
    spark: SparkSession, folder: str, representation: str, n_clusters: int
) -> Centres:
    """Load one model via :func:`read_saved_centres`, raising ``MissingInputError`` if it does not exist."""
    model = read_saved_centres(spark, folder).get(representation, {}).get(n_clusters)
    if model is None:
        raise MissingInputError(
            f"{folder} has no saved centres for {n_clusters} clusters on '{representation}'."
        )
    return model


@dataclass(frozen=True)
class RowModel:
    """Scores raw rows using a scaler and projection (col_id, divisor, weights) and k-means centres in that space."""

    projection: DataFrame
    centres: Centres

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, rank: int, n_clusters: int
    ) -> "RowModel":
        """Load the projection and centres from a model folder, raising an error that names any missing input."""
        files.require_paths(
            spark,
            table_path(folder, "saved_projection"),
            table_path(folder, "saved_centres"),
        )
        projection = read_table(spark, folder, "saved_projection")
        matching_projection = projection.filter(F.size("weights") == rank)
        if matching_projection.isEmpty() and not projection.isEmpty():
            raise MissingInputError(
                f"{folder} has no saved projection onto '{representation_name(rank)}'."
            )
        return cls(
            matching_projection,
            read_saved_model(spark, folder, representation_name(rank), n_clusters),
        )

    def score(self, df: DataFrame, key: str = "row_id") -> DataFrame:
        """Replace the raw entries with ``x``, ``n_unknown``, and the nearest ``centre`` with its label and distance."""
        n_clusters, rank = self.centres.vectors.shape
        points = project_rows(
            df, fold_divisors(self.projection), rank, key=key
        ).withColumn("point", F.col("x"))
        labelled = assign(points, {n_clusters: self.centres}).withColumnRenamed(
            "point", "x"
        )
        centres = F.broadcast(
            self.centres.to_frame(df.sparkSession).select("label", "centre")
        )
        return labelled.join(centres, "label").drop("n_clusters", "n_used")


def _split_by(table: pa.Table, key: str) -> dict:
    return {
        value: table.filter(pc.equal(table[key], value))
        for value in sorted(set(table[key].to_pylist()))
    }
