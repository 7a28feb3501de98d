"""Online learning on a stream of dense points. Micro-batch n reads model version n - 1 and writes version n."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.clustering.birch import (
    SUMMARY_SCHEMA,
    THRESHOLD,
    to_singleton_subclusters,
    condense,
    build_condense_cells,
)
from clustermill.clustering.kmeans import Centres, ClusterStats, compute_cluster_stats
from clustermill.execution import (
    checkpoint,
    checkpoint_and_count,
    collect_bounded,
    lookup_side,
)
from clustermill.functions.numbers import scale_vector, squared_norm
from clustermill.kernels.arrays import column, to_arrow_table
from clustermill.operators.points import PointSet
from clustermill.operators.ranking import top_row_per_key
from clustermill.sources.representations import get_valid_points
from clustermill.sources.versions import VersionedTable
from clustermill.streaming.base import StreamJob

FULL_SAVE_EVERY = 16


class _PointJob(StreamJob):
    source = "dense_points"

    def __init__(
        self, spark: SparkSession, folder: str, representation: str, schema: str
    ):
        super().__init__(spark, folder)
        self._representation = representation
        self._models = VersionedTable(spark, f"{folder}/model", schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return get_valid_points(
            stream_df.filter(F.col("rep") == self._representation)
        ).drop("rep")


class MiniBatchKMeans(_PointJob):
    """Mini-batch k-means (Sculley, 2010): each centre is the running mean of all points ever assigned to it."""

    def __init__(
        self, spark: SparkSession, folder: str, representation: str, start: Centres
    ):
        super().__init__(
            spark,
            folder,
            representation,
            "label int, n_points bigint, centre array<double>",
        )
        self._start = start

    def _as_frame(self, counts: np.ndarray, centres: np.ndarray) -> DataFrame:
        labels = np.arange(len(counts), dtype=np.int32)
        return self.spark.createDataFrame(
            to_arrow_table(
                label=labels, n_points=counts.astype(np.int64), centre=centres
            )
        )

    def _model(self, version: int | None) -> DataFrame:
        if version is None:
            return self._as_frame(
                np.zeros(len(self._start.vectors)), self._start.vectors
            )
        return self._models.read(version)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        previous = self._model(batch_id - 1 if batch_id else None)
        previous = collect_bounded(
            previous, len(self._start.vectors), "centres"
        ).sort_by("label")
        model = Centres.from_table(previous)
        counts = column(previous, "n_points")
        (delta,) = compute_cluster_stats(PointSet(batch_df), [model])
        total = ClusterStats(
            counts + delta.counts,
            counts[:, None] * model.vectors + delta.sums,
            delta.costs,
        )
        self._models.write(
            batch_id,
            self._as_frame(total.counts, total.means(model.vectors)).coalesce(1),
        )

    def result(self) -> DataFrame:
        return self._model(self._models.latest())


class BirchSummary(_PointJob):
    """Condenses points into BIRCH subclusters, which ``clustering.birch.group_subclusters`` can cluster later.

    Each micro-batch processes only the subclusters in spatial cells within range of its points and writes only the
    changes, with a size-0 tombstone for each absorbed one. A snapshot is written every ``FULL_SAVE_EVERY`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        representation: str,
        threshold: float = THRESHOLD,
    ):
        super().__init__(
            spark, folder, representation, f"{SUMMARY_SCHEMA}, batch_id bigint"
        )
        self._threshold = threshold

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new = checkpoint(to_singleton_subclusters(batch_df))
        previous, n_previous = checkpoint_and_count(
            self._as_of(batch_id - 1 if batch_id else None)
        )
        cells = build_condense_cells(previous, n_previous)
        nearby = cells.locate(previous).join(
            lookup_side(cells.reached(new, self._threshold)), "cell", "semi"
        )
        candidates, n_candidates = checkpoint_and_count(nearby.drop("cell").union(new))
        merged = condense(candidates, n_candidates, self._threshold).subclusters
        if batch_id % FULL_SAVE_EVERY == 0:
            output = merged.union(previous.join(candidates, "id", "anti"))
        else:
            deletes = (
                candidates.join(merged, "id", "anti")
                .join(new, "id", "anti")
                .selectExpr("id", "0L", "NULL", "0D")
            )
            output = merged.join(
                candidates.join(new, "id", "anti"), ["id", "size"], "anti"
            ).union(deletes)
        self._models.write(
            batch_id, output.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )

    def _as_of(self, batch_id: int | None) -> DataFrame:
        versions = (
            ()
            if batch_id is None
            else range(batch_id - batch_id % FULL_SAVE_EVERY, batch_id + 1)
        )
        return (
            top_row_per_key(self._models.read(*versions), ["id"], ["batch_id"])
            .filter("size > 0")
            .drop("batch_id")
        )

    def subclusters(self) -> DataFrame:
        """Return the current subcluster summaries (id, size, x, scatter)."""
        return self._as_of(self._models.latest())

    def result(self) -> DataFrame:
        """Return each subcluster's additive clustering feature (count, linear sum, sum of squared norms) and radius."""
        return self.subclusters().select(
            F.col("id").alias("subcluster"),
            F.col("size").alias("n_points"),
            scale_vector("x", F.col("size")).alias("linear_sum"),
            (F.col("scatter") + F.col("size") * squared_norm("x")).alias("squared_sum"),
            F.expr("sqrt(scatter / size) AS radius"),
        )
