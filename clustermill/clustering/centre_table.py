"""Distributed k-means centres for sparse data with too many columns to broadcast the model."""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.execution import checkpoint_and_count, scratch_table
from clustermill.functions.numbers import squared_norm
from clustermill.kernels.arrays import column, matrix, to_arrow_table
from clustermill.operators.points import map_batches, schema_of
from clustermill.operators.projection import project_rows

SAVED_COLUMNS_PER_ROW = 65_536


@dataclass(frozen=True)
class CentreTable:
    """The non-zero ``entries`` (label, col_id, value) of all centres, and each centre's squared norm."""

    entries: DataFrame
    norms: np.ndarray
    n_entries: int

    @classmethod
    def of(cls, entries: DataFrame, n_centres: int) -> "CentreTable":
        """Checkpoint ``entries`` to shared storage and compute each centre's squared norm."""
        entries, n_entries = checkpoint_and_count(
            entries.select("label", "col_id", "value"), save=scratch_table
        )
        sq_norms = (
            entries.groupBy("label").agg(F.expr("sum(value * value) AS norm")).toArrow()
        )
        return cls(
            entries,
            np.bincount(column(sq_norms, "label"), column(sq_norms, "norm"), n_centres),
            n_entries,
        )

    @classmethod
    def from_frame(cls, df: DataFrame, n_centres: int) -> "CentreTable":
        """Load centres from the output of :meth:`to_frame`."""
        return cls.of(
            df.selectExpr(
                "label", "inline(arrays_zip(col_ids, centre)) AS (col_id, value)"
            ),
            n_centres,
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise each centre as (label, centre, col_ids) rows: one per chunk of entries, plus one empty row."""
        bucket = F.pmod(
            F.xxhash64("col_id"),
            F.lit(math.ceil(self.n_entries / SAVED_COLUMNS_PER_ROW) or 1),
        )
        chunks = self.entries.groupBy("label", bucket).agg(
            F.expr("sort_array(collect_list((col_id, value))) AS piece")
        )
        placeholders = spark.range(len(self)).selectExpr(
            "int(id)", "array()", "array()"
        )
        return chunks.selectExpr(
            "label", "piece.value AS centre", "piece.col_id AS col_ids"
        ).union(placeholders)

    def __len__(self) -> int:
        return len(self.norms)

    def __getitem__(self, indices: np.ndarray | slice) -> "CentreTable":
        """Select a subset of the centres and relabel them from 0."""
        labels = np.arange(len(self))[indices]
        new_label = (F.array_position(F.lit(labels.tolist()), F.col("label")) - 1).cast(
            "int"
        )
        entries = self.entries.withColumn("label", new_label).filter("label >= 0")
        return CentreTable(entries, self.norms[labels], self.n_entries)

    def beside(self, other: "CentreTable") -> "CentreTable":
        """Concatenate these centres with those of ``other``, offsetting its labels by ``len(self)``."""
        entries = self.entries.union(
            other.entries.withColumn("label", F.col("label") + len(self))
        )
        return CentreTable(
            entries,
            np.append(self.norms, other.norms),
            self.n_entries + other.n_entries,
        )

    def score(
        self,
        points: DataFrame,
        kernel: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.Table]],
        schema: str,
    ) -> DataFrame:
        """Apply ``kernel`` to each batch of sparse points and its scores. Batches include squared norms as ``norm``.

        A score is the squared point-to-centre distance minus ``norm``. Dot products are computed with a join.
        """
        sq_norms = self.norms
        by_label = self.entries.groupBy("col_id").agg(
            F.expr("map_from_entries(collect_list((label, value))) AS known")
        )
        weights = f"transform(sequence(0, {len(self) - 1}), label -> coalesce(known[label], 0D)) AS weights"
        rows = points.withColumns(
            {"norm": squared_norm("vals"), "vector": F.struct("col_ids", "vals")}
        )
        dots = project_rows(
            rows, by_label.selectExpr("col_id", weights), len(self), max_values=0
        )
        dots = dots.select(
            *points.drop("col_ids", "vals").columns, "vector.*", "norm", "x"
        )
        return map_batches(
            dots,
            lambda batch: kernel(batch.drop_columns("x"), sq_norms - 2 * matrix(batch)),
            schema,
        )

    def assign(self, points: DataFrame) -> DataFrame:
        """Replace each point's vector with its assignment (n_clusters, label, distance); ties use the lowest label."""
        passthrough_df = points.drop("col_ids", "vals")
        passthrough_cols = passthrough_df.columns

        def assign_batch(batch: pa.RecordBatch, scores: np.ndarray):
            yield to_arrow_table(
                **{name: batch.column(name) for name in passthrough_cols},
                n_clusters=np.full(*scores.shape, np.int32),
                label=scores.argmin(axis=1).astype(np.int32),
                distance=np.sqrt(
                    np.maximum(column(batch, "norm") + scores.min(axis=1), 0)
                ),
            )

        return self.score(
            points,
            assign_batch,
            f"{schema_of(passthrough_df)}, n_clusters int, label int, distance double",
        )

    def moved_to_means(self, members: DataFrame, counts: np.ndarray) -> "CentreTable":
        """Recompute each centre as the mean of its ``members`` (labels, col_ids, vals).

        ``counts`` holds the cluster sizes. Centres of empty clusters are left unchanged.
        """
        entries = members.selectExpr(
            "labels", "inline(arrays_zip(col_ids, vals)) AS (col_id, value)"
        )
        grouped = entries.withColumn("label", F.explode("labels")).groupBy(
            "label", "col_id"
        )
        means = grouped.agg(
            (F.sum("value") / F.lit(counts.tolist())[F.col("label")]).alias("value")
        )
        unchanged_entries = self.entries.filter(
            F.col("label").isin(np.flatnonzero(counts == 0).tolist())
        )
        return CentreTable.of(means.union(unchanged_entries), len(self))
