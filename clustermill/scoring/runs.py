"""Group the labels of multiple runs by point, so each vector is read once regardless of the number of runs.

Runs are numbered, and a *cluster key* is a BIGINT with the run number in the high 32 bits and the label encoded
in the low 32 bits.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.execution import (
    broadcast_if_small,
    checkpoint_and_count,
    create_small_frame,
)
from clustermill.functions.names import NOISE
from clustermill.operators.ranking import add_row_number

WAVE_RUNS = 100_000

CLUSTER_KEY_EXPR = "shiftleft(bigint(run), 32) + label + 2147483648L"
CLUSTER_RUN_EXPR = "int(shiftright(cluster, 32))"
CLUSTER_LABEL_EXPR = "int((cluster & 4294967295L) - 2147483648L)"


def decode_run_numbers(cluster_keys: np.ndarray) -> np.ndarray:
    """Extract the run number from each cluster key."""
    return cluster_keys >> 32


@dataclass(frozen=True)
class Labellings:
    """Cluster assignments grouped by point.

    ``frame`` holds (rep, row_id, clusters). ``names`` is the lookup table (run, run_id, rep), with runs numbered
    from 0 in byte order of (run_id, rep).
    """

    names: DataFrame
    frame: DataFrame

    @classmethod
    def gather(cls, labels: DataFrame) -> "Labellings":
        """Group (run_id, rep, row_id, label) by point, deduplicating rows in the same shuffle."""
        return cls._of(labels, *_assign_run_numbers(labels))

    @classmethod
    def waves(cls, labels: DataFrame) -> Iterator["Labellings"]:
        """Like :meth:`gather`, but yield batches of ``WAVE_RUNS`` runs, for jobs that plan from per-run metadata."""
        run_lookup, n_runs = _assign_run_numbers(labels)
        for start in range(0, max(n_runs, 1), WAVE_RUNS):
            yield cls._of(
                labels,
                run_lookup.filter(F.col("run").between(start, start + WAVE_RUNS - 1)),
                WAVE_RUNS,
            )

    @classmethod
    def _of(cls, labels: DataFrame, run_lookup: DataFrame, n_runs: int) -> "Labellings":
        run_lookup = broadcast_if_small(run_lookup, n_runs)
        clusters = F.expr(f"sort_array(collect_set({CLUSTER_KEY_EXPR})) AS clusters")
        return cls(
            run_lookup,
            labels.join(run_lookup, ["run_id", "rep"])
            .groupBy("row_id", "rep")
            .agg(clusters),
        )


def _assign_run_numbers(labels: DataFrame) -> tuple[DataFrame, int]:
    numbered = add_row_number(
        labels.select("run_id", "rep").distinct(), [], ["run_id", "rep"], "number"
    )
    return checkpoint_and_count(
        numbered.selectExpr("int(number - 1) AS run", "run_id", "rep")
    )


class RunShape(NamedTuple):
    """Point and cluster counts for a run. ``n_groups`` includes the noise group; ``n_clusters`` excludes it."""

    run: int
    rep: str
    n_points: int
    n_groups: int
    n_clusters: int

    @property
    def scoreable(self) -> bool:
        """Whether internal metrics apply: at least two non-noise clusters, and fewer groups than points."""
        return self.n_clusters >= 2 and self.n_groups < self.n_points


class ClusteredPoints:
    """A checkpointed ``frame`` (rep, row_id, clusters, vector columns) for a batch of runs, with per-run counts.

    If ``has_noise`` is false, label -1 is treated as a regular cluster.
    """

    def __init__(self, df: DataFrame, *, has_noise: bool = True):
        self.frame, self.spark = df, df.sparkSession
        sizes = (
            df.selectExpr("rep", "posexplode(clusters) AS (at, cluster)")
            .groupBy("rep", "cluster")
            .agg(F.count("*").alias("size"), F.expr("count_if(at = 0) AS n_first"))
        )
        is_noise = f"{has_noise} AND {CLUSTER_LABEL_EXPR} = {NOISE}"
        agg_exprs = (
            "sum(size)",
            "count(*)",
            f"count_if(NOT ({is_noise}))",
            "sum(n_first)",
        )
        per_run = sizes.groupBy(F.expr(CLUSTER_RUN_EXPR), "rep").agg(
            *map(F.expr, agg_exprs)
        )
        rows = sorted(tuple(row.values()) for row in per_run.toArrow().to_pylist())
        self.shapes = [RunShape(*row[:-1]) for row in rows]
        self.points_per_rep = Counter()
        for _, rep, *_, n_first in rows:
            self.points_per_rep[rep] += n_first

    def coverage_class(self, shape: RunShape) -> int:
        """Bucket a run by coverage: 0 for over 1/4 of its representation's points, 1 for over 1/16, and so on.

        Runs share computation only within a bucket, so small runs neither slow down large ones nor incur their cost.
        """
        return int(math.log(self.points_per_rep[shape.rep] / shape.n_points, 4))

    def shape_frame(self) -> DataFrame:
        """Return (run, n_points, n_groups, scoreable) for each non-empty run."""
        rows = [
            (shape.run, shape.n_points, shape.n_groups, shape.scoreable)
            for shape in self.shapes
        ]
        return create_small_frame(
            self.spark,
            rows,
            "run int, n_points bigint, n_groups int, scoreable boolean",
        )
