"""Spatially partition dense points so that a search scans only the cells within its radius."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clustermill.functions.numbers import uniform
from clustermill.kernels.arrays import (
    Rows,
    column,
    to_list_array,
    matrix,
    to_arrow_table,
)
from clustermill.kernels.gap_tree import GapTree
from clustermill.kernels.kd_tree import KdTree
from clustermill.operators.points import map_batches, schema_of
from clustermill.operators.tiles import TILE_ROWS, apply_to_parts, tasks_for_rows

SAMPLE_PER_CELL = 64
# Gaps are harder to estimate than medians, so size the sample for a tree with this many extra levels.
GAP_SAMPLE_LEVELS = 2
# A tree of 2^22 cells takes 120 MB. Beyond that, cells grow and are salted like any hot key.
MAX_DEPTH = 22


@dataclass(frozen=True)
class Granularity:
    """Spatial partition sizing. These settings affect performance, but not the results of exact operators."""

    cell_rows: int = 4096
    tile_rows: int = TILE_ROWS
    levels_per_step: int = 8

    def rows_per_cell(self, n_rows: int) -> float:
        """Return the target cell size. It grows with the data to nearly a full tile, to limit shuffle replication."""
        return max(
            self.cell_rows,
            min(0.75 * self.tile_rows, math.sqrt(n_rows * self.cell_rows) / 5),
        )


@dataclass(frozen=True)
class Cells:
    """A spatial partitioning with one cell per leaf of ``tree``."""

    tree: KdTree | GapTree
    granularity: Granularity

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        n_points: int,
        granularity: Granularity = Granularity(),
        seed: int = 0,
        least_cells: int | None = None,
        *,
        along_gaps: bool = False,
    ) -> "Cells":
        """Partition ``n_points`` points (id, x) into cells of similar size. The boundaries depend on ``seed``.

        The top levels are fitted on one sample of bounded size. Each further step refines all cells in parallel,
        using a sample of each cell's points. ``least_cells`` defaults to enough cells to keep all cores busy.
        With ``along_gaps``, a tree that can be fitted in one step avoids splitting dense clusters, at the cost of
        less balanced cells.
        """
        least_cells = least_cells or tasks_for_rows(points.sparkSession, n_points)
        n_cells = max(
            least_cells, math.ceil(n_points / granularity.rows_per_cell(n_points))
        )
        depth = min(math.ceil(math.log2(n_cells)), MAX_DEPTH)

        def sample_points(levels: int) -> DataFrame:
            return points.filter(
                uniform("id", seed) < (SAMPLE_PER_CELL << levels) / n_points
            ).select("id", "x")

        if along_gaps and 0 < depth <= granularity.levels_per_step:
            sample = (
                sample_points(
                    min(depth + GAP_SAMPLE_LEVELS, granularity.levels_per_step)
                )
                .toArrow()
                .sort_by("id")
            )
            if len(sample):
                return cls(GapTree.fit(matrix(sample), n_cells, seed), granularity)

        levels = min(depth, granularity.levels_per_step)
        root_sample = (
            matrix(sample_points(levels).toArrow().sort_by("id"))
            if levels
            else np.empty((0, 0))
        )
        cells = cls(KdTree.fit(root_sample, levels, seed), granularity)
        while levels < depth:
            levels = min(depth, levels + granularity.levels_per_step)
            cells = cells._refined(sample_points(levels), levels, seed)
        return cells

    def _refined(self, sample: DataFrame, depth: int, seed: int) -> "Cells":
        levels = depth - self.tree.depth
        first_leaf = self.tree.n_cells
        local_nodes = np.arange(1, 1 << levels)
        level_start = 1 << np.log2(local_nodes).astype(int)

        def split_cell(rows: pa.Table) -> pa.Table:
            subtree = KdTree.fit(matrix(rows), levels, seed)
            nodes = (
                first_leaf + rows["cell"][0].as_py() - 1
            ) * level_start + local_nodes
            cell_splits = to_arrow_table(
                node=nodes, axis=subtree.axes[1:], cut=subtree.cuts[1:]
            )
            return cell_splits if rows["part"][0].as_py() == 0 else cell_splits[:0]

        splits = self.apply(
            sample,
            SAMPLE_PER_CELL << depth,
            split_cell,
            "node bigint, axis int, cut double",
        ).toArrow()
        axes, cuts = (
            np.pad(values, (0, (1 << depth) - first_leaf))
            for values in (self.tree.axes, self.tree.cuts)
        )
        axes[column(splits, "node")] = column(splits, "axis")
        cuts[column(splits, "node")] = column(splits, "cut")
        return Cells(KdTree(axes, cuts), self.granularity)

    def locate(
        self, rows: DataFrame, get_vectors: Callable[[Rows], np.ndarray] = matrix
    ) -> DataFrame:
        """Add a ``cell`` column with the ID of the cell containing each row."""
        tree = self.tree

        def add_cell(batch: pa.RecordBatch):
            yield pa.table(batch).append_column(
                "cell", [tree.locate(get_vectors(batch))]
            )

        return map_batches(rows, add_cell, f"{schema_of(rows)}, cell bigint")

    def reached(self, rows: DataFrame, radius: float) -> DataFrame:
        """Return the distinct cells within ``radius`` of any row."""
        tree = self.tree

        def find_nearby_cells(batch: pa.RecordBatch):
            yield to_arrow_table(
                cell=np.unique(
                    tree.within(matrix(batch), np.full(batch.num_rows, radius**2))[1]
                )
            )

        return map_batches(
            rows.select("x"), find_nearby_cells, "cell bigint"
        ).distinct()

    def apply(
        self,
        rows: DataFrame,
        n_rows: int,
        kernel: Callable[[pa.Table], pa.Table],
        schema: str,
        get_vectors: Callable[[Rows], np.ndarray] = matrix,
    ) -> DataFrame:
        """Apply ``kernel`` to each cell's rows, salting oversized cells. The kernel input includes ``cell``."""
        with_cell = self.locate(rows, get_vectors)
        return apply_to_parts(
            with_cell,
            "cell",
            kernel,
            schema,
            n_rows=n_rows,
            tile_rows=self.granularity.tile_rows,
        )


def group_keys_by_row(
    n_rows: int, row_indices: np.ndarray, keys: np.ndarray
) -> pa.ListArray:
    """Group (row index, key) pairs, sorted by row index, into one list of keys per row."""
    return to_list_array(np.bincount(row_indices, minlength=n_rows), keys)
