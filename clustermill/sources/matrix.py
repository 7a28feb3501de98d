"""A labelled sparse matrix, stored as a table of cells and a table of targets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.execution import run_concurrently
from clustermill.functions.numbers import is_finite
from clustermill.sources.tables import read_table, require_tables, write_table

RAW_TABLES = ("matrix_cells", "matrix_targets")
PREPARED_TABLES = ("sparse_points", "point_targets")


def finite_cells(cells: DataFrame) -> DataFrame:
    """Filter to cells with a finite value, including explicit zeros. Duplicates are not removed."""
    return cells.filter(is_finite("value"))


def distinct_finite_cells(cells: DataFrame) -> DataFrame:
    """Return the finite cells, deduplicated by (row_id, col_id)."""
    return finite_cells(cells).dropDuplicates(["row_id", "col_id"])


def cells_to_rows(cells: DataFrame) -> DataFrame:
    """Group finite cells into one (row_id, col_ids, vals) per non-empty matrix row, with entries sorted by column.

    Duplicates are removed map-side before the shuffle, so a group never holds more than one entry per column.
    """
    entries = F.expr("sort_array(collect_set(struct(col_id, value)))").alias("entries")
    rows = finite_cells(cells).groupBy("row_id").agg(entries)
    return rows.selectExpr(
        "row_id", "entries.col_id AS col_ids", "entries.value AS vals"
    )


def rows_to_cells(rows: DataFrame) -> DataFrame:
    """Explode sparse rows into cells; the inverse of :func:`cells_to_rows`."""
    return rows.selectExpr(
        "row_id", "inline(arrays_zip(col_ids, vals)) AS (col_id, value)"
    )


@dataclass(frozen=True)
class LabelledMatrix:
    """A sparse matrix with rows listed in ``targets`` (row_id, y) and entries in ``cells`` (row_id, col_id, value)."""

    cells: DataFrame
    targets: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, tables: tuple[str, str] = RAW_TABLES
    ) -> "LabelledMatrix":
        """Read the cells and targets tables from a folder."""
        require_tables(spark, folder, *tables)
        return cls(*(read_table(spark, folder, name) for name in tables))

    @classmethod
    def from_rows(cls, rows: DataFrame) -> "LabelledMatrix":
        """Build a matrix from sparse rows (row_id, y, col_ids, vals)."""
        return cls(rows_to_cells(rows), rows.select("row_id", "y"))

    def write(
        self, folder: str, tables: tuple[str, str] = RAW_TABLES
    ) -> "LabelledMatrix":
        """Write the cells and targets tables and return a matrix backed by the written files."""
        cells, targets = run_concurrently(
            self.cells.sparkSession,
            lambda: write_table(self.cells, folder, tables[0]),
            lambda: write_table(self.targets, folder, tables[1]),
        )
        return LabelledMatrix(cells, targets)

    def without_zeros(self) -> "LabelledMatrix":
        """Drop explicit zeros, so that equal vectors have identical entries."""
        return LabelledMatrix(self.cells.filter("value != 0"), self.targets)

    def rows(self) -> DataFrame:
        """Return one sparse row (row_id, y, col_ids, vals) per target, with empty arrays if it has no entries."""
        return self.targets.join(
            cells_to_rows(self.cells), "row_id", "left"
        ).selectExpr(
            "row_id",
            "y",
            "coalesce(col_ids, array()) AS col_ids",
            "coalesce(vals, array()) AS vals",
        )
