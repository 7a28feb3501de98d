"""Column pruning and max-abs scaling. Scalers are (col_id, divisor) tables, so they support matrices of any width."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clustermill.execution import lookup_side
from clustermill.operators.ranking import add_row_number
from clustermill.sources.matrix import distinct_finite_cells, finite_cells


def get_non_empty_columns(cells: DataFrame) -> DataFrame:
    """Return the non-empty columns as (col_id, new_col_id), renumbered from 0 in their original order."""
    return renumber_columns(finite_cells(cells).select("col_id").distinct())


def renumber_columns(columns: DataFrame) -> DataFrame:
    """Add a 0-based ``new_col_id`` to a table with one row per column."""
    return add_row_number(columns, [], ["col_id"], "new_col_id").withColumn(
        "new_col_id", F.col("new_col_id") - 1
    )


def column_mask(columns: DataFrame, retained_columns: DataFrame) -> DataFrame:
    """Return every declared column with a ``kept`` flag and its ``new_col_id``."""
    return columns.join(retained_columns, "col_id", "left").withColumn(
        "kept", F.col("new_col_id").isNotNull()
    )


def max_abs_divisor(max_abs: Column) -> Column:
    """Return a column's scaling divisor: its maximum absolute value, or 1 if all values are zero."""
    return F.when(max_abs == 0, 1.0).otherwise(max_abs)


def fit_scaler(cells: DataFrame) -> DataFrame:
    """Compute a divisor for each non-empty column. Duplicates cannot affect a maximum, so deduplication is skipped."""
    return (
        finite_cells(cells)
        .groupBy("col_id")
        .agg(max_abs_divisor(F.max(F.abs("value"))).alias("divisor"))
    )


def apply_scaler(cells: DataFrame, scaler: DataFrame) -> DataFrame:
    """Scale the finite cells without centring them, returning (row_id, col_id, value, divisor)."""
    joined = finite_cells(cells).join(
        lookup_side(scaler.select("col_id", "divisor")), "col_id"
    )
    return joined.selectExpr("row_id", "col_id", "value / divisor AS value", "divisor")


def update_scaler(scaler: DataFrame, cells: DataFrame) -> DataFrame:
    """Update a scaler with new cells, and count the entries that the old divisors would scale outside [-1, 1]."""
    previous = scaler.selectExpr("col_id", "divisor AS old_divisor")
    new_maxima = (
        finite_cells(cells)
        .groupBy("col_id")
        .agg(F.max(F.abs("value")).alias("max_abs"))
    )
    # Only the out-of-range cells need to be deduplicated.
    out_of_range = distinct_finite_cells(
        cells.join(lookup_side(previous), "col_id").filter("abs(value) > old_divisor")
    )
    return (
        previous.join(
            new_maxima.join(out_of_range.groupBy("col_id").count(), "col_id", "left"),
            "col_id",
            "full",
        )
        .withColumn(
            "new_divisor", max_abs_divisor(F.greatest("old_divisor", "max_abs"))
        )
        .withColumn(
            "n_beyond", F.expr("if(old_divisor IS NULL, NULL, coalesce(count, 0))")
        )
        .drop("count")
    )
