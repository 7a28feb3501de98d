"""Ingest text data into the stored matrix, upsert rows into it, and profile it."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.errors import InvalidInputError
from clustermill.execution import (
    checkpoint,
    checkpoint_and_count,
    run_concurrently,
    create_small_frame,
    union_all,
)
from clustermill.operators.profiling import class_measures, profile_matrix
from clustermill.operators.ranking import add_row_number, top_row_per_key
from clustermill.sources import files
from clustermill.sources.feed import (
    VERSION_ORDER,
    invalid_lines,
    parse_lines,
    valid_lines,
)
from clustermill.sources.libsvm import (
    POSITION,
    parse_libsvm,
    read_file_lines,
    split_bodies,
)
from clustermill.sources.matrix import RAW_TABLES, LabelledMatrix
from clustermill.sources.tables import (
    read_table,
    require_tables,
    table_path,
    write_table,
)

log = logging.getLogger(__name__)


def ingest_feed(spark: SparkSession, feed_folder: str, raw_folder: str) -> DataFrame:
    """Ingest the latest valid line per matrix row from ``feed_lines``, overwriting any matrix in ``raw_folder``.

    Invalid lines go to ``rejected_lines``. Returns each line with its ``status``: a rejection reason, ``superseded``
    or ``stored``. Stored lines also include their class, entry count and sum of absolute values.
    """
    lines, latest = _parse_feed(read_table(spark, feed_folder, "feed_lines"))
    run_concurrently(
        spark,
        lambda: store_matrix(latest, raw_folder),
        lambda: write_table(invalid_lines(lines), raw_folder, "rejected_lines"),
    )
    stored = latest.select(
        "line_id", F.lit("stored").alias("outcome"), *_row_summary_columns()
    )
    outcomes = lines.select("line_id", "row_id", "problem").join(
        stored, "line_id", "left"
    )
    return outcomes.selectExpr(
        "line_id",
        "row_id",
        "coalesce(problem, outcome, 'superseded') AS status",
        "y",
        "n_entries",
        "abs_sum",
    )


def ingest_libsvm(
    spark: SparkSession, source: str | DataFrame, raw_folder: str
) -> DataFrame:
    """Ingest LIBSVM files from a path or a DataFrame (file_id, body), overwriting any matrix in ``raw_folder``.

    Valid lines get row IDs 0, 1, ... in file and line order; invalid lines go to ``rejected_lines``.
    Returns each non-blank, non-comment line with its ``status``, plus the matrix row for stored lines.
    """
    lines = (
        read_file_lines(spark, source)
        if isinstance(source, str)
        else split_bodies(source)
    )
    parsed, n_lines = checkpoint_and_count(parse_libsvm(lines))
    valid = parsed.filter("status = 'stored'").drop("line")
    invalid = parsed.filter("status != 'stored'")
    numbered = add_row_number(valid, [], POSITION, "row_id", at_most=n_lines)
    rows = checkpoint(numbered.withColumn("row_id", F.col("row_id") - 1))
    rejected = invalid.select(*lines.columns, F.col("status").alias("reason"))
    run_concurrently(
        spark,
        lambda: store_matrix(rows, raw_folder),
        lambda: write_table(rejected, raw_folder, "rejected_lines"),
    )
    return union_all([rows, invalid]).select(
        *POSITION, "status", "row_id", "y", "col_ids", "vals"
    )


def merge_feed(
    spark: SparkSession, raw_folder: str, feed_folder: str, merged_folder: str
) -> DataFrame:
    """Upsert the feed's rows into the stored matrix and write the result to a separate folder.

    Returns each row of the new matrix with its ``action``: ``kept``, ``replaced`` or ``inserted``.
    """
    if files.is_same_path(spark, raw_folder, merged_folder):
        raise InvalidInputError(
            "The merged matrix needs its own folder, so that a failure cannot lose the old one."
        )
    existing = (
        LabelledMatrix.read(spark, raw_folder)
        .rows()
        .selectExpr("row_id", "struct(y, col_ids, vals) AS old")
    )
    lines, latest = _parse_feed(read_table(spark, feed_folder, "feed_lines"))
    updates = latest.selectExpr("row_id", "struct(y, col_ids, vals) AS new")
    action_expr = "CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted' ELSE 'replaced' END AS action"
    merged = existing.join(updates, "row_id", "full").selectExpr(
        "row_id", action_expr, "coalesce(new, old) AS row"
    )
    merged = checkpoint(merged.select("row_id", "action", "row.*"))
    has_terms = files.exists(spark, table_path(raw_folder, "matrix_columns"))
    terms = read_table(spark, raw_folder, "matrix_columns") if has_terms else None
    run_concurrently(
        spark,
        lambda: store_matrix(merged, merged_folder, terms),
        lambda: write_table(invalid_lines(lines), merged_folder, "rejected_lines"),
    )
    return merged.select("row_id", "action", *_row_summary_columns())


def inspect_matrix(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Profile the matrix in ``raw_folder`` as (measure, value) rows; see ``operators.profiling.profile_matrix``."""
    require_tables(spark, raw_folder, *RAW_TABLES, "matrix_columns")
    columns = read_table(spark, raw_folder, "matrix_columns")
    return profile_matrix(LabelledMatrix.read(spark, raw_folder), columns)


def store_matrix(rows: DataFrame, folder: str, terms: DataFrame | None = None) -> None:
    """Write sparse records to the raw tables: cells, targets, columns, and ``matrix_summary`` statistics.

    The columns table lists every column in use or in ``terms`` (col_id, term). ``rows`` is scanned several times.
    """
    matrix = LabelledMatrix.from_rows(rows)

    def write_metadata() -> None:
        usage = matrix.cells.groupBy("col_id").count()
        usage = (
            usage.join(terms, "col_id", "full")
            if terms
            else usage.withColumn("term", F.lit(None).cast("string"))
        )
        usage, n_columns, n_entries = checkpoint_and_count(
            usage, F.count("*"), F.expr("coalesce(sum(count), 0)")
        )
        n_rows = rows.count()
        sparsity = 1 - n_entries / (n_rows * n_columns) if n_rows * n_columns else None
        log.info(
            "Stored %d rows, %d columns and %d entries; sparsity %s.",
            n_rows,
            n_columns,
            n_entries,
            sparsity,
        )
        stats = {
            "rows": n_rows,
            "columns": n_columns,
            "stored_entries": n_entries,
            "sparsity": sparsity,
        }
        summary = create_small_frame(
            rows.sparkSession, list(stats.items()), "measure string, value double"
        )
        write_table(
            summary.union(class_measures(matrix.targets)), folder, "matrix_summary"
        )
        write_table(usage.select("col_id", "term"), folder, "matrix_columns")

    run_concurrently(rows.sparkSession, lambda: matrix.write(folder), write_metadata)


def _parse_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the parsed lines, deduplicated by ``line_id``, and the latest valid line per matrix row."""
    lines = checkpoint(parse_lines(feed.dropDuplicates(["line_id"])))
    return lines, checkpoint(
        top_row_per_key(valid_lines(lines), ["row_id"], VERSION_ORDER)
    )


def _row_summary_columns() -> list[Column]:
    abs_sum_expr = (
        "aggregate(vals, 0D, (total, value) -> total + abs(value)) AS abs_sum"
    )
    return [F.col("y"), F.expr("bigint(size(vals)) AS n_entries"), F.expr(abs_sum_expr)]
