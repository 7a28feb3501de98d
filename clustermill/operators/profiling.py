"""Profile a raw matrix: shape, sparsity, column activity, class balance and duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.execution import checkpoint_and_count
from clustermill.functions.numbers import safe_divide
from clustermill.sources.matrix import LabelledMatrix, finite_cells, rows_to_cells

# 2^19 HyperLogLog registers give a standard error of about 0.15 %.
SKETCH_BITS = 19


def column_activity(entries: DataFrame, columns: DataFrame, n_rows: int) -> DataFrame:
    """Count entries per column and flag empty and fully populated columns. ``entries`` must be deduplicated."""
    counts = entries.groupBy("col_id").agg(
        F.expr("count(*) AS n"), F.expr("count_if(value != 0) AS nonzero")
    )
    n_stored = F.coalesce("n", F.lit(0))
    return columns.join(counts, "col_id", "left").select(
        "col_id",
        "term",
        n_stored.alias("n_stored"),
        F.coalesce("nonzero", F.lit(0)).alias("n_nonzero"),
        safe_divide(n_stored, F.lit(n_rows)).alias("share"),
        (n_stored == 0).alias("is_empty"),
        (n_stored == n_rows).alias("is_full"),
    )


def class_distribution(matrix: LabelledMatrix, n_columns: int) -> DataFrame:
    """Return the fraction of rows and the sparsity of each class. Unlabelled rows form their own group."""
    row_lengths = (
        finite_cells(matrix.cells)
        .groupBy("row_id")
        .agg(F.expr("size(collect_set(col_id)) AS length"))
    )
    class_stats = (
        matrix.targets.join(row_lengths, "row_id", "left")
        .selectExpr("y", "bigint(coalesce(length, 0)) AS length")
        .groupBy("y")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("length").alias("n_entries"),
            F.expr("count_if(length = 0) AS n_empty_rows"),
            F.max("length").alias("max_entries"),
        )
    )
    return class_stats.select(
        "y",
        "n_rows",
        safe_divide("n_rows", F.lit(matrix.targets.count())).alias("share"),
        "n_entries",
        "n_empty_rows",
        "max_entries",
        (1 - safe_divide("n_entries", F.col("n_rows") * float(n_columns))).alias(
            "sparsity"
        ),
    )


def duplicate_row_groups(matrix: LabelledMatrix) -> DataFrame:
    """Return one row per group of duplicate rows. Rows are compared by value, not by hash."""
    groups = (
        matrix.without_zeros()
        .rows()
        .groupBy("col_ids", "vals")
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.count("*").alias("n_rows"),
            F.count_distinct("y").alias("n_classes"),
        )
    )
    return groups.filter("n_rows > 1").selectExpr(
        "first_row_id",
        "last_row_id",
        "n_rows",
        "bigint(size(col_ids)) AS n_nonzero",
        "n_classes",
    )


def estimate_duplicate_rows(matrix: LabelledMatrix) -> DataFrame:
    """Return one row (n_rows, unique_rows, duplicate_rows), estimated with HyperLogLog over row fingerprints.

    This shuffles only 8 bytes per entry, once, whereas the exact count shuffles every entry twice.
    """
    n_rows = F.lit(matrix.targets.count()).cast("bigint")
    fingerprint = F.expr(
        "xxhash64(sort_array(collect_set(xxhash64(col_id, value)))) AS fingerprint"
    )
    nonzero_rows = (
        finite_cells(matrix.without_zeros().cells).groupBy("row_id").agg(fingerprint)
    )
    approx_distinct = F.least(
        F.hll_sketch_estimate(F.hll_sketch_agg("fingerprint", SKETCH_BITS)),
        F.count("*"),
    )
    has_zero_vector = (F.count("*") < n_rows).cast("bigint")
    return nonzero_rows.agg(
        F.least(approx_distinct + has_zero_vector, n_rows).alias("unique_rows")
    ).select(
        n_rows.alias("n_rows"),
        "unique_rows",
        (n_rows - F.col("unique_rows")).alias("duplicate_rows"),
    )


def unpivot_measures(totals: DataFrame) -> DataFrame:
    """Unpivot a row of totals into (measure, value) rows."""
    values = [F.col(name).cast("double") for name in totals.columns]
    return totals.select(*values).unpivot([], totals.columns, "measure", "value")


def class_measures(targets: DataFrame) -> DataFrame:
    """Return row counts as the measures ``class:<y>`` and ``unlabelled_rows``. The latter is included even if 0."""
    rows = targets.selectExpr(
        "coalesce(concat('class:', y), 'unlabelled_rows') AS measure", "1D AS value"
    )
    default_row = targets.sparkSession.sql(
        "SELECT 'unlabelled_rows' AS measure, 0D AS value"
    )
    return rows.union(default_row).groupBy("measure").agg(F.sum("value").alias("value"))


def profile_matrix(matrix: LabelledMatrix, columns: DataFrame) -> DataFrame:
    """Return the full profile as (measure, value) rows, with an exact duplicate count over all rows."""
    rows, n_rows = checkpoint_and_count(matrix.rows().drop("y"))
    n_stored = F.coalesce(F.sum("n_stored"), F.lit(0))
    column_stats = column_activity(rows_to_cells(rows), columns, n_rows).agg(
        F.lit(n_rows).alias("rows"),
        F.count("*").alias("columns"),
        n_stored.alias("stored_entries"),
        F.coalesce(F.sum("n_nonzero"), F.lit(0)).alias("nonzero_entries"),
        (1 - safe_divide(n_stored, F.count("*") * float(n_rows))).alias("sparsity"),
        F.count_if("is_empty").alias("empty_columns"),
        F.count_if("is_full").alias("full_columns"),
    )
    nonzero_columns = F.expr(
        "if(array_contains(vals, 0D), filter(col_ids, (id, i) -> vals[i] != 0), col_ids)"
    )
    vectors = rows.groupBy(nonzero_columns, F.array_remove("vals", 0.0)).count()
    row_stats = vectors.agg(
        F.count("*").alias("unique_rows"),
        F.expr("coalesce(sum(count - 1), 0) AS duplicate_rows"),
    )
    return (
        unpivot_measures(column_stats)
        .union(unpivot_measures(row_stats))
        .union(class_measures(matrix.targets))
    )
