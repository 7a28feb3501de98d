"""Top rows and row numbers per group, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clustermill.execution import checkpoint, checkpoint_and_count

MAX_WINDOW_ROWS = 250_000


def top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the highest row by ``order_by`` for each key. Each task keeps one row per key before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    top_row = F.max_by(
        F.expr(f"struct({', '.join(value_cols)})"), F.struct(*order_by)
    ).alias("_top")
    return (
        df.groupBy(*keys)
        .agg(top_row)
        .selectExpr(*(c if c in keys else f"_top.{c}" for c in df.columns))
    )


def add_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    col_name: str,
    *,
    at_most: int | None = None,
    window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add a 1-based BIGINT row number per group as ``col_name``. ``order_by`` must not have ties.

    A window sorts each group in a single task, so a plain window is used only if no group can exceed
    ``window_rows``. Otherwise the rows are range-partitioned, numbered within each partition, and offset
    by their group's row count in earlier partitions. ``at_most`` is a known upper bound on the group size;
    if it is omitted, the rows are counted. Keys must not be null.
    """
    if at_most is None:
        df, at_most = checkpoint_and_count(df)
    if at_most <= window_rows:
        return df.withColumn(
            col_name,
            F.row_number()
            .over(Window.partitionBy(*keys).orderBy(*order_by))
            .cast("bigint"),
        )

    # Range boundaries are sampled, so checkpoint to give both uses below the same partitioning.
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]
    rows_before = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("_range")
    ) - F.col("count")
    offsets = (
        partitioned.groupBy(*range_keys)
        .count()
        .select(*range_keys, rows_before.alias("_shift"))
        .filter("_shift > 0")
    )
    return (
        partitioned.withColumn(
            col_name,
            F.row_number().over(Window.partitionBy(*range_keys).orderBy(*order_by)),
        )
        .join(offsets, range_keys, "left")
        .select(
            *df.columns,
            (F.col(col_name) + F.coalesce("_shift", F.lit(0))).alias(col_name),
        )
    )
