"""Cluster labels (run_id, rep, row_id, label), partitioned by run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.execution import choose_task_count
from clustermill.sources import files
from clustermill.sources.tables import read_table, replace_partitions, table_path

TABLE = "run_labels"
# A label takes about 1 byte on disk but 100 bytes in memory, so size tasks by row count rather than bytes.
LEAST_TASK_ROWS, MOST_TASK_ROWS = 1 << 14, 1 << 20


def save_labels(labels: DataFrame, folder: str, *, distinct: bool = False) -> None:
    """Overwrite the partitions of the runs in ``labels``, leaving other runs unchanged.

    If ``distinct`` is set, rows are deduplicated. This evaluates ``labels`` several times, so it should be cheap
    to recompute.
    """
    # Both branches write one or two files for a small run and spread a large run across many tasks.
    labels = labels.select("run_id", "rep", "row_id", "label")
    if distinct:
        partitioned = labels.repartitionByRange(
            _task_count(labels), "run_id", "row_id"
        ).distinct()
    else:
        partitioned = labels.hint("rebalance", "run_id")
    replace_partitions(partitioned, table_path(folder, TABLE), "run_id")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels of all runs. Filters on ``run_id`` benefit from partition pruning."""
    labels = read_table(spark, folder, TABLE)
    # Spark writes empty strings to the null partition. run_id is never null, so restore the empty string.
    has_empty_run_id = files.exists(
        spark, f"{table_path(folder, TABLE)}/run_id=__HIVE_DEFAULT_PARTITION__"
    )
    return labels.fillna("", "run_id") if has_empty_run_id else labels


def _task_count(df: DataFrame) -> int:
    return choose_task_count(
        df.sparkSession, df.count(), LEAST_TASK_ROWS, MOST_TASK_ROWS
    )


def repartition_by_row_id(df: DataFrame) -> DataFrame:
    """Hash-partition stored rows by ``row_id`` into partitions of bounded size.

    Aggregations whose keys include ``row_id`` then run within these partitions. Otherwise partial aggregation
    runs in the scan stage, where it buffers an entire file split and barely reduces the row count.
    """
    return df.repartition(_task_count(df), "row_id")


def distinct_labels(labels: DataFrame) -> DataFrame:
    """Return distinct (row_id, run_id, label) rows, partitioned by ``row_id`` so joins on it avoid a reshuffle."""
    per_point = (
        repartition_by_row_id(labels)
        .groupBy("row_id")
        .agg(F.expr("collect_set(struct(run_id, label)) AS labels"))
    )
    return per_point.selectExpr("row_id", "inline(labels)")
