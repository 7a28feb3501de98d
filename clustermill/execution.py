"""Reliable checkpoints, size-checked collects and broadcasts, and concurrent Spark jobs."""

import math
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clustermill.errors import TooLargeError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_setup_lock = threading.Lock()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for checkpoints and scratch tables, which is shared by all executors.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local mode falls back to a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if sc.getCheckpointDir() is None:
            if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="clustermill-")
            )
        return configured_dir or sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def scratch_table(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table. Loops must use this instead of :func:`checkpoint` for their state.

    A checkpoint inherits its plan's size estimate, and every join multiplies estimates. After a dozen iterations
    the estimate has millions of digits and planning takes minutes. Reading a table resets it to the actual size.
    """
    path = new_scratch_folder(df.sparkSession, "state")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and let Spark clean up the shuffle files used to compute it.

    The table replaces them as the recovery point, so a job's peak disk usage is that of its largest step.
    """
    with session_settings(df.sparkSession, {_SHUFFLE_CLEANUP: "true"}):
        return scratch_table(df)


class LoopState:
    """Stages the state of each loop iteration, keeping only the latest on disk."""

    def __init__(self, spark: SparkSession):
        self._spark, self._written = spark, None

    def save(self, df: DataFrame) -> DataFrame:
        """Stage ``df``, which may depend on the previous state. That state is then deleted and cannot be read."""
        path = new_scratch_folder(self._spark, "state")
        with session_settings(self._spark, {_SHUFFLE_CLEANUP: "true"}):
            df.write.parquet(path)
        self.clear()
        self._written = self._spark._jvm.org.apache.hadoop.fs.Path(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        """Delete the table most recently written by :meth:`save`."""
        if self._written is not None:
            hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
            self._written.getFileSystem(hadoop_conf).delete(self._written, True)
            self._written = None


def checkpoint_and_count(
    df: DataFrame, *metrics: Column, save: Callable[[DataFrame], DataFrame] = checkpoint
) -> tuple[Any, ...]:
    """Materialise ``df`` and compute its row count, or the given aggregates, in the same pass."""
    observation = Observation()
    aliased_metrics = [
        metric.alias(f"m{i}") for i, metric in enumerate(metrics or [F.count("*")])
    ]
    saved_df = save(df.observe(observation, *aliased_metrics))
    values = observation.get
    return saved_df, *(values[f"m{i}"] for i in range(len(aliased_metrics)))


def broadcast_if_small(
    df: DataFrame, n_rows: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow table of at most ``max_rows`` rows; larger tables use a shuffle join."""
    return F.broadcast(df) if n_rows <= max_rows else df


def lookup_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Prepare the lookup side (one row per join key) of a join whose other side may be skewed.

    The lookup is checkpointed and counted, then broadcast if it is small. Otherwise it gets its own shuffle
    before the join, which adaptive query execution needs in order to split skewed partitions.
    """
    return broadcast_if_small(*checkpoint_and_count(df), max_rows)


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return None if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect ``df`` as an Arrow table, raising ``TooLargeError`` instead of truncating if it exceeds ``max_rows``."""
    table = collect_if_small(df, max_rows)
    if table is None:
        raise TooLargeError(f"There are more than {max_rows:,} {description}.")
    return table


def create_small_frame(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as settings or totals, that can be read without a Python worker."""
    empty_df = (
        spark.range(0)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
    )
    if not rows:
        return empty_df
    return spark.createDataFrame(
        pa.table(dict(zip(empty_df.columns, map(list, zip(*rows))))), empty_df.schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def choose_task_count(
    spark: SparkSession, total_work: float, min_per_task: float, max_per_task: float
) -> int:
    """Choose a task count that is a multiple of the core count, capped to avoid undersized tasks."""
    n_cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        min(
            math.ceil(total_work / min_per_task),
            n_cores * math.ceil(total_work / max_per_task / n_cores),
        ),
    )


def run_concurrently[T](
    spark: SparkSession, *jobs: Callable[[], T], limit: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group and return their results in order.

    On failure, pending jobs are cancelled and the error is raised once the running jobs have finished.
    """
    pool = ThreadPoolExecutor(limit)
    try:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
