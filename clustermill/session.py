"""SparkSession factory with defaults tuned for this library."""

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Vectors and labels compress well but are expensive to process, so preserve parallelism for small shuffles.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Hash aggregation is faster than sort-based aggregation for collecting short per-point entry and label lists.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536",
    # Iterative jobs checkpoint every iteration; let Spark delete checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # A study compiles several hundred distinct stages and reuses most of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``.

    The default settings only affect performance; jobs return the same results on any other session.
    """
    builder = SparkSession.builder.appName("clustermill").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
