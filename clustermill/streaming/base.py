"""Base classes for streaming jobs with a Parquet file source, a checkpoint, and results that persist across restarts.

Jobs set no watermark because late rows must never be dropped. Previously seen ids therefore stay in the state
store, which defaults to RocksDB (on disk and off-heap) unless the session configures another provider.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clustermill.execution import checkpoint, session_settings
from clustermill.sources.tables import SCHEMAS
from clustermill.sources.versions import UpsertTable

FILES_PER_BATCH = 2000
N_INPUT_BATCHES = 3

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = threading.Lock()


class StreamJob(ABC):
    """A job that streams Parquet files with the schema of table ``source`` and stores its state in ``folder``.

    On restart, Spark replays the unfinished micro-batch with the same batch id, so :meth:`store` must be idempotent.
    """

    source: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored result with one micro-batch of :meth:`transform` output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(
        self,
        input_dir: str,
        *,
        every: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Resume from the checkpoint with trigger interval ``every`` (e.g. ``"1 minute"``), or else ``availableNow``.

        ``state_partitions`` defaults to the session's shuffle partition count and cannot change after the first start.
        """
        reader = self.spark.readStream.schema(SCHEMAS[self.source]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        writer = (
            self.transform(reader.parquet(input_dir))
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        overrides = (
            {"spark.sql.shuffle.partitions": state_partitions}
            if state_partitions
            else {}
        )
        # A streaming query copies the session config when it starts.
        with _start_lock:
            defaults = {
                name: value
                for name, value in STATE_STORE.items()
                if self.spark.conf.get(name, None) is None
            }
            with session_settings(self.spark, defaults | overrides):
                return writer.option(
                    "checkpointLocation", f"{self.folder}/checkpoint"
                ).start()

    def catch_up(self, input_dir: str, **options: int | None) -> None:
        """Process the files that have arrived since the last run, then stop. Options are passed to :meth:`start`."""
        self.start(input_dir, **options).awaitTermination()

    def backfill(
        self, df: DataFrame, n_batches: int = N_INPUT_BATCHES, **options: int | None
    ) -> DataFrame:
        """Replay ``df`` in batches through the job's input directory, restarting for each, and return the result."""
        input_dir = f"{self.folder}/inbox"
        for batch_df in split_into_batches(df, n_batches):
            batch_df.write.parquet(input_dir, mode="append")
            self.catch_up(input_dir, **options)
        return self.result()


class AggregatingJob(StreamJob):
    """A job that runs a streaming aggregation by ``keys`` and upserts the groups updated in each micro-batch."""

    schema: str
    keys: tuple[str, ...]

    @property
    def totals(self) -> UpsertTable:
        return UpsertTable(self.spark, f"{self.folder}/totals", self.schema, self.keys)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.merge(batch_df, one_per_key=True)


def split_into_batches(
    df: DataFrame, count: int = N_INPUT_BATCHES
) -> Iterator[DataFrame]:
    """Split ``df`` into ``count`` batches of similar size, preserving every row, including duplicates."""
    split_df = checkpoint(
        df.withColumn(
            "_delivery",
            F.expr(f"pmod(xxhash64(monotonically_increasing_id()), {count})"),
        )
    )
    return (
        split_df.filter(F.col("_delivery") == batch_index).drop("_delivery")
        for batch_index in range(count)
    )
