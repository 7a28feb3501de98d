"""A checkpointed, counted point set for repeated reads, with memory-bounded tree aggregation."""

import math
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.errors import InvalidInputError, TooLargeError
from clustermill.execution import (
    broadcast_if_small,
    checkpoint,
    checkpoint_and_count,
    collect_if_small,
)
from clustermill.kernels.arrays import column, offsets

# Maximum number of values in a model or in one task's partial result (256 MB).
MODEL_VALUES = 1 << 25
MAX_FAN_IN = 64


def require_model_size(n_values: int) -> None:
    """Raise ``TooLargeError`` if a model is too large to broadcast."""
    if n_values > MODEL_VALUES:
        raise TooLargeError(
            f"A model of {n_values:,} numbers exceeds the limit of {MODEL_VALUES:,}."
        )


def schema_of(df: DataFrame) -> str:
    """Return the schema of ``df`` as a DDL string that more columns can be appended to."""
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def map_batches(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Iterable[pa.Table]], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each non-empty Arrow batch of ``df``. The kernel must yield tables matching ``schema``."""

    def map_partition(batches):
        for batch in batches:
            for result in kernel(batch) if batch.num_rows else ():
                yield from result.to_batches()

    return df.mapInArrow(map_partition, schema)


class SparseUpdate(NamedTuple):
    """A sparse term of a sum that adds ``values`` at ``index``. The index must not contain duplicates."""

    index: np.ndarray | tuple
    values: np.ndarray


class PointSet:
    """Points with unique ids, either dense (row_id, x) or sparse (row_id, col_ids, vals) with sorted column ids.

    Derived values are computed lazily, memoized, and shared across algorithms and threads.
    """

    def __init__(
        self, points: DataFrame, save: Callable[[DataFrame], DataFrame] = checkpoint
    ):
        self.spark = points.sparkSession
        self.sparse = "x" not in points.columns
        self.vector = ["col_ids", "vals"] if self.sparse else ["x"]
        length = F.size(self.vector[0])
        self.frame, self.count, min_length, max_length = checkpoint_and_count(
            points, F.count("*"), F.min(length), F.max(length), save=save
        )
        if not self.sparse and min_length != max_length:
            raise InvalidInputError(
                f"Dense vectors must be equally long, not {min_length} to {max_length} numbers."
            )
        self._longest = max_length or 0
        self._derived: dict[str, object] = {}
        self._locks: dict[str, threading.Lock] = {}
        self._vectors = self.frame.select(*self.vector)
        self._cache_lock = threading.Lock()
        self._n_cache_users = 0

    def _once[T](self, name: str, compute: Callable[[], T]) -> T:
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._derived:
                self._derived[name] = compute()
            return self._derived[name]

    def _used_columns(self) -> tuple[np.ndarray | None, int]:
        """Return the sorted distinct column ids (None if there are too many for a model) and their count."""

        def collect_column_ids() -> tuple[np.ndarray | None, int]:
            ids_df = self.frame.select(F.explode("col_ids").alias("col_id")).distinct()
            table = collect_if_small(ids_df, MODEL_VALUES // 8)
            return (
                (None, ids_df.count())
                if table is None
                else (np.sort(column(table, "col_id")), len(table))
            )

        return self._once("columns", collect_column_ids)

    @property
    def columns(self) -> np.ndarray | None:
        """The sorted distinct column ids of sparse points, or None for dense points."""
        if not self.sparse:
            return None
        ids, count = self._used_columns()
        if ids is None:
            raise TooLargeError(
                f"{count:,} columns are too many for a model; reduce the points first."
            )
        return ids

    @property
    def width(self) -> int:
        """The number of dimensions in a centroid of these points."""
        return self._used_columns()[1] if self.sparse else self._longest

    @contextmanager
    def cached(self) -> Iterator[None]:
        """Persist the vectors across repeated :meth:`sum` calls. Lost blocks are reloaded from the checkpoint."""
        with self._cache_lock:
            self._n_cache_users += 1
            if self._n_cache_users == 1:
                self._vectors.persist()
        try:
            yield
        finally:
            with self._cache_lock:
                self._n_cache_users -= 1
                if self._n_cache_users == 0:
                    self._vectors.unpersist()

    @property
    def sites(self) -> "Sites":
        """The deduplicated vectors of these points."""
        return self._once("sites", lambda: Sites(self.frame, self.vector))

    def map(
        self, kernel: Callable[[pa.RecordBatch], Iterable[pa.Table]], schema: str
    ) -> DataFrame:
        """Apply ``kernel`` to every batch of ids and vectors."""
        return map_batches(self.frame.select("row_id", *self.vector), kernel, schema)

    def sum(
        self,
        kernel: Callable[[pa.RecordBatch], Iterable[np.ndarray | SparseUpdate]],
        *shapes: tuple[int, ...],
        batch_bytes: int = 0,
    ) -> list[np.ndarray]:
        """Sum the arrays that ``kernel`` computes for each batch, returning one total per entry in ``shapes``.

        Each task emits one partial sum. These are tree-aggregated in a fixed order, which bounds the fan-in per
        process and makes the result independent of task completion order. Set ``batch_bytes`` to a minimum batch
        size for kernels with high per-call overhead.
        """
        size = sum(map(math.prod, shapes))
        require_model_size(size)
        fan_in = min(MAX_FAN_IN, max(2, MODEL_VALUES // max(size, 1)))
        n_partitions = self._once(
            "partitions", lambda: self.frame.rdd.getNumPartitions()
        )

        sums = _sum_per_partition(self._vectors, kernel, shapes, batch_bytes)
        while n_partitions > fan_in:
            n_partitions = math.ceil(n_partitions / fan_in)
            repartitioned = sums.repartitionById(
                n_partitions, "task"
            ).sortWithinPartitions("task")
            sums = _sum_per_partition(
                repartitioned,
                lambda batch: [_merge_partial_sums(batch, size)],
                [(size,)],
            )
        return _unflatten(
            _merge_partial_sums(sums.toArrow().sort_by("task"), size), shapes
        )


def _merge_partial_sums(
    partial_sums: pa.Table | pa.RecordBatch, size: int
) -> np.ndarray:
    return sum(
        (np.frombuffer(value.as_buffer()) for value in partial_sums.column("total")),
        np.zeros(size),
    )


def _unflatten(flat: np.ndarray, shapes: Sequence[tuple[int, ...]]) -> list[np.ndarray]:
    bounds = offsets([math.prod(shape) for shape in shapes])
    return [
        flat[start:end].reshape(shape)
        for start, end, shape in zip(bounds, bounds[1:], shapes)
    ]


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for batch in (batch for batch in batches if batch.num_rows):
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= min_bytes:
            yield pa.concat_batches(buffer) if len(buffer) > 1 else batch
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _sum_per_partition(
    df: DataFrame, kernel: Callable, shapes: Sequence[tuple], batch_bytes: int = 0
) -> DataFrame:
    def sum_partition(batches):
        flat_totals = np.zeros(sum(map(math.prod, shapes)))
        for batch in _coalesce_batches(batches, batch_bytes):
            for total, term in zip(
                _unflatten(flat_totals, shapes), kernel(batch), strict=True
            ):
                if isinstance(term, SparseUpdate):
                    total[term.index] += term.values
                else:
                    total += np.reshape(term, total.shape)
        partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
        yield pa.record_batch({"task": partition_id, "total": [flat_totals.tobytes()]})

    return df.mapInArrow(sum_partition, "task int, total binary")


class Sites:
    """Points deduplicated into one weighted *site* per distinct vector, so duplicates are never compared.

    ``frame`` holds the key columns, ``id`` (the site's lowest row_id) and ``weight`` (its point count).
    """

    # Broadcast the sites that have duplicates if they hold at most this many values in total.
    BROADCAST_VALUES = 1 << 21

    def __init__(self, points: DataFrame, key: list[str]):
        self._points, self._key = points, key
        self._copies, self._lock = None, threading.Lock()
        grouped = points.groupBy(*key).agg(
            F.min("row_id").alias("id"), F.count("*").alias("weight")
        )
        broadcast_size = F.coalesce(
            F.sum(F.when(F.col("weight") > 1, F.size(key[0]) + 1)), F.lit(0)
        )
        self.frame, self.count, self._shared_values = checkpoint_and_count(
            grouped, F.count("*"), broadcast_size
        )

    def copies(self) -> DataFrame:
        """Return (row_id, id) for all but the first point of each site. Only sites with duplicates are joined."""
        with self._lock:
            if self._copies is None:
                lookup = self.frame.filter("weight > 1").select(*self._key, "id")
                lookup = broadcast_if_small(
                    lookup, self._shared_values, self.BROADCAST_VALUES
                )
                duplicates = (
                    self._points.join(lookup, self._key)
                    .filter("row_id != id")
                    .select("row_id", "id")
                )
                self._copies = checkpoint(duplicates)
            return self._copies

    def spread(self, site_results: DataFrame) -> DataFrame:
        """Expand results keyed by site ``id`` to one row per point, keyed by ``row_id``."""
        site_results, n_rows = checkpoint_and_count(site_results)
        result_cols = [name for name in site_results.columns if name != "id"]
        # Avoid shuffling the duplicates by id, so a heavily duplicated site does not skew one task.
        duplicates = (
            self.copies()
            .join(broadcast_if_small(site_results, n_rows), "id")
            .select("row_id", *result_cols)
        )
        return site_results.selectExpr("id AS row_id", *result_cols).union(duplicates)
