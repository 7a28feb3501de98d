"""DataFrame helpers shared by the text operators: Arrow kernels, salted group aggregates and model broadcasts."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from clustermill.kernels.arrays import column, offsets

SLICE_BYTES = 1 << 20
N_SALTS = 64

_ROW_BYTES = 64


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each with a total weight below ``limit`` excluding its last item."""
    starts = np.flatnonzero(np.diff(offsets(weights)[:-1] // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(weights)])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal keys. The key arrays must have the same length."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def annotate(
    df: DataFrame,
    input_cols: Sequence[str],
    schema: str,
    kernel: Callable,
    slice_bytes: int = SLICE_BYTES,
    *,
    keep_inputs: bool = True,
) -> DataFrame:
    """Add the columns in ``schema`` without a shuffle, replacing existing columns with the same names.

    ``kernel`` takes one Arrow array per input column and returns one sequence per new column. Each call receives about
    ``slice_bytes`` of the first input, or one oversized value, so memory use is independent of partition size.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]
    names = [name.lower() for name in df.columns]
    input_indices = [names.index(name.lower()) for name in input_cols]
    passthrough = [
        i
        for i, name in enumerate(names)
        if name not in result_schema.names and (keep_inputs or i not in input_indices)
    ]
    output_fields = [df.schema[i] for i in passthrough] + result_schema.fields
    positional_schema = StructType(
        [StructField(f"c{i}", field.dataType) for i, field in enumerate(output_fields)]
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in split_by_weight(
                _lengths(batch.column(input_indices[0])) + _ROW_BYTES, slice_bytes
            ):
                rows = batch.slice(start, stop - start)
                results = kernel(*(rows.column(i) for i in input_indices))
                new_cols = [
                    pa.array(values, dtype)
                    for values, dtype in zip(results, arrow_types, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(i) for i in passthrough] + new_cols,
                    positional_schema.names,
                )

    positional_df = df.toDF(*(f"c{i}" for i in range(len(names))))
    return positional_df.mapInArrow(process_partition, positional_schema).toDF(
        *(field.name for field in output_fields)
    )


def _lengths(values: pa.Array) -> np.ndarray:
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return lengths.fill_null(0).to_numpy()


def filter_by_result(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter documents by ``condition`` on the operator's output, preserving input columns even if names collide."""
    aliases = [
        name if name.lower() in ("doc_id", "text") else f"other_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return (
        operator(docs.toDF(*aliases))
        .where(condition)
        .select(*aliases)
        .toDF(*docs.columns)
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
    *,
    weight: Column,
    limit: int,
) -> DataFrame:
    """Apply ``kernel(rows, sizes)`` to batches of complete groups, with a total ``weight`` of about ``limit`` each.

    Batching avoids per-group call overhead when there are millions of small groups. The caller must bound group size.
    """

    def apply_kernel(
        rows: pa.Table, group_bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        weights = np.diff(offsets(column(rows, "_weight"))[group_bounds])
        for start, stop in split_by_weight(weights, limit):
            groups = rows.slice(
                group_bounds[start], group_bounds[stop] - group_bounds[start]
            ).combine_chunks()
            yield from kernel(
                groups, np.diff(group_bounds[start : stop + 1])
            ).to_batches()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            rows = pa.Table.from_batches([*pending_batches, batch])
            group_bounds = np.flatnonzero(
                run_starts(*(column(rows, key) for key in keys))
            )
            yield from apply_kernel(rows, group_bounds)
            pending_batches = rows.slice(group_bounds[-1]).to_batches()
        if pending_batches:
            rows = pa.Table.from_batches(pending_batches)
            yield from apply_kernel(rows, np.array([0, rows.num_rows]))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_weight", weight)
        .mapInArrow(process_partition, schema)
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    *aggs: Column,
    spread: Sequence[str],
    having: str = "true",
) -> DataFrame:
    """Add group aggregates to each row, keeping only the groups that satisfy ``having``.

    Aggregates are partially computed in each task, then joined back using a hash of ``spread`` as a salt. They are
    replicated only to the salts a group uses, so skewed groups are split and single-row groups add no overhead.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*spread), F.lit(N_SALTS)).cast("int")
    )
    agg_df = (
        salted_df.groupBy(*keys)
        .agg(*aggs, F.expr("bit_or(shiftleft(1L, _salt)) AS _salts"))
        .where(having)
    )
    used_salts = F.expr(
        f"explode(filter(sequence(0, {N_SALTS - 1}), salt -> bit_get(_salts, salt) = 1))"
    )
    return salted_df.join(
        agg_df.withColumn("_salt", used_salts), [*keys, "_salt"]
    ).drop("_salt", "_salts")


class _PickledByValue:
    def __init__(self, model: object):
        self.pickled = cloudpickle.dumps(model)

    def __reduce__(self):
        return cloudpickle.loads, (self.pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size along with its code. Each Python worker deserialises it once for all tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(model))
