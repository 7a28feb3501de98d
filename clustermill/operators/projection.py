"""Project sparse rows onto the components of a model, stored as a (col_id, weights) table of any size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.execution import checkpoint, collect_if_small
from clustermill.kernels.arrays import (
    column,
    matrix,
    flatten_list_column,
    to_arrow_table,
)
from clustermill.kernels.sparse import read_block
from clustermill.operators.points import MODEL_VALUES, map_batches, schema_of


def fold_divisors(model: DataFrame) -> DataFrame:
    """Divide the weights of a (col_id, divisor, weights) model by their divisor, so they apply to unscaled values."""
    return model.selectExpr(
        "col_id", "transform(weights, weight -> weight / divisor) AS weights"
    )


def project_rows(
    df: DataFrame,
    model: DataFrame,
    rank: int,
    *,
    key: str = "row_id",
    max_values: int = MODEL_VALUES,
) -> DataFrame:
    """Replace ``col_ids`` and ``vals`` with ``x``, the sum of each value times its column's ``rank`` weights.

    ``n_used`` counts a row's entries in model columns, and ``n_unknown`` counts the rest, which are ignored.
    A model with at most ``max_values`` values is broadcast to avoid a shuffle. A larger model is joined to the
    entries, which are then aggregated by the unique row ``key``.
    """
    model = model.select("col_id", "weights")
    passthrough_df = df.drop("col_ids", "vals")
    local_model = collect_if_small(model, max_values // max(rank, 1))
    if local_model is None:
        entries = df.selectExpr(
            key, "inline(arrays_zip(col_ids, vals)) AS (col_id, value)"
        )
        sums = weighted_sums(
            entries,
            checkpoint(model.withColumnRenamed("weights", "x")),
            "col_id",
            key,
            rank,
        )
        return df.join(sums, key, "left").selectExpr(
            *passthrough_df.columns,
            f"coalesce(x, array_repeat(0D, {rank})) AS x",
            "coalesce(n_terms, 0) AS n_used",
            "size(col_ids) - coalesce(n_terms, 0) AS n_unknown",
        )

    local_model = local_model.sort_by("col_id")
    passthrough_cols = passthrough_df.columns
    col_ids = column(local_model, "col_id")
    weights = matrix(local_model, "weights").reshape(len(local_model), rank)

    def project_batch(batch: pa.RecordBatch):
        block = read_block(batch, col_ids)
        n_unknown = flatten_list_column(batch, "col_ids")[0] - block.lengths
        passthrough = {name: batch.column(name) for name in passthrough_cols}
        yield to_arrow_table(
            **passthrough,
            x=block.row_by_row(weights),
            n_used=block.lengths.astype(np.int64),
            n_unknown=n_unknown,
        )

    return map_batches(
        df,
        project_batch,
        f"{schema_of(passthrough_df)}, x array<double>, n_used bigint, n_unknown bigint",
    )


def weighted_sums(
    entries: DataFrame, vectors: DataFrame, join_key: str, group_key: str, length: int
) -> DataFrame:
    """Multiply a sparse matrix by a tall dense one: join on ``join_key`` and sum ``value * x`` per ``group_key``."""
    sums = ", ".join(f"sum(value * x[{i}])" for i in range(length))
    return (
        entries.join(vectors, join_key)
        .groupBy(group_key)
        .agg(F.expr(f"array({sums}) AS x"), F.count("*").alias("n_terms"))
    )
