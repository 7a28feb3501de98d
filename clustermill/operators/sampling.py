"""Exact-size stratified sampling that is deterministic regardless of input order or partitioning."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clustermill.errors import InvalidInputError
from clustermill.execution import broadcast_if_small, checkpoint, checkpoint_and_count
from clustermill.operators.ranking import add_row_number

SAMPLE_SIZE = 15_000
SEED = 42


def stratified_sample(
    targets: DataFrame,
    size: int = SAMPLE_SIZE,
    seed: int = SEED,
    *,
    strict: bool = False,
) -> DataFrame:
    """Return every labelled row as (row_id, y, quota, sampled), with exactly ``size`` rows flagged as sampled.

    If the input is too small for the default size, half of its rows are sampled instead. Any other size that
    cannot be met raises an error. Class quotas are allocated by the largest remainder method and filled with the
    rows that have the lowest seeded hashes. ``strict`` rejects input unless both the sample and the remaining rows
    could contain every class.
    """
    if size < 1:
        raise ValueError(f"The sample size must be positive, not {size}.")
    labelled = targets.filter("y IS NOT NULL").select(
        "row_id", "y", F.xxhash64(F.lit(seed), "row_id").alias("draw")
    )
    class_counts, n_classes, n_rows, min_class_size = checkpoint_and_count(
        labelled.groupBy("y").count(),
        F.count("*"),
        F.coalesce(F.sum("count"), F.lit(0)),
        F.min("count"),
    )
    if strict:
        _require_splittable(size, n_rows, n_classes, min_class_size)
    if n_rows <= size == SAMPLE_SIZE:
        size = n_rows // 2
    if size > n_rows:
        raise InvalidInputError(
            f"A sample of {size} needs more than the {n_rows} rows that have a class."
        )
    quotas = checkpoint(_allocate_quotas(class_counts, size, n_rows, n_classes))
    cutoffs = _find_sample_cutoffs(labelled, quotas, n_rows, n_classes)
    class_limits = checkpoint(quotas.join(cutoffs, "y", "left"))
    return labelled.join(broadcast_if_small(class_limits, n_classes), "y").selectExpr(
        "row_id",
        "y",
        "quota",
        "coalesce(struct(draw, row_id) <= last_drawn, false) AS sampled",
    )


def _require_splittable(
    size: int, n_rows: int, n_classes: int, smallest: int | None
) -> None:
    if size >= n_rows:
        raise InvalidInputError(
            f"A sample of {size} needs more than the {n_rows} rows that have a class."
        )
    if smallest < 2:
        raise InvalidInputError("Every class needs at least two rows.")
    if min(size, n_rows - size) < n_classes:
        raise InvalidInputError(
            f"The sample and the rest each need a row for all {n_classes} classes."
        )


def _allocate_quotas(
    class_counts: DataFrame, size: int, n_rows: int, n_classes: int
) -> DataFrame:
    numerator = f"CAST(count AS decimal(19, 0)) * {size}"
    base_quotas, n_allocated = checkpoint_and_count(
        class_counts.selectExpr(
            "y",
            f"{numerator} div {n_rows} AS whole",
            f"{numerator} % {n_rows} AS remainder",
        ),
        F.coalesce(F.sum("whole"), F.lit(0)),
    )
    ranked = add_row_number(
        base_quotas, [], [F.desc("remainder"), "y"], "turn", at_most=n_classes
    )
    return ranked.selectExpr("y", f"whole + int(turn <= {size - n_allocated}) AS quota")


def _find_sample_cutoffs(
    labelled: DataFrame, quotas: DataFrame, n_rows: int, n_classes: int
) -> DataFrame:
    """Find the last sampled row of each class without sorting the whole class.

    A histogram of the hashes with about sqrt(n) buckets locates that row, and only its bucket is ranked.
    """
    bucketed = labelled.withColumn("bucket", _hash_bucket(n_rows))
    rows_before = F.sum("count").over(
        Window.partitionBy("y").orderBy("bucket")
    ) - F.col("count")
    cutoff_buckets = (
        bucketed.groupBy("y", "bucket")
        .count()
        .join(broadcast_if_small(quotas, n_classes), "y")
        .withColumn("wanted", F.col("quota") - rows_before)
        .filter("wanted BETWEEN 1 AND count")
    )
    return (
        bucketed.join(broadcast_if_small(cutoff_buckets, n_classes), ["y", "bucket"])
        .withColumn(
            "turn",
            F.row_number().over(Window.partitionBy("y").orderBy("draw", "row_id")),
        )
        .filter("turn = wanted")
        .selectExpr("y", "struct(draw, row_id) AS last_drawn")
    )


def _hash_bucket(n_rows: int) -> Column:
    bits = max(1, math.isqrt(n_rows).bit_length())
    return F.shiftright("draw", 64 - bits)
