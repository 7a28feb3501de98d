"""Size-balanced sharding by minimax contiguous partitioning, using only DataFrame functions.

Identical texts form an atomic group, and groups are ordered by text hash, which also shuffles the corpus.
A binary search finds the minimum capacity at which a greedy pass fits all groups into the shards.

The search never collects all groups. It uses the byte totals of hash ranges and treats multi-group ranges as
divisible at any offset, which gives a lower bound. Spark refines the ranges near the split points until every split
point falls between two groups; the bound is then achievable, so the capacity is optimal.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clustermill.execution import broadcast_if_small, scratch_table

ROW_OVERHEAD = 16
N_LANES = 256
SPLITS_PER_PASS = 1_024

_KEY_BITS, _FIRST_BITS, _SPLIT_BITS = 60, 12, 6


class KeyRange(NamedTuple):
    """A range of groups whose keys share the prefix above the lowest ``free_bits`` bits."""

    first_key: int
    free_bits: int
    size: int
    is_one_group: bool


@dataclass(frozen=True)
class ShardPlan:
    """The size of the largest shard, and the first key of each shard after shard 0."""

    capacity: int
    cut_keys: list[int]


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    row_overhead: int = ROW_OVERHEAD,
    lanes: int = N_LANES,
    columns: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Add ``size`` (the text's UTF-8 bytes plus ``row_overhead``) and zero-based ``shard`` and ``slot`` columns.

    Identical texts share a shard; null and empty texts count as identical. A group larger than the target shard size
    gets its own shard, and shards are empty only if there are too few groups. Every row gets a unique slot, even if
    its doc_id is null or duplicated. Slots are numbered in ``lanes`` independent subpartitions per shard, so no task
    sorts a whole shard or group. Only the selected document ``columns`` are shuffled and included in the result.
    """
    if n_shards < 1 or row_overhead < 1:
        raise ValueError(
            "The number of shards and the overhead of a row must be positive."
        )
    text = F.coalesce("text", F.lit(""))
    rows = docs.drop("size", "shard", "slot").select(
        F.struct(*columns).alias("row"),
        "doc_id",
        group_key(text).alias("key"),
        (F.octet_length(text).cast("bigint") + row_overhead).alias("size"),
    )
    rows = rows.withColumn("lane", F.pmod(F.xxhash64("key", "doc_id"), F.lit(lanes)))
    sizes = scratch_table(rows.select("key", "lane", "size"))
    shard = _shard_for_key(F.col("key"), plan_shards(sizes, n_shards).cut_keys)

    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("lane")) - F.col(
        "count"
    )
    starts = (
        sizes.groupBy(shard.alias("shard"), "lane")
        .count()
        .select("shard", "lane", offset.alias("start"))
    )
    sharded = rows.withColumn("shard", shard).join(
        broadcast_if_small(starts, n_shards * lanes), ["shard", "lane"]
    )
    lane_row_number = F.row_number().over(
        Window.partitionBy("shard", "lane").orderBy("key", "doc_id")
    )
    return sharded.select(
        "row.*", "size", "shard", (F.col("start") + lane_row_number - 1).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new directory, partitioned by shard, each file sorted by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def group_key(text: Column) -> Column:
    """Return the hash key used to group and order texts."""
    return F.shiftrightunsigned(F.xxhash64(text), 64 - _KEY_BITS)


def plan_shards(sizes: DataFrame, n_shards: int) -> ShardPlan:
    """Choose key boundaries for (key, size) rows that minimize the size of the largest of ``n_shards`` shards.

    The first pass collects up to 4,096 totals, and later passes up to 64 for each of ``SPLITS_PER_PASS`` ranges.
    """
    ranges = _collect_range_totals(
        sizes.withColumn("free_bits", F.lit(_KEY_BITS - _FIRST_BITS))
    )
    while True:
        layout = _RangeLayout(sorted(ranges), n_shards)
        capacity = layout.smallest_capacity(divisible=True)
        to_refine = layout.doubtful_ranges(capacity)[:SPLITS_PER_PASS]
        if not to_refine:
            return ShardPlan(
                capacity,
                [
                    layout.ranges[boundary].first_key
                    for boundary in layout.even_cuts(capacity)
                ],
            )
        ranges = list(set(ranges) - set(to_refine)) + _collect_range_totals(
            _filter_to_ranges(sizes, to_refine)
        )


def _collect_range_totals(sizes: DataFrame) -> list[KeyRange]:
    ranges = sizes.groupBy("free_bits", F.expr("shiftright(key, free_bits)")).agg(
        F.expr("min(key) AS first_key"),
        F.expr("sum(size) AS size"),
        F.expr("min(key) = max(key) AS is_one_group"),
    )
    return [KeyRange(*row) for row in ranges.select(*KeyRange._fields).collect()]


def _filter_to_ranges(sizes: DataFrame, ranges: list[KeyRange]) -> DataFrame:
    """Filter to rows in the given ranges and set ``free_bits`` for the next refinement level."""
    cases = []
    for bits in sorted({span.free_bits for span in ranges}):
        prefixes = ", ".join(
            f"{span.first_key >> bits}L" for span in ranges if span.free_bits == bits
        )
        cases.append(
            f"WHEN shiftright(key, {bits}) IN ({prefixes}) THEN {bits - _SPLIT_BITS}"
        )
    return sizes.withColumn("free_bits", F.expr(f"CASE {' '.join(cases)} END")).filter(
        "free_bits IS NOT NULL"
    )


class _RangeLayout:
    """Key ranges with cumulative byte offsets. Range ``i`` spans ``borders[i]`` to ``borders[i + 1]``."""

    def __init__(self, ranges: list[KeyRange], n_shards: int):
        self.ranges, self.n_shards = ranges, n_shards
        self.borders = [0, *accumulate(span.size for span in ranges)]
        self.total = self.borders[-1]

    def border_before(self, offset: int) -> int:
        return bisect_right(self.borders, offset) - 1

    def greedy_ends(self, capacity: int, divisible: bool) -> list[int]:
        """Return shard end offsets under greedy packing; ``divisible`` allows an end inside a multi-group range."""
        ends, end = [], 0
        for _ in range(self.n_shards):
            end = min(end + capacity, self.total)
            boundary = self.border_before(end)
            if end < self.total and (
                not divisible or self.ranges[boundary].is_one_group
            ):
                end = self.borders[boundary]
            ends.append(end)
        return ends

    def smallest_capacity(self, divisible: bool) -> int:
        def is_feasible(capacity: int) -> bool:
            return self.greedy_ends(capacity, divisible)[-1] == self.total

        return bisect_left(range(self.total + 1), True, key=is_feasible)

    def doubtful_ranges(self, lower_bound: int) -> list[KeyRange]:
        """Return the ranges to refine, closest to a split point first; empty once the lower bound is achievable."""
        if len(self.ranges) < self.n_shards:
            return [span for span in self.ranges if not span.is_one_group]
        earliest = self.greedy_ends(lower_bound, divisible=True)
        if all(end == self.borders[self.border_before(end)] for end in earliest):
            return []
        latest = self.greedy_ends(
            self.smallest_capacity(divisible=False), divisible=True
        )
        candidates = (
            self.ranges[self.border_before(a) : self.border_before(b) + 1]
            for a, b in zip(earliest, latest)
        )
        by_distance = sorted(
            pair for spans in candidates for pair in enumerate(spans[:SPLITS_PER_PASS])
        )
        return list(
            dict.fromkeys(span for _, span in by_distance if not span.is_one_group)
        )

    def even_cuts(self, capacity: int) -> list[int]:
        """Return boundaries that balance shards within ``capacity``; greedy packing leaves the slack in the last."""
        n_ranges = len(self.ranges)
        n_used = min(self.n_shards, n_ranges)
        min_starts = [n_ranges]
        for _ in range(n_used):
            min_starts.append(
                bisect_left(self.borders, self.borders[min_starts[-1]] - capacity)
            )

        # A range above the target size fills exactly one shard and is a hard boundary for the preceding shards.
        bytes_left, shards_left = self.total, max(n_used, 1)
        for size in sorted((span.size for span in self.ranges), reverse=True):
            if size * shards_left > bytes_left:
                bytes_left, shards_left = bytes_left - size, shards_left - 1
        cum_loads = [
            0,
            *accumulate(
                min(span.size, bytes_left / shards_left) for span in self.ranges
            ),
        ]
        hard_bounds = [
            *(
                i
                for i, span in enumerate(self.ranges)
                if span.size * shards_left > bytes_left
            ),
            n_ranges,
        ]

        boundaries = [0]
        for n_after in range(n_used - 1, 0, -1):
            start = boundaries[-1]
            avg_load = (cum_loads[-1] - cum_loads[start]) / (n_after + 1)
            load_to_bound = (
                cum_loads[hard_bounds[bisect_left(hard_bounds, start)]]
                - cum_loads[start]
            )
            target = cum_loads[start] + load_to_bound / max(
                round(load_to_bound / avg_load), 1
            )
            upper = bisect_left(cum_loads, target, 1, n_ranges)
            nearest = upper - (
                target - cum_loads[upper - 1] < cum_loads[upper] - target
            )
            max_boundary = min(
                self.border_before(self.borders[start] + capacity), n_ranges - n_after
            )
            boundaries.append(
                min(max(nearest, min_starts[n_after], start + 1), max_boundary)
            )
        return boundaries[1:]


def _shard_for_key(key: Column, cut_keys: list[int], offset: int = 0) -> Column:
    """Build a nested CASE WHEN expression that finds a key's shard by binary search over ``cut_keys``."""
    if not cut_keys:
        return F.lit(offset)
    mid = len(cut_keys) // 2
    left = _shard_for_key(key, cut_keys[:mid], offset)
    return F.when(key < cut_keys[mid], left).otherwise(
        _shard_for_key(key, cut_keys[mid + 1 :], offset + mid + 1)
    )
