import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from clustermill.execution import create_small_frame
from clustermill.llm.sharding import assign_shards, plan_shards, write_shards
from tests.llm.corpus import make_documents, make_random_text, with_conflicting_columns


def min_shard_capacity(sizes: np.ndarray, n_shards: int) -> int:
    """Compute the minimum shard capacity by dynamic programming over the position of the last shard boundary."""
    prefix_sums = np.concatenate(([0], np.cumsum(sizes)))
    min_capacities = prefix_sums
    for _ in range(n_shards - 1):
        min_capacities = np.array(
            [
                np.maximum(min_capacities[: i + 1], total - prefix_sums[: i + 1]).min()
                for i, total in enumerate(prefix_sums)
            ]
        )
    return min_capacities[-1]


@pytest.mark.parametrize(
    ("key_bits", "heaviest"), [(60, 500), (52, 500), (40, 200_000)]
)
def test_capacity_is_minimal_and_never_exceeded(spark, key_bits, heaviest):
    rng = np.random.default_rng(key_bits)
    keys = np.unique(rng.integers(0, 2**key_bits, 1_500))
    sizes = rng.integers(1, 500, 1_500)
    sizes[700] = heaviest
    plan = plan_shards(
        create_small_frame(
            spark, list(zip(keys.tolist(), sizes.tolist())), "key bigint, size bigint"
        ),
        9,
    )
    shard_sizes = np.bincount(np.searchsorted(plan.cut_keys, keys, side="right"), sizes)
    assert plan.capacity == shard_sizes.max() == min_shard_capacity(sizes, 9)
    assert len(shard_sizes) == 9 and shard_sizes.min() > 0.7 * np.median(shard_sizes)


def test_duplicates_share_a_shard_and_slots_are_contiguous(spark, tmp_path):
    rows = [(i, make_random_text(i % 150, 20)) for i in range(300)] + [
        (i, "héllo") for i in range(300, 450)
    ]
    rows += [
        (None, None),
        (None, ""),
        (1, make_random_text(1, 20)),
        (-1, make_random_text(-7, 100_000)),
    ]
    sharded = assign_shards(
        with_conflicting_columns(
            make_documents(spark, rows), "shard", "key", "lane", "row", "start"
        ),
        5,
        lanes=4,
    )
    actual = sharded.collect()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in actual:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text or ""].add(row.shard)
        assert (
            row.size == len((row.text or "").encode()) + 16
            and row.key == row.row == "mine"
        )
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert sorted(slots_by_shard) == list(range(5)) and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert not re.search(
        "Python|MapInArrow|Pandas",
        sharded._jdf.queryExecution().executedPlan().toString(),
    )

    write_shards(
        assign_shards(make_documents(spark, rows[::-1], 7), 5, lanes=4),
        output_dir := str(tmp_path / "shards"),
    )
    written_rows = (
        spark.read.parquet(output_dir).select("doc_id", "shard", "slot").collect()
    )
    assert Counter(map(tuple, written_rows)) == Counter(
        (row.doc_id, row.shard, row.slot) for row in actual
    )


def test_fewer_groups_than_shards(spark):
    assert assign_shards(make_documents(spark, []), 4).collect() == []
    actual = assign_shards(
        make_documents(spark, [(1, "a"), (2, "b"), (3, "a")]), 4
    ).collect()
    assert sorted(Counter(row.shard for row in actual).values()) == [1, 2]
