"""Group rows by key into tasks of bounded size, regardless of key skew.

Each row lists the keys it is assigned to as a host (``hosts``) and the keys it probes as a visitor (``visits``).
A key's hosts and visitors are salted into parts, and a tile pairs one host part with one other part. A kernel
reduces each tile to the output its caller needs, so row pairs are never shuffled.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clustermill.execution import (
    broadcast_if_small,
    checkpoint,
    checkpoint_and_count,
    lookup_side,
    choose_task_count,
)
from clustermill.kernels.arrays import column, flatten_list_column

TILE_ROWS = 16_384
MIN_ROWS_PER_TASK = 256
MAX_TASKS = 1 << 18
# Size limits for one side of a region tile: a multiple of the regular tile size, and a value count (64 MB).
REGION_TILES = 16
REGION_VALUES = 1 << 23
# Average fill factor for one side of a region tile, since regions vary in size.
REGION_FILL = 0.7

# Kernel output: a single table, or an iterable of tables when the output may be large.
Results = pa.Table | Iterable[pa.Table]


class Tile(NamedTuple):
    """Two sets of rows, each sorted by id. On a diagonal (self-join) tile, ``guests`` is ``hosts`` itself."""

    key: int
    hosts: pa.Table
    guests: pa.Table

    @property
    def diagonal(self) -> bool:
        return self.guests is self.hosts


def tasks_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for a stage in which each of ``n_rows`` rows belongs to one group."""
    return choose_task_count(spark, n_rows, MIN_ROWS_PER_TASK, 16 * TILE_ROWS)


def apply_to_groups(
    rows: DataFrame,
    keys: list[str],
    slot: Column,
    n_tasks: int,
    kernel: Callable[[pa.Table], Results],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to groups of bounded size, partitioned by ``slot`` modulo ``n_tasks``.

    Partitioning is explicit because AQE sizes tasks by bytes and would coalesce small but slow groups into one task.
    """

    def run_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in _as_tables(
            kernel(pa.Table.from_batches(batches).drop_columns("_task"))
        ):
            yield from result.to_batches()

    n_tasks = min(n_tasks, MAX_TASKS)
    partitioned = rows.withColumn(
        "_task", F.pmod(slot, F.lit(n_tasks)).cast("int")
    ).repartitionById(n_tasks, "_task")
    return partitioned.groupBy("_task", *keys).applyInArrow(run_kernel, schema)


def _as_tables(results: Results) -> Iterable[pa.Table]:
    return [results] if isinstance(results, pa.Table) else results


def apply_to_parts(
    rows: DataFrame,
    key: str,
    kernel: Callable[[pa.Table], pa.Table],
    schema: str,
    *,
    n_rows: int,
    tile_rows: int = TILE_ROWS,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Apply ``kernel`` to each key's rows, sorted by id, salting keys with over ``tile_rows`` rows into parts.

    The kernel input includes ``part`` and ``n_parts``. ``rows`` may be scanned twice, so it should be cheap to
    recompute. Otherwise, pass ``counted`` for the first scan: a materialised table with similar row counts per key.
    """
    if n_rows <= tile_rows:
        rows = rows.withColumn("n_parts", F.lit(1).cast("bigint"))
    else:
        sizes = (rows if counted is None else counted).groupBy(key).count()
        sizes = sizes.select(key, F.ceil(F.col("count") / tile_rows).alias("n_parts"))
        rows = rows.join(lookup_side(sizes.filter("n_parts > 1")), key, "left").fillna(
            {"n_parts": 1}
        )
    salted = rows.withColumn("part", F.expr("pmod(xxhash64(id), n_parts)"))
    n_tasks = tasks_for_rows(rows.sparkSession, n_rows)
    slot = F.col(key) + F.col("part")
    return apply_to_groups(
        salted,
        [key, "part"],
        slot,
        n_tasks,
        lambda part: kernel(part.sort_by("id")),
        schema,
    )


def apply_to_tiles(
    rows: DataFrame,
    kernel: Callable[[Tile], Results],
    schema: str,
    *,
    n_rows: int,
    among_hosts: bool = False,
    tile_rows: int = TILE_ROWS,
    is_stored: bool = False,
) -> DataFrame:
    """Apply ``kernel`` to tiles that cover each key's (host, visitor) pairs exactly once.

    ``rows`` has ``id``, ``hosts`` and ``visits``, and at most ``n_rows`` rows. With ``among_hosts``, each pair of
    a key's hosts is also covered exactly once. Set ``is_stored`` if ``rows`` can be read twice without a checkpoint.
    """
    if n_rows > tile_rows:
        keyed = _explode_keys(rows if is_stored else checkpoint(rows))
        return _apply_with_key_sizes(
            keyed, kernel, schema, n_rows, among_hosts, tile_rows
        )
    # No key can exceed the tile size, so skip the per-key counts.
    keyed = _explode_keys(rows).selectExpr(
        "*", "1 AS host_parts", f"{int('visits' in rows.columns)} AS visitor_parts"
    )
    n_tasks = tasks_for_rows(rows.sparkSession, n_rows)
    return apply_to_keyed_rows(
        keyed, kernel, schema, n_tasks=n_tasks, among_hosts=among_hosts
    )


def _apply_with_key_sizes(
    keyed: DataFrame,
    kernel: Callable[[Tile], Results],
    schema: str,
    n_rows: int,
    among_hosts: bool,
    tile_rows: int,
) -> DataFrame:
    spark = keyed.sparkSession
    sizes = _key_sizes(keyed, among_hosts)
    sizes, n_keys, n_pairs = checkpoint_and_count(
        sizes, F.count("*"), F.expr("coalesce(sum(pairs), 0D)")
    )
    part_counts = sizes.selectExpr(
        "key",
        f"int(ceil(h / {tile_rows})) AS host_parts",
        f"int(ceil(v / {tile_rows})) AS visitor_parts",
    )
    keyed = keyed.join(broadcast_if_small(part_counts, n_keys), "key")
    n_tasks = max(
        tasks_for_rows(spark, n_rows),
        choose_task_count(spark, n_pairs, TILE_ROWS**2, 4 * TILE_ROWS**2),
    )
    return apply_to_keyed_rows(
        keyed, kernel, schema, n_tasks=n_tasks, among_hosts=among_hosts
    )


def apply_to_cells(
    rows: DataFrame,
    kernel: Callable[[Tile], Results],
    schema: str,
    *,
    n_rows: int,
    among_hosts: bool = False,
    tile_rows: int = TILE_ROWS,
    is_stored: bool = False,
    vector: str = "x",
    pool: Callable[[Iterator[pa.Table]], Results] = iter,
) -> DataFrame:
    """Like :func:`apply_to_tiles`, for rows with a dense ``vector`` whose keys are the cells of a k-d tree.

    In high dimensions a row probes a large fraction of the cells, so it is shuffled once per *region* (a subtree
    of cells) and each task builds the per-cell tiles locally. ``pool`` can combine their results within the task.
    """
    if n_rows <= tile_rows:
        return apply_to_tiles(
            rows,
            kernel,
            schema,
            n_rows=n_rows,
            among_hosts=among_hosts,
            tile_rows=tile_rows,
        )
    rows = rows if is_stored else checkpoint(rows)
    max_cell, n_dims = rows.agg(
        F.max(F.array_max("hosts")), F.max(F.size(vector))
    ).first()
    max_rows = max(
        tile_rows, min(REGION_TILES * tile_rows, REGION_VALUES // (n_dims or 1))
    )
    min_regions = max(
        n_rows / (REGION_FILL * max_rows),
        math.sqrt(4 * rows.sparkSession.sparkContext.defaultParallelism),
    )
    n_regions = 1 << math.ceil(math.log2(min_regions))
    cells_per_region = (1 << (max_cell or 0).bit_length()) // n_regions
    if cells_per_region <= 1:
        return _apply_with_key_sizes(
            _explode_keys(rows), kernel, schema, n_rows, among_hosts, tile_rows
        )

    def run_kernel(region: Tile) -> Results:
        return pool(
            result
            for tile in _cell_tiles(region, tile_rows)
            for result in _as_tables(kernel(tile))
        )

    to_region = f"cell -> cell - cell % {cells_per_region}"
    region_keys = {
        name: F.expr(f"array_distinct(transform({name}, {to_region}))")
        for name in ("hosts", "visits")
    }
    keyed = _explode_keys(
        rows.selectExpr("*", "hosts AS _hosts", "visits AS _visits").withColumns(
            region_keys
        )
    )
    keyed = keyed.withColumn(
        "_cells", F.expr(f"filter(if(visiting, _visits, _hosts), {to_region} = key)")
    )
    region_rows = max(tile_rows, math.ceil(n_rows / (REGION_FILL * n_regions)))
    return _apply_with_key_sizes(
        keyed.drop("_hosts", "_visits"),
        run_kernel,
        schema,
        n_rows,
        among_hosts,
        region_rows,
    )


def _cell_tiles(region: Tile, tile_rows: int) -> Iterator[Tile]:
    """Yield the tiles of each cell listed in ``_cells`` on both sides of a region tile."""

    def split_by_cell(side: pa.Table) -> dict[int, list[np.ndarray]]:
        lengths, cells = flatten_list_column(side, "_cells")
        row_indices = np.repeat(np.arange(len(side)), lengths)[
            np.argsort(cells, kind="stable")
        ]
        cells, counts = np.unique(cells, return_counts=True)
        groups = zip(cells.tolist(), np.split(row_indices, counts.cumsum()[:-1]))
        return {
            cell: np.array_split(indices, math.ceil(len(indices) / tile_rows))
            for cell, indices in groups
        }

    hosts = region.hosts.drop_columns("_cells")
    host_parts = split_by_cell(region.hosts)
    guests = region.guests.drop_columns("_cells")
    guest_parts = split_by_cell(region.guests)
    for cell in sorted(host_parts.keys() & guest_parts.keys()):
        for i, host_part in enumerate(host_parts[cell]):
            host_rows = hosts.take(host_part)
            if region.diagonal:
                yield Tile(cell, host_rows, host_rows)
            for guest_part in guest_parts[cell][i + 1 if region.diagonal else 0 :]:
                yield Tile(cell, host_rows, guests.take(guest_part))


def count_pairs(rows: DataFrame, *, among_hosts: bool = False) -> float:
    """Count the row pairs that :func:`apply_to_tiles` would cover."""
    return (
        _key_sizes(_explode_keys(rows), among_hosts).agg(F.sum("pairs")).first()[0]
        or 0.0
    )


def _key_sizes(keyed: DataFrame, among_hosts: bool) -> DataFrame:
    sizes = keyed.groupBy("key").agg(
        F.expr("count_if(NOT visiting) AS h"), F.expr("count_if(visiting) AS v")
    )
    return sizes.selectExpr(
        "*", f"h * (v + if({among_hosts}, (h - 1) / 2, 0D)) AS pairs"
    ).filter("pairs > 0")


def _explode_keys(rows: DataFrame) -> DataFrame:
    """Explode ``hosts`` and ``visits`` into one row per key, with the columns ``key`` and ``visiting``."""
    keys_expr = "concat(hosts, visits)" if "visits" in rows.columns else "hosts"
    payload_cols = [name for name in rows.columns if name not in ("hosts", "visits")]
    with_keys = rows.selectExpr(
        *payload_cols, "size(hosts) AS _n_hosted", f"{keys_expr} AS _keys"
    )
    return with_keys.selectExpr(
        *payload_cols, "_n_hosted", "posexplode(_keys) AS (_at, key)"
    ).selectExpr(*payload_cols, "key", "_at >= _n_hosted AS visiting")


def apply_to_keyed_rows(
    keyed: DataFrame,
    kernel: Callable[[Tile], Results],
    schema: str,
    *,
    n_tasks: int,
    among_hosts: bool | str = False,
) -> DataFrame:
    """Like :func:`apply_to_tiles`, for rows already exploded by key that have ``host_parts`` and ``visitor_parts``.

    Host parts are numbered first, then visitor parts. Rows with equal ``id`` share a part. A row is replicated to
    one tile for each part that its own is paired with. ``_side`` is negative for hosts, positive for guests and 0
    on diagonal tiles. ``among_hosts`` may be a SQL predicate that holds for only some keys.
    """
    payload_cols = [
        name
        for name in keyed.columns
        if name not in ("visiting", "host_parts", "visitor_parts")
    ]
    salted = keyed.selectExpr(
        *payload_cols,
        "bigint(host_parts + visitor_parts) AS _n_parts",
        "if(visiting, host_parts + pmod(xxhash64(id), visitor_parts), pmod(xxhash64(id), host_parts)) AS _part",
        f"if(visiting OR {among_hosts}, 0, host_parts) AS _first_met",
        "if(visiting, host_parts, host_parts + visitor_parts) - 1 AS _last_met",
    ).filter("_first_met <= _last_met")
    tiled = salted.selectExpr(
        "*", "explode(sequence(_first_met, _last_met)) AS _met"
    ).selectExpr(
        *payload_cols,
        "least(_part, _met) * _n_parts + greatest(_part, _met) AS _tile",
        "tinyint(sign(_part - _met)) AS _side",
    )

    def run_kernel(rows: pa.Table) -> Results:
        rows = rows.sort_by([("_side", "ascending"), ("id", "ascending")])
        side = column(rows, "_side")
        key = rows["key"][0].as_py()
        if side[0] == 0:
            return kernel(Tile(key, rows, rows))
        n_hosts = int((side < 0).sum())
        return (
            kernel(Tile(key, rows[:n_hosts], rows[n_hosts:]))
            if 0 < n_hosts < len(side)
            else ()
        )

    slot = F.expr(f"pmod(key, {n_tasks}) + _tile + _tile div {n_tasks}")
    return apply_to_groups(tiled, ["key", "_tile"], slot, n_tasks, run_kernel, schema)
