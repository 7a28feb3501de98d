"""Distributed search over all cells within each dense row's search radius, for any number of cells.

In low dimensions a row visits few cells and is shuffled to each of them. In high dimensions it visits a large
fraction of all cells, so the shuffle would be quadratic in the row count. In that case rows are materialised once,
in blocks of whole cells, and each task reads one block of queries (guests) and a bounded band of candidate (host)
blocks.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.execution import (
    broadcast_if_small,
    checkpoint,
    checkpoint_and_count,
    choose_task_count,
)
from clustermill.kernels.arrays import flatten_list_column, to_arrow_table
from clustermill.kernels.gap_tree import GapTree
from clustermill.kernels.kd_tree import REACH_MARGIN, KdTree
from clustermill.operators.spatial import group_keys_by_row
from clustermill.operators.tiles import apply_to_cells, apply_to_groups

# Approximate number of values per stored block (16 MB), and the maximum number of blocks a task searches.
BLOCK_VALUES = 1 << 21
BAND_BLOCKS = 16
# Visits are listed only while the average per row is at most this count or this fraction of the cells.
MAX_LISTED_VISITS = 2
MAX_LISTED_FRACTION = 1 / 64
ROUTING_BATCH_ROWS = 1024

# Matches query rows against candidate rows, which arrive one cell, or one chunk of an oversized cell, at a time.
Search = Callable[[pa.Table, Iterable[pa.Table]], pa.Table]


def list_cells_to_visit(
    tree: KdTree | GapTree,
    n_rows: int,
    rows: np.ndarray,
    vectors: np.ndarray,
    squared_radii: np.ndarray,
    skipped: int = -1,
) -> pa.Array:
    """List the cells in range of each of ``rows``, except cell ``skipped``. Return all nulls if there are too many."""
    budget = len(rows) * max(MAX_LISTED_VISITS, MAX_LISTED_FRACTION * tree.n_cells)
    visits = [(rows[:0], rows[:0])]
    for start in range(0, len(rows), ROUTING_BATCH_ROWS):
        batch = slice(start, start + ROUTING_BATCH_ROWS)
        query_idx, cell_ids = tree.within(vectors[batch], squared_radii[batch])
        is_included = cell_ids != skipped
        if (budget := budget - np.count_nonzero(is_included)) < 0:
            return pa.nulls(n_rows, pa.list_(pa.int64()))
        visits.append((rows[batch][query_idx[is_included]], cell_ids[is_included]))
    return group_keys_by_row(n_rows, *map(np.concatenate, zip(*visits)))


def intersects_bounding_box(
    vectors: np.ndarray, squared_radii: np.ndarray, hosts: np.ndarray
) -> np.ndarray:
    """Return whether the bounding box of ``hosts``, padded for rounding error, is within each vector's radius."""
    lower = hosts.min(axis=0)
    upper = hosts.max(axis=0)
    deltas = vectors - np.clip(
        vectors, lower - 1e-14 * np.abs(lower), upper + 1e-14 * np.abs(upper)
    )
    return np.einsum("ij,ij->i", deltas, deltas) <= squared_radii * REACH_MARGIN


def search_cells(
    rows: DataFrame,
    search: Search,
    schema: str,
    *,
    n_rows: int,
    tile_rows: int,
    vector: str = "x",
) -> DataFrame:
    """Run ``search`` for each row against every candidate in the cells it visits, once each, and possibly others.

    ``rows`` must be materialised and have ``id``, a dense ``vector``, at most one cell in ``hosts``, and ``visits``
    from :func:`list_cells_to_visit`. A row may be a query in several searches; the caller must merge the results.
    """
    with_cell = rows.withColumn("_cell", F.get("hosts", 0))
    aggs = map(
        F.expr,
        (
            "count(*) AS n",
            "count_if(visits IS NULL) AS n_unlisted",
            f"max(size({vector})) AS width",
        ),
    )
    sizes, n_cells, n_unlisted, n_dims = checkpoint_and_count(
        with_cell.groupBy("_cell").agg(*aggs),
        F.count("*"),
        F.sum("n_unlisted"),
        F.max("width"),
    )
    if not n_unlisted:
        layout = {
            "n_rows": n_rows,
            "tile_rows": tile_rows,
            "is_stored": True,
            "vector": vector,
        }
        return apply_to_cells(
            rows, lambda tile: search(tile.guests, [tile.hosts]), schema, **layout
        )

    n_blocks = choose_task_count(
        rows.sparkSession,
        n_rows,
        tile_rows / 8,
        BLOCK_VALUES / (n_dims + len(rows.columns)),
    )
    salt_counts = broadcast_if_small(
        sizes.selectExpr("_cell", f"ceil(n / {tile_rows}) AS _n_parts"), n_cells
    )
    salted_key = F.expr("coalesce(_cell + pmod(xxhash64(id), _n_parts), xxhash64(id))")
    assigned = with_cell.join(salt_counts, "_cell", "left").withColumn(
        "_block", F.pmod(salted_key, F.lit(n_blocks))
    )
    assigned = assigned.drop("visits", "_cell", "_n_parts")
    blocks = checkpoint(
        apply_to_groups(
            assigned,
            ["_block"],
            F.col("_block"),
            n_blocks,
            _serialize_block,
            "block long, rows binary",
        )
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_pairs = (
            pair
            for batch in batches
            for pair in zip(batch["block"], batch["rows"], batch["hosts"])
        )
        for _, group in groupby(block_pairs, lambda pair: pair[0].as_py()):
            _, queries, first_hosts = next(group)
            band = chain([first_hosts], (hosts for _, _, hosts in group))
            cells = (
                cell
                for hosts in band
                for cell in _split_by_cell(_deserialize_block(hosts), tile_rows)
            )
            yield from search(_deserialize_block(queries), cells).to_batches()

    bands = blocks.selectExpr("rows AS hosts").coalesce(
        max(2, math.ceil(n_blocks / BAND_BLOCKS))
    )
    return bands.crossJoin(blocks.hint("shuffle_replicate_nl")).mapInArrow(
        search_partition, schema
    )


def _serialize_block(block: pa.Table) -> pa.Table:
    rows = block.drop_columns("_block").sort_by("id").combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows)
    return to_arrow_table(
        block=block["_block"][:1], rows=pa.array([sink.getvalue().to_pybytes()])
    )


def _deserialize_block(serialized: pa.Scalar) -> pa.Table:
    # Copy the bytes to get an aligned buffer; a value in the middle of a batch may be unaligned.
    return pa.ipc.open_stream(serialized.as_py()).read_all()


def _split_by_cell(block: pa.Table, tile_rows: int) -> Iterator[pa.Table]:
    lengths, cells = flatten_list_column(block, "hosts")
    host_rows = np.flatnonzero(lengths)
    for cell in np.unique(cells):
        cell_rows = host_rows[cells == cell]
        yield from map(
            block.take, np.array_split(cell_rows, math.ceil(len(cell_rows) / tile_rows))
        )
