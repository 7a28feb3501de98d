"""Fixed-radius neighbour search over sites (deduplicated vectors), without an all-pairs comparison.

The ``route_by_*`` functions assign each site the tile keys that co-locate it with its neighbours. Each tile
compares its guests (query side) with its hosts (reference side). :func:`iter_distance_blocks` yields a tile's
distances, and each pair within the radius appears in exactly one tile.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.functions.numbers import squared_norm
from clustermill.kernels.arrays import (
    column,
    to_list_array,
    matrix,
    offsets,
    lookup_sorted,
    flatten_list_column,
    splitmix64,
    to_arrow_table,
    nonzero_indices,
    hash_to_uniform,
)
from clustermill.kernels.cosine_pairs import KeyedVectors, find_similar_pairs
from clustermill.kernels.distances import (
    find_k_nearest,
    paired_squared_distances,
    squared_distance_strips,
    row_chunks,
)
from clustermill.kernels.sparse import (
    SparseProduct,
    SparseRows,
    read_block,
    read_block_pair,
)
from clustermill.operators.points import Sites, map_batches, schema_of
from clustermill.operators.spatial import Cells, Granularity, group_keys_by_row
from clustermill.operators.tiles import Tile, apply_to_cells

# Added to every radius so that rounding error does not exclude pairs exactly on the boundary.
RADIUS_TOLERANCE = 1e-9

RANKED_COLUMNS = 65_536
MINHASH_BANDS = 10
MINHASH_BUCKET_ROWS = 256
# Approximate number of guests per block. Each block is compared only with its candidate hosts.
BLOCK_ROWS = 128
# Below this many guests, a single matrix product is faster than pruning.
PRUNED_ROWS = 2_048
# Number of sparse unit vectors indexed at a time when filtering candidate hosts.
INDEXED_ROWS = 768

_PLANE_MARGIN = 1 + 1e-6
_NORM_MARGIN = 1 + 1e-6
# Sorts before every column key.
_SHORT_KEY = -1

# Blocks of (guest indices, host indices). In a diagonal tile, a block's hosts start with its own guests and exclude
# the guests of earlier blocks.
_Blocks = Iterator[tuple[np.ndarray, np.ndarray]]


def route_by_cell(
    sites: DataFrame, count: int, squared_radius: float, granularity: Granularity
) -> DataFrame:
    """Route dense sites to their own k-d cell as hosts, and to higher-numbered cells within the radius as guests."""
    tree = Cells.fit(sites, count, granularity).tree

    def route_batch(batch: pa.RecordBatch):
        vectors = matrix(batch)
        cells = tree.locate(vectors)
        rows, nearby_cells = tree.within(vectors, np.full(len(cells), squared_radius))
        is_higher = nearby_cells > cells[rows]
        routed = pa.table(batch).append_column(
            "hosts", group_keys_by_row(len(cells), np.arange(len(cells)), cells)
        )
        yield routed.append_column(
            "visits",
            group_keys_by_row(len(cells), rows[is_higher], nearby_cells[is_higher]),
        )

    return map_batches(
        sites,
        route_batch,
        f"{schema_of(sites)}, hosts array<bigint>, visits array<bigint>",
    )


def route_by_length(sites: DataFrame, squared_radius: float) -> DataFrame:
    """Bucket sparse sites of any norm into norm bands, since neighbours' norms differ by at most the radius."""
    band = F.floor(
        F.least(F.sqrt(squared_norm("vals") / squared_radius) / 1.001, F.lit(1e12))
    )
    return sites.withColumns({"hosts": F.array(band), "visits": F.array(band + 1)})


def route_by_unshared_columns(sites: DataFrame, squared_radius: float) -> DataFrame:
    """Route sparse sites of any norm so that each pair is compared at its rarest shared column.

    Entries in rarer columns are unshared and contribute fully to the distance. A site is therefore routed to its
    columns, rarest first, only until its ``slack`` (the unused fraction of the squared radius) runs out. Sites with
    a norm below the radius can be neighbours without sharing a column. They are compared with each other under a
    dedicated key, and are routed to their column keys only as guests.
    """
    get_rarity_keys = _rarity(sites)

    def route_batch(batch: pa.RecordBatch):
        col_ids = np.unique(flatten_list_column(batch, "col_ids")[1])
        block = read_block(batch, col_ids)
        keys = get_rarity_keys(col_ids)[block.cols]
        order = np.lexsort((keys, block.rows))
        fractions = np.minimum(np.square(block.vals[order]) / squared_radius, 2)
        prefix_sums = np.cumsum(fractions) - fractions
        slack = _NORM_MARGIN - (prefix_sums - prefix_sums[block.starts[block.rows]])
        is_short = np.bincount(block.rows, fractions, len(block)) <= _NORM_MARGIN
        rows, keys, slack = (
            np.insert(values, block.starts[is_short], prefix)
            for values, prefix in (
                (block.rows, np.flatnonzero(is_short)),
                (keys[order], _SHORT_KEY),
                (slack, 1),
            )
        )
        has_slack = slack >= 0
        is_guest = is_short[rows] & (keys != _SHORT_KEY)
        routed = pa.table(batch).append_column(
            "slack", group_keys_by_row(len(block), rows[has_slack], slack[has_slack])
        )
        for name, mask in (
            ("all_keys", has_slack),
            ("hosts", has_slack & ~is_guest),
            ("visits", has_slack & is_guest),
        ):
            routed = routed.append_column(
                name, group_keys_by_row(len(block), rows[mask], keys[mask])
            )
        yield routed

    routing_schema = "slack array<double>, all_keys array<bigint>, hosts array<bigint>, visits array<bigint>"
    routed = map_batches(sites, route_batch, f"{schema_of(sites)}, {routing_schema}")
    return routed.withColumns(
        {name: F.array_distinct(name) for name in ("hosts", "visits")}
    )


def _rarity(sites: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps column ids to keys that increase with column frequency."""
    counts = (
        sites.select(F.explode("col_ids").alias("col_id")).groupBy("col_id").count()
    )
    top_columns = (
        counts.orderBy(F.desc("count"), "col_id")
        .limit(RANKED_COLUMNS)
        .toArrow()
        .sort_by("col_id")
    )
    ranked_ids = column(top_columns, "col_id")
    ranks = np.append(
        np.unique(column(top_columns, "count"), return_inverse=True)[1] + 1, 0
    )
    hash_bits = 63 - RANKED_COLUMNS.bit_length()

    def get_rarity_keys(col_ids: np.ndarray) -> np.ndarray:
        positions, is_ranked = lookup_sorted(ranked_ids, col_ids)
        tie_break = (splitmix64(col_ids, 0) >> np.uint64(64 - hash_bits)).view(np.int64)
        return np.where(is_ranked, ranks[positions], 0) << hash_bits | tie_break

    return get_rarity_keys


def route_by_rare_columns(sites: DataFrame, similarity: float) -> DataFrame:
    """Route sparse unit vectors by their rarest columns (prefix filtering; Anastasiu and Karypis, 2014).

    With columns ordered from rare to frequent, the cosine of two vectors is bounded by the norm of either suffix
    starting at their first shared column. A vector can therefore skip its most frequent columns as long as their
    combined norm is below ``similarity``. No pairs are missed, and distances use the full vectors.
    Any column order gives exact results, so only the most frequent columns are ranked and the rest are tied.

    Entries are returned most frequent first: ``n_unlisted`` entries without a key, then one per key in ``all_keys``.
    """
    get_rarity_keys = _rarity(sites)

    def route_batch(batch: pa.RecordBatch):
        col_ids = np.unique(flatten_list_column(batch, "col_ids")[1])
        block = read_block(batch, col_ids)
        keys = get_rarity_keys(col_ids)[block.cols]
        order = np.lexsort((-keys, block.rows))
        prefix_sums = np.concatenate(([0], np.cumsum(np.square(block.vals[order]))))
        suffix_norms = np.sqrt(
            prefix_sums[1:] - prefix_sums[block.starts[block.rows]] + 1e-8
        )
        # Columns with colliding keys must be included or excluded together.
        max_key = np.full(len(block), -1)
        np.maximum.at(
            max_key, block.rows, np.where(suffix_norms >= similarity, keys[order], -1)
        )
        in_prefix = keys[order] <= max_key[block.rows]
        routing_columns = {
            "col_ids": to_list_array(block.lengths, col_ids[block.cols[order]]),
            "vals": to_list_array(block.lengths, block.vals[order]),
            "all_keys": group_keys_by_row(
                len(block), block.rows[in_prefix], keys[order][in_prefix]
            ),
            "remaining": group_keys_by_row(
                len(block), block.rows[in_prefix], suffix_norms[in_prefix]
            ),
            "n_unlisted": np.bincount(block.rows[~in_prefix], minlength=len(block)),
        }
        yield pa.table(dict(zip(batch.column_names, batch.columns)) | routing_columns)

    routing_schema = (
        "all_keys array<bigint>, remaining array<double>, n_unlisted bigint"
    )
    return map_batches(
        sites, route_batch, f"{schema_of(sites)}, {routing_schema}"
    ).withColumn("hosts", F.array_distinct("all_keys"))


def route_by_minhash(sites: DataFrame, count: int, seed: int = 42) -> DataFrame:
    """Route sparse unit vectors to LSH buckets, using two weighted MinHashes per band (Moulton and Jiang, 2018).

    Each site goes to a fixed number of small buckets, so the cost scales roughly linearly. Two sites with a cosine
    of 0.7 typically share a bucket with a probability of at least 90 %, and more similar sites almost always do.
    """
    n_buckets = math.ceil(max(count, 1) / MINHASH_BUCKET_ROWS)

    def get_bucket_keys(
        col_ids: np.ndarray, block: SparseRows
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weights = np.maximum(np.square(block.vals), 1e-300)

        def minhash(hash_index: int) -> np.ndarray:
            scores = (
                -np.log(
                    hash_to_uniform(col_ids, seed * 2 * MINHASH_BANDS + hash_index)
                )[block.cols]
                / weights
            )
            is_min = scores == np.minimum.reduceat(scores, block.starts)[block.rows]
            return splitmix64(col_ids, hash_index)[
                np.maximum.reduceat(np.where(is_min, block.cols, 0), block.starts)
            ]

        buckets = [
            ((minhash(2 * band) ^ minhash(2 * band + 1)) % np.uint64(n_buckets)).astype(
                np.int64
            )
            + band * n_buckets
            for band in range(MINHASH_BANDS)
        ]
        rows = np.repeat(np.arange(len(block)), MINHASH_BANDS)
        return rows, np.column_stack(buckets).ravel(), np.ones(len(rows))

    return _route_by_keys(sites, get_bucket_keys)


def _route_by_keys(
    sites: DataFrame, key_fn: Callable[[np.ndarray, SparseRows], tuple[np.ndarray, ...]]
) -> DataFrame:
    """Route unit vectors as hosts to multiple keys, keeping ``all_keys`` to deduplicate pairs that share several.

    For each key, ``remaining`` holds the vector's norm over the columns that can contribute if no lower key is shared.
    """

    def route_batch(batch: pa.RecordBatch):
        col_ids = np.unique(flatten_list_column(batch, "col_ids")[1])
        rows, keys, suffix_norms = key_fn(col_ids, read_block(batch, col_ids))
        routed = pa.table(batch).append_column(
            "all_keys", group_keys_by_row(batch.num_rows, rows, keys)
        )
        yield routed.append_column(
            "remaining", group_keys_by_row(batch.num_rows, rows, suffix_norms)
        )

    routed = map_batches(
        sites,
        route_batch,
        f"{schema_of(sites)}, all_keys array<bigint>, remaining array<double>",
    )
    return routed.withColumn("hosts", F.array_distinct("all_keys"))


def iter_distance_blocks(
    tile: Tile, squared_radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (guest indices, host indices, squared distances) for the rows that have a neighbour within the radius.

    Distances are set to infinity for symmetric duplicates and for pairs that belong to another tile.
    """
    guests, hosts = read_block_pair(tile.guests, tile.hosts)
    lower_keys = _lower_keys(tile) if "all_keys" in tile.hosts.column_names else None
    blocks = [(np.arange(len(guests)), np.arange(len(hosts)))]
    if len(guests) >= PRUNED_ROWS and "slack" in tile.hosts.column_names:
        blocks = _blocks_by_bound(tile, "slack", np.add, 1)
    elif len(guests) >= PRUNED_ROWS / 4 and "n_unlisted" in tile.hosts.column_names:
        blocks = _blocks_by_cosine(tile, guests, hosts, 1 - squared_radius / 2)
    elif len(guests) >= PRUNED_ROWS and lower_keys:
        blocks = _blocks_by_bound(
            tile, "remaining", np.multiply, 1 - squared_radius / 2
        )
    elif len(guests) >= PRUNED_ROWS and isinstance(guests, np.ndarray):
        blocks = _blocks_by_pivot(guests, hosts, squared_radius, tile.diagonal)

    for guest_rows, host_rows in blocks:
        strips = squared_distance_strips(
            guests[guest_rows], hosts[host_rows], from_diagonal=tile.diagonal
        )
        for strip, sq_dists in strips:
            if tile.diagonal:
                sq_dists[:, : len(sq_dists)][np.tri(len(sq_dists), dtype=bool)] = np.inf
            within_radius = sq_dists <= squared_radius
            rows = np.flatnonzero(within_radius.any(axis=1))
            cols = np.flatnonzero(within_radius.any(axis=0))
            if not len(rows):
                continue
            sq_dists = sq_dists[rows].take(cols, axis=1)
            rows = guest_rows[rows + strip.start]
            cols = host_rows[cols + (strip.start if tile.diagonal else 0)]
            if lower_keys:
                sq_dists[lower_keys[0][rows].dots(lower_keys[1][cols]) > 0] = np.inf
            yield rows, cols, sq_dists


def _blocks_by_pivot(
    guests: np.ndarray, hosts: np.ndarray, squared_radius: float, diagonal: bool
) -> _Blocks:
    """Group guests by nearest pivot and yield each group with its candidate hosts (hyperplane pruning).

    A group lies entirely on its side of the hyperplane bisecting its pivot and a host's nearest pivot, so a host more
    than the radius beyond that plane can be skipped. Unlike an axis-aligned split, this also prunes in high dimensions.
    """
    pivots = np.unique(guests[::BLOCK_ROWS], axis=0)
    for _ in range(2):
        labels = find_k_nearest(guests, pivots)[1]
        pivots = np.array(
            [guests[labels == pivot].mean(axis=0) for pivot in np.unique(labels)]
        )
    labels = find_k_nearest(guests, pivots)[1]
    host_d2, pivot_d2 = (
        np.vstack([s for _, s in squared_distance_strips(rows, pivots)])
        for rows in (hosts, pivots)
    )
    bounds = (
        host_d2.min(axis=1, keepdims=True)
        + 2 * np.sqrt(squared_radius * pivot_d2)[host_d2.argmin(axis=1)]
    )
    is_candidate = (host_d2 <= bounds * _PLANE_MARGIN).T
    for pivot in np.unique(labels):
        guest_idx = np.flatnonzero(labels == pivot)
        host_idx = np.flatnonzero(is_candidate[pivot])
        if len(
            host_idx := (
                np.append(guest_idx, host_idx[labels[host_idx] > pivot])
                if diagonal
                else host_idx
            )
        ):
            yield guest_idx, host_idx


def _blocks_by_bound(
    tile: Tile, bound_col: str, combine: np.ufunc, threshold: float
) -> _Blocks:
    """Yield candidate blocks in descending ``bound_col`` order, pruning hosts whose combined bound is too low.

    At its lowest shared key, a pair within the radius has bounds that combine to at least ``threshold``: the cosine
    is at most the product of the suffix norms, and unshared entries contribute at most one squared radius.
    """
    hosts, host_bounds = _sort_descending_at_key(tile.hosts, tile.key, bound_col)
    guests, guest_bounds = (
        (hosts, host_bounds)
        if tile.diagonal
        else _sort_descending_at_key(tile.guests, tile.key, bound_col)
    )
    for start in range(0, len(guests), BLOCK_ROWS):
        n_candidates = np.count_nonzero(
            combine(host_bounds, guest_bounds[start]) >= threshold
        )
        candidates = hosts[start if tile.diagonal else 0 : n_candidates]
        if len(candidates):
            yield (
                candidates[:BLOCK_ROWS]
                if tile.diagonal
                else guests[start : start + BLOCK_ROWS]
            ), candidates


def _sort_descending_at_key(
    rows: pa.Table, key: int, value_col: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and values, sorted descending by the ``value_col`` entry for ``key``."""
    (counts, keys), (_, values) = flatten_list_column(
        rows, "all_keys"
    ), flatten_list_column(rows, value_col)
    values_at_key = np.maximum.reduceat(
        np.where(keys == key, values, 0), offsets(counts)[:-1]
    )
    order = np.argsort(-values_at_key, kind="stable")
    return order, values_at_key[order]


def _blocks_by_cosine(
    tile: Tile, guests: SparseRows, hosts: SparseRows, similarity: float
) -> _Blocks:
    """Yield blocks of the rows that have a pair in this tile with cosine at least ``similarity``, within tolerance."""

    def to_keyed_vectors(rows: pa.Table, vectors: SparseRows) -> KeyedVectors:
        counts, keys = flatten_list_column(rows, "all_keys")
        key_counts = (
            np.add.reduceat(mask, offsets(counts)[:-1])
            for mask in (keys > tile.key, keys >= tile.key)
        )
        return KeyedVectors(
            vectors, *(column(rows, "n_unlisted") + count for count in key_counts)
        )

    host_side = to_keyed_vectors(tile.hosts, hosts)
    guest_side = host_side if tile.diagonal else to_keyed_vectors(tile.guests, guests)
    pairs = (
        find_similar_pairs(guest_side, host_side, similarity)
        if len(hosts) >= PRUNED_ROWS / 4
        else None
    )
    if pairs is None:
        yield from _blocks_by_product(tile, guest_side, host_side, similarity)
        return
    rows, cols = pairs
    matched_guests = np.unique(rows)
    for guest_idx in (
        matched_guests[block]
        for block in row_chunks(len(matched_guests), len(hosts), BLOCK_ROWS)
    ):
        host_idx = np.unique(
            cols[slice(*np.searchsorted(rows, (guest_idx[0], guest_idx[-1] + 1)))]
        )
        yield guest_idx, (
            np.append(guest_idx, host_idx[~np.isin(host_idx, guest_idx)])
            if tile.diagonal
            else host_idx
        )


def _blocks_by_product(
    tile: Tile, guest_side: KeyedVectors, host_side: KeyedVectors, similarity: float
) -> _Blocks:
    """Filter pairs by the float32 dot product of their suffixes from the tile key, with a margin for rounding error."""

    def get_sorted_suffixes(
        rows: pa.Table, side: KeyedVectors
    ) -> tuple[np.ndarray, np.ndarray, SparseRows]:
        order, suffix_norms = _sort_descending_at_key(rows, tile.key, "remaining")
        return order, suffix_norms, side.first(side.n_counted)[order]

    host_rows, host_norms, hosts = sorted_hosts = get_sorted_suffixes(
        tile.hosts, host_side
    )
    guest_rows, guest_norms, guests = (
        sorted_hosts if tile.diagonal else get_sorted_suffixes(tile.guests, guest_side)
    )
    threshold = np.float32(
        similarity - 2 * (hosts.lengths.max() + 8) * float(np.finfo(np.float32).eps)
    )
    for band in row_chunks(len(guests), len(hosts), INDEXED_ROWS):
        candidates = slice(
            band.start * tile.diagonal,
            np.sum(host_norms * guest_norms[band.start] >= similarity),
        )
        if candidates.start >= candidates.stop:
            return
        product, matched_hosts, match_masks = (
            SparseProduct(hosts[candidates], guests[band], np.float32),
            [],
            [],
        )
        for strip in row_chunks(
            candidates.stop - candidates.start, INDEXED_ROWS, 2 * BLOCK_ROWS
        ):
            cosines = product.dense_parts[0][strip] @ product.dense_parts[1].T
            product.add_rest(cosines, strip)
            is_match = cosines >= threshold
            if tile.diagonal and strip.start < INDEXED_ROWS:
                is_match &= np.tri(*is_match.shape, strip.start - 1, dtype=bool)
            has_match = is_match.any(axis=1)
            matched_hosts.append(host_rows[candidates][strip][has_match])
            match_masks.append(is_match[has_match])
        matched_hosts, match_masks = np.concatenate(matched_hosts), np.concatenate(
            match_masks
        )
        matched_guests = np.flatnonzero(match_masks.any(axis=0))
        for block in (
            matched_guests[chunk]
            for chunk in row_chunks(len(matched_guests), len(matched_hosts), BLOCK_ROWS)
        ):
            guest_idx = guest_rows[band][block]
            host_idx = matched_hosts[
                match_masks[:, block[0] : block[-1] + 1].any(axis=1)
            ]
            yield guest_idx, (
                np.append(guest_idx, host_idx[~np.isin(host_idx, guest_idx)])
                if tile.diagonal
                else host_idx
            )


def _lower_keys(tile: Tile) -> list[SparseRows]:
    """Return the guests' and hosts' keys below the tile key. Each pair is assigned to its lowest shared key."""
    lengths, keys = flatten_list_column(tile.hosts, "all_keys")
    lower = np.unique(keys[keys < tile.key])
    hosts = SparseRows.over(lower, lengths, keys)
    return [
        (
            hosts
            if tile.diagonal
            else SparseRows.over(lower, *flatten_list_column(tile.guests, "all_keys"))
        ),
        hosts,
    ]


def find_pairs_within_radius(
    sites: Sites, radius: float, granularity: Granularity = Granularity()
) -> DataFrame:
    """Return all pairs of distinct dense vectors within ``radius`` as (row_a, row_b, distance, n_pairs).

    Each vector is identified by its lowest row_id. ``n_pairs`` is the number of point pairs before deduplication.
    """
    squared_radius = (radius + RADIUS_TOLERANCE) ** 2

    def find_tile_pairs(tile: Tile) -> Iterator[pa.Table]:
        guests = matrix(tile.guests)
        hosts = matrix(tile.hosts)
        for rows, cols, sq_dists in iter_distance_blocks(tile, squared_radius):
            i, j = nonzero_indices(sq_dists <= squared_radius)
            guest_idx, host_idx = rows[i], cols[j]
            site_ids = (
                column(tile.guests, "id")[guest_idx],
                column(tile.hosts, "id")[host_idx],
            )
            yield to_arrow_table(
                row_a=np.minimum(*site_ids),
                row_b=np.maximum(*site_ids),
                distance=np.sqrt(
                    paired_squared_distances(guests, guest_idx, hosts, host_idx)
                ),
                n_pairs=column(tile.guests, "weight")[guest_idx]
                * column(tile.hosts, "weight")[host_idx],
            )

    return apply_to_cells(
        route_by_cell(sites.frame, sites.count, squared_radius, granularity),
        find_tile_pairs,
        "row_a bigint, row_b bigint, distance double, n_pairs bigint",
        n_rows=sites.count,
        among_hosts=True,
        tile_rows=granularity.tile_rows,
    )
