"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification on the full shingle sets.

Documents that share an LSH bucket are candidate pairs. XORing their odd sketches filters out nearly all false
positives before any text is shuffled. Groups are connected components, so a bucket's pairs are never all materialised:

1. Deduplicate identical shingle sets by linking them to the lowest id, which represents them in later steps.
2. Prune documents with too many unique shingles from oversized buckets; this empties boilerplate buckets.
3. Compare each member with its bucket's best-connected member, which resolves a group of duplicates in linear time.
4. Split buckets that still span several components into bounded-size tiles and compare only cross-component pairs.

Buckets are never truncated. False negatives occur only by chance: about three in a million at the threshold.
"""

from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clustermill.execution import checkpoint_and_count, lookup_side, stage, union_all
from clustermill.kernels.arrays import (
    column,
    to_list_array,
    matrix,
    offsets,
    lookup_sorted,
    ranges,
    to_arrow_table,
)
from clustermill.llm.frames import (
    annotate,
    map_groups,
    split_by_weight,
    with_group_totals,
)
from clustermill.llm.shingles import (
    ShingleSets,
    band_keys,
    max_differing_bits,
    odd_sketches,
)
from clustermill.llm.words import WHITESPACE_DELIMITED, Words, as_bytes
from clustermill.operators.components import connected_components

_MIN_WEIGHT = 512
_SCREEN_BATCH_SIZE = 32_768
_CANDIDATES_SCHEMA = "tile bigint, id bigint, component bigint, partners array<bigint>"


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity threshold and tuning parameters for near-duplicate detection.

    A pair of similarity s shares no band with probability (1 - s ** band_rows) ** n_bands, so a lower threshold needs
    more or shorter bands. ``crowded_bucket`` and ``block_shingles`` only affect how the work is partitioned.
    """

    threshold: Fraction = Fraction(3, 4)
    shingle_words: int = 5
    n_bands: int = 48
    band_rows: int = 5
    n_samples: int = 384
    sketch_bits: int = 1_024
    sketch_deviations: float = 5.0
    crowded_bucket: int = 1_024
    block_shingles: int = 1 << 19

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or self.n_bands * self.band_rows > self.n_samples
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "Need a threshold in (0, 1], samples for all bands, and a sketch of whole 64-bit words."
            )

    @property
    def sketch_cutoff(self) -> int:
        """The maximum Hamming distance expected between the sketches of a near-duplicate pair."""
        return max_differing_bits(
            float(self.threshold),
            self.n_samples,
            self.sketch_bits,
            self.sketch_deviations,
        )

    def reaches_threshold[T: (int, np.ndarray, Column)](
        self, numerator: T, denominator: T
    ) -> T:
        """Return whether ``numerator / denominator`` is at least the threshold, without rounding error."""
        threshold = Fraction(self.threshold).limit_denominator()
        return numerator * threshold.denominator >= denominator * threshold.numerator

    def shingle_sets(self, texts: pa.Array) -> ShingleSets:
        """Build the shingle sets for a batch of texts, splitting on ASCII whitespace and lowercasing A-Z."""
        return ShingleSets.of(
            Words.split(as_bytes(texts), WHITESPACE_DELIMITED), self.shingle_words
        )


DEFAULT_SETTINGS = NearDuplicateSettings()


def find_near_duplicate_groups(
    docs: DataFrame, settings: NearDuplicateSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row (doc_id, n_shingles, component_id, kept) per input row; other columns are dropped.

    Documents are linked if the Jaccard similarity of their shingle sets reaches the threshold. ``component_id`` is
    the lowest doc_id in the connected component, and that document is kept. A text that is null or has no words is
    never linked. Neither is a row with a null doc_id, which is kept and has a null component. Rows that share a
    doc_id are treated as one document with the edges of all its texts.
    """
    texts = docs.selectExpr("CAST(doc_id AS bigint) AS id", "text")
    schema = "size bigint, digest binary, bands array<bigint>, sketch array<bigint>"
    signatures = stage(
        annotate(
            texts,
            ["text"],
            schema,
            partial(_compute_signatures, settings=settings),
            keep_inputs=False,
        )
    )
    graph = _DuplicateGraph()

    valid = signatures.filter("size > 0 AND id IS NOT NULL")
    aggs = F.min("id").alias("a"), F.max("id").alias("last")
    duplicates = with_group_totals(
        valid.select("id", "digest"),
        ["digest"],
        *aggs,
        spread=["id"],
        having="a < last",
    )
    graph.add(duplicates.filter("a < id").selectExpr("a", "id AS b"))
    signature_aggs = (
        F.any_value(name).alias(name) for name in ("size", "bands", "sketch")
    )
    nodes = stage(
        valid.groupBy("digest")
        .agg(F.min("id").alias("id"), *signature_aggs)
        .drop("digest")
    )

    members = nodes.select("id", "size", F.posexplode("bands").alias("band", "bucket"))
    members = with_group_totals(
        members, ["bucket"], F.expr("count(*) AS n"), spread=["id"], having="n > 1"
    )
    members, max_bucket_size = checkpoint_and_count(members, F.max("n"), save=stage)
    if max_bucket_size:
        texts = stage(
            texts.join(members.select("id").distinct(), "id", "semi").distinct()
        )
        if max_bucket_size > settings.crowded_bucket:
            members = _prune_oversized_buckets(members, texts, settings)
        graph.add(
            _verify_candidates(
                _find_star_candidates(members, nodes, settings), texts, settings
            )
        )
        unresolved = graph.label(members.filter("n > 2"))
        graph.add(
            _verify_candidates(
                _find_tile_candidates(stage(unresolved), nodes, settings),
                texts,
                settings,
            )
        )

    return graph.label(signatures.select("id", "size")).selectExpr(
        "id AS doc_id",
        "size AS n_shingles",
        "component AS component_id",
        "id <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_groups` marks as kept, with all columns unchanged."""
    duplicate_ids = lookup_side(
        find_near_duplicate_groups(docs, settings).filter("NOT kept").select("doc_id")
    )
    return docs.join(duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "anti")


class _DuplicateGraph:
    """Accumulates verified edges (a, b) as tables staged in the shared directory."""

    def __init__(self):
        self.tables, self.n_links = [], 0

    def add(self, edges: DataFrame) -> None:
        edges, n_edges = checkpoint_and_count(edges, save=stage)
        self.tables.append(edges)
        self.n_links += n_edges

    def label(self, rows: DataFrame) -> DataFrame:
        """Add a ``component`` column with the connected component of each row's ``id``."""
        roots = connected_components(
            union_all(self.tables).withColumn("graph", F.lit(0)), self.n_links
        )
        return (
            rows.join(roots, "id", "left")
            .withColumn("component", F.coalesce("root", "id"))
            .drop("graph", "root")
        )


def _compute_signatures(texts: pa.Array, settings: NearDuplicateSettings) -> list:
    sets = settings.shingle_sets(texts)
    minhashes = sets.min_hashes(settings.n_samples)
    digests = [blake2b(sets[row], digest_size=16).digest() for row in range(len(texts))]
    vectors = band_keys(minhashes, settings.n_bands, settings.band_rows), odd_sketches(
        minhashes, settings.sketch_bits
    )
    return [
        sets.sizes,
        digests,
        *(
            to_list_array(np.full(len(texts), arr.shape[1]), arr.ravel())
            for arr in vectors
        ),
    ]


def _prune_oversized_buckets(
    members: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Drop documents from oversized buckets if they share too few shingles with all such buckets' members to match."""

    def hash_shingles(batch: pa.Array) -> list[pa.Array]:
        sets = settings.shingle_sets(batch)
        return [to_list_array(sets.sizes, sets.hashes.view(np.int64))]

    is_oversized = F.col("n") > settings.crowded_bucket
    member_texts = texts.join(
        members.filter(is_oversized).select("id").distinct(), "id", "semi"
    )
    shingles = annotate(
        member_texts,
        ["text"],
        "shingles array<bigint>",
        hash_shingles,
        keep_inputs=False,
    )
    postings = shingles.selectExpr("id", "xxhash64(id, shingles) AS holder", "shingles")
    # Append each text's hash as a sentinel, subtracted below, so that texts with no unique shingles are counted too.
    postings = postings.selectExpr(
        "id", "holder", "explode(array_append(shingles, holder)) AS key"
    ).groupBy("key")
    per_shingle = postings.agg(
        *map(F.expr, ("min(id) AS id", "min(holder) AS holder", "max(holder) AS last"))
    )
    per_text = per_shingle.filter("holder = last").groupBy("id", "holder").count()
    # If several texts share an id, use the lowest count of unique shingles.
    unique_counts = per_text.groupBy("id").agg((F.min("count") - 1).alias("own"))
    can_match = settings.reaches_threshold(
        F.col("size") - F.coalesce("own", F.lit(0)), F.col("size")
    )
    return stage(
        members.join(unique_counts, "id", "left")
        .filter(~is_oversized | can_match)
        .drop("own")
    )


def _find_star_candidates(
    members: DataFrame, nodes: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Pair each member with its bucket's hub (largest total bucket size) if their sketches are within the cutoff."""
    degrees = members.groupBy("id").agg(F.sum("n").alias("reach"))
    hub_agg = F.max(F.struct("reach", F.col("id").alias("hub"))).alias("best")
    spokes = with_group_totals(
        members.select("id", "bucket").join(degrees, "id"),
        ["bucket"],
        hub_agg,
        spread=["id"],
    )
    spokes = spokes.select("id", "best.*").filter("id != hub").distinct()

    hubs = nodes.selectExpr("id AS hub", "size AS hub_size", "sketch AS hub_sketch")
    distance = F.expr(
        "aggregate(zip_with(sketch, hub_sketch, (a, b) -> bit_count(a ^ b)), 0, (sum, n) -> sum + n)"
    )
    candidates = (
        spokes.join(nodes.drop("bands"), "id")
        .join(hubs, "hub")
        .filter(
            settings.reaches_threshold(
                F.least("size", "hub_size"), F.greatest("size", "hub_size")
            )
        )
        .filter(distance <= settings.sketch_cutoff)
    )
    n_tiles = F.ceil(
        F.col("reach")
        * F.greatest("hub_size", F.lit(_MIN_WEIGHT))
        / settings.block_shingles
    )
    stars = candidates.groupBy(
        "hub", F.xxhash64("hub", F.pmod(F.xxhash64("id"), n_tiles)).alias("tile")
    )
    stars = stars.agg(F.collect_set("id").alias("spokes")).selectExpr(
        "*", "explode(array_append(spokes, hub)) AS id"
    )
    return stars.selectExpr(
        "tile", "id", "id AS component", "IF(id = hub, spokes, array()) AS partners"
    )


def _find_tile_candidates(
    members: DataFrame, nodes: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Screen all cross-component pairs within each bucket.

    Members outside a bucket's heaviest component are hashed into ``n_open`` blocks, and the rest into ``n_further``.
    A tile pairs an open block with itself or any other block, so the heaviest component is never compared with itself.
    """
    members = members.withColumn("weight", F.greatest("size", F.lit(_MIN_WEIGHT)))
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    layouts = component_weights.groupBy("bucket").agg(
        F.expr("max(struct(weight, component)).component AS heaviest"),
        F.ceil((F.sum("weight") - F.max("weight")) / settings.block_shingles).alias(
            "n_open"
        ),
        F.ceil(F.max("weight") / settings.block_shingles).alias("n_further"),
    )
    blocks = members.join(stage(layouts.filter("n_open > 0")), "bucket").selectExpr(
        "*",
        "IF(component = heaviest, n_open + pmod(xxhash64(id), n_further), pmod(xxhash64(id), n_open)) AS block",
        "IF(component = heaviest, n_open, n_open + n_further) AS n_met",
    )
    replicated = (
        blocks.drop("size")
        .join(nodes, "id")
        .selectExpr("*", "explode(sequence(0, n_met - 1)) AS other")
    )
    tiles = replicated.selectExpr(
        "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile",
        "int(sign(block - other)) AS side",
        *("band", "id", "component", "size", "bands", "sketch"),
    )
    return map_groups(
        tiles,
        ["tile"],
        partial(_screen_pairs, settings=settings),
        _CANDIDATES_SCHEMA,
        weight=F.lit(1),
        limit=4_096,
    )


def _screen_pairs(
    rows: pa.Table, tile_sizes: np.ndarray, settings: NearDuplicateSettings
) -> pa.Table:
    """Return the rows of each tile whose sketch is within the cutoff of a row in another component.

    The earlier row of a pair lists the later one in ``partners``. A pair is emitted only for the first band it
    shares, which deduplicates candidates across buckets.
    """
    tiles = np.repeat(np.arange(len(tile_sizes)), tile_sizes)
    rows = rows.take(np.lexsort((column(rows, "side"), tiles)))
    sides, sizes, components, tile_band = (
        column(rows, name) for name in ("side", "size", "component", "band")
    )
    bands = matrix(rows, "bands")
    sketches = matrix(rows, "sketch").view(np.uint64)
    ends = offsets(tile_sizes)[1:][tiles]
    right_starts = (
        ends - np.bincount(tiles[sides > 0], minlength=len(tile_sizes))[tiles]
    )
    partner_starts = np.select(
        [sides < 0, sides == 0], [right_starts, np.arange(len(tiles)) + 1], ends
    )

    pair_batches = []
    for start, stop in split_by_weight(ends - partner_starts, _SCREEN_BATCH_SIZE):
        counts = (ends - partner_starts)[start:stop]
        pairs = np.stack(
            (
                np.repeat(np.arange(start, stop), counts),
                ranges(partner_starts[start:stop], counts),
            )
        )
        is_similar_size = settings.reaches_threshold(
            sizes[pairs].min(axis=0), sizes[pairs].max(axis=0)
        )
        a, b = pairs = pairs[
            :, is_similar_size & (components[pairs[0]] != components[pairs[1]])
        ]
        a, b = pairs = pairs[
            :,
            np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=1)
            <= settings.sketch_cutoff,
        ]
        pair_batches.append(
            pairs[:, (bands[a] == bands[b]).argmax(axis=1) == tile_band[a]]
        )
    a, b = np.concatenate(pair_batches, axis=1)
    partners = to_list_array(
        np.bincount(a, minlength=len(tiles)), column(rows, "id")[b]
    )
    return (
        rows.select(["tile", "id", "component"])
        .append_column("partners", partners)
        .take(np.union1d(a, b))
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Verify pairs by exact Jaccard similarity and return spanning edges (a, b). Each text is sent once per tile."""
    return map_groups(
        candidates.join(texts, "id"),
        ["tile"],
        partial(_spanning_edges, settings=settings),
        "a bigint, b bigint",
        weight=F.octet_length("text"),
        limit=1 << 20,
    )


def _spanning_edges(
    rows: pa.Table, _tile_sizes: np.ndarray, settings: NearDuplicateSettings
) -> pa.Table:
    sets = settings.shingle_sets(rows["text"].chunk(0))
    tiles, ids, components, partners = (
        rows[name].to_pylist() for name in ("tile", "id", "component", "partners")
    )
    rows_by_key = defaultdict(list)
    for row, key in enumerate(zip(tiles, ids)):
        rows_by_key[key].append(row)
    parents = {component: component for component in components}

    def find_root(row: int) -> int:
        node = components[row]
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    edges = []
    for a, b in (
        (a, b)
        for a, b_ids in enumerate(partners)
        for b_id in b_ids
        for b in rows_by_key[tiles[a], b_id]
    ):
        if find_root(a) != find_root(b):
            n_shared = np.count_nonzero(lookup_sorted(sets[a], sets[b])[1])
            if settings.reaches_threshold(
                n_shared, len(sets[a]) + len(sets[b]) - n_shared
            ):
                parents[find_root(b)] = find_root(a)
                edges.append((ids[a], ids[b]))
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return to_arrow_table(a=a, b=b)
