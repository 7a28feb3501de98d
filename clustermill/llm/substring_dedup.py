"""Exact substring deduplication of a corpus, using a suffix array built in independent buckets.

A *window* is a suffix truncated to the minimum length. It is bucketed by its *anchor* (minimizer), the lowest hash of
its fixed-length substrings, so identical windows share a bucket. Consecutive windows usually share an anchor too, and
are shuffled together as one *segment* of text.

1. Shuffle only the anchors. If an anchor occurs once, all its windows are unique, which rules out most of a corpus.
2. Shuffle the remaining segments to their buckets, where deep-shallow sorting makes identical windows adjacent.
3. Split oversized buckets instead of sorting them: deduplicate their segments and recompute anchors from longer
   substrings, up to whole windows, until every bucket is small.

Hashes are used only for partitioning. Duplicates are confirmed by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clustermill.execution import checkpoint_and_count, stage, union_all
from clustermill.kernels.arrays import (
    column,
    offsets,
    lookup_sorted,
    ranges,
    to_arrow_table,
)
from clustermill.llm.frames import annotate, map_groups, with_group_totals
from clustermill.llm.suffix_sort import sort_suffixes
from clustermill.llm.words import (
    GOLDEN_RATIO_64,
    as_bytes,
    sliding_uint64_view,
    merge_spans,
)

MIN_LENGTH = 200
BUCKET_SEGMENTS = 4_096

_SORT_BATCH_BYTES = 200_000
_HASH_BATCH_WINDOWS = 16_384
_LOCATION_COLUMNS = ("route", "version", "start")
_SEGMENTS_SCHEMA = (
    "segments array<struct<anchor: bigint, shift: bigint, content: binary>>"
)
_RESULT_SCHEMA = (
    "removed_spans array<struct<start: bigint, end: bigint>>, remaining binary"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    bucket_segments: int = BUCKET_SEGMENTS,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` UTF-8 bytes that repeats within or across documents.

    Adds ``removed_spans``, the maximal removed spans as end-exclusive byte offsets, and ``remaining``, the retained
    bytes, which is binary because a span can end inside a character. All occurrences are removed, including
    overlapping ones, and no match crosses a document boundary. Nothing is removed from null or short texts. Each row
    is a separate document regardless of its doc_id, so repeated rows also count as duplicates.
    """
    if min_length < 8 or bucket_segments < 2:
        raise ValueError(
            "Passages must have at least 8 bytes, and buckets at least 2 segments."
        )
    anchor_lengths = sorted(
        {max(8, min_length * percent // 100) for percent in (20, 66, 92, 100)}
    )
    texts = docs.select(*_routing_keys(), "text")

    anchors = annotate(
        texts.drop("version"),
        ["text"],
        "anchors array<bigint>",
        partial(_list_anchors, length=min_length, anchor_length=anchor_lengths[0]),
        keep_inputs=False,
    ).select("route", F.explode("anchors").alias("anchor"))
    repeated = with_group_totals(
        anchors, ["anchor"], F.expr("count(*) AS n"), spread=["route"], having="n > 1"
    )
    candidates = repeated.groupBy("route").agg(
        F.collect_set("anchor").alias("wanted"),
        F.collect_set(F.when(F.col("n") > bucket_segments, F.col("anchor"))).alias(
            "crowded"
        ),
    )
    segments = _explode_segments(
        texts.join(stage(candidates), "route").withColumn("start", F.lit(0)),
        min_length,
        anchor_lengths[0],
    )
    segments = segments.withColumn(
        "crowded", F.array_contains("crowded", F.col("anchor"))
    )

    spans = union_all(
        _find_repeated_spans(segments, min_length, anchor_lengths[1:], bucket_segments)
    )
    doc_spans = stage(
        spans.groupBy("route", "version").agg(
            F.collect_set(F.struct("start", "end")).alias("spans")
        )
    )
    rows = docs.drop("removed_spans", "remaining")
    aliases = [f"c{i}" for i in range(len(rows.columns))]
    joined = (
        rows.select("*", *_routing_keys())
        .toDF(*aliases, "route", "version")
        .join(doc_spans, ["route", "version"], "left")
    )
    with_spans = joined.select(*aliases, "spans").toDF(*rows.columns, "removed_spans")
    return annotate(
        with_spans, ["text", "removed_spans"], _RESULT_SCHEMA, _remove_spans
    )


def _routing_keys() -> tuple[Column, Column]:
    """Return the keys for joining results back to rows. ``version`` distinguishes texts that share a doc_id."""
    return F.coalesce("doc_id", F.xxhash64("text")).alias("route"), F.xxhash64(
        "text"
    ).alias("version")


def _explode_segments(texts: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Explode each ``text`` at offset ``start`` into segments, filtered by the ``wanted`` anchor column if present."""
    input_cols = [name for name in ("text", "wanted") if name in texts.columns]
    kernel = partial(_list_segments, length=length, anchor_length=anchor_length)
    exploded = annotate(
        texts, input_cols, _SEGMENTS_SCHEMA, kernel, keep_inputs=False
    ).select("*", F.inline("segments"))
    return exploded.withColumn("start", F.col("start") + F.col("shift")).drop(
        "segments", "shift"
    )


def _find_repeated_spans(
    segments: DataFrame, length: int, anchor_lengths: list[int], max_segments: int
) -> Iterator[DataFrame]:
    """Yield (route, version, start, end) DataFrames that together cover the repeated windows of ``segments``."""
    segments, n_skewed = checkpoint_and_count(
        segments, F.count_if("crowded"), save=stage
    )
    yield _find_repeats_by_bucket(segments.filter("NOT crowded"), length)
    if not n_skewed:
        return

    skewed = segments.filter("crowded")
    duplicates = with_group_totals(
        skewed,
        ["content"],
        F.expr("count(*) AS n"),
        spread=_LOCATION_COLUMNS,
        having="n > 1",
    )
    yield duplicates.select(
        *_LOCATION_COLUMNS, (F.col("start") + F.length("content")).alias("end")
    )
    distinct = skewed.groupBy("anchor", "content").agg(
        F.min(F.struct(*_LOCATION_COLUMNS)).alias("place")
    )
    if not anchor_lengths:
        yield _find_repeats_by_bucket(
            distinct.select("anchor", "content", "place.*"), length
        )
        return
    refined = _explode_segments(
        distinct.selectExpr("place.*", "content AS text"), length, anchor_lengths[0]
    )
    refined = with_group_totals(
        refined,
        ["anchor"],
        F.expr(f"count(*) > {max_segments} AS crowded"),
        spread=_LOCATION_COLUMNS,
    )
    yield from _find_repeated_spans(refined, length, anchor_lengths[1:], max_segments)


def _find_repeats_by_bucket(segments: DataFrame, length: int) -> DataFrame:
    return map_groups(
        segments.select("anchor", "content", *_LOCATION_COLUMNS),
        ["anchor"],
        partial(_find_repeats, length=length),
        "route bigint, version bigint, start bigint, end bigint",
        weight=F.length("content"),
        limit=_SORT_BATCH_BYTES,
    )


class _Segments(NamedTuple):
    """Runs of consecutive windows sharing an anchor. ``echoes`` flags those in which the anchor substring repeats."""

    rows: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray
    echoes: np.ndarray


def _split_segments(texts: list[bytes], length: int, anchor_length: int) -> _Segments:
    """Split the windows of each text into segments of at most ``length`` windows."""
    bounds = offsets([len(text) for text in texts])
    anchors, starts_with_anchor = _compute_anchors(
        np.frombuffer(b"".join(texts), np.uint8), length, anchor_length
    )
    is_run_start = np.ones(len(anchors) + 1, bool)
    is_run_start[1:-1] = anchors[1:] != anchors[:-1]
    eligible_rows = np.flatnonzero(np.diff(bounds) >= length)
    is_run_start[bounds[eligible_rows]] = is_run_start[
        bounds[eligible_rows + 1] - length + 1
    ] = True

    run_bounds = np.flatnonzero(is_run_start)
    rows = np.searchsorted(bounds, run_bounds[:-1], side="right") - 1
    n_segments = -(-np.diff(run_bounds) // length) * (
        run_bounds[:-1] + length <= bounds[rows + 1]
    )
    runs = np.repeat(np.arange(len(rows)), n_segments)
    starts = run_bounds[runs] + length * ranges(np.zeros_like(rows), n_segments)
    stops = np.minimum(starts + length, run_bounds[runs + 1])

    # If a window starts with its anchor and the next window has the same anchor, the substring occurs again.
    repeat_positions = np.flatnonzero(starts_with_anchor & ~is_run_start[1:])
    has_repeated_anchor = np.searchsorted(repeat_positions, stops) > np.searchsorted(
        repeat_positions, starts
    )
    return _Segments(
        rows[runs],
        starts - bounds[rows[runs]],
        stops - starts,
        anchors[starts],
        has_repeated_anchor,
    )


def _compute_anchors(
    data: np.ndarray, length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether it starts the window. Hashes and sliding minima are built by doubling."""
    n_windows = max(len(data) - length + 1, 0)
    anchors = np.empty(n_windows, np.int64)
    starts_with_anchor = np.empty(n_windows, bool)
    for start in range(0, n_windows, _HASH_BATCH_WINDOWS):
        hashes = (
            sliding_uint64_view(data[start : start + _HASH_BATCH_WINDOWS + length - 1])
            * GOLDEN_RATIO_64
        )
        for step in _doubling_steps(8, anchor_length):
            hashes = (
                (hashes ^ hashes >> np.uint64(29))[:-step] * GOLDEN_RATIO_64
                + hashes[step:]
            ) * GOLDEN_RATIO_64
        minima = hashes = hashes.view(np.int64)
        for step in _doubling_steps(1, length - anchor_length + 1):
            minima = np.minimum(minima[:-step], minima[step:])
        batch = slice(start, start + len(minima))
        anchors[batch], starts_with_anchor[batch] = (
            minima,
            minima == hashes[: len(minima)],
        )
    return anchors, starts_with_anchor


def _doubling_steps(width: int, wanted: int) -> Iterator[int]:
    while width < wanted:
        yield min(width, wanted - width)
        width *= 2


def _list_anchors(texts: pa.Array, length: int, anchor_length: int) -> list[pa.Array]:
    """List each text's anchors. One that repeats within a segment is listed twice, as the segment may match itself."""
    segments = _split_segments(as_bytes(texts), length, anchor_length)
    counts = 1 + segments.echoes
    return [
        _group_by_row(
            np.repeat(segments.rows, counts),
            pa.array(np.repeat(segments.anchors, counts)),
            len(texts),
        )
    ]


def _list_segments(
    texts: pa.Array,
    wanted: pa.ListArray | None = None,
    *,
    length: int,
    anchor_length: int,
) -> list[pa.Array]:
    texts = as_bytes(texts)
    segments = _split_segments(texts, length, anchor_length)
    if wanted is not None:
        _, matched = lookup_sorted(
            np.sort(wanted.flatten().to_numpy()), segments.anchors
        )
        segments = _Segments(*(values[matched] for values in segments))
    spans = zip(
        segments.rows.tolist(),
        segments.starts.tolist(),
        (segments.starts + segments.n_windows + length - 1).tolist(),
    )
    contents = pa.array(
        [texts[row][start:end] for row, start, end in spans], pa.binary()
    )
    structs = pa.StructArray.from_arrays(
        [segments.anchors, segments.starts, contents], ["anchor", "shift", "content"]
    )
    return [_group_by_row(segments.rows, structs, len(texts))]


def _group_by_row(rows: np.ndarray, values: pa.Array, n_rows: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32), values
    )


def _find_repeats(
    segments: pa.Table, bucket_sizes: np.ndarray, length: int
) -> pa.Table:
    """Return the span covering the first through last repeated window of each segment in a batch of complete buckets.

    A segment has at most ``length`` windows of ``length`` bytes each, so the span has no gaps.
    """
    encoded = pc.dictionary_encode(segments["content"]).chunk(0)
    codes = encoded.indices.to_numpy()
    distinct = encoded.dictionary.to_pylist()
    bounds = offsets([len(content) for content in distinct])
    n_windows = np.diff(bounds) - length + 1
    has_duplicate = np.bincount(codes) > 1
    buckets = np.empty(len(distinct), np.int64)
    buckets[codes] = np.repeat(np.arange(len(bucket_sizes)), bucket_sizes)

    # Skip sorting buckets in which every segment already has an exact duplicate.
    n_to_sort = n_windows * np.isin(buckets, buckets[~has_duplicate])
    text = np.frombuffer(b"".join(distinct), np.uint8)
    suffixes, is_run_start = sort_suffixes(
        text, ranges(bounds[:-1], n_to_sort), np.repeat(buckets, n_to_sort), length
    )
    is_repeated = np.zeros(len(text), bool)
    is_repeated[suffixes[~(is_run_start & np.roll(is_run_start, -1))]] = True
    is_repeated[bounds[:-1][has_duplicate]] = is_repeated[
        bounds[1:][has_duplicate] - length
    ] = True

    repeated = np.flatnonzero(is_repeated)
    repeat_bounds = np.searchsorted(repeated, bounds)
    rows = np.flatnonzero(np.diff(repeat_bounds)[codes])
    codes = codes[rows]
    locations = segments.select(_LOCATION_COLUMNS).take(rows)
    shift = column(locations, "start") - bounds[codes]
    start = repeated[repeat_bounds[codes]] + shift
    end = repeated[repeat_bounds[codes + 1] - 1] + shift + length
    return to_arrow_table(
        route=locations["route"], version=locations["version"], start=start, end=end
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> tuple[pa.Array, list[bytes]]:
    texts = as_bytes(texts)
    text_offsets = offsets([len(text) + 1 for text in texts])
    shift = np.repeat(text_offsets[:-1], spans.value_lengths().fill_null(0).to_numpy())
    starts, ends = merge_spans(
        *(field.to_numpy() + shift for field in spans.flatten().flatten())
    )
    rows = np.searchsorted(text_offsets, starts, side="right") - 1
    merged = pa.StructArray.from_arrays(
        [starts - text_offsets[rows], ends - text_offsets[rows]], ["start", "end"]
    )
    removed = _group_by_row(rows, merged, len(texts))

    def strip_spans(text: bytes, row_spans: list[dict]) -> bytes:
        gaps = zip(
            [0, *(span["end"] for span in row_spans)],
            [*(span["start"] for span in row_spans), len(text)],
        )
        return b"".join(text[start:end] for start, end in gaps)

    return removed, [
        strip_spans(text, row_spans) if row_spans else text
        for text, row_spans in zip(texts, removed.to_pylist())
    ]
