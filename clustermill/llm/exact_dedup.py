"""Exact deduplication by exchanging Golomb-coded fingerprints (Sanders, Schlag and Müller, 2013).

1. Each partition sorts its text fingerprints and sends each Golomb-coded range to the task that owns that range.
2. The owner responds to each message with a bitmap of the fingerprints it also received in other messages.
3. Senders decode the bitmaps into duplicate candidates. Only those texts are shuffled and compared byte by byte.

A unique text therefore costs two or three bytes of network traffic. Messages are persisted to a table in shared
storage, so the bitmaps stay aligned with them after an executor is lost.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clustermill.execution import (
    checkpoint,
    checkpoint_and_count,
    lookup_side,
    scratch_table,
    choose_task_count,
)
from clustermill.kernels.arrays import (
    column,
    to_list_array,
    offsets,
    flatten_list_column,
    to_arrow_table,
)
from clustermill.llm.frames import run_starts, with_group_totals

SPARE_BITS = 10
FILTER_BITS = 1 << 27
MAX_FILTER_FILL = 1 / 3
ROWS_PER_SENDER = 1_000_000
ROWS_PER_OWNER = 4_000_000

_RESULT_COLUMNS = ("keep_id", "group_size", "kept")


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space, treating null as an empty string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def mark_exact_duplicates(
    docs: DataFrame, spare_bits: int = SPARE_BITS, filter_bits: int = FILTER_BITS
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, marking the lowest doc_id for each normalised text as kept.

    Null and empty texts form one group. Every row is counted and exactly one row per group is kept, even among
    identical rows. Null doc_ids sort last. About one in ``2 ** spare_bits`` unique texts is a false-positive candidate.

    Duplicate candidates are selected during the scan by a broadcast bitmap filter of at most ``filter_bits`` bits
    over their ids. If the filter is over a third full, a join on the id hash is used instead, with the same result.
    """
    docs = docs.drop(*_RESULT_COLUMNS)
    n_rows = docs.count()
    universe = min(max(n_rows, 1) << spare_bits, 1 << 62)
    owner_range = -(
        -universe // choose_task_count(docs.sparkSession, n_rows, 1_000, ROWS_PER_OWNER)
    )

    id_hash = F.xxhash64("doc_id").alias("address")
    fingerprint = F.pmod(
        F.xxhash64(normalise_whitespace(F.col("text"))), F.lit(universe)
    )
    candidates_df = _find_duplicate_candidates(
        docs.select(fingerprint.alias("fingerprint"), id_hash), owner_range
    )
    flagged_df = _flag_candidates(
        docs.select(F.struct("*").alias("row"), id_hash), candidates_df, filter_bits
    )
    unique_df = flagged_df.filter("NOT suspect").selectExpr(
        "row.*", "row.doc_id AS keep_id", "1L AS group_size", "true AS kept"
    )
    return unique_df.union(_compare_bytes(flagged_df.filter("suspect").select("row")))


def golomb_encode(values: np.ndarray, universe: int) -> bytes:
    """Encode the gaps between sorted integers below ``universe``: all remainders in binary, then quotients in unary.

    The divisor is a power of two close to the optimum for uniformly distributed values.
    """
    width = _remainder_bits(len(values), universe)
    gaps = np.diff(values, prepend=0)
    remainders = (gaps[:, None] >> np.arange(width)) & 1
    unary_ends = np.cumsum((gaps >> width) + 1)
    quotients = np.zeros(unary_ends[-1], np.uint8)
    quotients[unary_ends - 1] = 1
    return np.packbits(
        np.concatenate((remainders.astype(np.uint8).ravel(), quotients))
    ).tobytes()


def golomb_decode(code: bytes, count: int, universe: int) -> np.ndarray:
    """Decode ``count`` integers encoded by :func:`golomb_encode`."""
    width = _remainder_bits(count, universe)
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    remainders = bits[: count * width].reshape(count, width) @ (1 << np.arange(width))
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum(quotients << width | remainders)


def _remainder_bits(count: int, universe: int) -> int:
    return max((universe // count).bit_length() - 1, 0)


def _find_duplicate_candidates(
    fingerprints_df: DataFrame, owner_range: int
) -> DataFrame:
    """Return the ``address`` (doc_id hash) of each row whose fingerprint occurs more than once."""
    schema = "owner bigint, count bigint, code binary, addresses array<bigint>, repeated array<bigint>"
    messages_df = fingerprints_df.mapInArrow(
        partial(_emit_messages, owner_range=owner_range), schema
    )
    messages_df = scratch_table(
        messages_df.withColumn("message", F.monotonically_increasing_id())
    )

    def build_bitmaps(messages: pa.Table) -> pa.Table:
        counts = messages["count"].to_pylist()
        decoded = [
            golomb_decode(code, n, owner_range)
            for code, n in zip(messages["code"].to_pylist(), counts)
        ]
        _, inverse, sender_counts = np.unique(
            np.concatenate(decoded), return_inverse=True, return_counts=True
        )
        duplicate_masks = np.split(sender_counts[inverse] > 1, offsets(counts)[1:-1])
        bitmaps = pa.array(
            [
                np.packbits(mask).tobytes() if mask.any() else None
                for mask in duplicate_masks
            ],
            pa.binary(),
        )
        return to_arrow_table(message=messages["message"], bitmap=bitmaps).drop_null()

    by_owner = messages_df.select("owner", "message", "count", "code").groupBy("owner")
    responses_df = by_owner.applyInArrow(
        build_bitmaps, "message bigint, bitmap binary"
    ).join(messages_df, "message")
    cross_sender_df = responses_df.select("bitmap", "addresses").mapInArrow(
        _read_bitmaps, "address bigint"
    )
    return cross_sender_df.union(messages_df.select(F.explode("repeated")))


def _emit_messages(
    batches: Iterator[pa.RecordBatch], owner_range: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += batch.num_rows
        if n_buffered_rows >= ROWS_PER_SENDER:
            yield from _build_messages(
                pa.Table.from_batches(buffer), owner_range
            ).to_batches()
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield from _build_messages(
            pa.Table.from_batches(buffer), owner_range
        ).to_batches()


def _build_messages(rows: pa.Table, owner_range: int) -> pa.Table:
    """Build one message per owner, containing the distinct fingerprints in that owner's range.

    Two lists stay with the sender: ``addresses``, one per fingerprint sent, and ``repeated``, the local duplicates.
    """
    rows = rows.sort_by("fingerprint")
    owners, values = np.divmod(column(rows, "fingerprint"), owner_range)
    addresses = column(rows, "address")
    is_first = run_starts(owners, values)
    is_duplicate = ~(is_first & np.roll(is_first, -1))
    owner_starts = np.flatnonzero(run_starts(owners))
    counts = np.add.reduceat(is_first, owner_starts)
    codes = [
        golomb_encode(chunk, owner_range)
        for chunk in np.split(values[is_first], offsets(counts)[1:-1])
    ]
    return to_arrow_table(
        owner=owners[owner_starts],
        count=counts,
        code=pa.array(codes, pa.binary()),
        addresses=to_list_array(counts, addresses[is_first]),
        repeated=to_list_array(
            np.add.reduceat(is_duplicate, owner_starts), addresses[is_duplicate]
        ),
    )


def _read_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, addresses = flatten_list_column(batch, "addresses")
        bitmaps = (
            np.frombuffer(bitmap, np.uint8) for bitmap in batch["bitmap"].to_pylist()
        )
        flags = np.concatenate(
            [np.unpackbits(bitmap, count=n) for bitmap, n in zip(bitmaps, counts)]
        )
        yield from to_arrow_table(address=addresses[flags == 1]).to_batches()


def _flag_candidates(
    rows: DataFrame, candidates_df: DataFrame, filter_bits: int
) -> DataFrame:
    """Return (row, suspect), flagging every row whose ``address`` is a candidate. False positives are possible."""
    word_index, bit_index = (
        f"pmod(address, {filter_bits}) {operator} 64" for operator in ("DIV", "%")
    )
    bitmap_df = candidates_df.groupBy(F.expr(f"{word_index} AS word")).agg(
        F.expr(f"bit_or(shiftleft(1L, int({bit_index}))) AS bits")
    )
    bitmap_df, n_set_bits = checkpoint_and_count(
        bitmap_df, F.expr("coalesce(sum(bit_count(bits)), 0)")
    )
    if n_set_bits <= MAX_FILTER_FILL * filter_bits:
        probed_df = rows.join(
            F.broadcast(bitmap_df), F.expr(f"{word_index} = word"), "left"
        )
        return probed_df.selectExpr(
            "row", f"bit_get(coalesce(bits, 0L), int({bit_index})) = 1 AS suspect"
        )
    lookup_df = lookup_side(candidates_df.distinct().withColumn("listed", F.lit(True)))
    return checkpoint(
        rows.join(lookup_df, "address", "left").selectExpr(
            "row", "listed IS NOT NULL AS suspect"
        )
    )


def _compare_bytes(candidates_df: DataFrame) -> DataFrame:
    """Group candidates by their full normalised text. A checkpointed row id breaks ties between identical rows."""
    indexed_df = checkpoint(
        candidates_df.withColumn("serial", F.monotonically_increasing_id())
    )
    grouped_df = with_group_totals(
        indexed_df.withColumn("content", normalise_whitespace(F.col("row.text"))),
        ["content"],
        F.expr(
            "min(struct(row.doc_id IS NULL AS unnamed, row.doc_id AS doc_id, serial)) AS first"
        ),
        F.expr("count(*) AS group_size"),
        spread=["serial"],
    )
    return grouped_df.selectExpr(
        "row.*",
        "first.doc_id AS keep_id",
        "group_size",
        "serial = first.serial AS kept",
    )
