"""Detects benchmark contamination in documents using Aho-Corasick, with one scan per automaton and no shuffle.

Benchmark items and documents are normalised the same way: A-Z is lowercased, and each run of non-alphanumeric ASCII
characters is collapsed to one space. The automaton contains every sliding window of words from every question and
answer, padded with spaces so that only whole words match. Matches are mapped back to offsets in the original text.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustermill.execution import checkpoint
from clustermill.kernels.arrays import offsets
from clustermill.llm.frames import annotate, run_starts, share
from clustermill.llm.words import ALPHANUMERIC, SPACE, Words, as_bytes, merge_spans

WINDOW_WORDS = 10
MAX_AUTOMATON_BYTES = 4_000_000

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_RESULT_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, hit_spans {_SPANS_TYPE}"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words covered by a benchmark window), ``item_ids`` and ``hit_spans``.

    ``benchmark`` has an ``item_id`` and the text columns ``fields``, such as a question and an answer. A field with
    fewer than ``window`` words is a single window; a field that is null or has no words never matches. ``item_ids``
    are distinct and sorted as strings; an item with a null id still matches but is not listed. ``hit_spans`` are the
    runs of matched words as code point offsets into the original text, end exclusive. A null text has zero words.
    Rows are processed independently.

    Each automaton holds about ``automaton_bytes`` of windows, which bounds its broadcast size and memory use. A
    larger benchmark needs one extra scan per additional automaton and produces the same result.
    """
    empty_columns = {
        "item_ids": F.array().cast("array<string>"),
        "hit_spans": F.array().cast(_SPANS_TYPE),
    }
    annotated_df = docs.withColumns({"n_hit": F.lit(0).cast("bigint"), **empty_columns})
    for batch_index, windows in enumerate(
        _iter_window_batches(benchmark, fields, window, automaton_bytes)
    ):
        annotated_df = _scan(
            checkpoint(annotated_df) if batch_index else annotated_df, _Matcher(windows)
        )
    return annotated_df


def _scan(docs: DataFrame, matcher: "_Matcher") -> DataFrame:
    matcher_bc = share(docs.sparkSession, matcher)
    return annotate(
        docs,
        ["text", "n_hit", "item_ids", "hit_spans"],
        _RESULT_SCHEMA,
        lambda *cols: matcher_bc.value.mark(*cols),
    )


def _iter_window_batches(
    benchmark: DataFrame, fields: Sequence[str], window: int, max_bytes: int
) -> Iterator[dict]:
    """Yield one or more batches mapping windows to item ids, reading the benchmark one partition at a time."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*fields)).alias("field")
    )
    windows, batch_bytes = defaultdict(set), 0
    for item_id, text in items_df.select(
        "item_id", F.col("field").cast("binary")
    ).toLocalIterator():
        words = bytes(text or b"").translate(ALPHANUMERIC).split()
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            if batch_bytes >= max_bytes:
                yield windows
                windows, batch_bytes = defaultdict(set), 0
            phrase = b" ".join([b"", *words[start : start + window], b""]).decode(
                "latin-1"
            )
            windows[phrase].add(item_id)
            batch_bytes += len(phrase)
    yield windows


class _Matcher:
    """Aho-Corasick matcher. The automaton is built lazily on workers, as the windows are far smaller to broadcast."""

    def __init__(self, windows: dict[str, set]):
        self.phrases = list(windows)
        self.items = [tuple(ids - {None}) for ids in windows.values()]
        self.n_words = np.array(
            [phrase.count(" ") - 1 for phrase in self.phrases], np.int64
        )
        self.automaton = None

    def matches(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the last word index and the window id of every match, in text order."""
        if self.automaton is None:
            self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for window_id, phrase in enumerate(self.phrases):
                self.automaton.add_word(phrase, window_id)
            self.automaton.make_automaton()
        byte_mask = words.data != SPACE
        byte_mask[0] = byte_mask[words.ends] = True
        hits = (
            self.automaton.iter(words.data[byte_mask].tobytes().decode("latin-1"))
            if self.phrases
            else ()
        )
        end_offsets, window_ids = np.fromiter(hits, np.dtype((np.int64, 2))).T
        last_words = (
            np.searchsorted(offsets(words.ends - words.starts + 1), end_offsets) - 1
        )
        in_same_doc = words.text_of(last_words) == words.text_of(
            last_words - self.n_words[window_ids] + 1
        )
        return last_words[in_same_doc], window_ids[in_same_doc]

    def mark(
        self, texts: pa.Array, n_hit: pa.Array, item_ids: pa.Array, spans: pa.Array
    ) -> tuple:
        """Merge this automaton's matches into the results of previous scans."""
        words = Words.split(as_bytes(texts), ALPHANUMERIC)
        n_hit, item_ids, spans = (
            n_hit.to_pylist(),
            item_ids.to_pylist(),
            spans.to_pylist(),
        )
        last_words, window_ids = self.matches(words)
        rows = words.text_of(last_words)
        for low, high in pairwise([*np.flatnonzero(run_starts(rows)), len(rows)]):
            row, row_windows = rows[low], window_ids[low:high]
            starts, ends = words.code_points(row)
            hit_ends = last_words[low:high] + 1 - words.bounds[row]
            hit_starts, hit_ends = merge_spans(
                np.append(
                    hit_ends - self.n_words[row_windows],
                    np.searchsorted(starts, [span["start"] for span in spans[row]]),
                ),
                np.append(
                    hit_ends,
                    np.searchsorted(starts, [span["end"] for span in spans[row]]),
                ),
            )
            n_hit[row] = int((hit_ends - hit_starts).sum())
            spans[row] = [
                {"start": a, "end": b}
                for a, b in zip(
                    starts[hit_starts].tolist(), ends[hit_ends - 1].tolist()
                )
            ]
            item_ids[row] = sorted(
                set(item_ids[row]).union(
                    *(self.items[window] for window in np.unique(row_windows))
                )
            )
        return words.counts, n_hit, item_ids, spans
