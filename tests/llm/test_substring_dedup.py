from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clustermill.llm.substring_dedup import remove_repeated_passages
from clustermill.llm.suffix_sort import MAX_TRIE_SUFFIXES, sort_suffixes
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    make_random_text,
    with_conflicting_columns,
)


def brute_force(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    substring_counts = Counter(
        text[i : i + length] for _, text in texts for i in range(len(text) - length + 1)
    )
    for doc_id, text in texts:
        removal_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            removal_mask[i : i + length] |= substring_counts[text[i : i + length]] > 1
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.item)
            if is_removed
        ]
        yield doc_id, tuple((run[0], run[-1] + 1) for run in runs), np.frombuffer(
            text, np.uint8
        )[~removal_mask].tobytes()


def count_results(rows):
    return Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), bytes(row.remaining))
        for row in rows
    )


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 2**32),
    st.sampled_from([8, 13, 27, 64]),
    st.integers(1, 2 * MAX_TRIE_SUFFIXES),
    st.integers(1, 256),
)
def test_sorts_suffixes_and_identifies_ties(seed, depth, n_copies, alphabet_size):
    rng = np.random.default_rng(seed)
    text = np.tile(rng.integers(0, alphabet_size, 70, np.uint8), n_copies)
    text[rng.integers(0, len(text), n_copies)] = rng.integers(0, 256, n_copies)
    starts = np.arange(len(text) - depth + 1)
    suffixes, differs_from_previous = sort_suffixes(text, starts, starts % 2, depth)
    keys = [(start % 2, text[start : start + depth].tobytes()) for start in suffixes]
    assert keys == sorted(keys) and sorted(suffixes) == list(starts)
    assert differs_from_previous.tolist() == [
        a != b for a, b in zip([None, *keys], keys)
    ]


def test_removal_matches_brute_force_on_edge_case_rows(spark):
    passage = make_random_text(1, 60)[:200]
    long_text = make_random_text(2, 30_000)
    rows = [
        (1, f"{make_random_text(3, 50)}|{passage}|{make_random_text(4, 50)}"),
        (2, f"#{passage}#"),
        (3, f"!{passage[:199]}!{make_random_text(5, 80)}"),
        (4, passage[:100]),
        (5, passage[100:]),
        (6, "z" * 201),
        (7, "y" * 200),
        (8, f"<{'é日' * 150}>"),
        (9, f"{make_random_text(6, 45)}/{make_random_text(6, 45)}"),
        (10, long_text),
        (11, replace_random_words(long_text[-3_000:], 1, 8)),
        (12, None),
        (13, ""),
        (14, make_random_text(7, 70)),
        (14, make_random_text(7, 70)),
        (14, make_random_text(8, 70)),
        (None, make_random_text(9, 70)),
        (None, f"{make_random_text(10, 70)} {long_text[:400]}"),
        (15, f"[{'0123456789' * 21}]"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "route", "spans", "start", "remaining", "c0"
    )
    actual = remove_repeated_passages(docs).collect()
    assert count_results(actual) == Counter(brute_force(rows, 200))
    assert {
        (row.route, row.spans, row.start, row.c0, row["a.b"]) for row in actual
    } == {("mine",) * 5}


def test_skewed_buckets_are_split_without_changing_the_result(spark):
    shared_line = make_random_text(1, 5)[:19]
    duplicated_text = make_random_text(2, 12)
    texts = (
        [
            f"{make_random_text(i, 4)} {shared_line} {make_random_text(100 + i, 4)}"
            for i in range(3, 40)
        ]
        + [duplicated_text] * 20
        + ["q" * 300]
    )
    rows = list(
        enumerate(
            texts + [replace_random_words(duplicated_text, i, 1) for i in range(10)]
        )
    )
    actual = remove_repeated_passages(
        make_documents(spark, rows), min_length=24, bucket_segments=3
    )
    assert count_results(actual.collect()) == Counter(brute_force(rows, 24))


def test_empty_table_and_invalid_min_length(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        remove_repeated_passages(make_documents(spark, []), min_length=7)
