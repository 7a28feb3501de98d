import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clustermill.llm import exact_dedup
from clustermill.llm.exact_dedup import (
    golomb_decode,
    golomb_encode,
    mark_exact_duplicates,
)
from tests.llm.corpus import make_documents, make_random_text, with_conflicting_columns


def brute_force(rows) -> Counter:
    groups, expected = defaultdict(list), Counter()
    for doc_id, text in rows:
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )
    return expected


@given(
    st.integers(0, 62).flatmap(
        lambda bits: st.tuples(st.just(2**bits), st.sets(st.integers(0, 2**bits - 1)))
    )
)
def test_golomb_codes_round_trip(case):
    universe, values = case[0], sorted(case[1] or {0})
    assert (
        golomb_decode(
            golomb_encode(np.array(values), universe), len(values), universe
        ).tolist()
        == values
    )


def test_encoded_bits_per_fingerprint_are_close_to_spare_bits():
    values = np.unique(np.random.default_rng(0).integers(0, 10_000 << 10, 10_000))
    assert 8 * len(golomb_encode(values, 10_000 << 10)) < 12 * len(values)


@pytest.mark.parametrize(
    "options", [{}, {"spare_bits": 0, "filter_bits": 4_096}, {"filter_bits": 8_192}]
)
def test_groups_match_brute_force_despite_fingerprint_collisions(spark, options):
    long_text = make_random_text(1, 100_000)
    texts = (
        [f"text {i % 2_000}" for i in range(2_400)]
        + ["hot"] * 1_200
        + [long_text, long_text + ".", long_text.replace(" ", "\n")]
    )
    texts += [None, "", " ", "\t\r\n", "a b", "a\x0b\x0c b", "a b ", "A b", "a b"]
    rows = [
        *enumerate(texts, -5),
        (None, "a b"),
        (None, "nameless"),
        (None, "nameless"),
        *[(2**40, "twice")] * 2,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows, 5),
        "kept",
        "bit",
        "row",
        "content",
        "serial",
        "first",
    )
    actual = mark_exact_duplicates(docs, **options).collect()
    assert Counter(
        (row.doc_id, row.keep_id, row.group_size, row.kept) for row in actual
    ) == brute_force(rows)
    assert {
        (row.bit, row.row, row.content, row.serial, row["a.b"]) for row in actual
    } == {("mine",) * 5}


@pytest.mark.parametrize("filter_bits", [exact_dedup.FILTER_BITS, 64])
def test_compares_only_candidates_even_when_they_exceed_filter_capacity(
    spark, monkeypatch, filter_bits
):
    compared_counts = []
    original_compare = exact_dedup._compare_bytes
    monkeypatch.setattr(
        exact_dedup,
        "_compare_bytes",
        lambda df: compared_counts.append(df.count()) or original_compare(df),
    )
    mark_exact_duplicates(
        make_documents(spark, [(i, f"text {i % 4_900}") for i in range(5_000)]),
        filter_bits=filter_bits,
    )
    assert 200 <= compared_counts[0] < 230


def test_keeps_all_rows_without_duplicate_candidates(spark):
    assert [
        row.kept
        for row in mark_exact_duplicates(
            make_documents(spark, [(1, "a"), (2, "b")])
        ).collect()
    ] == [True] * 2


def test_empty_table(spark):
    assert mark_exact_duplicates(make_documents(spark, [])).collect() == []
