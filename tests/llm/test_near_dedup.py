from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from clustermill.llm.near_dedup import DEFAULT_SETTINGS, find_near_duplicate_groups
from clustermill.llm.shingles import band_keys, estimated_similarity, odd_sketches
from tests.llm.corpus import (
    make_documents,
    replace_random_words,
    make_random_text,
    with_conflicting_columns,
)


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force(rows) -> Counter:
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (a, set_a), (b, set_b) in combinations(
        [(i, ngrams) for i, ngrams in doc_shingles if ngrams and i is not None], 2
    ):
        if 100 * len(set_a & set_b) >= 75 * len(set_a | set_b):
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return Counter(
        (doc_id, len(ngrams), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, ngrams in doc_shingles
    )


def make_edge_case_corpus() -> list[tuple]:
    base = make_random_text(1, 150)
    boilerplate = make_random_text(2, 60)
    long_text = make_random_text(3, 60_000)
    words = make_random_text(4, 400).split()
    texts = [replace_random_words(base, i, 1 + i % 7) for i in range(70)] + [
        base.upper(),
        base.replace(" ", " \t\n"),
    ] * 15
    texts += [
        f"{boilerplate} {make_random_text(100 + i, 4 + i // 2)}" for i in range(60)
    ]
    texts += [" ".join(words[8 * i : 8 * i + 100]) for i in range(25)]
    texts += [
        make_random_text(5, 79),
        make_random_text(5, 104),
        make_random_text(6, 78),
        make_random_text(6, 104),
        long_text,
        replace_random_words(long_text, 1, 900),
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "one two",
        "One  two",
        "one two one",
        "É",
        "é",
        "la " * 50,
        "la " * 5,
    ]
    ids = np.random.default_rng(0).permutation(len(texts)) * 2**33 - 2**35
    duplicate_id_rows = [
        (7, make_random_text(7, 30)),
        (7, make_random_text(7, 30)),
        (7, replace_random_words(long_text, 2, 5)),
        (8, make_random_text(8, 900)),
        (8, f"{base} end"),
    ]
    return [*zip(ids.tolist(), texts), (None, base), *duplicate_id_rows]


@pytest.mark.parametrize(
    "settings",
    [
        DEFAULT_SETTINGS,
        replace(DEFAULT_SETTINGS, crowded_bucket=4, block_shingles=3_000),
    ],
)
def test_groups_match_brute_force_regardless_of_bucket_splitting(spark, settings):
    rows = make_edge_case_corpus()
    actual = find_near_duplicate_groups(
        with_conflicting_columns(make_documents(spark, rows), "id", "size", "kept"),
        settings,
    )
    assert Counter(map(tuple, actual.collect())) == brute_force(rows)


def test_text_without_unique_shingles_keeps_edges_when_id_is_duplicated(spark):
    rows = [(i, make_random_text(1, 100 + i)) for i in range(8)] + [
        (0, make_random_text(2, 500))
    ]
    actual = find_near_duplicate_groups(
        make_documents(spark, rows), replace(DEFAULT_SETTINGS, crowded_bucket=1)
    )
    assert Counter(map(tuple, actual.collect())) == brute_force(rows)


@pytest.mark.parametrize("rows", [[], [(1, make_random_text(1, 20)), (2, None)]])
def test_tables_without_candidates(spark, rows):
    assert Counter(
        map(tuple, find_near_duplicate_groups(make_documents(spark, rows)).collect())
    ) == brute_force(rows)


@pytest.mark.parametrize(("n_shared", "error"), [(75, 0.03), (95, 0.015)])
def test_sketches_estimate_similarity_without_false_negatives(n_shared, error):
    texts = [
        make_random_text(seed, n + 4, 10**9)
        for seed in range(1_000)
        for n in (n_shared, 100)
    ]
    signatures = DEFAULT_SETTINGS.shingle_sets(pa.array(texts)).min_hashes(
        DEFAULT_SETTINGS.n_samples
    )
    sketches = odd_sketches(signatures, DEFAULT_SETTINGS.sketch_bits).view(np.uint64)
    bands = band_keys(signatures, DEFAULT_SETTINGS.n_bands, DEFAULT_SETTINGS.band_rows)
    hamming_distances = np.bitwise_count(sketches[::2] ^ sketches[1::2]).sum(axis=1)
    estimates = estimated_similarity(
        hamming_distances, DEFAULT_SETTINGS.n_samples, DEFAULT_SETTINGS.sketch_bits
    )
    assert (
        estimates.mean() == pytest.approx(n_shared / 100, abs=0.005)
        and estimates.std() < error
    )
    assert (
        hamming_distances.max() <= DEFAULT_SETTINGS.sketch_cutoff
        and (bands[::2] == bands[1::2]).any(axis=1).all()
    )
    assert (
        np.bitwise_count(sketches[:-2] ^ sketches[2:]).sum(axis=1).min()
        > DEFAULT_SETTINGS.sketch_cutoff
    )
