"""The insults in this file are made-up words."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clustermill.execution import create_small_frame
from clustermill.llm.block_max import BlockMaxIndex
from clustermill.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    replace_random_words,
    make_random_text,
    with_conflicting_columns,
)

INSULTS = ["blarg", "snork", "grünk", "fwib", "zlotch", "murp"]
LABELS_SCHEMA = "doc_id bigint, toxic int"
DUPLICATED_TEXT = make_random_text(-5, 200, 10**6)


def made_up_text(number: int) -> str:
    """Generate random text seeded by `number`, appending a few insults when it is a multiple of five."""
    insults = (
        random.Random(number).choices(INSULTS, k=2 + number % 3)
        if number % 5 == 0
        else []
    )
    return " ".join([make_random_text(number, 60 + number % 200, 2_000), *insults])


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [
        (1_000 + i, f"{replace_random_words(DUPLICATED_TEXT, i, 1)} blarg murp")
        for i in range(30)
    ]
    rows = (
        [(i, made_up_text(i)) for i in range(600)]
        + near_duplicates
        + [(None, "x"), (700, None), (5, made_up_text(5))]
    )
    labels = [(i, int(i % 5 == 0)) for i in range(400)] + [
        (i, 1) for i, _ in near_duplicates
    ]
    labels += [(None, 1), (401, None), (700, 1), (5, 0), (9_999, 1)]
    return fit_toxicity(
        with_conflicting_columns(make_documents(spark, rows), "toxic", "draw"),
        create_small_frame(spark, labels, LABELS_SCHEMA),
        380,
    )


@settings(deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 12), st.sampled_from([1, 4, 64]))
def test_block_max_search_matches_brute_force_with_ties(seed, k, block_size):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(0, 4, (150, 12)) * (rng.random((150, 12)) < 0.15) / 4
    terms = np.sort(rng.choice(14, 4, replace=False))
    weights = rng.integers(1, 4, 4) / 4
    index = BlockMaxIndex(*np.nonzero(vectors), vectors[vectors > 0], block_size)
    dot_products = np.pad(vectors, ((0, 0), (0, 2)))[:, terms] @ weights
    expected = [
        i for i in np.argsort(-dot_products, kind="stable")[:k] if dot_products[i]
    ]
    actual, scores = index.nearest(terms, weights, k)
    assert (
        actual.tolist() == expected
        and scores.tolist() == dot_products[expected].tolist()
    )


def test_held_out_texts_get_calibrated_scores_with_evidence(spark, model):
    held_out_docs = make_documents(
        spark, [(i, made_up_text(i)) for i in range(400, 600)]
    )
    for i, row in collect_by_id(score_toxicity(held_out_docs, model)).items():
        assert row.score > 0.9 if i % 5 == 0 else row.score < 0.05
        assert set(row.terms) == set(row.text.split()) & set(INSULTS)
        assert (
            row.evidence[0].toxic_share == (i % 5 == 0)
            and row.evidence[0].similarity >= row.evidence[1].similarity
        )


def test_scores_edge_case_rows_without_overfitting_to_duplicated_examples(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, DUPLICATED_TEXT),
        (None, "“GRÜNK”, Snork!"),
        (None, "“GRÜNK”, Snork!"),
    ]
    rows += [(5, f"{make_random_text(1, 200_000)} {' '.join(INSULTS * 9)}")]
    actual = score_toxicity(
        with_conflicting_columns(make_documents(spark, rows), "score", "terms"), model
    ).collect()
    assert len(actual) == len(rows) and all(
        (row.score > 0.5) == (row.doc_id in (None, 5)) for row in actual
    )
    assert all(
        0 < row.score < 0.05 and not row.evidence
        for row in actual
        if row.doc_id in (1, 2, 3)
    )
    assert score_toxicity(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "is_toxic"), [([], False), ([(1, 0)], False), ([(1, 1), (2, 1)], True)]
)
def test_single_class_or_empty_labels(spark, labels, is_toxic):
    docs = make_documents(spark, [(1, "some words"), (2, "other words")], 1)
    actual = score_toxicity(
        docs, fit_toxicity(docs, create_small_frame(spark, labels, LABELS_SCHEMA))
    ).collect()
    assert [row.score > 0.5 for row in actual] == [is_toxic] * 2
