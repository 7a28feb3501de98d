import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from clustermill.errors import InvalidInputError
from clustermill.llm.license_scan import (
    LicenseTemplate,
    align_in_band,
    scan_licenses,
    standard_templates,
    winnow,
)
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    replace_random_words,
    make_random_text,
    with_conflicting_columns,
)

WORDS = st.lists(st.integers(0, 3), min_size=1, max_size=14).map(np.array)


@given(WORDS, WORDS, st.integers(-4, 8), st.integers(0, 5))
def test_banded_alignment_score_matches_smith_waterman(template, text, diagonal, band):
    scores = {}
    for i, word in enumerate(template):
        for j in range(
            max(i + diagonal - band, 0), min(i + diagonal + band + 1, len(text))
        ):
            diagonal_score = scores.get((i - 1, j - 1), 0) + (
                2 if word == text[j] else -1
            )
            scores[i, j] = max(
                0,
                diagonal_score,
                scores.get((i - 1, j), 0) - 1,
                scores.get((i, j - 1), 0) - 1,
            )
    matched = align_in_band(template, text, diagonal, band)
    steps = np.diff(matched, axis=0)
    assert (steps > 0).all() and (template[matched[:, 0]] == text[matched[:, 1]]).all()
    assert 2 * len(matched) - (steps.max(axis=1) - 1).sum() == max(
        scores.values(), default=0
    )


@given(st.lists(st.integers(0, 9), min_size=4, max_size=40).map(np.array))
def test_winnowing_selects_min_hash_of_every_window(hashes):
    selected = winnow(hashes, 4)
    for start in range(len(hashes) - 3):
        assert (
            hashes[selected[(selected >= start) & (selected < start + 4)]].min()
            == hashes[start : start + 4].min()
        )


def test_each_template_matches_only_its_own_license(spark):
    templates = standard_templates()
    texts = [
        f"Né 🙂 {make_random_text(i, 30)}\n{template.text}\n{make_random_text(99, 30)}"
        for i, template in enumerate(templates)
    ]
    actual = collect_by_id(scan_licenses(make_documents(spark, enumerate(texts))))
    for i, template in enumerate(templates):
        (match,) = actual[i].licenses
        assert (match.license, match.coverage) == (template.license, 1.0)
        assert texts[i][match.start : match.end] == template.text.strip().rstrip("./")


def test_edited_repeated_and_missing_licenses(spark):
    mit_text = " ".join(
        max(
            (t.text for t in standard_templates() if t.license == "MIT"), key=len
        ).split()
    )
    texts = {
        1: replace_random_words(mit_text, 1, 15)
        .replace("the Software", "the whole  Software")
        .replace(" ", "\n * ")
        .upper(),
        2: mit_text.replace('"', "“"),
        3: "All rights reserved. " * 3,
        4: "Released under the Foo License. Licensed under the Apache License, Version 1.1. All rights",
        5: f"reserved {mit_text[:300]}",
        6: f"{make_random_text(1, 200_000)} Licensed under the MIT license",
        7: None,
        8: "",
        None: "Licensed under CC BY-NC 4.0.",
    }
    rows = scan_licenses(
        with_conflicting_columns(
            make_documents(spark, [*texts.items(), (3, texts[3])], 1), "licenses"
        )
    ).collect()
    actual = {row.doc_id: row.licenses for row in rows}
    assert (
        len(rows) == len(texts) + 1
        and 0.85 < actual[1][0].coverage < 0.95
        and actual[2][0].coverage == 1
    )
    assert {
        i: [match.license for match in matches]
        for i, matches in actual.items()
        if matches
    } == {
        1: ["MIT"],
        2: ["MIT"],
        3: ["LicenseRef-All-Rights-Reserved"] * 3,
        6: ["MIT"],
        None: ["CC-BY-NC-4.0"],
    }


def test_empty_inputs_and_invalid_templates(spark):
    docs = make_documents(spark, [(1, "All rights reserved.")])
    assert scan_licenses(make_documents(spark, [])).collect() == []
    assert scan_licenses(docs, []).first().licenses == []
    with pytest.raises(InvalidInputError):
        scan_licenses(docs, [LicenseTemplate("Short", "two words")])
