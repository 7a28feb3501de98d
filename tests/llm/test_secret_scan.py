"""All keys, tokens and passwords in this file are fake test values."""

import math
import random
import re
from collections import Counter
from string import ascii_letters, digits, hexdigits

import pytest
from pyspark.sql import functions as F

from clustermill.llm.secret_scan import scan_secrets, max_window_entropy
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    make_random_text,
    with_conflicting_columns,
)

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def pattern_spans(text: str) -> list[tuple]:
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, regex, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(regex, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def entropy(window: str) -> float:
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def test_pattern_spans_match_brute_force(spark):
    rng = random.Random(1)
    parts = [
        "token",
        "SeCrEt",
        "api_key",
        "=",
        ": ",
        '"',
        "AKIA",
        "Q7Q7Q7Q",
        "deadbeef",
        "0123",
        " ",
        "🙂",
        "ſ",
        "\n",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(150))) for _ in range(300)]
    texts += [
        "token=secret: abcdefghijklmnop",
        "é " + "00000000deadbeef " * 3_000,
        f"{make_random_text(1, 100_000)} {'f' * 16}",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "a" * 16), (-1, None), (-2, "")]
    actual = scan_secrets(
        with_conflicting_columns(make_documents(spark, rows), "secrets", "start", "x"),
        classes=(),
    ).collect()
    assert len(actual) == len(rows)
    assert {span.kind for row in actual for span in row.secrets} == {
        "assign",
        "access",
        "hex",
    }
    assert all(
        list(map(tuple, row.secrets)) == pattern_spans(row.text or "")
        and row.x == "mine"
        for row in actual
    )


def test_sliding_window_entropy_matches_brute_force(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(hexdigits[: rng.randint(1, 22)], k=rng.randint(1, 90)))
        for _ in range(100)
    ]
    actual = make_documents(spark, enumerate(texts)).select(
        "text", max_window_entropy(F.col("text"), hexdigits, 12)
    )
    for text, max_entropy in actual.collect():
        assert max_entropy == pytest.approx(
            max((entropy(text[i : i + 12]) for i in range(len(text) - 11)), default=0),
            abs=1e-9,
        )


def test_entropy_scan_flags_random_strings_and_skips_allowlisted_ones(spark):
    key = "Zk3vQ9xT1mWb7LpR5yHc2NdG8sJf4AeU"
    expected = {
        f"é {key}.": [("entropy_base64", key)],
        f"{'a' * 50}Z{'z' * 500}{key}": [
            ("hex", "a" * 50),
            ("entropy_base64", f"{'a' * 50}Z{'z' * 500}{key}"),
        ],
        "id 9F3A7C1E5B0D48266E2D9B": [("entropy_hex", "9F3A7C1E5B0D48266E2D9B")],
        "K7QM2XW9RT4ZP6HV3NJ8YS": [("entropy_upper", "K7QM2XW9RT4ZP6HV3NJ8YS")],
        f"token={key}EXAMPLE": [("assign", f"token={key}EXAMPLE")],
        f"sha256-{key}": [],
        "9f3a7c1e-5b0d-4826-be2d-9b17c04f3a85": [],
        "TheQuickBrownFoxJumpsOverLazyDogsAgain": [],
        "docs/2024/quick-brown-fox-jumps-over_lazy/v3": [],
        "Q1" * 40: [],
    }
    actual = scan_secrets(make_documents(spark, enumerate(expected))).collect()
    assert {
        row.text: [(s.kind, row.text[s.start : s.end]) for s in row.secrets]
        for row in actual
    } == expected


def test_detects_nearly_all_random_keys_without_python_udfs_or_shuffle(spark):
    rng = random.Random(3)
    keys = [
        "".join(rng.choices(alphabet, k=40))
        for alphabet in (ascii_letters + digits, "0123456789ABCDEF") * 100
    ]
    assert (
        sum(
            bool(row.secrets)
            for row in collect_by_id(
                scan_secrets(make_documents(spark, enumerate(keys)))
            ).values()
        )
        >= 194
    )
    plan = (
        scan_secrets(spark.range(5).selectExpr("string(id) AS text"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert scan_secrets(make_documents(spark, []), classes=()).collect() == []
