"""Detects credentials by regex and sliding-window entropy, using only column expressions and no shuffle.

Regex patterns match known credential formats. In addition, every long run of token characters is a candidate: a
window slides over its runs of each character class, and the candidate is reported once a window's Shannon entropy
reaches the class's threshold. An allow list suppresses entropy false positives; it never suppresses a pattern match.
"""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretPattern:
    """A Java regex for a secret. A match is reported if its capture ``group`` has at least ``min_length`` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Flags ``window`` consecutive characters from an ASCII ``alphabet`` that have at least ``min_bits`` of entropy."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)

# Each threshold is about two standard deviations below the entropy of a random window.
CLASSES = (
    CharacterClass("entropy_hex", hexdigits, 20, 3.0),
    CharacterClass("entropy_upper", ascii_uppercase + digits, 20, 3.5),
    CharacterClass("entropy_lower", ascii_lowercase + digits, 28, 3.9),
    CharacterClass("entropy_base64", ascii_letters + digits + "+/_-", 28, 4.15),
)

# Known false positives: words, numbers, lowercase paths, UUIDs, integrity hashes, placeholders, alphabets.
ALLOW_LIST = (
    "^[^0-9]*$",
    "^[^A-Za-z]*$",
    "^(?!.*[a-z0-9]{20})[a-z0-9/_-]*$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    "^sha(1|256|384|512)-",
    "(?i)example|sample|dummy|placeholder|changeme|redacted|xxxxxx",
    "(?i)abcdefghij|0123456789",
)

_SPANS_TYPE = "array<struct<start: int, rank: int, end: int, kind: string>>"
_SUM_BLOCK = 256


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = PATTERNS,
    classes: Sequence[CharacterClass] = CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end) spans with code point offsets and an exclusive end.

    Each pattern yields its leftmost non-overlapping matches; spans of different kinds may overlap. Spans are sorted
    by start, then by pattern order, with entropy matches last. A null or empty text has no spans. Rows are scanned
    independently, so null ids and duplicate rows do not affect the result.
    """
    text = F.coalesce("text", F.lit(""))
    span_arrays = [
        _find_spans(text, pattern.regex, rank, _pattern_classifier(pattern))
        for rank, pattern in enumerate(patterns)
    ]
    if classes:
        candidate_regex = _alphabet_run_regex(
            "".join(c.alphabet for c in classes), min(c.window for c in classes)
        )
        span_arrays.append(
            _find_spans(
                text,
                candidate_regex,
                len(patterns),
                _entropy_classifier(classes, allow_list),
            )
        )
    spans = F.sort_array(F.concat(*span_arrays))
    return docs.withColumn(
        "secrets",
        F.transform(spans, lambda s: _struct(kind=s.kind, start=s.start, end=s.end)),
    )


def max_window_entropy(
    run: Column, alphabet: str, window: int, enough: float = math.inf
) -> Column:
    """Return the maximum entropy in bits of ``window`` consecutive characters of ``run``, or 0 if ``run`` is shorter.

    Entropy is log2(w) - sum(c log2 c) / w over a window's character counts c. Each step updates two counts, and
    therefore two terms of the sum. The scan stops early at the first window with at least ``enough`` bits.
    """
    terms = F.lit([count * math.log2(max(count, 1)) for count in range(window + 2)])

    def build_steps(symbols: Column) -> Column:
        return F.transform(
            symbols,
            lambda symbol, i: _struct(
                enters=symbol, leaves=F.get(symbols, i - window), full=i >= window - 1
            ),
        )

    def update_count(state: Column, symbol: Column, delta: int) -> Column:
        count = state.counts[symbol]
        before = F.slice(state.counts, 1, symbol)
        after = F.slice(state.counts, symbol + 2, len(alphabet))
        counts = F.concat(before, F.array(count + delta), after)
        return _struct(
            counts=counts,
            total=state.total + terms[count + delta] - terms[count],
            best=state.best,
        )

    def update_max(state: Column, is_full: Column) -> Column:
        max_entropy = F.greatest(
            state.best, F.when(is_full, math.log2(window) - state.total / window)
        )
        return _struct(counts=state.counts, total=state.total, best=max_entropy)

    def slide_window(state: Column, step: Column) -> Column:
        after_remove = F.when(step.leaves.isNull(), state).otherwise(
            update_count(state, step.leaves, -1)
        )
        after_add = _let(after_remove, lambda s: update_count(s, step.enters, 1))
        return F.when(state.best >= enough, state).otherwise(
            _let(after_add, lambda s: update_max(s, step.full))
        )

    symbols = F.transform(
        F.split(run, ""), lambda character: F.position(character, F.lit(alphabet)) - 1
    )
    initial_state = _struct(
        counts=F.array_repeat(F.lit(0), len(alphabet)),
        total=F.lit(0.0),
        best=F.lit(0.0),
    )
    return F.aggregate(
        _let(symbols, build_steps),
        initial_state,
        slide_window,
        lambda state: state.best,
    )


def _pattern_classifier(pattern: SecretPattern) -> Callable[[Column], Column]:
    def classify(match: Column) -> Column:
        value = (
            F.regexp_extract(match, pattern.regex, pattern.group)
            if pattern.group
            else match
        )
        return F.when(F.length(value) >= pattern.min_length, pattern.kind)

    return classify


def _entropy_classifier(
    classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Callable[[Column], Column]:
    def match_class(candidate: Column, rule: CharacterClass) -> Column:
        def has_high_entropy(run: Column) -> Column:
            can_match = (
                F.log2(F.size(F.array_distinct(F.split(run, "")))) >= rule.min_bits
            )
            return can_match & (
                max_window_entropy(run, rule.alphabet, rule.window, rule.min_bits)
                >= rule.min_bits
            )

        runs = F.regexp_extract_all(
            candidate, F.lit(_alphabet_run_regex(rule.alphabet, rule.window)), 0
        )
        return F.when(F.exists(runs, has_high_entropy), rule.kind)

    def classify(candidate: Column) -> Column:
        is_allowed = (
            candidate.rlike("|".join(f"(?:{entry})" for entry in allow_list))
            if allow_list
            else F.lit(False)
        )
        return F.when(
            ~is_allowed, F.coalesce(*(match_class(candidate, rule) for rule in classes))
        )

    return classify


def _alphabet_run_regex(alphabet: str, min_length: int) -> str:
    """Build a regex that matches maximal runs of at least ``min_length`` characters from ``alphabet``."""
    return f"[{re.escape(''.join(sorted(set(alphabet))))}]{{{min_length},}}"


def _find_spans(
    text: Column, regex: str, rank: int, classify: Callable[[Column], Column]
) -> Column:
    """Return spans for the matches that ``classify`` labels. Offsets are running totals of gap and match lengths."""

    def build_spans(matches: Column) -> Column:
        offset_deltas = F.zip_with(
            matches,
            F.split(text, regex),
            lambda match, gap: F.length(gap) + F.length(match),
        )
        spans = F.zip_with(
            matches,
            _let(F.slice(offset_deltas, 1, F.size(matches)), _running_totals),
            lambda match, end: _struct(
                start=end - F.length(match),
                rank=F.lit(rank),
                end=end,
                kind=classify(match),
            ),
        )
        classified_spans = F.filter(spans, lambda span: span.kind.isNotNull())
        return F.when(F.size(matches) > 0, classified_spans).otherwise(
            F.array().cast(_SPANS_TYPE)
        )

    return _let(F.regexp_extract_all(text, F.lit(regex), 0), build_spans)


def _running_totals(values: Column) -> Column:
    """Return the running totals of a non-empty array. Appending copies the array, so totals are appended in blocks."""

    def append_block(totals: Column, start: Column) -> Column:
        block = F.aggregate(
            F.slice(values, start, _SUM_BLOCK),
            F.array(F.element_at(totals, -1)),
            lambda acc, value: F.concat(acc, F.array(F.element_at(acc, -1) + value)),
        )
        return F.concat(totals, F.slice(block, 2, _SUM_BLOCK))

    block_starts = F.sequence(F.lit(1), F.size(values), F.lit(_SUM_BLOCK))
    return F.slice(
        F.aggregate(block_starts, F.array(F.lit(0)), append_block), 2, F.size(values)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; Spark does no subexpression elimination inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
