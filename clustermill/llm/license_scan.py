"""Detects licence texts and notices in documents, including rewrapped or lightly edited ones, without a shuffle.

Templates are winnowed (Schleimer, Wilkerson and Aiken, 2003) into an inverted index of word trigrams. Hits that imply
the same start offset (diagonal) for a template form a candidate. A banded local alignment of the words around that
diagonal then determines the template's coverage and the matched span.
"""

import tomllib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clustermill.errors import InvalidInputError
from clustermill.llm.frames import annotate, share
from clustermill.llm.words import ALPHANUMERIC, HashLookup, Words, as_bytes, hash_ngrams

GRAM_WORDS = 3
WINNOW_WINDOW = 4
MIN_COVERAGE = 0.7
MAX_BAND = 64

_MIN_FINGERPRINT_FRACTION = 0.1
_MATCH, _PENALTY = 2, 1
_RESULT_SCHEMA = "licenses array<struct<license: string, coverage: double, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class LicenseTemplate:
    """A licence text variant. Matches must include the ``required`` words that distinguish it from similar licences."""

    license: str
    text: str
    required: str = ""


class _Match(NamedTuple):
    n_matched: int
    coverage: float
    first_word: int
    last_word: int
    license: str


def standard_templates() -> list[LicenseTemplate]:
    """Load the bundled notices, file headers and short full texts of common licences, labelled by SPDX identifier."""
    text = (resources.files(__package__) / "license_templates.toml").read_text(
        encoding="utf-8"
    )
    return [LicenseTemplate(**entry) for entry in tomllib.loads(text)["template"]]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add ``licenses``, an array of (license, coverage, start, end) in text order.

    Coverage is the fraction of a template's words that matched, ignoring case, punctuation and whitespace. Spans are
    code point offsets, end exclusive. When matches mostly overlap, the one with the most matched words is kept, with
    ties broken by higher coverage and then by licence name. Null or empty texts have no matches. Rows are processed
    independently, so null ids and duplicate rows do not affect the result.
    """
    scanner_bc = share(
        docs.sparkSession,
        _Scanner(
            standard_templates() if templates is None else templates, min_coverage
        ),
    )
    return annotate(
        docs, ["text"], _RESULT_SCHEMA, lambda texts: [scanner_bc.value.scan(texts)]
    )


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the position of the rightmost minimum hash in each sliding window, so every window has a fingerprint."""
    windows = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(
        np.arange(len(windows)) + window - 1 - windows[:, ::-1].argmin(axis=1)
    )


def align_in_band(
    template: np.ndarray, text: np.ndarray, diagonal: int, band: int
) -> np.ndarray:
    """Return the matching (template, text) index pairs of the best local alignment with ``|j - i - diagonal| <= band``."""
    band_cols = np.arange(2 * band + 1)
    positions = np.arange(len(template))[:, None] + diagonal - band + band_cols
    is_match = (
        (positions >= 0)
        & (positions < len(text))
        & (text.take(positions, mode="clip") == template[:, None])
    )
    match_scores = np.where(is_match, _MATCH, -_PENALTY)
    scores = np.zeros((len(template) + 1, len(band_cols) + 1), np.int64)
    for i, prev_row in enumerate(scores[:-1]):
        partial_scores = np.maximum(
            np.maximum(prev_row[:-1] + match_scores[i], prev_row[1:] - _PENALTY), 0
        )
        scores[i + 1, :-1] = (
            np.maximum.accumulate(partial_scores + _PENALTY * band_cols)
            - _PENALTY * band_cols
        )

    matched_pairs = []
    i, col = np.unravel_index(scores.argmax(), scores.shape)
    while scores[i, col] > 0:
        if scores[i, col] == scores[i - 1, col] + match_scores[i - 1, col]:
            i -= 1
            if is_match[i, col]:
                matched_pairs.append((i, positions[i, col]))
        elif scores[i, col] == scores[i - 1, col + 1] - _PENALTY:
            i, col = i - 1, col + 1
        else:
            col -= 1
    return np.array(matched_pairs[::-1], np.int64).reshape(-1, 2)


def _split_words(texts: list[bytes]) -> Words:
    return Words.split(texts, ALPHANUMERIC, typographic=True)


class _CompiledTemplate:
    """A template's word hashes and fingerprints. Short templates use a smaller winnowing window to tolerate an edit."""

    def __init__(self, template: LicenseTemplate):
        self.license = template.license
        self.words, required = (
            _split_words([text.encode()]).hashes()
            for text in (template.text, template.required)
        )
        if len(self.words) < GRAM_WORDS or not np.isin(required, self.words).all():
            raise InvalidInputError(
                f"A template of {self.license} needs {GRAM_WORDS} words and all required ones."
            )
        self.required = set(required.tolist())
        self.grams = hash_ngrams(self.words, GRAM_WORDS)
        self.fingerprints = winnow(
            self.grams, min(WINNOW_WINDOW, len(self.grams) // 8 + 1)
        )
        self.band = min(max(len(self.words) // 3, 2), MAX_BAND)

    def matches(
        self, text: np.ndarray, hits: list[tuple[int, int]], min_coverage: float
    ) -> Iterator[_Match]:
        """Yield matches, aligning the diagonals with the most (diagonal, position) hits first and skipping matched hits."""
        diagonals, positions = np.array(sorted(hits)).T
        unmatched = np.ones(len(hits), bool)
        candidates, first_indices, hit_counts = np.unique(
            diagonals, return_index=True, return_counts=True
        )
        for candidate in np.argsort(-hit_counts, kind="stable"):
            diagonal = candidates[candidate]
            in_band = slice(
                *np.searchsorted(
                    diagonals, (diagonal - self.band, diagonal + self.band + 1)
                )
            )
            on_diagonal = slice(
                first_indices[candidate],
                first_indices[candidate] + hit_counts[candidate],
            )
            if not unmatched[on_diagonal].any() or unmatched[
                in_band
            ].sum() < _MIN_FINGERPRINT_FRACTION * len(self.fingerprints):
                continue
            template_idx, text_idx = align_in_band(
                self.words, text, diagonal, self.band
            ).T
            coverage = len(template_idx) / len(self.words)
            if (
                len(text_idx)
                and coverage >= min_coverage
                and self.required <= set(self.words[template_idx].tolist())
            ):
                unmatched[in_band] &= (positions[in_band] < text_idx[0]) | (
                    positions[in_band] > text_idx[-1]
                )
                yield _Match(
                    len(template_idx), coverage, text_idx[0], text_idx[-1], self.license
                )


class _Scanner:
    """Licence scanner backed by an inverted index from each fingerprint to its (template id, position) pairs."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self.wordings = [_CompiledTemplate(template) for template in templates]
        self.min_coverage = min_coverage
        index = defaultdict(list)
        for template_id, compiled in enumerate(self.wordings):
            for position in compiled.fingerprints.tolist():
                index[int(compiled.grams[position])].append((template_id, position))
        self.lookup = HashLookup(np.array(sorted(index), np.uint64))
        self.postings = [index[fingerprint] for fingerprint in sorted(index)]

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        words = _split_words(as_bytes(texts))
        hashes = words.hashes()
        ngram_starts, fingerprints = self.lookup.find(hash_ngrams(hashes, GRAM_WORDS))
        rows = words.text_of(ngram_starts)
        in_same_doc = ngram_starts + GRAM_WORDS <= words.bounds[rows + 1]
        hits_by_row = defaultdict(lambda: defaultdict(list))
        for row, text_pos, fingerprint in (
            np.stack((rows, ngram_starts - words.bounds[rows], fingerprints))
            .T[in_same_doc]
            .tolist()
        ):
            for template_id, template_pos in self.postings[fingerprint]:
                hits_by_row[row][template_id].append(
                    (text_pos - template_pos, text_pos)
                )

        results = [[] for _ in range(len(texts))]
        for row, hits_by_template in hits_by_row.items():
            text = hashes[words.bounds[row] : words.bounds[row + 1]]
            match_iters = (
                self.wordings[i].matches(text, hits, self.min_coverage)
                for i, hits in hits_by_template.items()
            )
            if matches := _suppress_overlaps(
                [match for match_iter in match_iters for match in match_iter], len(text)
            ):
                starts, ends = words.code_points(row)
                results[row] = [
                    (m.license, m.coverage, starts[m.first_word], ends[m.last_word])
                    for m in matches
                ]
        return results


def _suppress_overlaps(matches: list[_Match], n_words: int) -> list[_Match]:
    """Drop matches that are at least half covered by higher-ranked ones and return the rest in text order."""
    is_covered, selected = np.zeros(n_words, bool), []
    for match in sorted(
        matches, key=lambda m: (-m.n_matched, -m.coverage, m.license, m.first_word)
    ):
        span = is_covered[match.first_word : match.last_word + 1]
        if span.mean() < 0.5:
            span[:] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.first_word)
