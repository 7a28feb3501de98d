"""Vectorised tokenization and word hashing for a batch of texts, without a Python loop over the words."""

from dataclasses import dataclass
from string import ascii_letters, digits, whitespace

import numpy as np
import pyarrow as pa

from clustermill.kernels.arrays import offsets, lookup_sorted, ranges, splitmix64

SPACE = ord(" ")

# Translation tables that lower-case A-Z and turn every separator into a space.
WHITESPACE_DELIMITED = bytes(
    SPACE if chr(byte) in whitespace else byte for byte in range(256)
).lower()
ALPHANUMERIC = bytes(
    byte if byte > 127 or chr(byte) in ascii_letters + digits else SPACE
    for byte in range(256)
).lower()

# 2^64 divided by the golden ratio, the usual odd multiplier for hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a view of ``data`` that reads the eight bytes starting at each offset as a uint64."""
    return np.ndarray(max(len(data) - 7, 0), f"{byte_order}u8", data, strides=(1,))


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, concatenated in ``data``.

    Text ``i`` starts at byte offset ``origins[i]`` and contains the words ``bounds[i]:bounds[i + 1]``.
    """

    texts: list[bytes]
    data: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(
        cls, texts: list[bytes], table: bytes, *, typographic: bool = False
    ) -> "Words":
        """Tokenize using a translation table; ``typographic`` also splits on curly quotes, dashes and similar marks."""
        data = np.frombuffer(
            bytearray(b" ").join([b"", *texts, b" " * 8]).translate(table), np.uint8
        )
        if typographic:
            _blank_typographic_marks(data)
        in_word = data != SPACE
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        text_offsets = (
            offsets(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) + 1
        )
        return cls(
            texts,
            data,
            text_offsets,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def spelling(self, word_idx: int) -> str:
        """Return the normalised form of a word, as used for comparison."""
        return (
            self.data[self.starts[word_idx] : self.ends[word_idx]]
            .tobytes()
            .decode(errors="replace")
        )

    def code_points(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word in the original text, in code points."""
        span = slice(self.bounds[text_idx], self.bounds[text_idx + 1])
        char_pos = offsets(np.frombuffer(self.texts[text_idx], np.uint8) & 0xC0 != 0x80)
        return (
            char_pos[self.starts[span] - self.origins[text_idx]],
            char_pos[self.ends[span] - self.origins[text_idx]],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = self._hash_parts(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_words] - 1) // 8
        chunk_offsets = 8 * ranges(np.ones_like(long_words), n_extra_chunks)
        word_idx = np.repeat(long_words, n_extra_chunks)
        chunk_hashes = self._hash_parts(
            self.starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        )
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, offsets(n_extra_chunks)[:-1]
        )
        return hashes

    def _hash_parts(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash each chunk of up to eight bytes together with the number of bytes remaining in its word."""
        remaining = remaining.astype(np.uint64)
        chunks = sliding_uint64_view(self.data)[starts] << (
            64 - 8 * np.minimum(remaining, 8)
        )
        return splitmix64(chunks + remaining * GOLDEN_RATIO_64, 0)


def _blank_typographic_marks(data: np.ndarray) -> None:
    """Overwrite common non-ASCII whitespace and punctuation (U+0080 to U+00BF, U+2000 to U+203F) with spaces."""
    two_byte = np.flatnonzero(data == 0xC2)
    three_byte = np.flatnonzero(data == 0xE2)
    three_byte = three_byte[data[three_byte + 1] == 0x80]
    data[
        np.concatenate(
            (two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2)
        )
    ] = SPACE


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each window of ``n`` consecutive hashes along the first axis, indexed by the window's start."""
    count = max(len(hashes) - n + 1, 0)
    ngrams = hashes[:count].astype(np.uint64)
    for step in range(1, n):
        ngrams *= GOLDEN_RATIO_64
        ngrams ^= ngrams >> np.uint64(32)
        ngrams += hashes[step : step + count]
    return ngrams


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


class HashLookup:
    """Matches a large array against a small set of hashes. A prefilter on leading bits avoids most binary searches."""

    _SHIFT = np.uint64(64 - 18)

    def __init__(self, known: np.ndarray):
        self.known = known
        self.is_possible = np.zeros(1 << 18, bool)
        self.is_possible[known >> self._SHIFT] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each match in ``hashes`` and in the sorted array of known hashes."""
        candidates = np.flatnonzero(
            self.is_possible.take((hashes >> self._SHIFT).view(np.int64))
        )
        known_idx, found = lookup_sorted(self.known, hashes[candidates])
        return candidates[found], known_idx[found]
