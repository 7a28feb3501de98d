"""Word shingle sets, MinHash signatures, LSH band keys and odd sketches for a batch of texts.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit of a bitmap for each MinHash sample. Samples that two
sets share cancel in the XOR of their sketches, so its popcount measures only the samples that differ. The sketch is
therefore most accurate at high similarity, and is one twelfth the size of the signature.
"""

import math
from dataclasses import dataclass

import numpy as np

from clustermill.kernels.arrays import offsets, ranges, splitmix64
from clustermill.llm.frames import run_starts
from clustermill.llm.words import Words, hash_ngrams


@dataclass(frozen=True)
class ShingleSets:
    """The sorted distinct 64-bit shingle hashes of each text; set ``i`` starts at ``bounds[i]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Words, size: int) -> "ShingleSets":
        """Build sets of ``size``-word shingles. A shorter text yields one shingle, or none if it has no words."""
        padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, size), 0)
        text_offsets = offsets(padded_lengths)
        counts = np.maximum(padded_lengths - size + 1, 0)
        padded = np.zeros(text_offsets[-1], np.uint64)
        padded[ranges(text_offsets[:-1], words.counts)] = words.hashes()
        hashes = splitmix64(
            hash_ngrams(padded, size)[ranges(text_offsets[:-1], counts)], 0
        )
        bounds = offsets(counts)
        for text_hashes in np.split(hashes, bounds[1:-1]):
            text_hashes.sort()
        is_first = run_starts(hashes)
        is_first[bounds[:-1][counts > 0]] = True
        distinct_idx = np.flatnonzero(is_first)
        return cls(hashes[distinct_idx], np.searchsorted(distinct_idx, bounds))

    def __getitem__(self, index: int) -> np.ndarray:
        return self.hashes[self.bounds[index] : self.bounds[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def min_hashes(self, n_samples: int) -> np.ndarray:
        """Compute MinHash signatures with one row per permutation and one column per set; empty sets get zeros."""
        values = (self.hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        multipliers = splitmix64(np.arange(n_samples), 1).astype(np.uint32) | np.uint32(
            1
        )
        non_empty = np.flatnonzero(self.sizes)
        starts = self.bounds[non_empty]
        permuted = np.empty_like(values)
        signatures = np.zeros((n_samples, len(self.sizes)), np.uint32)
        for row, multiplier in zip(signatures, multipliers):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return signatures


def band_keys(signatures: np.ndarray, n_bands: int, band_rows: int) -> np.ndarray:
    """Return one row per set, with an LSH key for each band of ``band_rows`` samples. Keys differ across bands."""
    return hash_ngrams(
        _hash_with_position(signatures[: n_bands * band_rows]), band_rows
    )[::band_rows].T.astype(np.int64)


def odd_sketches(signatures: np.ndarray, n_bits: int) -> np.ndarray:
    """Return one row of 64-bit words per set, where each bit is the parity of the number of samples hashed to it."""
    n_sets = signatures.shape[1]
    bits = (_hash_with_position(signatures) % np.uint64(n_bits)).astype(
        np.int64
    ) + n_bits * np.arange(n_sets)
    parities = np.bincount(bits.ravel(), minlength=n_sets * n_bits).astype(np.uint8) & 1
    return np.packbits(parities).view(np.int64).reshape(n_sets, n_bits // 64)


def estimated_similarity(
    hamming_distances: np.ndarray, n_samples: int, n_bits: int
) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance (XOR popcount) between two odd sketches."""
    parity_bias = np.maximum(1 - 2 * hamming_distances / n_bits, 1 / n_bits)
    return np.maximum(1 + n_bits / (4 * n_samples) * np.log(parity_bias), 0)


def max_differing_bits(
    similarity: float, n_samples: int, n_bits: int, n_stddevs: float
) -> int:
    """Return the expected Hamming distance at the given similarity plus ``n_stddevs`` standard deviations."""
    load = 4 * n_samples * (1 - similarity) / n_bits
    sampling_var = math.exp(-2 * load) * 4 * n_samples * similarity * (1 - similarity)
    collision_var = n_bits / 4 * (1 - (1 + 2 * load) * math.exp(-2 * load))
    return math.ceil(
        n_bits / 2 * (1 - math.exp(-load))
        + n_stddevs * math.sqrt(sampling_var + collision_var)
    )


def _hash_with_position(signatures: np.ndarray) -> np.ndarray:
    """Hash each MinHash sample together with its permutation index."""
    return splitmix64(
        signatures
        + (np.arange(len(signatures), dtype=np.uint64)[:, None] << np.uint64(32)),
        2,
    )
