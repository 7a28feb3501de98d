"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for the block of text within one task.

Multikey quicksort partitions the suffixes up to a shallow depth. Groups still tied at that depth usually share a much
longer prefix, so each is sorted with a blind trie, which reads a suffix in full only once. Both steps are vectorized
with NumPy across all groups in the block.
"""

import numpy as np

from clustermill.kernels.arrays import offsets, ranges
from clustermill.llm.frames import run_starts
from clustermill.llm.words import sliding_uint64_view

SHALLOW_SORT_BYTES = 20
MAX_TRIE_SUFFIXES = 64

_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])
_COMPARISON_BATCH_SIZE = 2_048


def sort_suffixes(
    text: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by bucket, then by their ``depth``-byte prefix, which must be at least 8 bytes.

    Returns the suffix array and a mask of the entries that differ from the previous entry.
    """
    words = sliding_uint64_view(text, ">")
    keys = buckets.astype(np.uint64) << np.uint64(32) | words[starts] >> np.uint64(32)
    order = np.argsort(keys)
    suffixes = starts[order]
    is_run_start = run_starts(keys[order])
    group_starts, sizes = _multikey_quicksort(words, suffixes, is_run_start, depth)
    if len(group_starts):
        indices = ranges(group_starts, sizes)
        ranks = (
            np.repeat(offsets(sizes)[:-1], sizes)
            + _BlindTries(text, suffixes[indices], sizes, depth).ranks()
        )
        order = np.argsort(ranks, kind="stable")
        suffixes[indices], is_run_start[indices] = suffixes[indices][order], run_starts(
            ranks[order]
        )
    return suffixes, is_run_start


def _multikey_quicksort(
    words: np.ndarray, suffixes: np.ndarray, is_run_start: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Partition groups in place around a pivot's next eight bytes, and return those that still need trie sorting.

    As in the paper, partitioning continues beyond the shallow depth for groups too large for a trie.
    """
    starts = np.flatnonzero(is_run_start)
    sizes = np.diff(starts, append=len(suffixes))
    prefix_lengths = np.full(len(starts), 4)
    deep_starts, deep_sizes = [], []
    while True:
        is_unsorted = (sizes > 1) & (prefix_lengths < depth)
        is_deep = (
            is_unsorted
            & (prefix_lengths >= SHALLOW_SORT_BYTES)
            & (sizes <= MAX_TRIE_SUFFIXES)
        )
        deep_starts.append(starts[is_deep])
        deep_sizes.append(sizes[is_deep])
        active = np.flatnonzero(is_unsorted & ~is_deep)
        if not len(active):
            return np.concatenate(deep_starts), np.concatenate(deep_sizes)

        starts = starts[active]
        sizes = sizes[active]
        prefix_lengths = prefix_lengths[active]
        indices = ranges(starts, sizes)
        group_ids = np.repeat(np.arange(len(sizes)), sizes)
        active_suffixes = suffixes[indices]
        keys = words[
            active_suffixes + np.minimum(prefix_lengths, depth - 8)[group_ids]
        ].astype(np.uint64)
        pivots = keys[offsets(sizes)[:-1] + sizes // 2][group_ids]
        partition_ids = 3 * group_ids + (keys >= pivots) + (keys > pivots)
        suffixes[indices] = active_suffixes[np.argsort(partition_ids, kind="stable")]

        counts = np.bincount(partition_ids)
        non_empty = np.flatnonzero(counts)
        sizes, (parent, side) = counts[non_empty], np.divmod(non_empty, 3)
        starts = indices[offsets(sizes)[:-1]]
        prefix_lengths = prefix_lengths[parent] + 8 * (side == 1)
        is_run_start[starts] = True


class _BlindTries:
    """One binary Patricia trie per group. A node stores only the position of the first bit where its subtrees differ.

    Inserting suffix ``i`` creates node ``i``, whose children are ``links[2 * i]`` and ``links[2 * i + 1]``; ``~i``
    is its leaf. A group's first suffix creates no node, so its left link holds the root.
    """

    def __init__(
        self, text: np.ndarray, suffixes: np.ndarray, sizes: np.ndarray, depth: int
    ):
        self.text, self.suffixes = text, suffixes
        self.prefixes = np.lib.stride_tricks.sliding_window_view(text, depth)
        group_starts = offsets(sizes)[:-1]
        self.roots = np.repeat(2 * group_starts, sizes)
        self.links = np.zeros(2 * len(suffixes), np.int64)
        self.leaves_below = np.ones(2 * len(suffixes), np.int64)
        self.bits = np.zeros(len(suffixes), np.int64)
        self.equal_leaf = np.arange(len(suffixes))
        self.links[2 * group_starts] = ~group_starts
        for i in range(1, sizes.max()):
            group_starts = group_starts[sizes > i]
            sizes = sizes[sizes > i]
            self._insert(group_starts + i)

    def ranks(self) -> np.ndarray:
        """Return each suffix's zero-based dense rank within its group: the number of leaves to the left of its leaf."""
        ranks = np.zeros(len(self.suffixes), np.int64)
        suffix_ids = np.flatnonzero(self.equal_leaf == np.arange(len(ranks)))
        nodes = self.links[self.roots[suffix_ids]]
        while len(suffix_ids := suffix_ids[nodes >= 0]):
            nodes = nodes[nodes >= 0]
            sides = self._bit(suffix_ids, self.bits[nodes])
            ranks[suffix_ids] += sides * self.leaves_below[2 * nodes]
            nodes = self.links[2 * nodes + sides]
        return ranks[self.equal_leaf]

    def _insert(self, suffix_ids: np.ndarray) -> None:
        """Insert at most one suffix per trie: descend to a leaf, compare, and branch at the first differing bit."""
        leaves = ~self.links[self._descend(suffix_ids)]
        bits = self._first_difference(suffix_ids, leaves)
        self.equal_leaf[suffix_ids[bits < 0]] = leaves[bits < 0]
        suffix_ids = suffix_ids[bits >= 0]
        bits = bits[bits >= 0]
        slots = self._descend(suffix_ids, bits)
        leaf_slots = 2 * suffix_ids + self._bit(suffix_ids, bits)
        self.links[leaf_slots], self.links[leaf_slots ^ 1] = (
            ~suffix_ids,
            self.links[slots],
        )
        self.leaves_below[leaf_slots ^ 1] = self.leaves_below[slots]
        self.links[slots], self.bits[suffix_ids] = suffix_ids, bits
        self.leaves_below[slots] += 1

    def _descend(
        self, suffix_ids: np.ndarray, branch_bits: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the link index of the leaf each suffix reaches, or of its insertion point given ``branch_bits``."""
        slots = self.roots[suffix_ids]
        active = np.arange(len(suffix_ids))
        while len(active):
            nodes = self.links[slots[active]]
            should_descend = nodes >= 0
            if branch_bits is not None:
                should_descend &= self.bits[nodes] < branch_bits[active]
                self.leaves_below[slots[active[should_descend]]] += 1
            active = active[should_descend]
            nodes = nodes[should_descend]
            slots[active] = 2 * nodes + self._bit(suffix_ids[active], self.bits[nodes])
        return slots

    def _bit(self, suffix_ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (
            self.text[self.suffixes[suffix_ids] + (bits >> 3)] >> (7 - (bits & 7)) & 1
        )

    def _first_difference(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> np.ndarray:
        """Return the position of the first differing bit for each pair of suffixes, or -1 if their prefixes match."""
        bits = np.empty(len(left_ids), np.int64)
        for start in range(0, len(left_ids), _COMPARISON_BATCH_SIZE):
            batch = slice(start, start + _COMPARISON_BATCH_SIZE)
            left = self.suffixes[left_ids[batch]]
            right = self.suffixes[right_ids[batch]]
            byte_offsets = (self.prefixes[left] != self.prefixes[right]).argmax(axis=1)
            diff_mask = self.text[left + byte_offsets] ^ self.text[right + byte_offsets]
            bits[batch] = np.where(
                diff_mask, 8 * byte_offsets + _LEADING_ZEROS[diff_mask], -1
            )
        return bits
