"""Exact nearest-neighbour search over sparse non-negative vectors using a block-max index (Ding and Suel, 2011)."""

import numpy as np

from clustermill.kernels.arrays import ranges
from clustermill.llm.frames import run_starts

BLOCK_VECTORS = 64


class BlockMaxIndex:
    """Inverted index that splits posting lists into blocks of consecutive vectors and stores each block's max weight.

    The maxima give an upper bound on the score of any vector in a block. A search visits blocks in descending order
    of that bound and terminates early once no remaining block can enter the top k.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        block_vectors: int = BLOCK_VECTORS,
    ):
        order = np.lexsort((vectors, terms))
        self.vectors = vectors[order]
        self.weights = weights[order]
        terms = terms[order]
        blocks = self.vectors // block_vectors
        self.run_starts = np.flatnonzero(run_starts(terms, blocks))
        self.run_sizes = np.diff(self.run_starts, append=len(terms))
        self.run_terms, self.run_blocks = (
            terms[self.run_starts],
            blocks[self.run_starts],
        )
        self.run_maxima = np.maximum.reduceat(self.weights, self.run_starts)
        self.block_vectors = block_vectors

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors by positive dot product, breaking ties by lowest id."""
        first_runs = np.searchsorted(self.run_terms, terms)
        n_runs = np.searchsorted(self.run_terms, terms, side="right") - first_runs
        runs = ranges(first_runs, n_runs)
        query_weights = np.repeat(weights, n_runs)
        upper_bounds = np.bincount(
            self.run_blocks[runs], query_weights * self.run_maxima[runs]
        )
        block_order = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        block_ranks = np.empty(len(upper_bounds), np.int64)
        block_ranks[block_order] = np.arange(len(block_order))
        block_ranks = block_ranks[self.run_blocks[runs]]

        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        start = 0
        while start < (
            n_eligible := np.count_nonzero(
                upper_bounds[block_order] >= (scores[-1] if len(ids) == k else 0)
            )
        ):
            stop = min(4 * start + 2, n_eligible)
            in_batch = (block_ranks >= start) & (block_ranks < stop)
            products = self._products(
                runs[in_batch], query_weights[in_batch], block_ranks[in_batch] - start
            )
            nonzero_slots = np.flatnonzero(products)
            rank_in_batch, offset_in_block = np.divmod(
                nonzero_slots, self.block_vectors
            )
            ids = np.append(
                ids,
                block_order[start + rank_in_batch] * self.block_vectors
                + offset_in_block,
            )
            scores = np.append(scores, products[nonzero_slots])
            top_k = np.lexsort((ids, -scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            start = stop
        return ids, scores

    def _products(
        self, runs: np.ndarray, query_weights: np.ndarray, block_ranks: np.ndarray
    ) -> np.ndarray:
        """Compute the query's dot product with every vector in the selected blocks, ordered by block rank."""
        sizes = self.run_sizes[runs]
        postings = ranges(self.run_starts[runs], sizes)
        slots = (
            np.repeat(block_ranks * self.block_vectors, sizes)
            + self.vectors[postings] % self.block_vectors
        )
        return np.bincount(
            slots, np.repeat(query_weights, sizes) * self.weights[postings]
        )
