"""Exact nearest-neighbour search over sparse non-negative vectors with a block-max inverted index.

Examples are split into blocks, and each term's posting list stores its maximum weight per block
(Ding and Suel, 2011). Summed over a query's terms, these give an upper bound on the block's scores.
Blocks are scored in descending order of bound until none can reach the current k-th best score.
"""

import numpy as np

from topicyard.llm.batches import expand_ranges, run_starts

# Round scores so that floating-point summation order does not affect tie-breaking.
_ROUNDING_DIGITS = 12


class BlockMaxIndex:
    """An index of (example, term, weight) postings. Similar examples should have nearby ids."""

    def __init__(
        self,
        example_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_size: int = 64,
    ) -> None:
        order = np.lexsort((example_ids, terms))
        terms = terms[order].astype(np.int64)
        blocks = example_ids[order] // block_size
        self._block_size = block_size
        self._slots = (example_ids[order] % block_size).astype(np.int32)
        self._weights = weights[order]

        # Each entry covers the postings of one (term, block) pair.
        self._firsts = run_starts(terms << 32 | blocks)
        self._sizes = np.diff(self._firsts, append=len(order))
        self._blocks = blocks[self._firsts]
        self._maxima = np.maximum.reduceat(self._weights, self._firsts)
        self._term_entries = np.searchsorted(
            terms[self._firsts], np.arange(n_terms + 1)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of up to ``k`` examples with the highest positive dot products.

        Results are sorted by descending score, with ties broken by ascending id.
        """
        n_entries = self._term_entries[terms + 1] - self._term_entries[terms]
        entries = expand_ranges(self._term_entries[terms], n_entries)
        weights = np.repeat(weights, n_entries)
        blocks = self._blocks[entries]
        bounds = np.bincount(blocks, weights * self._maxima[entries]).round(
            _ROUNDING_DIGITS
        )
        pending = np.argsort(-bounds)[: np.count_nonzero(bounds)]

        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 4
        while len(pending):
            new_ids, new_scores = self._open(
                pending[:batch_size], len(bounds), entries, weights
            )
            ids = np.append(ids, new_ids)
            scores = np.append(scores, new_scores)
            top_k = np.lexsort((ids, -scores))[:k]
            ids = ids[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            if len(ids) == k:
                pending = pending[bounds[pending] >= scores[-1]]
            batch_size *= 4
        return ids, scores

    def _open(
        self,
        blocks: np.ndarray,
        n_blocks: int,
        entries: np.ndarray,
        weights: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the examples in ``blocks`` that match a query term."""
        positions = np.full(n_blocks, -1)
        positions[blocks] = np.arange(len(blocks))
        positions = positions[self._blocks[entries]]
        entries, weights, positions = (
            a[positions >= 0] for a in (entries, weights, positions)
        )
        sizes = self._sizes[entries]
        postings = expand_ranges(self._firsts[entries], sizes)
        scores = np.bincount(
            np.repeat(positions * self._block_size, sizes) + self._slots[postings],
            np.repeat(weights, sizes) * self._weights[postings],
        )
        matches = np.flatnonzero(scores)
        position, slot = np.divmod(matches, self._block_size)
        return blocks[position] * self._block_size + slot, scores[matches].round(
            _ROUNDING_DIGITS
        )
