"""Exact top-k inner product search over sparse vectors, using a block-max inverted index."""

from collections.abc import Sequence

import numpy as np

from shirestats.llm.batches import concat_ranges, find_run_starts

# Sorted term ids and their positive weights.
SparseVector = tuple[np.ndarray, np.ndarray]

BLOCK_SIZE = 32
# Round scores to this many decimals so that ties do not depend on summation order.
_DECIMALS = 12


class BlockMaxIndex:
    """Inverted index with posting lists split into blocks, each storing its maximum weight.

    A block covers consecutive vectors, and its maximum weights give an upper bound on their
    scores. A search scores blocks in descending order of upper bound and stops at the first that
    cannot reach the current k-th score. Ordering similar vectors together tightens the bounds.
    """

    def __init__(self, vectors: Sequence[SparseVector], n_terms: int) -> None:
        terms = np.concatenate([np.zeros(0, int), *(terms for terms, _ in vectors)])
        weights = np.concatenate([np.zeros(0), *(weights for _, weights in vectors)])
        lengths = np.array([len(terms) for terms, _ in vectors], dtype=int)
        order = np.argsort(terms, kind="stable")
        self._entries = np.repeat(np.arange(len(vectors)), lengths)[order]
        self._weights = weights[order]
        self._n_blocks = len(vectors) // BLOCK_SIZE + 1

        starts = find_run_starts(
            terms[order] * self._n_blocks + self._entries // BLOCK_SIZE
        )
        self._list_offsets = np.append(starts, len(order))
        self._list_block = self._entries[starts] // BLOCK_SIZE
        self._list_max = np.maximum.reduceat(self._weights, starts)
        self._term_offsets = np.searchsorted(
            terms[order][starts], np.arange(n_terms + 1)
        )

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` vectors that share a term with the query.

        Results are sorted by descending score, with ties broken by the lower index.
        """
        list_ids, query_weights = _expand_offsets(self._term_offsets, *query)
        blocks = self._list_block[list_ids]
        upper_bounds = np.bincount(
            blocks, query_weights * self._list_max[list_ids], self._n_blocks
        )
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        vector_ids = np.zeros(0, int)
        scores = np.zeros(0)
        batch_size = 4
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = batch_size * 4
            slot = np.full(self._n_blocks, -1)
            slot[batch] = np.arange(len(batch))
            in_batch = slot[blocks] >= 0
            postings, weights = _expand_offsets(
                self._list_offsets, list_ids[in_batch], query_weights[in_batch]
            )
            block, offset = np.divmod(self._entries[postings], BLOCK_SIZE)
            sums = np.bincount(
                slot[block] * BLOCK_SIZE + offset, weights * self._weights[postings]
            )
            hits = np.flatnonzero(sums)

            vector_ids = np.append(
                vector_ids, batch[hits // BLOCK_SIZE] * BLOCK_SIZE + hits % BLOCK_SIZE
            )
            scores = np.append(scores, sums[hits].round(_DECIMALS))
            top_k = np.lexsort((vector_ids, -scores))[:k]
            vector_ids = vector_ids[top_k]
            scores = scores[top_k]
            if len(top_k) == k:
                pending = pending[
                    upper_bounds[pending] >= scores[-1] - 10.0**-_DECIMALS
                ]
        return vector_ids, scores


def _expand_offsets(
    offsets: np.ndarray, ids: np.ndarray, weights: np.ndarray
) -> SparseVector:
    """Expand each id to its index range in ``offsets``, repeating its weight for every index."""
    lengths = offsets[ids + 1] - offsets[ids]
    return concat_ranges(offsets[ids], lengths), np.repeat(weights, lengths)
