"""Exact top-k search by dot product in a block-max inverted index (Ding and Suel)."""

import numpy as np

from quoteloom.llm.batches import lengths_to_offsets, concat_ranges


class BlockMaxIndex:
    """An inverted index of sparse vectors with positive weights, built from parallel arrays.

    Examples are grouped into blocks, and the index stores each term's maximum weight per block.
    This gives an upper bound on a block's scores without reading its postings.
    """

    def __init__(
        self,
        example_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        term_count: int,
        block_size: int = 64,
    ):
        order = np.lexsort((example_ids, terms))
        self.examples = example_ids[order].astype(np.int32)
        self.weights = weights[order]
        terms = terms[order]
        blocks = self.examples // block_size
        starts = np.flatnonzero(
            (np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)) != 0
        )
        self.block = blocks[starts]
        self.greatest = np.maximum.reduceat(self.weights, starts)
        self.postings = np.append(starts, len(order))
        self.entries = lengths_to_offsets(
            np.bincount(terms[starts], minlength=term_count)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` examples with positive scores. Ties are broken
        by the lowest example id.

        Blocks are scanned in descending order of upper bound, in growing batches, until all
        remaining bounds are below the current k-th best score.
        """
        sizes = self.entries[terms + 1] - self.entries[terms]
        entries = concat_ranges(self.entries[terms], sizes)
        query_weights = np.repeat(weights, sizes)
        blocks = self.block[entries]
        upper_bounds = np.bincount(blocks, query_weights * self.greatest[entries])
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = k
        while len(pending):
            block_mask = np.zeros(len(upper_bounds), bool)
            block_mask[pending[:batch_size]] = True
            entry_mask = block_mask[blocks]
            starts = self.postings[entries[entry_mask]]
            sizes = self.postings[entries[entry_mask] + 1] - starts
            postings = concat_ranges(starts, sizes)
            products = (
                np.repeat(query_weights[entry_mask], sizes) * self.weights[postings]
            )
            batch_scores = np.bincount(self.examples[postings], products)
            candidates = np.flatnonzero(batch_scores > 0)
            top_ids = np.append(top_ids, candidates)
            scores = np.append(scores, batch_scores[candidates])
            top = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top]
            scores = scores[top]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(top_ids) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return top_ids, scores
