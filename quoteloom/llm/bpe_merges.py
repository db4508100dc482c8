"""Vectorised byte-pair merging using contiguous rank arrays.

Each word is an array of tokens with a parallel array of merge ranks for adjacent pairs. Each step
finds the lowest rank, merges that pair and updates the ranks on either side. Words with the same
token count are processed together as one matrix.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

from quoteloom.llm.batches import concat_ranges

# Scanning is quadratic in word length, so longer words use a heap of ranks.
SHORT_WORD_THRESHOLD = 96

_NO_RANK = np.iinfo(np.uint32).max
_BOUNDARY_ID = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules in rank order, each given as ``(left_id, right_id, merged_id)``."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        left, right, self.results = np.array(merges, np.int64).reshape(-1, 3).T
        self.pairs = pd.Index(left << 32 | right)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        return (
            self.pairs.get_indexer(keys.ravel()).astype(np.uint32).reshape(keys.shape)
        )

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to words delimited by ``offsets``. Return all tokens and per-word counts."""
        tokens = symbols.astype(np.int32)
        counts = np.diff(offsets)
        by_length = np.argsort(
            np.minimum(counts, SHORT_WORD_THRESHOLD + 1).astype(np.uint8), kind="stable"
        )
        bucket_offsets = np.searchsorted(
            counts[by_length], range(1, SHORT_WORD_THRESHOLD + 2)
        )
        *short_words, long_words = np.split(by_length, bucket_offsets)
        for word in long_words:
            merged = self._merge_long(tokens[offsets[word] : offsets[word + 1]])
            counts[word] = len(merged)
            tokens[offsets[word] : offsets[word] + len(merged)] = merged

        words = np.empty(0, np.int64)
        parts = np.empty(0, np.int32)
        ranks = np.empty(0, np.uint32)
        for size in range(SHORT_WORD_THRESHOLD, 0, -1):
            if not len(words) and not len(short_words[size]):
                continue
            # Batch words of this length with those merged down to it. Sentinels never merge.
            padded = np.full((len(short_words[size]), size + 2), _BOUNDARY_ID, np.int32)
            padded[:, 1:-1] = tokens[offsets[short_words[size], None] + np.arange(size)]
            words = np.append(words, short_words[size])
            parts = np.append(parts, padded).reshape(-1, size + 2)
            ranks = np.append(
                ranks, self._ranks(padded[:, :-1], padded[:, 1:])
            ).reshape(-1, size + 1)

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            done = min_ranks == _NO_RANK
            counts[words[done]] = size
            tokens[offsets[words[done], None] + np.arange(size)] = parts[done, 1:-1]

            keep_mask = ~done[:, None] & (np.arange(size + 2) != merge_pos[:, None])
            parts = parts[keep_mask]
            ranks = ranks[keep_mask[:, :-1]]
            words, merge_pos, rows = (
                words[~done],
                merge_pos[~done],
                np.arange(len(merge_pos) - done.sum()),
            )
            part_idx = rows * (size + 1) + merge_pos
            rank_idx = rows * size + merge_pos
            parts[part_idx] = merged = self.results[min_ranks[~done]]
            ranks[rank_idx - 1] = self._ranks(parts[part_idx - 1], merged)
            ranks[rank_idx] = self._ranks(merged, parts[part_idx + 1])
        return tokens[concat_ranges(offsets[:-1], counts)], counts

    def _merge_long(self, symbols: np.ndarray) -> list[int]:
        parts = [*symbols.tolist(), _BOUNDARY_ID]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(parts) + 1))
        ranks = self._ranks(symbols, np.array(parts[1:])).tolist() + [_NO_RANK]
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_RANK]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            parts[pos], parts[right], ranks[right] = (
                int(self.results[rank]),
                _BOUNDARY_ID,
                _NO_RANK,
            )
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos) if pos else (pos,):
                key = parts[left] << 32 | parts[next_pos[left]]
                ranks[left] = self.pairs.get_loc(key) if key in self.pairs else _NO_RANK
                if ranks[left] != _NO_RANK:
                    heapq.heappush(heap, (ranks[left], left))
        return [part for part in parts if part != _BOUNDARY_ID]
