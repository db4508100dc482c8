"""Winnowing (Schleimer et al.): fingerprint every window of a text using few distinct keys.

A window's *anchor* is the minimum hash of its k-grams, so identical windows have the same anchor
regardless of position. Adjacent windows usually share an anchor and are grouped into a *segment*.
If an anchor occurs only once in a corpus, none of its windows has a duplicate.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

# Any odd number works as the base of a polynomial hash modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOW_BATCH_SIZE = 1 << 16


class Winnower:
    """Segments sequences using windows of ``window`` symbols and k-grams of ``gram_size``."""

    def __init__(self, window: int, gram_size: int):
        if not 0 < gram_size <= window:
            raise ValueError(
                "a window must hold at least one gram of at least one symbol"
            )
        self.window, self.gram = window, gram_size

    @cached_property
    def _powers(self) -> list[np.ndarray]:
        count = _WINDOW_BATCH_SIZE + self.window
        bases = _HASH_BASE, pow(_HASH_BASE, -1, 1 << 64)
        powers, inverse_powers = (
            np.cumprod(np.full(count, base, np.uint64)) for base in bases
        )
        return [powers * np.uint64(_HASH_BASE), inverse_powers]

    def _gram_hashes(self, symbols: np.ndarray) -> np.ndarray:
        powers, inverse_powers = self._powers
        sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * powers[: len(symbols)], out=sums[1:])
        return (sums[self.gram :] - sums[: -self.gram]) * inverse_powers[
            : len(sums) - self.gram
        ]

    def _least_grams(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each window's minimum k-gram hash, taking the leftmost on ties."""
        position_mask = np.uint64(
            (1 << (_WINDOW_BATCH_SIZE + self.window).bit_length()) - 1
        )
        minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        grams_per_window = self.window - self.gram + 1
        while step := min(span, grams_per_window - span):
            minima = np.minimum(minima[:-step], minima[step:])
            span += step
        return minima & position_mask

    def segments(self, symbols: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(anchor, start, stop, occurrences)`` for each segment.

        ``symbols`` must be unsigned. Every window belongs to exactly one segment, and each segment
        is shorter than three windows. ``occurrences`` counts the anchor's occurrences in the
        segment and exceeds one only in periodic text.
        """
        overlap = self.window - 1
        for offset in range(0, len(symbols) - overlap, _WINDOW_BATCH_SIZE):
            hashes = self._gram_hashes(
                symbols[offset : offset + _WINDOW_BATCH_SIZE + overlap]
            )
            positions = self._least_grams(hashes)
            run_offsets = np.concatenate(
                ([True], positions[1:] != positions[:-1], [True])
            ).nonzero()[0]
            anchors = hashes[positions[run_offsets[:-1]]].view(np.int64)
            buckets = run_offsets[:-1] // self.window
            is_boundary = (anchors[1:] != anchors[:-1]) | (buckets[1:] != buckets[:-1])
            splits = np.concatenate(([True], is_boundary, [True])).nonzero()[0]
            bounds = run_offsets[splits] + offset
            columns = (
                anchors[splits[:-1]],
                bounds[:-1],
                bounds[1:] + overlap,
                splits[1:] - splits[:-1],
            )
            yield from zip(*(column.tolist() for column in columns))
