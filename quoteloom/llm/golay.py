"""Fuzzy hashing with the binary Golay code.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of the 4,096
codewords. A word's *nearby* codewords are those it decodes to after at most one bit flip: its
nearest codeword, plus five more if it is at distance exactly 3 from that one. Words within distance
2 of each other always share a nearby codeword, the one their midpoint decodes to.
"""

from itertools import combinations

import numpy as np

WORD_BITS, INDEX_BITS, MOST_NEARBY = 23, 12, 6
_CHECK_BITS = WORD_BITS - INDEX_BITS

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


class GolayDecoder:
    """Syndrome decoder that finds nearby codewords using precomputed lookup tables."""

    def __init__(self):
        bits = [1 << bit for bit in range(WORD_BITS)]
        patterns = np.array(
            [
                sum(subset)
                for weight in range(4)
                for subset in combinations(bits, weight)
            ]
        )
        errors = patterns[np.argsort(_compute_syndromes(patterns))]
        # Per syndrome, the XOR masks that map a word to the codeword of each one-bit neighbour.
        corrections = errors[_compute_syndromes(errors[:, None] ^ bits)] ^ bits
        self._corrections = np.zeros((len(errors), MOST_NEARBY), np.int64)
        self._flips = np.zeros_like(self._corrections)
        for syndrome, error in enumerate(errors.tolist()):
            flip_masks = {error: 0}
            for bit, correction in zip(bits, corrections[syndrome].tolist()):
                flip_masks[correction] = flip_masks.get(correction, 0) | bit
            self._corrections[syndrome, : len(flip_masks)] = list(flip_masks)
            self._flips[syndrome, : len(flip_masks)] = list(flip_masks.values())

    def nearby(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a row of codeword indices (nearest first) and a row of bit masks for each word.

        Flipping any single bit in a mask makes the word decode to the corresponding codeword.
        Unused entries have a zero mask.
        """
        syndromes = _compute_syndromes(words)
        codewords = words[:, None] ^ self._corrections[syndromes]
        return codewords >> _CHECK_BITS, self._flips[syndromes]
