"""Fuzzy hashing of 23-bit words with the binary Golay code.

The code is perfect: every word is within Hamming distance 3 of exactly one of its 4,096 codewords. A word and its 23
neighbours decode to at most six codewords, so six lookup keys find every word at Hamming distance 1.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_MAX_NEARBY_CODEWORDS = 6


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, WORD_BITS)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to XOR masks for the nearest codeword, then the neighbours' codewords, padded with -1."""
    bit_masks = 1 << np.arange(WORD_BITS)
    error_patterns = np.array(
        [
            sum(bits)
            for weight in range(4)
            for bits in combinations(bit_masks.tolist(), weight)
        ]
    )
    coset_leaders = error_patterns[np.argsort(_compute_syndromes(error_patterns))]
    by_neighbour = (
        bit_masks
        ^ coset_leaders[
            np.arange(len(coset_leaders))[:, None] ^ _compute_syndromes(bit_masks)
        ]
    )
    table = np.full((len(coset_leaders), _MAX_NEARBY_CODEWORDS), -1, np.int32)
    for row, nearest_mask, neighbour_masks in zip(
        table, coset_leaders.tolist(), by_neighbour.tolist()
    ):
        corrections = list(dict.fromkeys([nearest_mask, *neighbour_masks]))
        row[: len(corrections)] = corrections
    return table


_CORRECTIONS = _build_correction_table()


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return the index of each word's nearest codeword, then those its neighbours decode to, padded with -1."""
    corrections = _CORRECTIONS[_compute_syndromes(words)]
    return np.where(corrections < 0, -1, (words[:, None] ^ corrections) >> _CHECK_BITS)
