"""The binary Golay code of length 23 as a fuzzy hash.

Every 23-bit word lies within three bits of exactly one of its 4096
codewords, so "nearest codeword" is a hash of 12 bits that most small changes
leave alone.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np

LENGTH = 23
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
GENERATOR = 0b101011100011
#: A word's upper and lower part, looked up one by one: a remainder is linear.
LOW_BITS = 12


def _remainder(word: int) -> int:
    for shift in range(LENGTH - 12, -1, -1):
        if word >> (shift + 11) & 1:
            word ^= GENERATOR << shift
    return word


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The error that each remainder stands for, and the remainders of a word's lower and upper part."""
    errors = np.zeros(1 << 11, np.uint32)
    for weight in (1, 2, 3):
        for bits in combinations(range(LENGTH), weight):
            error = sum(1 << b for b in bits)
            errors[_remainder(error)] = error
    low = np.array([_remainder(word) for word in range(1 << LOW_BITS)], np.uint16)
    high = np.array([_remainder(word << LOW_BITS) for word in range(1 << LENGTH - LOW_BITS)], np.uint16)
    return errors, low, high


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """Index of the codeword nearest to each 23-bit word."""
    errors, low, high = _tables()
    remainders = low[words & (1 << LOW_BITS) - 1] ^ high[words >> LOW_BITS]
    return (words ^ errors[remainders]) >> 11
