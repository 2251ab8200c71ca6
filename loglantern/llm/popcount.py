"""Positional population counts by carry-save addition (Klarqvist, Muła and Lemire, 2021)."""

import numpy as np

WORD_BITS = 32

_BIT_POSITIONS = np.arange(WORD_BITS, dtype=np.uint32)


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """Count how many 32-bit `words` have each bit set, least significant bit first.

    A carry-save adder reduces three words to a sum of the same weight and a carry of twice the
    weight, for all 32 positions at once. This leaves at most two words per weight, and only those
    need to be unpacked into bits.
    """
    counts = np.zeros(WORD_BITS, np.int64)
    weight = 1
    while len(words):
        carries = [words[:0]]
        while n_triples := len(words) // 3:
            a, b, c = words[: 3 * n_triples].reshape(3, n_triples)
            a_xor_b = a ^ b
            carries.append((a & b) | (a_xor_b & c))
            words = np.concatenate([a_xor_b ^ c, words[3 * n_triples :]])
        counts += weight * (words[:, None] >> _BIT_POSITIONS & 1).sum(
            axis=0, dtype=np.int64
        )
        words = np.concatenate(carries)
        weight = 2 * weight
    return counts
