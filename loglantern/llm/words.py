"""Tokenisation and n-gram hashing for UTF-8 text."""

import string
from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

# The Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HALF_WORD_BITS = np.uint64(32)


def tokenize_on_whitespace(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def tokenize_normalized(text: bytes) -> list[bytes]:
    """Apply Unicode lowercasing and split on ASCII whitespace and punctuation."""
    return (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_PUNCTUATION_TO_SPACE)
        .split()
    )


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    mixed = first * _GOLDEN_RATIO_64
    mixed ^= mixed >> _HALF_WORD_BITS
    mixed += second
    return mixed


def hash_shingles(words: Sequence[bytes], width: int) -> np.ndarray:
    """Hash each `width`-word shingle, in order. Shorter non-empty input yields one shingle."""
    hashes = hash_words(words)
    width = min(width, len(hashes))
    num_shingles = len(hashes) - width + 1
    result = hashes[:num_shingles]
    for offset in range(1, width):
        result = combine_hashes(result, hashes[offset : offset + num_shingles])
    return result


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values; several times faster than `np.unique` on hashes."""
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def isin_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a mask of the `values` found in the ascending `sorted_array`, using binary search."""
    if not len(sorted_array):
        return np.zeros(values.shape, bool)
    return sorted_array.take(sorted_array.searchsorted(values), mode="clip") == values
