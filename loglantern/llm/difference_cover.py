"""Suffix array construction with the DC3 algorithm (Kärkkäinen, Sanders, Burkhardt, 2006)."""

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start offsets of the positive integers `symbols`, in lexicographic order."""
    size = len(symbols)
    if size < 3:
        return np.array(
            sorted(range(size), key=lambda start: symbols[start:].tolist()), np.int64
        )
    padded = np.concatenate([symbols, np.zeros(4, np.int64)])
    base = max(int(symbols.max()), size) + 2
    pairs = padded[:-1] * base + padded[1:]
    if base**3 >= 2**63:
        pairs = np.unique(pairs, return_inverse=True)[1]

    # Sample the difference cover {1, 2} modulo 3. If the last mod-1 triple has no padding, add an
    # empty suffix as a sentinel between the two halves.
    sample = np.concatenate(
        [np.arange(1, size + (size % 3 == 1), 3), np.arange(2, size, 3)]
    )
    sample = sample[_sort_sample_suffixes(pairs[sample] * base + padded[sample + 2])]
    rank = np.zeros(size + 4, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    sample = sample[sample < size]

    # Any two suffixes can be compared by one or two symbols plus the rank of a sample suffix.
    one_symbol_keys = padded[:size] * base + rank[1 : size + 1]
    two_symbol_keys = pairs[:size] * base + rank[2 : size + 2]
    non_sample = np.argsort(one_symbol_keys[::3]) * 3
    is_mod1 = sample % 3 == 1
    merge_positions = (
        np.arange(len(non_sample))
        + one_symbol_keys[sample[is_mod1]].searchsorted(one_symbol_keys[non_sample])
        + two_symbol_keys[sample[~is_mod1]].searchsorted(two_symbol_keys[non_sample])
    )
    merged = np.full(size, -1, np.int64)
    merged[merge_positions] = non_sample
    merged[merged < 0] = sample
    return merged


def _sort_sample_suffixes(triples: np.ndarray) -> np.ndarray:
    """Sort the sample suffixes by their first triple, recursing on the ranks to break ties."""
    order = np.argsort(triples)
    sorted_triples = triples[order]
    differs_from_prev = sorted_triples[1:] != sorted_triples[:-1]
    if differs_from_prev.all():
        return order
    ranks = np.ones(len(triples), np.int64)
    ranks[order[1:]] += np.cumsum(differs_from_prev)
    return build_suffix_array(ranks)
