"""A size-bounded Bloom filter that lets tasks filter rows without a shuffle.

All bits for a key fall in the same 64-bit word, so Spark builds the filter with one `bit_or`
aggregation per word, and a membership test takes a single lookup.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    lit,
    pandas_udf,
    pmod,
    shiftright,
    xxhash64,
)

MAX_FILTER_BYTES = 2**25

_BYTES_PER_KEY = 8
_BITS_SET_PER_KEY = 8


@dataclass(frozen=True)
class BloomFilter:
    """A broadcast Bloom filter. False positives are possible, but false negatives are not."""

    words: Broadcast
    size: int
    seed: int

    def may_hold(self, key: Column) -> Column:
        """Return false only if `key` is definitely absent. Null is treated as a regular key."""
        words = self.words

        @pandas_udf("boolean")
        def all_bits_set(word_indices: pd.Series, masks: pd.Series) -> pd.Series:
            return (masks & words.value[word_indices.to_numpy()]) == masks

        return all_bits_set(*_compute_index_and_mask(key, self.size, self.seed))


def build_bloom_filter(
    df: DataFrame, key: Column, seed: int = 0, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a Bloom filter over the `key` values in `df`.

    The size is capped at `max_bytes`, beyond which the false positive rate rises. Filters with
    different seeds have independent false positives. Empty input produces an empty filter.
    """
    num_words = max(1, min(df.count() * _BYTES_PER_KEY, max_bytes) // 8)
    word_index, mask = _compute_index_and_mask(key, num_words, seed)
    nonzero_words = df.groupBy(word_index.alias("place")).agg(bit_or(mask)).toArrow()
    words = np.zeros(num_words, np.int64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return BloomFilter(df.sparkSession.sparkContext.broadcast(words), num_words, seed)


def _compute_index_and_mask(
    key: Column, num_words: int, seed: int
) -> tuple[Column, Column]:
    index_hash, mask_hash = (xxhash64(lit(seed), lit(salt), key) for salt in range(2))
    one = lit(1).cast("bigint")
    bit_positions = [
        shiftright(mask_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_SET_PER_KEY)
    ]
    masks = [call_function("shiftleft", one, position) for position in bit_positions]
    return pmod(index_hash, lit(num_words)), reduce(
        lambda left, right: left.bitwiseOR(right), masks
    )
