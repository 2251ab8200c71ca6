"""Benchmark contamination detection using size-partitioned MinHash containment search.

A short item inside a long document has a Jaccard similarity near zero, so plain MinHash misses it.
As in LSH Ensemble (Zhu et al., 2016), sets are therefore partitioned by size, and the containment
threshold is converted to a Jaccard threshold for each partition. Items are bucketed into size
classes of up to 1, 2, 4, ... shingles. For each class, a document is split into overlapping windows
of twice that size, so that a quoted item fits in one window and makes up a known fraction of it.
Candidates are then verified against the whole document.

The documents are scanned once, regardless of the number of items. A bounded-size Bloom filter
prunes their band hashes and shingles before the join, keeping only those that may match an item.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_or,
    col,
    explode,
    expr,
    monotonically_increasing_id,
)

from loglantern.llm.tasks import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    Rows,
    select_keyed_texts,
    map_rows,
    pack_join_key,
    save,
    to_utf8_bytes,
    select_keyed_rows,
)
from loglantern.llm.words import distinct, tokenize_normalized, hash_shingles

# Shingle width -> item size class -> number of LSH bands.
SizeClasses = Mapping[int, Mapping[int, int]]

_SHINGLE_HASH_BATCH_SIZE = 4096
# Each offset selects 6 bits of a hash, which pick the bit to set in its Bloom filter word. The
# highest bits are skipped because they barely vary between MinHash values.
_BIT_OFFSETS = (24, 30, 36, 42)


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings for containment search.

    A document matches an item if it contains at least `percent` percent of the item's distinct
    `width`-word shingles. `miss_rate` is the false negative rate for the smallest item of a size
    class at exactly that threshold. It drops sharply for larger items and higher containment.
    """

    width: int = 5
    percent: int = 80
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100 or not 0 < self.miss_rate < 1:
            raise ValueError("width, percent or miss_rate is out of range")

    def bands(self, min_item_size: int, window_size: int) -> int:
        """Return a size class's band count. One hash per band is cheapest at such low similarity."""
        overlap = min_item_size * self.percent / 100
        similarity = overlap / (window_size + min_item_size - overlap)
        return math.ceil(math.log(self.miss_rate) / math.log1p(-similarity))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
    index_bytes: int = 2**26,
) -> DataFrame:
    """Return `doc_id`, `item_id`, `n_shingles` and `n_shared` for each document-item match.

    `items` has `item_id` and `text`. Case and ASCII punctuation are ignored. An item shorter than
    one shingle matches wherever its words appear consecutively, and texts that are null or have no
    words match nothing. Items are deduplicated, documents are not, and null ids are passed through.
    Other columns are ignored; if either table is empty, so is the result.

    Only a Bloom filter of at most `index_bytes` is broadcast. An undersized filter increases the
    shuffle volume but does not change the result.
    """
    return _find_matches(docs, items, config, index_bytes).drop(*DOCUMENT_KEY[1:])


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
    index_bytes: int = 2**26,
) -> DataFrame:
    """Return the rows of `docs`, with all columns, that have no match in `find_contamination`."""
    matches = _find_matches(docs, items, config, index_bytes)
    contaminated = save(matches.select(*DOCUMENT_KEY).distinct(), "contaminated")
    keyed_docs = pack_join_key(select_keyed_rows(docs), DOCUMENT_KEY, "row")
    return keyed_docs.join(
        pack_join_key(contaminated, DOCUMENT_KEY), "key", "anti"
    ).select("row.*")


def _find_matches(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig, index_bytes: int
) -> DataFrame:
    item_sets = _build_item_shingle_sets(items, config)
    # Safe to collect: each size class spans a factor of two, so there are a few dozen at most.
    min_sizes = (
        item_sets.groupBy("width", "size").agg(F.min(F.size("elements"))).collect()
    )
    classes: dict[int, dict[int, int]] = {}
    for width, size, min_size in sorted(min_sizes):
        classes.setdefault(width, {})[size] = config.bands(min_size, 2 * size)
    signature_fn = partial(_compute_item_signatures, classes=classes)
    signatures = map_rows(
        item_sets.drop("item_id"), signature_fn, "item bigint, bands array<bigint>"
    )
    bands = save(signatures.select("item", explode("bands").alias("value")), "bands")
    item_hashes = bands.select("value").union(item_sets.select(explode("elements")))
    bloom_filter_bc = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_hashes, index_bytes)
    )

    probe_fn = partial(_probe_documents, sieve=bloom_filter_bc, classes=classes)
    schema = f"{DOCUMENT_KEY_SCHEMA}, probes array<bigint>, held array<bigint>"
    hits = map_rows(select_keyed_texts(docs), probe_fn, schema)
    hits = save(hits.withColumn("row", monotonically_increasing_id()), "hits")
    probes = hits.select("row", explode("probes").alias("value"))
    candidates = probes.join(bands, "value").select("row", "item").distinct()
    overlaps = (
        candidates.join(hits, "row")
        .join(item_sets, "item")
        .select(
            *DOCUMENT_KEY,
            "item_id",
            F.size("elements").cast("bigint").alias("n_shingles"),
            F.size(array_intersect("held", "elements"))
            .cast("bigint")
            .alias("n_shared"),
        )
    )
    return overlaps.filter(col("n_shared") * 100 >= col("n_shingles") * config.percent)


def _build_item_shingle_sets(items: DataFrame, config: ContainmentConfig) -> DataFrame:
    """Return each distinct item with a surrogate key, shingles, shingle `width` and `size` class."""

    def shingle_items(rows: Rows) -> Rows:
        for item_id, text in rows:
            if words := tokenize_normalized(text):
                shingles = distinct(hash_shingles(words, config.width)).view(np.int64)
                size = 1 << (len(shingles) - 1).bit_length()
                yield item_id, min(len(words), config.width), size, shingles

    texts = items.select(
        col("item_id").cast("bigint"), to_utf8_bytes().alias("text")
    ).distinct()
    item_sets = map_rows(
        texts,
        shingle_items,
        "item_id bigint, width int, size int, elements array<bigint>",
    )
    return save(item_sets.withColumn("item", monotonically_increasing_id()), "items")


def _compute_item_signatures(rows: Rows, classes: SizeClasses) -> Rows:
    for width, size, shingles, item_key in rows:
        multipliers = _generate_hash_multipliers(classes[width][size])
        yield item_key, _compute_block_minhashes(
            np.array(shingles, np.int64), size, multipliers
        )[0]


def _build_bloom_filter(hashes: DataFrame, max_bytes: int) -> np.ndarray:
    """Build a Bloom filter with about one 64-bit word per `value`, capped at `max_bytes`."""
    n_words = 1 << min(
        hashes.count().bit_length(), max(1, max_bytes // 8).bit_length() - 1
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(value, {offset}) & 63))"
        for offset in _BIT_OFFSETS
    )
    word_index = col("value").bitwiseAND(n_words - 1).alias("place")
    word_masks = (
        hashes.groupBy(word_index).agg(bit_or(expr(mask_sql)).alias("bits")).toArrow()
    )
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[word_masks["place"].to_numpy()] = word_masks["bits"].to_numpy()
    return bloom_filter


def _apply_bloom_filter(hashes: np.ndarray, sieve: np.ndarray) -> np.ndarray:
    """Return the hashes that may be in the Bloom filter `sieve`. Most fail the first bit test."""
    for offset in _BIT_OFFSETS:
        if len(hashes):
            hashes = hashes[
                sieve[hashes & (len(sieve) - 1)] >> (hashes >> offset & 63) & 1 == 1
            ]
    return hashes


def _probe_documents(rows: Rows, sieve: Broadcast, classes: SizeClasses) -> Rows:
    """Yield each document's band hashes and shingles that pass the Bloom filter, if any band does."""
    band_counts = [
        count for bands_by_size in classes.values() for count in bands_by_size.values()
    ]
    multipliers = _generate_hash_multipliers(max(band_counts, default=0))
    for *key, text in rows:
        words = tokenize_normalized(text)
        probes = []
        candidate_shingles = []
        for width, bands_by_size in classes.items():
            shingles = hash_shingles(words, width).view(np.int64)
            # Band hashes are derived from shingles, so no band can match unless a shingle does.
            if len(hits := _apply_bloom_filter(shingles, sieve.value)):
                candidate_shingles.append(hits)
                probes += [
                    _apply_bloom_filter(v, sieve.value)
                    for v in _hash_window_bands(shingles, bands_by_size, multipliers)
                ]
        if any(map(len, probes)):
            yield *key, distinct(np.concatenate(probes)), distinct(
                np.concatenate(candidate_shingles)
            )


def _hash_window_bands(
    shingles: np.ndarray, bands_by_size: Mapping[int, int], multipliers: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the band hashes of a document's windows for each size class, in ascending order."""
    block_size = min(bands_by_size)
    minhashes = _compute_block_minhashes(shingles, block_size, multipliers)
    for size, n_bands in bands_by_size.items():
        if size > block_size:
            minhashes = np.minimum.reduceat(
                minhashes, np.arange(0, len(minhashes), size // block_size)
            )
            block_size = size
        windows = (
            np.minimum(minhashes[:-1], minhashes[1:])
            if len(minhashes) > 1
            else minhashes
        )
        yield windows[:, :n_bands].ravel()


def _compute_block_minhashes(
    shingles: np.ndarray, block_size: int, multipliers: np.ndarray
) -> np.ndarray:
    """Return the MinHash signature of each block of `block_size` consecutive shingles."""
    shingles = np.concatenate(
        [shingles, np.repeat(shingles[-1:], -len(shingles) % block_size)]
    )
    blocks = shingles.view(np.int64).reshape(-1, block_size, 1)
    batch_size = max(1, _SHINGLE_HASH_BATCH_SIZE // block_size)
    signatures = [
        (blocks[i : i + batch_size] * multipliers).min(axis=1)
        for i in range(0, len(blocks), batch_size)
    ]
    return np.concatenate(signatures)


def _generate_hash_multipliers(count: int) -> np.ndarray:
    """Return odd multipliers that each permute 64-bit hashes; a larger `count` keeps the prefix."""
    return np.random.PCG64(0).random_raw(count).view(np.int64) | 1
