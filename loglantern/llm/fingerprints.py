"""Order MinHash fingerprints (Marçais, DeBlasio, Pandey and Kingsford, 2019), as Spark expressions.

Plain MinHash treats a text as a set, so it ignores repetition and reordering. In Order MinHash:

1. each k-mer is tagged with its occurrence number, so repeated k-mers hash differently;
2. each hash function selects the few tagged k-mers with the smallest hashes;
3. the selected k-mers are sorted by text position, and the tuple is hashed into one *slot*.

Two texts match in a slot if they select the same k-mers in the same order, so the fraction of
matching slots decreases as their edit distance grows.

All hash functions are rotations of a single hash: each slot uses the distance from its origin to
the k-mer's hash on a ring of 2**32 values, so one sort serves every slot. All computation is
row-local, so it needs no shuffle and also works on streaming DataFrames.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    array_size,
    call_function,
    coalesce,
    col,
    concat,
    get,
    least,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

# Token patterns. From U+2E80 on, where CJK ideographs begin, each character counts as one word.
WORD_PATTERN = r"[^\s\x{2E80}-\x{10FFFF}]+|\S"
CHARACTER_PATTERN = r"(?s)."

_SLOT_HEX_DIGITS = 8
# Each k-mer is packed into one long: hash in the upper 32 bits, text position in the lower 32.
_POSITION_MASK = 2**32 - 1


@dataclass(frozen=True)
class OrderMinHash:
    """Fingerprint settings: `slots` slots, each built from `picks` k-mers of `k` tokens.

    Increasing `picks` gives token order more weight and lowers the similarity of related texts.
    Fingerprints are only comparable if they were computed with the same settings.
    """

    k: int = 5
    picks: int = 2
    slots: int = 64
    symbols: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if min(self.k, self.picks, self.slots) < 1:
            raise ValueError("k, picks and slots must be positive")


def fingerprint_documents(
    docs: DataFrame, config: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add or replace a `fingerprint` column computed from the full `text` of each row.

    Null text is treated as empty, and all texts without tokens get the same fingerprint. The cost
    is O(n log n) in the text length, while the fingerprint length is fixed. Hash ties go to the
    earlier k-mer. Rows are processed independently, duplicates included, and empty input produces
    empty output.
    """
    return docs.withColumn("fingerprint", compute_fingerprint(col("text"), config))


def compute_fingerprint(text: Column, config: OrderMinHash = OrderMinHash()) -> Column:
    """Return the fingerprint of a text as a string with eight hex digits per slot."""
    spacing = 2**32 // config.slots
    origins = sequence(lit(0), lit((config.slots - 1) * spacing), lit(spacing))

    def hash_slots(kmers: Column, ring: Column) -> Column:
        return transform(
            origins,
            lambda origin: _compute_slot_hash(kmers, ring, origin, config.picks),
        )

    def compute_slots(kmers: Column) -> Column:
        return _bind_once(
            sort_array(_hash_kmer_occurrences(kmers)),
            lambda ring: hash_slots(kmers, ring),
        )

    kmers = _hash_kmers(coalesce(text.cast("string"), lit("")), config)
    return array_join(_bind_once(kmers, compute_slots), "")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching slots, from 0 to 1, or null if either fingerprint is null."""

    def split_slots(fingerprint: Column) -> Column:
        return regexp_extract_all(fingerprint, lit(f".{{{_SLOT_HEX_DIGITS}}}"), 0)

    slot_matches = zip_with(
        split_slots(left), split_slots(right), lambda x, y: x.eqNullSafe(y)
    )
    return _bind_once(
        slot_matches,
        lambda matches: try_divide(
            array_size(array_remove(matches, False)), array_size(matches)
        ),
    )


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than `value` in a non-empty ascending array, using binary search."""

    def advance(count: Column, exponent: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), exponent)
        return when(
            try_element_at(sorted_array, candidate) < value, candidate
        ).otherwise(count)

    exponents = sequence(length(F.bin(size(sorted_array))) - 1, lit(0))
    return aggregate(exponents, lit(0), advance)


def _hash_kmers(text: Column, config: OrderMinHash) -> Column:
    """Hash each k-mer in text order. Both ends are padded, so even an empty text has k-mers."""
    tokens = regexp_extract_all(text, lit(config.symbols), 0)
    padding = array_repeat(lit(0).cast("bigint"), max(1, config.k - 1))
    padded = concat(padding, transform(tokens, lambda token: xxhash64(token)), padding)

    def hash_windows(hashes: Column) -> Column:
        def hash_window(start: Column) -> Column:
            return xxhash64(
                *[get(hashes, start + offset) for offset in range(config.k)]
            )

        return transform(sequence(lit(0), size(hashes) - config.k), hash_window)

    return _bind_once(padded, hash_windows)


def _hash_kmer_occurrences(kmers: Column) -> Column:
    """Return one packed entry per k-mer, hashing the k-mer together with its occurrence number.

    Sorting groups identical k-mers into runs ordered by text position, so the occurrence number
    is the position within the run.
    """

    def rehash_entries(entries: Column) -> Column:
        def rehash_entry(entry: Column, index: Column) -> Column:
            run_key = entry.bitwiseAND(~_POSITION_MASK)
            is_repeat = get(entries, index - 1) >= run_key
            occurrence = when(
                is_repeat, index + 1 - count_below(entries, run_key)
            ).otherwise(1)
            return _pack_entry(
                xxhash64(shiftright(entry, 32), occurrence), _unpack_position(entry)
            )

        return transform(entries, rehash_entry)

    return _bind_once(sort_array(transform(kmers, _pack_entry)), rehash_entries)


def _compute_slot_hash(
    kmers: Column, ring: Column, origin: Column, num_picks: int
) -> Column:
    """Select the `num_picks` k-mers that follow `origin` on the ring and hash them in text order."""

    def select_positions(first_index: Column) -> Column:
        indices = sequence(
            first_index, first_index + least(lit(num_picks), size(ring)) - 1
        )
        return transform(
            indices, lambda index: _unpack_position(get(ring, index % size(ring)))
        )

    start = shiftleft(origin.cast("bigint"), 32)
    sorted_positions = sort_array(
        _bind_once(count_below(ring, start), select_positions)
    )
    selected_kmers = transform(
        sorted_positions, lambda place: get(kmers, place.cast("int"))
    )
    digits = F.hex(
        shiftrightunsigned(xxhash64(selected_kmers), 64 - 4 * _SLOT_HEX_DIGITS)
    )
    return lower(lpad(digits, _SLOT_HEX_DIGITS, "0"))


def _pack_entry(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(~_POSITION_MASK).bitwiseOR(place)


def _unpack_position(entry: Column) -> Column:
    return entry.bitwiseAND(_POSITION_MASK)


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once however often `body` references it."""
    return get(transform(array(value), body), 0)
