"""Exact substring deduplication using a sharded suffix array.

A *window* is the first `length` bytes of a suffix. Equal windows are adjacent in suffix order, so
instead of sorting globally, each window only needs to be sorted with its candidate matches:

1. A window's *anchor* is its minimizer, the substring with the smallest hash. Equal windows have
   equal anchors, and consecutive windows usually share one, so each text splits into overlapping
   *segments*.
2. A segment whose anchor is unique in the corpus has no repeated window and is filtered out.
3. The remaining segments are shuffled by anchor. Each shard sorts its suffixes with the
   difference-cover algorithm and compares the prefixes of adjacent suffixes byte by byte.
4. Frequent anchors are salted across several shards. Each of those shards also emits a 128-bit
   digest per distinct window, so that a window occurring only once per shard is still detected.
"""

from functools import partial
from itertools import groupby

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    lit,
    pmod,
    posexplode,
    size,
    substring,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_128_digest

from loglantern.llm.difference_cover import build_suffix_array
from loglantern.llm.suffix_order import find_repeated_windows
from loglantern.llm.tasks import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    Rows,
    document_key_columns,
    select_keyed_texts,
    map_rows,
    hint_shuffle_join,
    save,
    to_utf8_bytes,
    select_keyed_rows,
)
from loglantern.operators.scaling import join_lookup

# Small anchor groups are sorted in batches of about this many bytes, which fit in the CPU cache.
_SORT_BATCH_SIZE = 2**16
_WINDOW_HASH_BATCH_SIZE = 2**18
_POSITION_MASK = np.uint64(2**28 - 1)
_BYTE_HASH_TABLE = np.random.default_rng(0).integers(
    2**64, size=256, dtype=np.uint64
) | np.uint64(1)

# A distinct segment: (bytes, whether its anchor is salted, document key and offset per occurrence).
Segment = tuple[bytes, bool, list[tuple]]


def find_repeats(
    docs: DataFrame, length: int = 400, shard_bytes: int | None = 2**20
) -> DataFrame:
    """Remove from each `text` every byte covered by a repeated substring of `length` bytes.

    Returns, per row: `doc_id`, `n_bytes`, `spans` (the maximal removed runs, as `begin` and
    exclusive `end`) and `kept` (the remaining bytes). All occurrences are removed, including the
    first. Matches may occur within one text and may overlap, but never cross document boundaries.

    Null text is treated as empty, and texts shorter than `length` are unchanged. Duplicate rows
    match each other, and null or duplicate ids are supported. Other columns are ignored, and empty
    input gives empty output. `shard_bytes` limits how much text a task sorts at once and does not
    affect the result. If it is None, `suffix_order` builds a single global suffix array instead,
    which is far more expensive.
    """
    texts = docs.select(*document_key_columns(), to_utf8_bytes().alias("data"))
    annotated = _with_spans(texts, _find_repeated_spans(docs, length, shard_bytes))
    return annotated.select(
        "doc_id",
        F.length("data").cast("bigint").alias("n_bytes"),
        "spans",
        _remove_spans(col("data"), whole_characters=False).cast("binary").alias("kept"),
    )


def remove_repeats(
    docs: DataFrame, length: int = 400, shard_bytes: int = 2**20
) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text`, leaving other columns unchanged.

    Partially covered UTF-8 characters are removed entirely. Rows whose text is completely removed
    are dropped, while rows whose text was already null or empty are kept as is.
    """
    annotated = _with_spans(
        select_keyed_rows(docs), _find_repeated_spans(docs, length, shard_bytes)
    )
    has_repeats = size("spans") > 0
    annotated = annotated.withColumn(
        "data", when(has_repeats, col("row.text").cast("binary"))
    )
    deduped_text = when(has_repeats, _remove_spans(col("data"), whole_characters=True))
    deduped = annotated.select("row", deduped_text.alias("cut")).filter(
        ~col("cut").eqNullSafe("")
    )
    updated_row = col("row").withField("text", coalesce("cut", "row.text"))
    return deduped.select(updated_row.alias("row")).select("row.*")


def _find_repeated_spans(
    docs: DataFrame, length: int, shard_bytes: int | None
) -> DataFrame:
    """Return `DOCUMENT_KEY` and `spans` for each text that contains a repeat."""
    if length < 1:
        raise ValueError("length must be positive")
    texts = select_keyed_texts(docs).filter(F.length("text") >= length)
    if shard_bytes is None:
        runs = find_repeated_windows(texts, length)
    else:
        runs = _find_runs_by_shard(texts, length, shard_bytes)
    runs_by_doc = runs.groupBy(*DOCUMENT_KEY).agg(collect_set(array("begin", "end")))
    schema = f"{DOCUMENT_KEY_SCHEMA}, spans array<struct<begin:int,end:int>>"
    return save(map_rows(runs_by_doc, _merge_runs, schema), "spans")


def _find_runs_by_shard(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return `DOCUMENT_KEY`, `begin` and `end` for each run of repeated bytes. Runs may overlap."""
    segments = _find_shared_segments(texts, length, shard_bytes)
    shards = segments.repartition("anchor", "portion").sortWithinPartitions(
        "anchor", "portion"
    )
    schema = f"{DOCUMENT_KEY_SCHEMA}, begin int, end int, digest binary"
    shard_results = save(
        map_rows(shards, partial(_find_shard_repeats, length=length), schema), "windows"
    )

    # Each shard emits a window once, so the rows per digest are bounded by its anchor's shard count.
    shard_count = count("*").over(Window.partitionBy("digest"))
    candidates = shard_results.filter(col("digest").isNotNull()).withColumn(
        "shards", shard_count
    )
    return shard_results.filter(col("digest").isNull()).union(
        candidates.filter("shards > 1").drop("shards")
    )


def _find_shared_segments(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once, each with its shard key."""

    def extract_anchors(rows: Rows) -> Rows:
        for *key, text in rows:
            yield *key, _split_into_segments(text, length)[0]

    def extract_shared_segments(rows: Rows) -> Rows:
        for *key, text, singleton_indices in rows:
            anchors, bounds = (
                values.tolist() for values in _split_into_segments(text, length)
            )
            for segment_idx in sorted(
                set(range(len(anchors))).difference(singleton_indices or ())
            ):
                start = bounds[segment_idx]
                end = bounds[segment_idx + 1] + length - 1
                yield anchors[segment_idx], *key, start, text[start:end]

    anchors = map_rows(
        texts, extract_anchors, f"{DOCUMENT_KEY_SCHEMA}, anchors array<bigint>"
    )
    # Partial aggregation collapses frequent anchors map-side; `min` keeps a singleton's location.
    anchor_counts = (
        anchors.select(*DOCUMENT_KEY, posexplode("anchors").alias("number", "anchor"))
        .groupBy("anchor")
        .agg(
            count("*").alias("n"),
            *[F.min(c).alias(c) for c in [*DOCUMENT_KEY, "number"]],
        )
        .withColumn("portions", ceil(col("n") / max(1, shard_bytes // (2 * length))))
        .filter("n = 1 OR portions > 1")
        .withColumn("anchor", when(col("n") > 1, col("anchor")))
    )
    anchor_counts = save(anchor_counts, "anchors")
    singletons = (
        anchor_counts.filter("n = 1")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_list("number").alias("lone"))
    )
    frequent_anchors = save(
        anchor_counts.filter("n > 1").select("anchor", "portions"), "frequent"
    )

    schema = f"anchor bigint, {DOCUMENT_KEY_SCHEMA}, start int, segment binary"
    segments = map_rows(
        join_lookup(texts, singletons, DOCUMENT_KEY, "left"),
        extract_shared_segments,
        schema,
    )
    salt = pmod(xxhash64(*DOCUMENT_KEY, "start"), col("portions"))
    return segments.join(frequent_anchors, "anchor", "left").select(
        "anchor", salt.alias("portion"), "segment", *DOCUMENT_KEY, "start"
    )


def _split_into_segments(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the segments' anchors, and their start offsets followed by the total window count."""
    data = np.frombuffer(text, np.uint8)
    n_windows = len(data) - length + 1
    anchors, starts = [], []
    for offset in range(0, n_windows, _WINDOW_HASH_BATCH_SIZE):
        hashes = _BYTE_HASH_TABLE.take(
            data[offset : offset + _WINDOW_HASH_BATCH_SIZE + length - 1]
        )
        width = 1
        while 6 * width <= length:
            hashes = (
                hashes[:-width] * _BYTE_HASH_TABLE[width.bit_length()] + hashes[width:]
            )
            width *= 2
        minimizers = (hashes & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        covered, hashes_per_window = 1, length - width + 1
        while covered < hashes_per_window:
            step = min(covered, hashes_per_window - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step
        segment_starts = np.concatenate(
            [[0], np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1]
        )
        anchors.append(hashes[minimizers[segment_starts] & _POSITION_MASK])
        starts.append(segment_starts + offset)
    return np.concatenate(anchors).view(np.int64), np.concatenate(
        [*starts, [n_windows]]
    )


def _find_shard_repeats(rows: Rows, length: int) -> Rows:
    """Yield runs of repeated bytes (null digest) and the distinct windows of salted anchors."""
    batch: list[Segment] = []
    batch_bytes = 0
    for (_, salt), shard_rows in groupby(rows, lambda row: row[:2]):
        occurrences_by_segment: dict[bytes, list[tuple]] = {}
        for row in shard_rows:
            occurrences_by_segment.setdefault(row[2], []).append(row[3:])
        batch += [
            (data, salt is not None, occurrences)
            for data, occurrences in occurrences_by_segment.items()
        ]
        batch_bytes += sum(map(len, occurrences_by_segment))
        if batch_bytes >= _SORT_BATCH_SIZE:
            yield from _compare_adjacent_suffixes(batch, length)
            batch, batch_bytes = [], 0
    if batch:
        yield from _compare_adjacent_suffixes(batch, length)


def _compare_adjacent_suffixes(segments: list[Segment], length: int) -> Rows:
    """Build a suffix array over a batch of segments and compare adjacent suffixes' windows."""
    joined = b"".join(data + b"\0" for data, _, _ in segments)
    data = np.frombuffer(joined, np.uint8)
    sizes = np.array([len(segment[0]) + 1 for segment in segments])
    ends = np.cumsum(sizes)
    segment_ids = np.repeat(np.arange(len(segments)), sizes)
    symbols = data.astype(np.int64) + 1
    # A unique sentinel after each segment stops comparisons there, which also bounds the recursion.
    symbols[ends - 1] = 257 + np.arange(len(segments))
    suffix_array = build_suffix_array(symbols)
    suffix_array = suffix_array[suffix_array + length < ends[segment_ids[suffix_array]]]

    equals_previous = np.zeros(len(suffix_array), bool)
    windows = sliding_window_view(data, length)
    chunk_size = max(1, 2**20 // length)
    for chunk_start in range(0, len(suffix_array), chunk_size):
        chunk = windows[suffix_array[chunk_start : chunk_start + chunk_size + 1]]
        equals_previous[chunk_start + 1 : chunk_start + chunk_size + 1] = (
            chunk[1:] == chunk[:-1]
        ).all(axis=1)
    has_duplicates = np.array([len(occurrences) > 1 for _, _, occurrences in segments])
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffix_array] = (
        equals_previous
        | np.roll(equals_previous, -1)
        | has_duplicates[segment_ids[suffix_array]]
    )

    segment_offsets = (ends - sizes).tolist()
    get_segment_id = segment_ids.item
    run_bounds = np.flatnonzero(np.diff(is_repeated, prepend=False)).tolist()
    for begin, end in zip(run_bounds[::2], run_bounds[1::2]):
        segment_id = get_segment_id(begin)
        for *key, start in segments[segment_id][2]:
            shift = start - segment_offsets[segment_id]
            yield *key, begin + shift, end + shift + length - 1, None
    is_salted = np.array([salted for _, salted, _ in segments])
    for begin in np.sort(
        suffix_array[~equals_previous & is_salted[segment_ids[suffix_array]]]
    ).tolist():
        segment_id = get_segment_id(begin)
        *key, start = segments[segment_id][2][0]
        start += begin - segment_offsets[segment_id]
        digest = xxh3_128_digest(joined[begin : begin + length])
        yield *key, start, start + length, digest


def _merge_runs(rows: Rows) -> Rows:
    for *key, runs in rows:
        spans: list[tuple[int, int]] = []
        for begin, end in sorted(runs):
            if spans and begin <= spans[-1][1]:
                spans[-1] = spans[-1][0], max(end, spans[-1][1])
            else:
                spans.append((begin, end))
        yield *key, spans


def _with_spans(rows: DataFrame, spans: DataFrame) -> DataFrame:
    empty_spans = array().cast(spans.schema["spans"].dataType)
    joined = join_lookup(rows, hint_shuffle_join(spans), DOCUMENT_KEY, "left")
    return joined.withColumn("spans", coalesce("spans", empty_spans))


def _remove_spans(data: Column, whole_characters: bool) -> Column:
    """Return the bytes of `data` outside `spans`, as a string."""

    def align_to_char_boundary(offset: Column, step: int) -> Column:
        aligned = offset + 3 * step
        for candidate in (offset + 2 * step, offset + step, offset):
            is_continuation_byte = substring(data, candidate + 1, 1).between(
                lit(b"\x80"), lit(b"\xbf")
            )
            aligned = when(is_continuation_byte, aligned).otherwise(candidate)
        return aligned

    def extract_substring(begin: Column, end: Column) -> Column:
        if whole_characters:
            begin = align_to_char_boundary(begin, 1)
            end = align_to_char_boundary(end, -1)
        return substring(data, begin + 1, end - begin).cast("string")

    begins = concat(array(lit(0)), col("spans.end"))
    ends = concat(col("spans.begin"), array(F.length(data)))
    return array_join(zip_with(begins, ends, extract_substring), "")
