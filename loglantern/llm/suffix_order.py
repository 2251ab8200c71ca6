"""Distributed suffix array construction for a whole corpus using DC3 (difference cover modulo 3).

Implements the `difference_cover` algorithm with one row per symbol and a Spark sort at each step:

1. Sort the triples starting at positions 1 and 2 modulo 3, and name each by its dense rank.
2. If the names are not unique, recurse on them to rank these sampled suffixes.
3. Any two of the three residue classes can now be sorted together by a short key. A suffix's rank
   is the sum of its ranks in the two class pairs that contain it, minus its rank in its own class.

Sort keys are always distinct, so range partitions are not skewed by repetitive text. Every step is
materialized to shared scratch storage. The cost is several shuffled rows per byte of text.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    conv,
    explode,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from loglantern.llm.difference_cover import build_suffix_array
from loglantern.llm.tasks import DOCUMENT_KEY, hint_shuffle_join, save
from loglantern.operators.scaling import repartition_if_few_files, with_running_total
from loglantern.session import create_local_df

# Recursion base case: inputs with at most this many symbols are ranked in a single task.
TASK_SYMBOLS = 2**20

_SORT_KEY_COLUMNS = ["first", "second", "third"]
_FIRST_SEPARATOR = 257
# Merge lists for step 3, as (sign, sort key per residue class). Within a cell of three positions,
# `s<i>` is the symbol at offset i and `r<i>` is the rank of the sampled suffix at that offset.
_MERGE_LISTS = [
    (+1, {0: ["s0", "r1"], 1: ["s1", "r2"]}),
    (+1, {0: ["s0", "s1", "r2"], 2: ["s2", "s3", "r4"]}),
    (+1, {1: ["r1"], 2: ["r2"]}),
    (-1, {0: ["s0", "r1"]}),
    (-1, {1: ["r1"]}),
    (-1, {2: ["r2"]}),
]


def find_repeated_windows(texts_df: DataFrame, length: int) -> DataFrame:
    """Return `DOCUMENT_KEY`, `begin` and `end` for each repeated `length`-byte window of `text`.

    `texts_df` is the output of `select_keyed_texts`. Each text ends with a unique separator, so
    matches never span texts. Prefixes of adjacent suffixes are compared by a 128-bit hash.
    """
    text_length = F.length("text")
    begin = F.col("begin")
    sort_key = struct("text_high", "text_low", "doc_id")
    bucket = shiftright("text_high", 52)
    offsets_df = with_running_total(texts_df, [], sort_key, text_length + 1, bucket)
    offsets_df = repartition_if_few_files(save(offsets_df, "texts"), "running_total")
    positions_df = offsets_df.withColumn(
        "begin", explode(sequence(lit(0), text_length))
    ).withColumn("place", F.col("running_total") - text_length - 1 + begin)
    byte = conv(F.hex(substring("text", begin + 1, 1)), 16, 10).cast("bigint")
    symbol = when(begin < text_length, byte + 1).otherwise(
        F.col("place") + _FIRST_SEPARATOR
    )
    num_symbols = offsets_df.agg(F.max("group_total")).first()[0] or 0
    ranks_df = compute_suffix_ranks(
        positions_df.select("place", symbol.alias("symbol")), num_symbols
    )

    window = substring("text", begin + 1, length)
    windows_df = positions_df.filter(begin + length <= text_length).select(
        "place",
        array(xxhash64(window), xxhash64(lit(1), window)).alias("prefix"),
        struct(*DOCUMENT_KEY, begin, (begin + length).alias("end")).alias("span"),
    )
    ranked_df = save(
        windows_df.join(hint_shuffle_join(ranks_df), "place").drop("place"), "prefixes"
    )
    next_df = ranked_df.withColumn("rank", F.col("rank") - 1).withColumnRenamed(
        "span", "next"
    )
    matches_df = ranked_df.join(hint_shuffle_join(next_df), ["rank", "prefix"])
    return matches_df.select(inline(array("span", "next")))


def compute_suffix_ranks(symbols: DataFrame, size: int) -> DataFrame:
    """Return the 1-based `rank` of the suffix starting at each position (`place`).

    `symbols` must have a positive `symbol` for each `place` from 0 to `size` - 1.
    """
    if size <= TASK_SYMBOLS:
        return symbols.repartition(1).mapInArrow(
            _rank_suffixes_locally, "place bigint, rank bigint"
        )
    cells_df = save(_build_cells(symbols, size), "cells")
    num_cells = size // 3 + 1
    cell = F.col("cell")
    entries = [
        _build_sort_entry(cell, ["s1", "s2", "s3"]),
        _build_sort_entry(cell + num_cells, ["s2", "s3", "s4"]),
    ]
    triples_df = cells_df.select(inline(array(*entries)))
    names_df, num_distinct = _add_global_row_number(
        triples_df.select(*_SORT_KEY_COLUMNS).distinct(), _SORT_KEY_COLUMNS
    )
    reduced_df = save(
        triples_df.join(names_df, _SORT_KEY_COLUMNS).select("place", "number"), "names"
    )
    if num_distinct == 2 * num_cells:
        sample_ranks_df = reduced_df.toDF("place", "rank")
    else:
        sample_ranks_df = compute_suffix_ranks(
            reduced_df.toDF("place", "symbol"), 2 * num_cells
        )
    return save(
        _merge_suffix_ranks(
            cells_df.join(_collect_cell_ranks(sample_ranks_df, num_cells), "cell"), size
        ),
        "ranks",
    )


def _build_cells(symbols: DataFrame, size: int) -> DataFrame:
    """Return one row per `cell` with its three symbols and the next two, zero-padded at the end."""
    sentinel_df = symbols.sparkSession.range(
        size, size + 1, numPartitions=1
    ).withColumn("symbol", lit(0))
    cell_index = expr("place div 3")
    offset = F.col("place") - 3 * F.col("cell")
    exploded_df = symbols.union(sentinel_df).withColumn(
        "cell", explode(array(cell_index, cell_index - 1))
    )
    symbol_aggs = [
        F.max(when(offset == i, F.col("symbol")).otherwise(0)) for i in range(5)
    ]
    return (
        exploded_df.filter((F.col("cell") >= 0) & (offset < len(symbol_aggs)))
        .groupBy("cell")
        .agg(*[agg.alias(f"s{i}") for i, agg in enumerate(symbol_aggs)])
    )


def _collect_cell_ranks(sample_ranks_df: DataFrame, num_cells: int) -> DataFrame:
    """Return the ranks of each cell's two sampled suffixes and of the next cell's first one."""
    place, cell = F.col("place"), F.col("cell")
    target_cells = when(place < num_cells, array(place, place - 1)).otherwise(
        array(place - num_cells)
    )
    rank_positions = {"r1": cell, "r2": cell + num_cells, "r4": cell + 1}
    rank_aggs = [
        F.max(when(place == pos, F.col("rank"))).alias(name)
        for name, pos in rank_positions.items()
    ]
    return (
        sample_ranks_df.withColumn("cell", explode(target_cells))
        .groupBy("cell")
        .agg(*rank_aggs)
    )


def _merge_suffix_ranks(cells_df: DataFrame, size: int) -> DataFrame:
    """Compute the final suffix ranks by concatenating all `_MERGE_LISTS` in a single sort."""
    entries = [
        _build_sort_entry(3 * F.col("cell") + offset, key).withField(
            "list", lit(list_index)
        )
        for list_index, (_, keys) in enumerate(_MERGE_LISTS)
        for offset, key in keys.items()
    ]
    entries_df = cells_df.select(inline(array(*entries))).filter(F.col("place") < size)
    list_lengths = [
        sum(len(range(offset, size, 3)) for offset in keys) for _, keys in _MERGE_LISTS
    ]
    list_start = get(lit([0, *accumulate(list_lengths)]), "list")
    sign = get(lit([sign for sign, _ in _MERGE_LISTS]), "list")
    numbered_df, _ = _add_global_row_number(entries_df, ["list", *_SORT_KEY_COLUMNS])
    return numbered_df.groupBy("place").agg(
        F.sum(sign * (F.col("number") - list_start)).alias("rank")
    )


def _build_sort_entry(place: Column, key: Sequence[str]) -> Column:
    padded_key = [*map(F.col, key), *[lit(0).cast("bigint")] * len(_SORT_KEY_COLUMNS)]
    return struct(
        place.alias("place"),
        *[col.alias(name) for col, name in zip(padded_key, _SORT_KEY_COLUMNS)],
    )


def _add_global_row_number(
    rows: DataFrame, order: Sequence[str]
) -> tuple[DataFrame, int]:
    """Add a 1-based global row `number` and return the result with its row count.

    `order` must have no ties. Only per-partition statistics are collected to the driver, and only
    per-partition offsets are broadcast.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    id_columns = {"part": spark_partition_id(), "number": monotonically_increasing_id()}
    sorted_df = save(sorted_df.withColumns(id_columns), "sorted")
    partition_stats_df = sorted_df.groupBy("part").agg(F.min("number"), F.count("*"))
    offsets, total_rows = [], 0
    for partition_id, min_id, count in sorted(partition_stats_df.collect()):
        offsets.append((partition_id, total_rows + 1 - min_id))
        total_rows += count
    offsets_df = create_local_df(
        rows.sparkSession, offsets, StructType.fromDDL("part int, shift bigint")
    )
    joined_df = sorted_df.join(broadcast(offsets_df), "part")
    return (
        joined_df.select(
            *rows.columns, (F.col("number") + F.col("shift")).alias("number")
        ),
        total_rows,
    )


def _rank_suffixes_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        suffix_array = build_suffix_array(
            pa.Table.from_batches(all_batches).sort_by("place")["symbol"].to_numpy()
        )
        yield pa.record_batch(
            {"place": suffix_array, "rank": np.arange(1, len(suffix_array) + 1)}
        )
