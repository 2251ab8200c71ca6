"""Read files that each contain a single JSON array, element by element.

Spark's JSON reader loads such a file as one value in one task. This module instead uses the text
reader with `}` as the line separator, so Spark can split a large file into *blocks* across tasks:

1. For a multi-block file, a first pass computes how each block changes the parser state (nesting
   depth and whether it is inside a string). This gives the start state of every block.
2. Each task locates the top-level commas and brackets and emits the *segments* between them. The
   one or two segments that cross a block boundary are merged afterwards.
3. Spark parses each element once. A file is readable if all of its segments are valid.

Only step 2 needs Python, which counts quotes and brackets with numpy and does no parsing. A small
file on a mounted file system is a single block that a task reads directly. None of its elements
can be large, so it is parsed in one call and only split when its segments are requested.
"""

from codecs import BOM_UTF8
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from loglantern.functions.metrics import null_as_false
from loglantern.functions.strict_json import (
    with_element_validity,
    with_parsed_object,
    with_parsed_array,
)
from loglantern.session import materialize, materialize_small, register_pickle_by_value
from loglantern.sources.files import (
    read_listed_files,
    scan_files,
    split_small_local_files,
    max_unsplit_bytes,
)
from loglantern.sources.mounted import (
    Batches,
    to_arrow_batches,
    read_files,
    with_contents,
)
from loglantern.sources.tables import create_empty_df

register_pickle_by_value(__name__)

# (file path, file size, block offset, block length)
Block = tuple[str, int, int, int]
Chunks = Iterator[tuple[Block, bytes]]
# (whether the parser is inside a string, nesting depth)
ParserState = tuple[bool, int]

# `opener` and `closer` are the separators around the text, or null if they are in another block.
# `marks` counts the block's separators before the text. Summed over a file, `surplus` is the number
# of bytes read in excess of the file size.
_SEGMENT_SCHEMA = (
    "path string, block bigint, marks bigint, opener string, text binary, closer string, "
    "surplus bigint"
)
_SEGMENT_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "block": pa.int64(),
        "marks": pa.int64(),
        "opener": pa.string(),
        "text": pa.binary(),
        "closer": pa.string(),
        "surplus": pa.int64(),
    }
)
_FILE_START = "^"
# The depth ends at -1 because a closing brace is appended to every text record, including the last.
_END_OF_FILE_STATE = False, -1
# Delimiter pairs around the whitespace before an array, inside an empty array, and after an array.
_FRAMING_DELIMITERS = [f"{_FILE_START}[", "[]", "]}"]
_IS_STRUCTURAL_CHAR = np.isin(np.arange(256), list(b'"[]{},'))
_DEPTH_DELTA = np.isin(np.arange(256), list(b"[{")) * 1 - np.isin(
    np.arange(256), list(b"]}")
)


class Arrays(NamedTuple):
    """A file listing with a `readable` flag, and the readable files' elements joined to it."""

    files: DataFrame
    elements: DataFrame


def read_arrays(
    listing: DataFrame, schema: StructType, fields: Sequence[str] | None = None
) -> Arrays:
    """Read the listed files. A file is readable if it is a JSON array of objects matching `schema`.

    Memory is bounded by the largest element or small file. Each file is accepted or rejected as a
    whole, so parsed elements are materialized in scratch space. Pass `fields` to keep only the
    required fields.
    """
    fields = fields or schema.fieldNames()
    small_files, other_files = split_small_local_files(listing)
    if small_files is None:
        return _read_in_segments(listing, schema, fields)
    arrays = _read_whole_files(small_files, schema, fields)
    if other_files is None:
        return arrays
    files, elements = _read_in_segments(other_files, schema, fields)
    return Arrays(
        arrays.files.unionByName(files), arrays.elements.unionByName(elements)
    )


def count_elements(listing: DataFrame, schema: StructType) -> DataFrame:
    """Return `path` and the `elements` and `mistyped` counts for each file that is a JSON array.

    An element is mistyped unless it is an object matching `schema`. Memory is bounded as in
    `read_arrays`.
    """
    small_files, other_files = split_small_local_files(
        listing.select("path", "size_bytes")
    )
    if small_files is None:
        return _count_in_segments(listing, schema)
    counts = _count_whole_files(small_files, schema)
    return (
        counts
        if other_files is None
        else counts.union(_count_in_segments(other_files, schema))
    )


def read_segments(
    listing: DataFrame, schema: StructType, max_element_bytes: int
) -> DataFrame:
    """Return every segment of the listed files, including malformed files.

    Each segment has a `position` (1-based for elements) and is `sound` if it is an `element`
    matching `schema` or the whitespace around an array. Other segments keep their raw text in
    `unparsed`. A missing quote can turn the rest of a file into one segment, so files with a
    segment larger than `max_element_bytes` are skipped.
    """

    def validate(segments: DataFrame) -> DataFrame:
        parsed = with_parsed_object(
            segments, _candidate_element_text(), schema, "element"
        )
        element = col("element")
        unparsed = when(element.isNull(), col("text")).alias("unparsed")
        size = F.length("text").alias("bytes")
        return _with_validity_flags(
            parsed, element.isNotNull(), element, unparsed, size
        )

    segments = _validate_segments(listing, validate, max_element_bytes)
    running_total = F.sum("marks").over(Window.partitionBy("path").orderBy("block"))
    blocks = segments.groupBy("path", "block").agg(F.max("marks").alias("marks"))
    blocks = materialize_small(
        blocks.withColumn("base", running_total - col("marks")).drop("marks"), "bases"
    )
    return segments.join(blocks, ["path", "block"]).select(
        "path",
        (col("base") + col("marks")).alias("position"),
        *["opener", "closer", "surplus", "sound", "element", "unparsed"],
    )


def _read_whole_files(
    small_files: DataFrame, schema: StructType, fields: Sequence[str]
) -> Arrays:
    """Parse each file whole, keeping the result in its listing row to avoid shuffling elements."""
    parsed = with_parsed_array(
        with_contents(small_files), _content_as_string(), schema, "elements"
    )
    elements = transform(
        "elements", lambda row: struct(*[row[f].alias(f) for f in fields])
    )
    readable = col("elements").isNotNull().alias("readable")
    materialized = materialize(
        parsed.select(*small_files.columns, readable, elements.alias("elements")),
        "read",
    )
    return Arrays(
        materialized.drop("elements"),
        materialized.select(*small_files.columns, inline("elements")),
    )


def _read_in_segments(
    listing: DataFrame, schema: StructType, fields: Sequence[str]
) -> Arrays:
    def validate(segments: DataFrame) -> DataFrame:
        parsed = with_parsed_object(
            segments, _candidate_element_text(), schema, "element"
        )
        element = col("element")
        return _with_validity_flags(
            parsed, element.isNotNull(), *[element[name].alias(name) for name in fields]
        )

    segments = _validate_segments(listing, validate)
    file_validity = segments.groupBy("path").agg(_is_valid_array().alias("readable"))
    files = materialize_small(
        listing.join(file_validity, "path", "left").fillna({"readable": False}),
        "verdicts",
    )
    elements = segments.filter("is_element").select("path", *fields)
    return Arrays(
        files, elements.join(files.filter("readable").drop("readable"), "path")
    )


def _count_whole_files(small_files: DataFrame, schema: StructType) -> DataFrame:
    """Count elements per file, validating them individually only if the file fails to parse."""
    parsed = with_parsed_array(
        with_contents(small_files), _content_as_string(), schema, "typed"
    )
    is_valid = col("typed").isNotNull()
    validated = with_element_validity(
        parsed, when(~is_valid, _content_as_string()), schema, "checks"
    )
    mistyped_count = when(is_valid, 0).otherwise(
        array_size(array_remove("checks", True))
    )
    counts = validated.select(
        "path",
        coalesce(array_size("typed"), array_size("checks"))
        .cast("bigint")
        .alias("elements"),
        mistyped_count.cast("bigint").alias("mistyped"),
    )
    return materialize(counts.filter("elements IS NOT NULL"), "counts")


def _count_in_segments(listing: DataFrame, schema: StructType) -> DataFrame:
    def validate(segments: DataFrame) -> DataFrame:
        parsed = with_parsed_object(
            segments, _candidate_element_text(), schema, "element"
        )
        matches_schema = col("element").isNotNull()
        singleton_array = when(
            ~matches_schema, concat(lit("["), _candidate_element_text(), lit("]"))
        )
        validated = with_element_validity(parsed, singleton_array, schema, "checks")
        is_mistyped = null_as_false(array_size("checks") == 1)
        return _with_validity_flags(
            validated, matches_schema | is_mistyped, is_mistyped.alias("mistyped")
        )

    counts = (
        _validate_segments(listing, validate)
        .groupBy("path")
        .agg(
            _is_valid_array().alias("is_array"),
            count_if("is_element").alias("elements"),
            count_if("mistyped").alias("mistyped"),
        )
    )
    return counts.filter("is_array").drop("is_array")


def _content_as_string() -> Column:
    return col("content").cast("string")


def _validate_segments(
    listing: DataFrame,
    validate: Callable[[DataFrame], DataFrame],
    max_bytes: int | None = None,
) -> DataFrame:
    """Apply `validate` to every segment, first merging those that span blocks.

    Split files with unbalanced quotes or brackets are read only if `max_bytes` is set, which limits
    the `bytes` of a segment.
    """
    spark = listing.sparkSession
    has_size_limit = max_bytes is not None
    output_schema = validate(
        create_empty_df(spark, StructType.fromDDL(_SEGMENT_SCHEMA))
    ).schema
    segments = read_listed_files(
        listing,
        lambda page: validate(_split_into_segments(spark, page, has_size_limit)),
        lambda small_files: validate(
            small_files.mapInArrow(
                partial(_segment_batches, read=_iter_whole_files, starts={}),
                _SEGMENT_SCHEMA,
            )
        ),
        output_schema,
    )
    if has_size_limit:
        segments = segments.join(
            materialize_small(_find_oversized_files(segments, max_bytes), "oversized"),
            "path",
            "anti",
        )
    return segments.filter("whole").union(
        validate(_merge_fragments(segments.filter("NOT whole")))
    )


def _find_oversized_files(segments: DataFrame, max_bytes: int) -> DataFrame:
    """Return the `path` of each file with a segment over `max_bytes`, without shuffling text."""
    merged_sizes = (
        _number_fragments(segments.filter("NOT whole"))
        .groupBy("path", "number")
        .sum("bytes")
    )
    sizes = segments.select("path", "bytes").union(merged_sizes.drop("number"))
    return sizes.filter(col("bytes") > max_bytes).select("path").distinct()


def _candidate_element_text() -> Column:
    """Return the text of a complete segment in an array element position, otherwise null."""
    in_array = concat("opener", "closer").isin("[,", ",,", ",]", "[]")
    return when(in_array, col("text").cast("string"))


def _with_validity_flags(
    segments: DataFrame, is_element: Column, *extra_columns: Column
) -> DataFrame:
    """Flag segments as complete (`whole`) and valid (`sound`). Only fragments keep their text."""
    delimiters = concat("opener", "closer")
    is_framing = delimiters.isin(_FRAMING_DELIMITERS) & col("text").cast(
        "string"
    ).rlike(r"\A[ \t\r\n]*\z")
    return segments.select(
        *["path", "block", "marks", "opener", "closer", "surplus"],
        when(delimiters.isNull(), col("text")).alias("text"),
        delimiters.isNotNull().alias("whole"),
        null_as_false(is_element | is_framing).alias("sound"),
        is_element.alias("is_element"),
        *extra_columns,
    )


def _is_valid_array() -> Column:
    # A valid file has exactly one surplus byte: the closing brace appended to its last text record.
    return bool_and("sound") & (F.sum("surplus") == 1)


def _number_fragments(fragments: DataFrame) -> DataFrame:
    """Assign the same `number` to all fragments of a segment. A block has at most two fragments."""
    window = Window.partitionBy("path").orderBy("block", col("opener").isNotNull())
    return fragments.withColumn("number", count("opener").over(window))


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Reassemble the segments that span block boundaries."""
    fragment = struct("block", col("text").cast("string").alias("text"))
    sorted_fragments = sort_array(collect_list(fragment))
    return (
        _number_fragments(fragments)
        .groupBy("path", "number")
        .agg(
            F.min("block").alias("block"),
            F.max("marks").alias("marks"),
            F.max("opener").alias("opener"),
            array_join(sorted_fragments["text"], "").cast("binary").alias("text"),
            F.max("closer").alias("closer"),
            F.sum("surplus").alias("surplus"),
        )
    )


def _split_into_segments(
    spark: SparkSession, page: list[Row], include_unbalanced: bool
) -> DataFrame:
    """Split files into segments, skipping the first pass for files too small for Spark to split."""
    split_threshold = max_unsplit_bytes(spark)
    segments = create_empty_df(spark, StructType.fromDDL(_SEGMENT_SCHEMA))
    for may_split in (False, True):
        if files := [
            file for file in page if (file.size_bytes > split_threshold) == may_split
        ]:
            text_records = scan_files(spark, files, "text", lineSep="}").select(
                *[
                    f"_metadata.file_{f}"
                    for f in ("path", "size", "block_start", "block_length")
                ],
                concat("value", lit("}")).cast("binary").alias("piece"),
            )
            starts = (
                _compute_block_start_states(text_records, include_unbalanced)
                if may_split
                else {}
            )
            to_segments = partial(
                _segment_batches, read=_iter_block_chunks, starts=starts
            )
            segments = segments.union(
                text_records.mapInArrow(to_segments, _SEGMENT_SCHEMA)
            )
    return segments


def _compute_block_start_states(
    text_records: DataFrame, include_unbalanced: bool
) -> dict[Block, ParserState | None]:
    """Return the parser state at the start of each block of the split files.

    The number of split files is bounded by the number of tasks. Unless `include_unbalanced` is set,
    every block of a file with unbalanced quotes or brackets maps to None. Such a file is malformed,
    and everything after the error could be mistaken for a single element.
    """
    schema = "path string, size bigint, start bigint, length bigint, ends array<array<bigint>>"
    transitions = text_records.filter("file_block_length < file_size").mapInArrow(
        _compute_state_transitions, schema
    )
    starts = {}
    for _, blocks in groupby(sorted(transitions.collect()), itemgetter(0)):
        in_string, depth, file_starts = False, 0, {}
        for *block, end_states in blocks:
            file_starts[tuple(block)] = in_string, depth
            in_string, depth = (
                bool(end_states[in_string][0]),
                depth + end_states[in_string][1],
            )
        starts |= (
            file_starts
            if include_unbalanced or (in_string, depth) == _END_OF_FILE_STATE
            else dict.fromkeys(file_starts)
        )
    return starts


def _compute_state_transitions(batches: Batches) -> Batches:
    """Yield each block's end states for a start at depth 0, both outside and inside a string."""
    for block, chunks in groupby(_iter_block_chunks(batches), itemgetter(0)):
        end_states = [(False, 0), (True, 0)]
        for _, data in chunks:
            end_states = [find_separators(data, state)[1] for state in end_states]
        row = [*block, [[int(in_string), depth] for in_string, depth in end_states]]
        names = ["path", "size", "start", "length", "ends"]
        yield pa.record_batch([[value] for value in row], names)


def _segment_batches(
    batches: Batches,
    read: Callable[[Batches], Chunks],
    starts: dict[Block, ParserState | None],
) -> Batches:
    rows = _iter_segment_rows(read(batches), starts)
    return to_arrow_batches(rows, _SEGMENT_ARROW_SCHEMA, lambda row: len(row[4]))


def _iter_segment_rows(
    all_chunks: Chunks, starts: dict[Block, ParserState | None]
) -> Iterator[tuple]:
    for block, chunks in groupby(all_chunks, itemgetter(0)):
        path, size, offset, length = block
        state = starts[block] if length < size else (False, 0)
        if state is None:
            continue
        opener, size_adjustment = (None, 0) if offset else (_FILE_START, size)
        buffer, separator_count = bytearray(), 0
        for _, data in chunks:
            separators, state = find_separators(data, state)
            begin = 0
            for end in separators:
                text = bytes(buffer) + data[begin:end]
                closer = chr(data[end])
                yield path, offset, separator_count, opener, text, closer, len(
                    text
                ) + 1 - size_adjustment
                opener = closer
                begin = end + 1
                size_adjustment = 0
                buffer = bytearray()
                separator_count = separator_count + 1
            buffer += data[begin:]
        if buffer or opener != "}":
            yield path, offset, separator_count, opener, bytes(buffer), None, len(
                buffer
            ) - size_adjustment


def find_separators(data: bytes, state: ParserState) -> tuple[list[int], ParserState]:
    """Return the offsets of top-level brackets and commas in `data`, and the final parser state.

    `data` must not start inside an escape sequence.
    """
    masked = data.replace(b"\\\\", b"__").replace(b'\\"', b"__")
    byte_values = np.frombuffer(masked, np.uint8)
    offsets = np.flatnonzero(_IS_STRUCTURAL_CHAR[byte_values])
    if not len(offsets):
        return [], state
    tokens = byte_values[offsets]
    in_string = np.logical_xor.accumulate(tokens == ord('"')) ^ state[0]
    depth_delta = np.where(in_string, 0, _DEPTH_DELTA[tokens])
    depth = state[1] + np.cumsum(depth_delta)
    is_top_level = (depth == 1) & (
        (depth_delta > 0) | ((tokens == ord(",")) & ~in_string)
    )
    is_separator = is_top_level | ((depth_delta < 0) & (depth <= 0))
    return offsets[is_separator].tolist(), (bool(in_string[-1]), int(depth[-1]))


def _iter_whole_files(batches: Batches) -> Chunks:
    """Yield each file as the text reader would: without a BOM and ending in a closing brace."""
    for path, content in read_files(batches):
        if data := content.removeprefix(BOM_UTF8):
            yield (path, len(content), 0, len(content)), data.removesuffix(b"}") + b"}"


def _iter_block_chunks(batches: Batches) -> Chunks:
    """Yield the bytes of each block in order, at most one Arrow batch at a time."""
    for batch in batches:
        runs = [
            pc.run_end_encode(batch[name]) for name in ("file_path", "file_block_start")
        ]
        start = 0
        for end in sorted({end for run in runs for end in run.run_ends.to_pylist()}):
            path, *block_metadata = (
                column[start].as_py() for column in batch.columns[:4]
            )
            yield (unquote(path), *block_metadata), b"".join(
                batch["piece"][start:end].to_pylist()
            )
            start = end
