"""Recover valid records from raw batches that fail to parse."""

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    concat,
    concat_ws,
    count_if,
    get,
    length,
    lit,
    pandas_udf,
    posexplode,
    substring,
    when,
)

from loglantern.functions.metrics import null_as_false
from loglantern.functions.strict_json import with_parsed_object
from loglantern.operators.records import parse_timestamps
from loglantern.schemas import BATCH_KEY, RECORD_SCHEMA
from loglantern.session import materialize, materialize_small, register_pickle_by_value

register_pickle_by_value(__name__)

BAD_ELEMENT = "BAD_ELEMENT"
LONE_OBJECT = "LONE_OBJECT"
CUT_OFF = "CUT_OFF"
UNREADABLE = "UNREADABLE"

# Patterns for JSON tokens (RFC 8259) and for the partial tokens that truncated input can end with.
_STRING_PREFIX_PATTERN = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*'
_INTEGER_PATTERN = r"-?(?:0|[1-9][0-9]*)"
_WHITESPACE_RE = re.compile(r"[ \t\r\n]*")
_TOKEN_RE = re.compile(
    rf'[\[\]{{}}:,]|{_STRING_PREFIX_PATTERN}"|{_INTEGER_PATTERN}(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null'
)
_PARTIAL_TOKEN_RE = re.compile(
    rf"{_STRING_PREFIX_PATTERN}(?:\\(?:u[0-9a-fA-F]{{0,3}})?)?|-|{_INTEGER_PATTERN}(?:\.|(?:\.[0-9]+)?[eE][+-]?)"
    r"|t|tr|tru|f|fa|fal|fals|n|nu|nul"
)
_CLOSING_BRACKETS = {"[": "]", "{": "}"}


def classify_corrupt_batches(failed_batches: DataFrame) -> DataFrame:
    """Replace each failed batch's `body` with its corruption type (`damage`) and complete elements.

    Spark's JSON parser returns nothing for truncated input, so these few bodies use a pandas UDF.
    """
    parsed = failed_batches.withColumn("parts", _split_json_elements(col("body")))
    return parsed.select(*BATCH_KEY, "version_id", "parts.*")


def recover_records(corrupt_batches: DataFrame) -> DataFrame:
    """Return the elements that match the record schema, with their original 1-based `position`."""
    elements = corrupt_batches.select(
        *BATCH_KEY, "damage", posexplode("elements").alias("at", "text")
    )
    records = with_parsed_object(elements, col("text"), RECORD_SCHEMA, "record").where(
        "record IS NOT NULL"
    )
    position = (col("at") + 1).cast("bigint").alias("position")
    return parse_timestamps(records.select(*BATCH_KEY, position, "damage", "record.*"))


def salvage_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Classify failed files from `json_arrays.read_segments` output, without loading whole bodies.

    Returns two DataFrames: `path` and `damage` for files that hold a complete or truncated array,
    and `path`, `position` and `element` for all elements that match the schema. An element is only
    usable if its file is in the first DataFrame. Each segment not flagged `sound` is validated
    independently, as the last element of a short synthetic array.
    """
    file_totals = segments.groupBy("path").agg(F.sum("surplus").alias("added"))
    file_totals = materialize_small(
        file_totals.where(col("added").isin(0, 1)), "totals"
    )
    is_closed = null_as_false(col("closer").isin(",", "]"))
    text = col("unparsed").cast("string")
    # The reader appends a brace to the last segment unless the file already ends with one.
    raw_bytes = concat_ws("", text, "closer").cast("binary")
    tail = substring(raw_bytes, 1, (length(raw_bytes) - col("added")).cast("int")).cast(
        "string"
    )
    wrapped_json = concat(
        lit("[0,"), when(is_closed, concat(text, lit("]"))).otherwise(tail)
    )
    suspect_segments = (
        segments.where("NOT sound")
        .join(file_totals, "path")
        .withColumn("parts", _split_json_elements(wrapped_json))
    )
    expected_damage = when(is_closed, BAD_ELEMENT).otherwise(CUT_OFF)
    is_recoverable = null_as_false(
        col("opener").isin("[", ",") & (col("parts.damage") == expected_damage)
    )
    last_element = when(~is_closed, get("parts.elements", 1)).alias("last")
    classified = suspect_segments.select(
        "path", "position", is_recoverable.alias("fits"), "parts.damage", last_element
    )
    classified = materialize(classified, "doubtful")

    file_errors = classified.groupBy("path").agg(
        bool_and("fits").alias("fits"), count_if(col("damage") == CUT_OFF).alias("cuts")
    )
    damage = when(col("cuts") == 1, CUT_OFF).otherwise(BAD_ELEMENT).alias("damage")
    columns = ["path", "position", "element"]
    trailing_elements = with_parsed_object(
        classified, col("last"), RECORD_SCHEMA, "element"
    ).select(*columns)
    elements = (
        segments.select(*columns).union(trailing_elements).where("element IS NOT NULL")
    )
    return file_errors.where("fits AND cuts <= 1").select("path", damage), elements


def split_elements(body: str) -> tuple[str, list[str | None]]:
    """Return a failed body's corruption type and complete elements, without attempting repairs."""
    elements: list[str | None] = []
    bracket_stack: list[str] = []
    expected, can_close = "value", False
    pos = element_start = root_start = _WHITESPACE_RE.match(body).end()
    is_array = body.startswith("[", root_start)
    while pos < len(body):
        if _PARTIAL_TOKEN_RE.fullmatch(body, pos):
            is_valid_prefix = expected == "value" or (
                expected == "key" and body[pos] == '"'
            )
            return (
                (CUT_OFF, elements)
                if is_array and is_valid_prefix
                else (UNREADABLE, [])
            )
        token = _TOKEN_RE.match(body, pos)
        symbol = body[pos] if token else "?"
        if expected == "value" and len(bracket_stack) == 1:
            element_start = pos
        if can_close and bracket_stack and symbol == bracket_stack[-1]:
            bracket_stack.pop()
            expected = ","
        elif expected == "value" and symbol in _CLOSING_BRACKETS:
            bracket_stack.append(_CLOSING_BRACKETS[symbol])
            expected = "value" if symbol == "[" else "key"
        elif expected == "value" and symbol not in "]}:,?":
            expected = ","
        elif expected == "key" and symbol == '"':
            expected = ":"
        elif symbol == expected and bracket_stack:
            expected = "key" if symbol == "," and bracket_stack[-1] == "}" else "value"
        else:
            return UNREADABLE, []
        can_close = expected == "," or symbol in _CLOSING_BRACKETS
        if is_array and expected == "," and len(bracket_stack) == 1:
            elements.append(_valid_utf8_or_none(body[element_start : token.end()]))
        pos = _WHITESPACE_RE.match(body, token.end()).end()
    if is_array:
        return CUT_OFF if bracket_stack else BAD_ELEMENT, elements
    if body.startswith("{", root_start) and not bracket_stack:
        return LONE_OBJECT, [_valid_utf8_or_none(body)]
    return UNREADABLE, []


def _split_json_elements(body: Column) -> Column:
    @pandas_udf("damage string, elements array<string>")
    def split(bodies: pd.Series) -> pd.DataFrame:
        texts = (body.decode(errors="surrogateescape") for body in bodies)
        return pd.DataFrame(map(split_elements, texts), columns=["damage", "elements"])

    return split(body.cast("binary"))


def _valid_utf8_or_none(text: str) -> str | None:
    """Return `text`, or None if it contains surrogate escapes from invalid UTF-8 bytes."""
    return None if re.search("[\udc80-\udcff]", text) else text
