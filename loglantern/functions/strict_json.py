"""Strict, type-checked JSON decoding on top of `from_json`.

`from_json` alone is too permissive for ingestion. Two preprocessing steps make it strict while
keeping all of the work in the JVM:

* It ignores trailing content after the first value. The input is therefore wrapped in an array and
  followed by a sentinel, which is the second element only if the input is exactly one value. The
  array's key and the sentinel are a random token, so input cannot close the array and forge them.
* It coerces numbers, booleans and containers to strings in string fields. In the few inputs where
  that may happen, each real string value is prefixed with a marker (a space) that distinguishes it
  from coerced values and is stripped after parsing.
"""

import secrets
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    forall,
    from_json,
    get,
    is_valid_utf8,
    isnotnull,
    lit,
    map_keys,
    posexplode,
    regexp_replace,
    replace,
    reverse,
    size,
    struct,
    substr,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from loglantern.schemas import build_schema

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_STRING_MARKER = " "
_SENTINEL = f"s{secrets.token_hex(8)}"


def with_parsed_object(
    df: DataFrame, text: Column, schema: StructType, output_col: str
) -> DataFrame:
    """Add `text` parsed as a struct, or null unless it is exactly one well-typed JSON object.

    An object is well-typed if each field of `schema` has its declared type, is null or is
    absent. Extra fields are ignored.
    """
    return _with_decoded_column(df, text, output_col, _parse_object(output_col, schema))


def with_parsed_array(
    df: DataFrame, text: Column, schema: StructType, output_col: str
) -> DataFrame:
    """Add `text` parsed as an array of structs, or null unless it is an array of well-typed objects."""
    return _with_decoded_column(
        df, text, output_col, _parse_object_array(output_col, schema)
    )


def with_element_validity(
    df: DataFrame, text: Column, schema: StructType, output_col: str
) -> DataFrame:
    """Add an array of flags indicating whether each JSON array element is a well-typed object.

    The column is null unless `text` is a JSON array. Each element is parsed separately, so this
    is intended for the few inputs that `with_parsed_array` rejects.
    """
    return _with_decoded_column(
        df, text, output_col, _validate_elements(output_col, schema)
    )


def explode_field_types(df: DataFrame, text: Column) -> DataFrame:
    """Return one row per top-level field of a JSON object, with `field_name` and `json_type`.

    Input that is not a single JSON object produces no rows. Duplicate keys use the last value.
    """
    map_type = MapType(StringType(), StringType())
    df = _with_decoded_column(
        df,
        text,
        "_fields",
        _parse_single_value(_mark_strings(col("_fields")), map_type),
    )
    keys = map_keys("_fields")
    has_duplicate_keys = size(array_distinct(keys)) < size(keys)
    fields_df = df.withColumn(
        "_backwards", when(has_duplicate_keys, reverse(keys))
    ).select("*", posexplode("_fields").alias("_position", "field_name", "_value"))
    reversed_keys = col("_backwards")
    value = col("_value")
    last_position = size(reversed_keys) - array_position(
        reversed_keys, col("field_name")
    )
    json_type = (
        when(value.isNull(), "null")
        .when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?\d+\z"), "integer")
        .otherwise("number")
    )
    return (
        fields_df.filter(reversed_keys.isNull() | (col("_position") == last_position))
        .withColumn("json_type", json_type)
        .drop("_fields", "_backwards", "_position", "_value")
    )


def to_json(value: Column) -> Column:
    """Serialize a value to JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def _with_decoded_column(
    df: DataFrame, text: Column, output_col: str, decoded: Column
) -> DataFrame:
    """Stage `text` in `output_col` and replace it with `decoded`; invalid UTF-8 yields null.

    `decoded` must read its input from `output_col`. It is wrapped in a generator so that predicate
    pushdown cannot duplicate the expensive expression.
    """
    df = df.withColumn(output_col, when(is_valid_utf8(text), text))
    return df.withColumn(output_col, explode(array(decoded)))


# Cached because building a parser takes hundreds of JVM calls and streams need one per micro-batch.
@cache
def _parse_object(column: str, schema: StructType) -> Column:
    def validate(value: Column, is_marked: Column) -> Column:
        return when(~is_marked, value).when(
            _is_well_typed(value, schema), _strip_string_markers(value, schema)
        )

    return _parse_with_type_check(col(column), schema, schema, validate)


@cache
def _parse_object_array(column: str, schema: StructType) -> Column:
    def validate(values: Column, is_marked: Column) -> Column:
        well_typed = forall(values, lambda value: _is_well_typed(value, schema))
        stripped_values = transform(
            values, lambda value: _strip_string_markers(value, schema)
        )
        non_null_values = when(forall(values, isnotnull), values)
        return when(~is_marked, non_null_values).when(well_typed, stripped_values)

    return _parse_with_type_check(col(column), schema, ArrayType(schema), validate)


@cache
def _validate_elements(column: str, schema: StructType) -> Column:
    def is_valid_element(element: Column, marked_element: Column) -> Column:
        value = _parse_single_value(
            _mark_strings(when(marked_element.startswith("{"), element)), schema
        )
        return _bind_once(value, lambda value: _is_well_typed(value, schema))

    # Add a marker after every quote so a string containing JSON is not mistaken for an object.
    marked_text = replace(column, lit('"'), lit('"' + _STRING_MARKER))
    array_type = ArrayType(StringType())
    return zip_with(
        _parse_single_value(col(column), array_type),
        _parse_single_value(marked_text, array_type),
        is_valid_element,
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once even if `func` reuses it."""
    return get(transform(array(value), func), 0)


def _parse_single_value(text: Column, data_type: DataType) -> Column:
    """Parse `text`, returning null unless it is exactly one JSON value of `data_type`."""

    sentinel_json, extract_sentinel = _build_end_sentinel(data_type)

    def unwrap(envelope: Column) -> Column:
        values = envelope[_SENTINEL]
        is_single_value = (size(values) == 2) & (
            extract_sentinel(get(values, 1)) == _SENTINEL
        )
        return when(envelope["corrupt"].isNull() & is_single_value, get(values, 0))

    schema = build_schema(**{_SENTINEL: ArrayType(data_type)}, corrupt=StringType())
    wrapped = concat(lit(f'{{"{_SENTINEL}":['), text, lit(f",{sentinel_json}]}}"))
    return _bind_once(from_json(wrapped, schema, _PARSER_OPTIONS), unwrap)


def _build_end_sentinel(data_type: DataType) -> tuple[str, Callable[[Column], Column]]:
    """Return a JSON value of `data_type` containing the sentinel, and a function to extract it."""
    if isinstance(data_type, StringType):
        return f'"{_SENTINEL}"', lambda value: value
    if isinstance(data_type, ArrayType):
        element_json, extract_sentinel = _build_end_sentinel(data_type.elementType)
        return f"[{element_json}]", lambda value: extract_sentinel(get(value, 0))
    field_name = "end"
    if isinstance(data_type, StructType):
        field_name = next(
            field.name for field in data_type if isinstance(field.dataType, StringType)
        )
    return f'{{"{field_name}":"{_SENTINEL}"}}', lambda value: value[field_name]


def _parse_with_type_check(
    text: Column,
    schema: StructType,
    data_type: DataType,
    validate: Callable[[Column, Column], Column],
) -> Column:
    """Parse `text`, adding string markers if needed, and return `validate(value, is_marked)`."""

    def parse(is_marked: Column) -> Column:
        value = _parse_single_value(
            when(is_marked, _mark_strings(text)).otherwise(text), data_type
        )
        return _bind_once(value, lambda value: validate(value, is_marked))

    return _bind_once(_may_be_mistyped(text, schema), parse)


def _may_be_mistyped(text: Column, schema: StructType) -> Column:
    """Return whether a string field may contain a value that is neither a string nor null.

    Matches such a value after a string field's key, or after a key that contains an escape or has
    whitespace before its colon. The regex anchors on colons, which is the cheapest way to scan.
    """
    string_fields = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    non_string_value = r':(?<=["\s]:)(?=\s*+[^"n])'
    exclude_other_fields = "".join(
        f'(?<!"{name}":)' for name in schema.names if name not in string_fields
    )
    escaped_key = rf'\\u00\w{{2,{max(map(len, string_fields)) + 1}}}"'
    key_pattern = "|".join(
        [*[f'"{name}"' for name in string_fields], escaped_key, r"\s"]
    )
    return text.rlike(
        f"{non_string_value}{exclude_other_fields}(?<=(?:{key_pattern}):)"
    )


def _mark_strings(text: Column) -> Column:
    """Insert the string marker after each quote that follows a colon.

    Such a quote either opens a field's string value or closes a string, where a space is harmless.
    """
    return regexp_replace(text, r':\s*+"', "$0" + _STRING_MARKER)


def _is_well_typed(value: Column, schema: StructType) -> Column:
    well_typed = value.isNotNull()
    for field in schema:
        if isinstance(field.dataType, StringType):
            well_typed &= coalesce(
                value[field.name].startswith(_STRING_MARKER), lit(True)
            )
    return well_typed


def _strip_string_markers(value: Column, schema: StructType) -> Column:
    fields = []
    for field in schema:
        column = value[field.name]
        if isinstance(field.dataType, StringType):
            column = substr(column, lit(len(_STRING_MARKER) + 1))
        fields.append(column.alias(field.name))
    return struct(*fields)
