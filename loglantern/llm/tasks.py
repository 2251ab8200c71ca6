"""Helpers for mapping Python functions over DataFrames in bounded memory and materializing steps."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loglantern.operators.scaling import repartition_if_few_files
from loglantern.session import materialize

Rows = Iterator[tuple]

# Identifies documents even when ids are null or repeated. Rows with equal keys are duplicates.
DOCUMENT_KEY = ["doc_id", "text_high", "text_low"]
DOCUMENT_KEY_SCHEMA = ", ".join(f"{name} bigint" for name in DOCUMENT_KEY)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_DECODE_BATCH_ROWS = 256
_MAX_BATCH_ROWS = 8192
_MAX_BATCH_ITEMS = 2**20


def map_rows(
    df: DataFrame, func: Callable[[Rows], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through `func` as tuples, using Arrow batches for serialization."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: _rows_to_batches(func(_batches_to_rows(batches)), arrow_schema),
        spark_schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    func: Callable[[tuple, Rows], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call `func` with each group's key and an iterator of its non-key values, sorted by `order_by`.

    Unlike `applyInArrow`, this has negligible per-group overhead. Each group runs in a single
    task, so callers should split large groups first.
    """
    num_keys = len(keys)

    def process_partition(partition: Rows) -> Rows:
        for key, group_rows in groupby(partition, lambda row: row[:num_keys]):
            yield from func(key, (row[num_keys:] for row in group_rows))

    value_columns = [column for column in df.columns if column not in keys]
    sorted_df = (
        df.select(*keys, *value_columns)
        .repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
    )
    return map_rows(sorted_df, process_partition, schema)


def save(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to the shared scratch directory and clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def to_utf8_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def document_key_columns() -> list[Column]:
    """Return the `DOCUMENT_KEY` columns: `doc_id` and both halves of a 128-bit hash of `text`."""
    key_exprs = (
        col("doc_id").cast("bigint"),
        xxhash64(to_utf8_bytes()),
        xxhash64(lit(1), to_utf8_bytes()),
    )
    return [expr.alias(name) for expr, name in zip(key_exprs, DOCUMENT_KEY)]


def select_texts(docs_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select `doc_id`, binary `text` and `extra_columns`, repartitioning if there are few files."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return repartition_if_few_files(
        docs_df.select(doc_id, to_utf8_bytes().alias("text"), *extra_columns), "doc_id"
    )


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select `DOCUMENT_KEY` and binary `text`, repartitioned as in `select_texts`."""
    return select_texts(docs_df).select(*document_key_columns(), "text")


def select_keyed_rows(docs_df: DataFrame) -> DataFrame:
    """Select `DOCUMENT_KEY` and nest all input columns in a `row` struct to avoid name collisions."""
    return docs_df.select(*document_key_columns(), struct("*").alias("row"))


def pack_join_key(df: DataFrame, keys: Sequence[str], *value_columns: str) -> DataFrame:
    """Pack `keys` into a `key` struct and select it with `value_columns`.

    Joins on the struct are null-safe, and grouping by it afterwards needs no extra shuffle.
    """
    return df.select(struct(*keys).alias("key"), *value_columns)


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a side that grows with the corpus is never broadcast."""
    return df.hint("merge")


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Rows:
    for batch in batches:
        for start in range(0, batch.num_rows, _DECODE_BATCH_ROWS):
            columns = batch.slice(start, _DECODE_BATCH_ROWS).columns
            yield from zip(*[column.to_pylist() for column in columns])


def _rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def build_batch(buffer: list[tuple]) -> pa.RecordBatch:
        columns = [
            pa.array(values, dtype) for values, dtype in zip(zip(*buffer), schema.types)
        ]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    variable_width_indices = [
        i for i, dtype in enumerate(schema.types) if not pa.types.is_primitive(dtype)
    ]
    buffer, num_items = [], 0
    for row in rows:
        buffer.append(row)
        for i in variable_width_indices:
            if isinstance(row[i], (bytes, str, list, np.ndarray)):
                num_items += len(row[i])
        if len(buffer) >= _MAX_BATCH_ROWS or num_items >= _MAX_BATCH_ITEMS:
            yield build_batch(buffer)
            buffer, num_items = [], 0
    if buffer:
        yield build_batch(buffer)
