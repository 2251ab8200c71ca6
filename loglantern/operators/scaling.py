"""Helpers that keep ordered and per-key operations distributed under data skew.

A plain window sends all rows of a key to one task. These helpers split a key's rows into blocks,
such as minutes, process each block independently, and combine only one summary row per block.
This costs extra shuffles, so hot keys can be separated from the other keys first.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    first,
    greatest,
    lead,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from loglantern.session import materialize

# A key with more rows than this is a hot key: its rows are spread across tasks.
HOT_KEY_ROWS = 20_000
# Maximum number of values that `filter_by_key_values` pushes down as a filter.
MAX_PUSHDOWN_VALUES = 100

_MAX_HOT_KEYS = 1_000_000
_COPIES_PER_TASK = 100_000


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup`, which has one row per key, using null-safe equality.

    Spark broadcasts the lookup only if it is small enough. Otherwise both sides are shuffled for
    the join itself, which is the plan shape adaptive query execution needs to split a skewed key.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def semi_join_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `df` to `keys_df` on all columns of `keys_df`.

    The keys are materialized first, so Spark knows their size before it starts shuffling `df`.
    """
    return df.join(materialize(keys_df, "keys"), keys_df.columns, "semi")


def filter_by_key_values(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` appears in `keys_df`, using null-safe equality.

    A few values are pushed down as equality predicates, which let Parquet skip pages in sorted
    files. Larger sets fall back to a semi join.
    """
    values = [row[0] for row in keys_df.select(key).take(MAX_PUSHDOWN_VALUES + 1)]
    if len(values) > MAX_PUSHDOWN_VALUES:
        return join_lookup(
            df, materialize(keys_df.select(key), "wanted"), [key], "semi"
        )
    return df.filter(reduce(operator.or_, map(col(key).eqNullSafe, values), lit(False)))


def with_hot_key_flag(
    df: DataFrame, key: str, busy_rows: int = HOT_KEY_ROWS, weight: Column | None = None
) -> DataFrame:
    """Add `busy`, which flags keys with over `busy_rows` rows and over a millionth of all rows.

    `weight` is the number of rows that each input row represents.
    """
    with_key_size = _with_hot_key_size(df, key, busy_rows, weight)
    return with_key_size.withColumn("busy", col("_size").isNotNull()).drop("_size")


def with_salt(
    df: DataFrame, key: str, rows_per_salt: int, key_counts: DataFrame | None = None
) -> DataFrame:
    """Add the salt column `portion`, which splits a key into groups of about `rows_per_salt` rows.

    The salt includes the partition id, so duplicate rows read by different tasks are spread out.
    If each key's `count` is already available, pass it as `key_counts` to avoid an extra scan.
    """
    num_salts = ceil(col("_size") / rows_per_salt)
    salt = pmod(xxhash64(spark_partition_id(), *df.columns), num_salts)
    weight = None if key_counts is None else col("count")
    with_key_size = _with_hot_key_size(df, key, rows_per_salt, weight, key_counts)
    return with_key_size.withColumn("portion", coalesce(salt, lit(0))).drop("_size")


def split_hot_keys(
    df: DataFrame, key: str, busy_rows: int = HOT_KEY_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into (regular-key rows, hot-key rows), as determined by `with_hot_key_flag`."""
    flagged = with_hot_key_flag(df, key, busy_rows)
    return flagged.filter(~col("busy")).drop("busy"), flagged.filter("busy").drop(
        "busy"
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their row number in `place`.

    Spark applies the limit in every task before the shuffle, so large groups stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def top_n_with_rank(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top `n` rows overall, with their row number as the first column, `place`."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias("place"), "*")


def with_lead_columns(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Add `next_<name>` for each of `value_columns`: its value in the key's next row, or null.

    `order_by` must be unique within a key, `block` must be non-decreasing in that order, and the
    values must be non-null. Only plain columns are accepted, because Spark would shuffle and sort
    an expression alongside its inputs, and do so separately for the last row of each block.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    key_window = Window.partitionBy(*keys).orderBy("_block")
    first_values = {
        f"_first_{name}": first(name).over(running_window) for name in value_columns
    }
    next_row_values = {
        f"next_{name}": lead(name).over(block_window) for name in value_columns
    }
    next_block_values = {
        f"next_{name}": lead(f"_first_{name}").over(key_window)
        for name in value_columns
    }
    with_leads = df.withColumn("_block", block).withColumns(
        next_row_values | first_values
    )
    is_block_end = col(f"next_{value_columns[0]}").isNull()
    block_ends = with_leads.filter(is_block_end).withColumns(next_block_values)
    return (
        with_leads.filter(~is_block_end)
        .unionByName(block_ends)
        .drop("_block", *first_values)
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    weight: Column,
    block: Column | None = None,
) -> DataFrame:
    """Add the `running_total` and `group_total` of `weight` per key, in ascending `order_by` order.

    If a key can have many rows, pass a `block` that is non-decreasing in that order.
    """

    def with_totals(
        input_df: DataFrame,
        partition_keys: Sequence[str],
        sort_column: Column,
        amount: Column,
    ) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(sort_column)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return input_df.withColumns(
            {
                "running_total": F.sum(amount).over(running_window),
                "group_total": F.sum(amount).over(full_window),
            }
        )

    if block is None:
        return with_totals(df, keys, order_by, weight)
    block_keys = [*keys, "_block"]
    df = df.withColumn("_block", block)
    block_sizes = df.groupBy(*block_keys).agg(F.sum(weight).alias("_size"))
    offsets = with_totals(block_sizes, keys, col("_block"), col("_size")).select(
        *block_keys,
        (col("running_total") - col("_size")).alias("_before"),
        "group_total",
    )
    local_totals = with_totals(df, block_keys, order_by, weight).drop("group_total")
    return (
        join_lookup(local_totals, offsets, block_keys)
        .withColumn("running_total", col("running_total") + col("_before"))
        .drop("_block", "_before")
    )


def nearest_rank_percentile(value: Column | str, percent: int) -> Column:
    """Aggregate `with_running_total` rows to the value at rank ceil(percent * n / 100)."""
    reaches_rank = col("running_total") * 100 >= col("group_total") * percent
    return F.min(when(reaches_rank, col(value) if isinstance(value, str) else value))


def with_run_number(
    df: DataFrame, keys: Sequence[str], start: Column, end: Column, max_gap: int
) -> DataFrame:
    """Add `run`, a per-key id shared by intervals at most `max_gap` apart (gaps and islands).

    `start` and `end` are integers. All rows of a key go to one task, so for a hot key pass time
    buckets, whose count is bounded by the time range, rather than individual requests.
    """
    window = Window.partitionBy(*keys).orderBy(start, end)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_run_flag = when(start - previous_max_end <= max_gap, 0).otherwise(1)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("run", new_run_flag).withColumn(
        "run", F.sum("run").over(running_window)
    )


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row the number of times given in `count_column`, and drop that column.

    Copies are generated in chunks, so a row with a large count is expanded by multiple tasks.
    """
    columns = [column for column in df.columns if column != count_column]
    count = col(count_column).cast("bigint")
    offsets = sequence(
        lit(0).cast("bigint"), count - 1, lit(_COPIES_PER_TASK).cast("bigint")
    )
    chunks = df.filter(count > 0).select("*", explode(offsets).alias("_offset"))
    chunk_size = least(count - col("_offset"), lit(_COPIES_PER_TASK)).cast("int")
    # Use an explicit partition count, because the chunks are tiny until they are exploded.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        chunks.repartition(num_partitions, *columns, "_offset")
        .select(*columns, explode(array_repeat(lit(True), chunk_size)))
        .select(*columns)
    )


def repartition_if_few_files(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a table with fewer files than cores, to parallelize expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *keys) if 0 < len(df.inputFiles()) < cores else df


def _with_hot_key_size(
    df: DataFrame,
    key: str,
    busy_rows: int,
    weight: Column | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Add `_size`, the row count of a hot key, or null for other keys.

    A hot key has over a millionth of all rows, so at most a million hashes are broadcast. A key
    whose hash collides with a hot key takes the slower path but gets the same result. Sizes are
    aggregated from `key_counts` if provided, otherwise from `df`.
    """
    hashed = df.withColumn("_hash", xxhash64(key))
    count_source = (
        hashed if key_counts is None else key_counts.withColumn("_hash", xxhash64(key))
    )
    size = F.count("*") if weight is None else F.sum(weight)
    key_sizes = count_source.groupBy("_hash").agg(size.alias("_size"))
    threshold = greatest(
        lit(busy_rows), key_sizes.agg(F.sum("_size") / _MAX_HOT_KEYS).scalar()
    )
    hot_keys = broadcast(key_sizes.filter(col("_size") > threshold))
    return hashed.join(hot_keys, "_hash", "left").drop("_hash")
