"""Read and write tables on any Hadoop-compatible file system.

Existing data is only ever replaced through Spark's built-in overwrite modes.
"""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, count_if, explode, lit
from pyspark.sql.types import StructType

from loglantern.schemas import RECORD_SCHEMA
from loglantern.session import run_concurrently
from loglantern.sources.hadoop import Storage

# Prevents a lagging stream from processing its entire backlog in one micro-batch.
BYTES_PER_MICRO_BATCH = 16 * 2**30

# The directory name Spark uses for null partition values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_STAGING_DIR = "_staged"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_records(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read raw log records from Parquet or JSON files. Malformed JSON fails the job."""
    records = spark.read.load(
        path, format=file_format, schema=RECORD_SCHEMA, mode="FAILFAST"
    )
    return records.select(*RECORD_SCHEMA.fieldNames())


def stream_table(
    spark: SparkSession, path: str, schema: StructType, max_bytes: int | None = None
) -> DataFrame:
    """Read a Parquet file or directory as a stream that picks up new files, oldest first.

    Each micro-batch contains about `max_bytes` of files, or all pending files if no limit is set.
    """
    reader = spark.readStream.schema(schema)
    if max_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    if path.endswith(".parquet"):
        # The file source only accepts directories and globs; this glob matches just the given path.
        path = path.removesuffix("t") + "[t]"
    return reader.parquet(path).select(*schema.fieldNames())


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).limit(0)


def read_if_exists(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if Storage(spark).is_absent(path):
        return create_empty_df(spark, schema)
    try:
        rows = spark.read.load(path, format=file_format, schema=schema, **options)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return create_empty_df(spark, schema)
    return rows.select(*schema.fieldNames())


def read_partitions(
    spark: SparkSession, path: str, schema: StructType, column: str, dates: Sequence
) -> DataFrame:
    """Read the given date partitions of a table without listing its other partitions."""
    if not dates:
        return create_empty_df(spark, schema)
    partition_names = ",".join(partition_name(column, date) for date in dates)
    return read_if_exists(spark, f"{path}/{{{partition_names}}}", schema, basePath=path)


def distinct_dates(rows: DataFrame, column: str) -> list[str | None]:
    """Collect the distinct values of a date column, including null.

    The result is small because dates have low cardinality. Values are cast to strings in Spark
    because Python dates cannot represent the years 0 and 10000.
    """
    dates = rows.select(column).distinct()
    return [row[0] for row in dates.select(col(column).cast("string")).collect()]


def count_per_date(
    rows: DataFrame, column: str, condition: Column
) -> dict[str | None, int]:
    """Count the rows matching `condition` per date, with dates formatted as in `distinct_dates`."""
    counts = rows.groupBy(column).agg(count_if(condition).alias("count"))
    return dict(counts.select(col(column).cast("string"), "count").collect())


def write_report(report: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite the Parquet report at `path`. Use `single_file` only for small reports."""
    if single_file:
        report = report.repartition(1)
    report.write.mode("overwrite").parquet(path)


def append_partitions(rows: DataFrame, path: str, column: str) -> None:
    """Append rows to a partitioned Parquet table, rebalancing for evenly sized files."""
    rows.hint("rebalance", column).write.mode("append").partitionBy(column).parquet(
        path
    )


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    file_format: str = "parquet",
    rebalance: bool = True,
    order: Sequence[str] = (),
) -> None:
    """Dynamically overwrite the partitions present in `rows`, leaving all others unchanged.

    Rebalancing writes a small partition as one file and spreads a large one across many tasks.
    Rows within each file are sorted by `order`.
    """
    output_df = rows.hint("rebalance", *columns) if rebalance else rows
    if order:
        output_df = output_df.sortWithinPartitions(*columns, *order)
    writer = output_df.write.option("partitionOverwriteMode", "dynamic")
    writer.save(path, format=file_format, mode="overwrite", partitionBy=list(columns))


def overwrite_date_partitions(
    rows: DataFrame, path: str, column: str, dates: Iterable
) -> None:
    """Overwrite the given date partitions with `rows`, truncating those that receive no rows."""
    populated_dates = set(distinct_dates(rows, column))
    if populated_dates:
        overwrite_partitions(rows, path, [column])
    vacate_dates(
        rows, path, column, [date for date in dates if date not in populated_dates]
    )


def vacate_dates(table: DataFrame, path: str, column: str, dates: Iterable) -> None:
    """Truncate the given date partitions by overwriting them with an empty DataFrame."""
    empty_df = create_empty_df(table.sparkSession, table.drop(column).schema)
    partition_paths = [f"{path}/{partition_name(column, date)}" for date in dates]
    run_concurrently(
        table.sparkSession,
        *[
            partial(write_report, empty_df, partition_path)
            for partition_path in partition_paths
        ],
    )


def upsert_by_key(
    rows: DataFrame, keys: DataFrame, key_dates: DataFrame, path: str, column: str
) -> None:
    """Delete the rows matching `keys` from a date-partitioned table, then append `rows`.

    `key_dates` must include every (key, date) pair stored in the table for those keys. No other
    partitions are read or rewritten, so loading new keys is a plain append. Retained rows are
    staged next to the table before their partitions are overwritten. Call `commit_staged_upsert`
    before reading `key_dates`, so that a run interrupted at any point can be safely retried.
    """
    spark = rows.sparkSession
    affected_dates = distinct_dates(key_dates.join(keys, keys.columns, "semi"), column)
    if affected_dates:
        existing_df = read_partitions(spark, path, rows.schema, column, affected_dates)
        write_report(
            existing_df.join(keys, keys.columns, "anti"), f"{path}{_STAGING_DIR}/rows"
        )
        dates = explode(lit(affected_dates).cast("array<string>")).alias("date")
        write_report(
            spark.range(1, numPartitions=1).select(dates), f"{path}{_STAGING_DIR}/dates"
        )
        commit_staged_upsert(spark, path, rows.schema, column)
    append_partitions(rows, path, column)


def commit_staged_upsert(
    spark: SparkSession, path: str, schema: StructType, column: str
) -> None:
    """Commit any rows still staged by `upsert_by_key`, such as after an interrupted run."""
    staged_dates_df = read_if_exists(
        spark, f"{path}{_STAGING_DIR}/dates", "date string"
    )
    dates = (
        [row[0] for row in staged_dates_df.collect()]
        if staged_dates_df.inputFiles()
        else []
    )
    if dates:
        overwrite_date_partitions(
            read_table(spark, f"{path}{_STAGING_DIR}/rows", schema), path, column, dates
        )
        write_report(
            create_empty_df(spark, staged_dates_df.schema),
            f"{path}{_STAGING_DIR}/dates",
        )
        write_report(create_empty_df(spark, schema), f"{path}{_STAGING_DIR}/rows")


def partition_name(column: str, date: str | None) -> str:
    """Return the partition directory name for a date."""
    return f"{column}={_NULL_PARTITION if date is None else date}"


def partition_name_column(column: str) -> Column:
    """Return a column expression for the `partition_name` of each row's date."""
    date = coalesce(col(column).cast("string"), lit(_NULL_PARTITION))
    return concat(lit(f"{column}="), date)
