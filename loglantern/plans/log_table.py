"""The typed log table, partitioned by UTC date: loading, merging and retention.

Every job here can be rerun after an interruption, and first commits any pending staged upsert.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    explode,
    lit,
    transform,
    xxhash64,
)
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, TimestampType

from loglantern.functions.metrics import (
    TOTAL_COLUMNS,
    is_error,
    all_not_null,
    request_total_aggs,
    sum_columns,
)
from loglantern.functions.times import hour_start, parse_iso, utc_date
from loglantern.operators.batches import explode_batch_logs, parse_batches
from loglantern.operators.records import parse_timestamps
from loglantern.operators.scaling import join_lookup, repeat_rows
from loglantern.plans.hourly import validate_parsed_batches
from loglantern.schemas import BATCH_KEY, LOG_SCHEMA, LOG_COLUMNS, build_schema
from loglantern.session import materialize, run_concurrently
from loglantern.sources import tables
from loglantern.sources.json_arrays import Arrays
from loglantern.sources.zones import Zones, read_raw_zone

LOG_TABLE = "api_logs"
BATCH_INDEX = "api_logs_batches"
EXPIRED_BATCHES = "expired_batches"
HOURLY_SUMMARIES = "hourly_summaries"
RETENTION_DAYS = 14
LANDED_BUCKET = "(landed)"

# `bucket` and `batch_id` are null for rows that did not come from a raw batch.
_LOG_TABLE_SCHEMA = build_schema(
    **{field.name: field.dataType for field in LOG_SCHEMA},
    bucket=StringType(),
    batch_id=StringType(),
    log_date=DateType(),
)
_BATCH_INDEX_SCHEMA = build_schema(
    bucket=StringType(), batch_id=StringType(), log_date=DateType()
)
_HOURLY_SUMMARY_SCHEMA = build_schema(
    log_date=DateType(),
    hour_start=TimestampType(),
    endpoint=StringType(),
    total_requests=LongType(),
    error_count=LongType(),
    latency_count=LongType(),
    latency_sum=DecimalType(38, 0),
)


def read_log_table(spark: SparkSession, zones: Zones) -> DataFrame:
    """Read the log table, including `bucket`, `batch_id` and the partition column `log_date`."""
    return tables.read_if_exists(spark, zones.processed(LOG_TABLE), _LOG_TABLE_SCHEMA)


def read_hourly_summaries(spark: SparkSession, zones: Zones) -> DataFrame:
    """Read the totals per hour and endpoint that replace expired requests."""
    return tables.read_if_exists(
        spark, zones.processed(HOURLY_SUMMARIES), _HOURLY_SUMMARY_SCHEMA
    )


def import_logs(logs: DataFrame, zones: Zones) -> None:
    """Append typed rows to the log table as is, for example to bootstrap it from a copy.

    There is no shuffle: each task writes to the date partitions it reads, which are few if the
    input is roughly in arrival order.
    """
    dated_logs = logs.withColumn("log_date", utc_date())
    dated_logs.write.mode("append").partitionBy("log_date").parquet(
        _recover_log_table(logs.sparkSession, zones)
    )


def load_log_table(
    raw_objects: DataFrame, zones: Zones, batch_id: str | None = None
) -> None:
    """Load one batch id, or all batches, replacing any rows previously loaded from them.

    Rows are partitioned by the date of their own timestamp; rows without one go to the null
    partition.
    """
    batches = parse_batches(raw_objects, batch_id)
    dates = transform(
        "records", lambda record: utc_date(parse_iso(record["timestamp"]))
    )
    parse_status = validate_parsed_batches(
        batches, zones, array_distinct(dates).alias("dates")
    )
    batch_partitions = parse_status.select(
        *BATCH_KEY, explode("dates").alias("log_date")
    )
    _replace_batches(
        explode_batch_logs(batches),
        parse_status.select(*BATCH_KEY),
        batch_partitions,
        zones,
    )


def load_batch_files(batches: Arrays, zones: Zones) -> None:
    """Like `load_log_table`, but for plain files read by `buckets.read_batch_files`."""
    batch_partitions = batches.elements.select(
        *BATCH_KEY, utc_date().alias("log_date")
    ).distinct()
    batch_partitions = materialize(batch_partitions, "placements")
    _replace_batches(
        batches.elements, batches.files.select(*BATCH_KEY), batch_partitions, zones
    )


def load_landed_batches(
    spark: SparkSession, zones: Zones, batch_id: str | None = None
) -> None:
    """Like `load_log_table`, but for the JSON Lines batches in the raw zone.

    Their `bucket` is `LANDED_BUCKET`. A batch that a stream has appended to is reloaded in full.
    """
    landed_logs = read_raw_zone(spark, zones, batch_id).withColumn(
        "bucket", lit(LANDED_BUCKET)
    )
    batch_partitions = landed_logs.select(
        *BATCH_KEY, utc_date().alias("log_date")
    ).distinct()
    batch_partitions = materialize(batch_partitions, "placements")
    _replace_batches(
        landed_logs, batch_partitions.select(*BATCH_KEY), batch_partitions, zones
    )


def describe_log_table(spark: SparkSession, zones: Zones) -> DataFrame:
    """Return the request, error and batch counts and the time range for each log table date."""
    return (
        read_log_table(spark, zones)
        .groupBy("log_date")
        .agg(
            count("*").alias("request_count"),
            count_if(is_error()).alias("error_count"),
            count_distinct(*BATCH_KEY).alias("batch_count"),
            F.min("timestamp").alias("first_request"),
            F.max("timestamp").alias("last_request"),
        )
    )


def merge_records(records: DataFrame, zones: Zones) -> DataFrame:
    """Append the incoming records missing from the log table and return row counts per date.

    Records are matched on all seven columns, and each ends up with the larger of its counts in the
    table and in the input. Only missing copies are appended, so reruns are idempotent. Existing
    rows are read only from the input's date partitions, and compared only if their hash occurs in
    the input. Expired rows cannot be compared, so a record resent for an expired date counts as new.
    """
    spark = records.sparkSession
    path = _recover_log_table(records.sparkSession, zones)
    counts_before = materialize(
        _count_rows_per_date(read_log_table(spark, zones)), "sizes"
    )
    incoming = (
        parse_timestamps(records).groupBy(*LOG_COLUMNS).agg(count("*").alias("missing"))
    )
    row_hash = xxhash64(*LOG_COLUMNS)
    incoming = materialize(
        incoming.withColumns({"log_date": utc_date(), "hash": row_hash}), "delivery"
    )
    dates = tables.distinct_dates(incoming, "log_date")
    existing = (
        tables.read_partitions(spark, path, _LOG_TABLE_SCHEMA, "log_date", dates)
        .withColumn("hash", row_hash)
        .join(incoming.select("hash"), "hash", "semi")
        .groupBy(*LOG_COLUMNS)
        .count()
    )
    missing_counts = join_lookup(incoming, existing, LOG_COLUMNS, "left").select(
        *LOG_COLUMNS, (col("missing") - coalesce("count", lit(0))).alias("missing")
    )
    new_rows = repeat_rows(missing_counts, "missing").withColumn("log_date", utc_date())
    tables.append_partitions(new_rows, path, "log_date")

    counts_after = _count_rows_per_date(read_log_table(spark, zones)).withColumnRenamed(
        "rows", "rows_after"
    )
    rows_before = coalesce("rows", lit(0))
    return join_lookup(counts_after, counts_before, ["log_date"], "left").select(
        "log_date",
        rows_before.alias("rows_before"),
        (col("rows_after") - rows_before).alias("rows_added"),
        "rows_after",
    )


def expire_old_logs(
    spark: SparkSession, zones: Zones, keep_days: int = RETENTION_DAYS
) -> None:
    """Replace requests older than the table's last `keep_days` days with hourly summaries.

    Rows without a timestamp are retained. Before a partition is truncated, its per-file totals are
    appended to a journal, and its summaries are rebuilt from the deduplicated journal. Neither an
    interruption nor late-arriving rows for an expired date can lose or double-count a request.
    """
    if keep_days < 1:
        raise ValueError("keep_days must be at least 1")
    path = _recover_log_table(spark, zones)
    journal_path = zones.state("expired_files")
    logs = read_log_table(spark, zones)
    dates = logs.select("log_date").distinct()
    age_days = date_diff(dates.agg(F.max("log_date")).scalar(), "log_date")
    expired_dates = tables.distinct_dates(
        dates.filter(age_days >= keep_days), "log_date"
    )
    if not expired_dates:
        return

    keys = ["log_date", "hour_start", "endpoint"]
    is_expired = col("log_date").isin(
        [lit(date).cast("date") for date in expired_dates]
    )
    file_totals = (
        spark.read.schema(_LOG_TABLE_SCHEMA)
        .parquet(path)
        .filter(is_expired)
        .withColumns({"file": col("_metadata.file_name"), "hour_start": hour_start()})
        .groupBy("file", *keys)
        .agg(*request_total_aggs())
    )
    expired_batches = logs.filter(is_expired & all_not_null(*BATCH_KEY))
    run_concurrently(
        spark,
        lambda: tables.append_partitions(file_totals, journal_path, "log_date"),
        lambda: _append_batch_index(expired_batches, zones.state(EXPIRED_BATCHES)),
    )
    journal_entries = tables.read_partitions(
        spark, journal_path, file_totals.schema, "log_date", expired_dates
    )
    summaries = (
        journal_entries.distinct().groupBy(*keys).agg(*sum_columns(*TOTAL_COLUMNS))
    )
    tables.overwrite_partitions(
        summaries, zones.processed(HOURLY_SUMMARIES), ["log_date"]
    )
    tables.vacate_dates(logs, path, "log_date", expired_dates)


def describe_retention(spark: SparkSession, zones: Zones) -> DataFrame:
    """Return the retained row count and the summary totals of expired requests for each date."""
    retained = _count_rows_per_date(read_log_table(spark, zones)).withColumnRenamed(
        "rows", "rows_kept"
    )
    summarised = read_hourly_summaries(spark, zones).select(
        "log_date",
        lit(1).alias("summary_rows"),
        col("total_requests").alias("requests_summarised"),
        col("error_count").alias("errors_summarised"),
    )
    combined = retained.unionByName(summarised, allowMissingColumns=True)
    return (
        combined.groupBy("log_date").agg(*sum_columns(*combined.columns[1:])).fillna(0)
    )


def _replace_batches(
    logs: DataFrame, batch_keys: DataFrame, batch_partitions: DataFrame, zones: Zones
) -> None:
    """Replace the table's rows for the batches in `batch_keys` with `logs`.

    A separate index records each batch's date partitions before its rows are written, so that later
    loads can find them without a full table scan. A batch's expired rows are already included in
    the summaries and are not reloaded.
    """
    spark = logs.sparkSession
    index_path = zones.processed(BATCH_INDEX)
    expired_batches = tables.read_if_exists(
        spark, zones.state(EXPIRED_BATCHES), _BATCH_INDEX_SCHEMA
    )
    rows = (
        logs.withColumn("log_date", utc_date())
        .join(
            expired_batches.join(batch_keys, BATCH_KEY, "semi"),
            _BATCH_INDEX_SCHEMA.fieldNames(),
            "anti",
        )
        .select(*_LOG_TABLE_SCHEMA.fieldNames())
    )
    # Files are listed eagerly here, so `existing_index` excludes the entries this load appends.
    existing_index = tables.read_if_exists(spark, index_path, _BATCH_INDEX_SCHEMA)
    _append_batch_index(batch_partitions, index_path)
    tables.upsert_by_key(
        rows, batch_keys, existing_index, _recover_log_table(spark, zones), "log_date"
    )


def _recover_log_table(spark: SparkSession, zones: Zones) -> str:
    """Commit any pending staged upsert and return the log table's path."""
    path = zones.processed(LOG_TABLE)
    tables.commit_staged_upsert(spark, path, _LOG_TABLE_SCHEMA, "log_date")
    return path


def _append_batch_index(rows: DataFrame, path: str) -> None:
    rows.select(*_BATCH_INDEX_SCHEMA.fieldNames()).distinct().write.mode(
        "append"
    ).parquet(path)


def _count_rows_per_date(logs: DataFrame) -> DataFrame:
    return logs.groupBy("log_date").agg(count("*").alias("rows"))
