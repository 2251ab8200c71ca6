"""Storage zone paths, and reading and writing the raw zone's JSON batches."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StringType, StructField, StructType

from loglantern.functions.times import (
    format_iso,
    hour_start,
    hourly_batch_id,
    parse_iso,
)
from loglantern.operators.scaling import with_salt
from loglantern.schemas import LOG_COLUMNS, RECORD_SCHEMA
from loglantern.session import default_settings, materialize_small
from loglantern.sources.tables import overwrite_partitions, read_if_exists

UNDATED_BATCH_ID = "undated"
# About 100 MB of JSON.
MAX_ROWS_PER_FILE = 500_000
# Use more tasks than files so that two full salt buckets rarely hash to the same task.
_TASKS_PER_FILE = 4
# Late records are small but span many hourly partitions. Limit AQE coalescing so that file
# creation is still spread across all cores.
_SMALL_FILES_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64KB"}


@dataclass(frozen=True)
class Zones:
    """Output paths for jobs. `root` is a local directory or a URI such as `s3a://bucket`."""

    root: str

    def raw(self) -> str:
        """Return the path for raw requests, stored as JSON batches."""
        return self._path("raw")

    def processed(self, name: str) -> str:
        """Return the path for typed tables, snapshots and the batch job's reports."""
        return self._path("processed", name)

    def analytics(self, name: str) -> str:
        """Return the path for published reports and alerts."""
        return self._path("analytics", name)

    def quarantine(self, name: str) -> str:
        """Return the path for input that could not be processed."""
        return self._path("quarantine", name)

    def state(self, name: str) -> str:
        """Return the path for checkpoints and job state, which must be kept with the output."""
        return self._path("state", name)

    def _path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])


def write_raw_batches(
    logs: DataFrame,
    zones: Zones,
    batch_id: str | None = None,
    file_rows: int = MAX_ROWS_PER_FILE,
) -> list[str]:
    """Write log rows as JSON Lines under `raw/batch_id=<id>`, overwriting only those partitions.

    All rows go to `batch_id` if it is given. Otherwise rows are partitioned by UTC hour, and those
    with a null timestamp go to `undated`. A batch with more than `file_rows` rows is salted across
    several tasks. Sizing uses row counts because repeated rows compress to very few bytes.
    Returns the IDs of the batches written.
    """
    if batch_id is None:
        batch_key = hour_start()
        batch_id_col = raw_batch_id("batch_id")
    else:
        batch_key = batch_id_col = lit(batch_id)
    df = logs.select(*LOG_COLUMNS, batch_key.alias("batch_id"))
    # At most one row per hour, so this is small enough to collect.
    counts = materialize_small(df.groupBy("batch_id").count(), "counts")
    batch_sizes = dict(counts.select(batch_id_col, "count").collect())
    df = with_salt(df, "batch_id", file_rows, counts)
    # Set an explicit partition count so that AQE does not coalesce the partitions by byte size.
    cores = logs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        cores, math.ceil(_TASKS_PER_FILE * sum(batch_sizes.values()) / file_rows)
    )
    df = df.repartition(num_partitions, "batch_id", "portion")
    df = df.drop("portion").withColumn("batch_id", batch_id_col)
    overwrite_partitions(
        _to_raw_records(df), zones.raw(), ["batch_id"], "json", rebalance=False
    )
    return sorted(batch_sizes)


def raw_batch_id(timestamp: Column | str = "timestamp") -> Column:
    """Return the batch ID that `write_raw_batches` assigns to `timestamp` by default."""
    return coalesce(hourly_batch_id(timestamp), lit(UNDATED_BATCH_ID))


def write_raw_zone(df: DataFrame, zones: Zones, subpartition_col: str) -> None:
    """Write rows to the raw zone, partitioned by `batch_id` and `subpartition_col`."""
    with default_settings(df.sparkSession, _SMALL_FILES_CONF):
        overwrite_partitions(
            _to_raw_records(df), zones.raw(), ["batch_id", subpartition_col], "json"
        )


def read_raw_zone(
    spark: SparkSession,
    zones: Zones,
    batch_id: str | None = None,
    schema: StructType = RECORD_SCHEMA,
) -> DataFrame:
    """Read one raw batch, or all of them, as typed rows with a `batch_id` column."""
    read_schema = StructType([StructField("batch_id", StringType()), *schema.fields])
    path = zones.raw() if batch_id is None else f"{zones.raw()}/batch_id={batch_id}"
    records = read_if_exists(
        spark, path, read_schema, "json", basePath=zones.raw(), mode="FAILFAST"
    )
    return records.withColumn("timestamp", parse_iso(col("timestamp")))


def _to_raw_records(logs: DataFrame) -> DataFrame:
    return logs.withColumn("timestamp", format_iso())
