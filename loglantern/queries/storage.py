"""Queries on stored batches and snapshots, and table maintenance jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros, when

from loglantern.functions.times import MICROS_PER_HOUR
from loglantern.operators import alerts, batches, oversight, snapshots, statistics
from loglantern.plans import (
    buckets,
    history,
    hourly,
    log_table,
    recovery,
    restore,
    snapshot_files,
)
from loglantern.queries import inputs
from loglantern.schemas import BATCH_KEY
from loglantern.session import materialize, new_scratch_path
from loglantern.sources.objects import read_objects
from loglantern.sources.zones import read_raw_zone, write_raw_batches


def land_raw_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Write the log table to the raw zone as hourly JSON batches and read them back."""
    zones = inputs.scratch_zones(spark)
    write_raw_batches(inputs.logs(spark, folder), zones)
    return read_raw_zone(spark, zones)


def land_to_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land the logs, write hourly snapshots, check the latest for alerts and summarise each batch."""
    zones = inputs.scratch_zones(spark)
    latest_alerts = buckets.run_landing_pipeline(inputs.logs(spark, folder), zones)
    landed_batches = buckets.read_last_landing(spark, zones)
    summaries = snapshots.summarise_snapshots(
        *snapshot_files.read_snapshots(spark, [zones.root])
    )
    summaries = materialize(summaries, "summaries")
    is_latest = col("batch_id") == summaries.agg(F.max("batch_id")).scalar()
    return landed_batches.join(summaries, "batch_id", "left").select(
        "batch_id",
        "landed_records",
        col("object_key").alias("snapshot_key"),
        *["endpoint_count", "total_requests", "error_count", "alert_count"],
        when(is_latest, lit(latest_alerts.count()).cast("bigint")).alias(
            "checked_alerts"
        ),
    )


def salvage_failed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Recover the valid records from raw batches that fail to parse."""
    zones = inputs.scratch_zones(spark)
    recovery.salvage_batches(inputs.table(spark, folder, "raw_objects"), zones)
    return recovery.read_recovered_records(spark, zones)


def read_raw_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Read all current raw batches as typed rows, and report malformed batches."""
    objects = inputs.table(spark, folder, "raw_objects")
    return hourly.read_batches(objects, inputs.scratch_zones(spark))


def batch_endpoint_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute statistics per raw batch and endpoint without writing any output."""
    logs = batches.read_raw_batches(inputs.table(spark, folder, "raw_objects"))
    return statistics.batch_endpoint_stats(logs, BATCH_KEY)


def hourly_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the hourly pipeline on every batch and return the saved statistics with alert counts."""
    zones = inputs.scratch_zones(spark)
    hourly.run_hourly_pipeline(inputs.table(spark, folder, "raw_objects"), zones)
    saved_snapshots = snapshots.parse_snapshots(
        hourly.read_saved_snapshots(spark, zones)
    )
    stats = snapshots.explode_snapshot_stats(saved_snapshots)
    return stats.withColumn("alert_count", alerts.alert_count(struct("*")))


def validate_raw_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation status of every raw zone object, and quarantine invalid batches."""
    objects = inputs.table(spark, folder, "raw_objects")
    return hourly.validate_raw_zone(objects, inputs.scratch_zones(spark))


def unprocessed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw batches whose snapshot is missing or older than the batch."""
    raw_objects = inputs.table(spark, folder, "raw_objects")
    return oversight.unprocessed_batches(
        raw_objects, inputs.table(spark, folder, "snapshot_objects")
    )


def missed_hourly_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ranges of consecutive hours in which a site landed no raw batch."""
    return oversight.missed_hourly_runs(inputs.table(spark, folder, "raw_objects"))


def site_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Return the age of each site's latest batch and snapshot, and whether its runs have stopped."""
    raw_objects = inputs.table(spark, folder, "raw_objects")
    return oversight.site_freshness(
        raw_objects, inputs.table(spark, folder, "snapshot_objects")
    )


def reconcile_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Find endpoints whose stored statistics differ from those recomputed from the raw batch."""
    raw_objects = inputs.table(spark, folder, "raw_objects")
    return oversight.reconcile_snapshots(
        raw_objects, inputs.table(spark, folder, "snapshot_objects")
    )


def list_result_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """List each site's snapshots, newest first, without parsing them."""
    return snapshots.list_result_snapshots(
        inputs.table(spark, folder, "snapshot_objects")
    )


def read_result_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Read the statistics from all current snapshots, and report unreadable snapshots."""
    parsed = snapshots.parse_snapshots(inputs.table(spark, folder, "snapshot_objects"))
    hourly.validate_parsed_snapshots(parsed, inputs.scratch_zones(spark))
    return snapshots.explode_snapshot_stats(parsed)


def write_result_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Export the current snapshots to named files and return the counts read back from each."""
    objects = inputs.table(spark, folder, "snapshot_objects")
    zones = inputs.scratch_zones(spark)
    return snapshot_files.export_stored_snapshots(
        objects, new_scratch_path(spark, "buckets"), zones
    )


def restore_buckets_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Restore all batches and snapshots to their state one hour before the last write."""
    raw_objects = inputs.table(spark, folder, "raw_objects")
    snapshot_objects = inputs.table(spark, folder, "snapshot_objects")
    last_write_micros = (
        raw_objects.union(snapshot_objects)
        .agg(F.max(unix_micros("last_modified")))
        .first()[0]
        or 0
    )
    as_of = timestamp_micros(lit(last_write_micros - MICROS_PER_HOUR))
    return restore.restore_buckets(
        raw_objects, snapshot_objects, as_of, new_scratch_path(spark, "buckets")
    )


def newest_snapshot_pointers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the key and version of each site's latest snapshot without reading object bodies."""
    return snapshots.get_latest_snapshot_pointers(
        inputs.table(spark, folder, "snapshot_objects")
    )


def latest_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return the statistics from each site's latest snapshot."""
    return snapshots.latest_results(inputs.table(spark, folder, "snapshot_objects"))


def check_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alerts for each site's latest snapshot, and report unreadable snapshots."""
    objects = inputs.table(spark, folder, "snapshot_objects")
    return hourly.check_alerts(objects, inputs.scratch_zones(spark))


def health_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's health status based on its latest snapshot."""
    objects = read_objects(spark, inputs.table_path(folder, "snapshot_objects"))
    return snapshots.health_status(snapshots.parse_latest_snapshots(objects))


def snapshot_alert_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alerts for all current snapshots."""
    objects = inputs.table(spark, folder, "snapshot_objects")
    return snapshots.snapshot_alerts(snapshots.parse_snapshots(objects))


def snapshot_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily totals per endpoint across all sites, using only snapshots."""
    return snapshots.snapshot_daily_rollup(
        inputs.table(spark, folder, "snapshot_objects")
    )


def upsert_endpoint_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each readable raw batch's statistics into the stored history and return the result."""
    zones = inputs.scratch_zones(spark)
    history.import_snapshots(inputs.table(spark, folder, "snapshot_objects"), zones)
    history.backfill_batches(inputs.table(spark, folder, "raw_objects"), zones)
    return history.read_history(spark, zones)


def load_log_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw batches into a date-partitioned log table and return a summary per date."""
    zones = inputs.scratch_zones(spark)
    log_table.load_log_table(inputs.table(spark, folder, "raw_objects"), zones)
    return log_table.describe_log_table(spark, zones)


def merge_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the raw records into a copy of the log table and return the rows added per date."""
    zones = inputs.scratch_zones(spark)
    log_table.import_logs(inputs.logs(spark, folder), zones)
    return log_table.merge_records(inputs.table(spark, folder, "log_records"), zones)


def expire_old_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Apply 14-day retention to a copy of the log table and return a summary per date."""
    zones = inputs.scratch_zones(spark)
    log_table.import_logs(inputs.logs(spark, folder), zones)
    log_table.expire_old_logs(spark, zones)
    return log_table.describe_retention(spark, zones)
