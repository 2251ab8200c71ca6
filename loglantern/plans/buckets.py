"""The hourly pipeline for buckets of plain files: from `raw/logs_<batch id>.json` to its snapshot.

The zones' root directory is itself such a bucket. Snapshots of landed batches and of the topic
pipeline are written there, so the alert and health checks treat it like any other bucket.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from loglantern.operators.alerts import DEFAULT_THRESHOLDS, Thresholds
from loglantern.operators.batches import INVALID_VERDICTS, batch_verdict
from loglantern.operators.records import parse_timestamps
from loglantern.operators.statistics import batch_endpoint_stats
from loglantern.operators.versions import RAW_BATCH
from loglantern.plans import hourly, manifest, snapshot_files
from loglantern.schemas import BATCH_KEY, LOG_COLUMNS, RECORD_SCHEMA
from loglantern.session import materialize
from loglantern.sources import files, tables
from loglantern.sources.json_arrays import Arrays, count_elements, read_arrays
from loglantern.sources.zones import (
    UNDATED_BATCH_ID,
    Zones,
    read_raw_zone,
    write_raw_batches,
)

LAST_LANDING = "last_landing"


def find_batches(
    spark: SparkSession, locations: Sequence[str], period: str = ""
) -> DataFrame:
    """List the batch files whose id starts with `period`, such as `2025-03` or a full id."""
    return RAW_BATCH.select(
        files.list_files(spark, locations, RAW_BATCH.prefix + period)
    )


def read_batch_files(
    spark: SparkSession, locations: Sequence[str], zones: Zones, period: str = ""
) -> Arrays:
    """Read batch files of any size, report malformed ones, and return the files and typed rows."""
    parse_status, records = read_arrays(
        find_batches(spark, locations, period), RECORD_SCHEMA
    )
    hourly.report_unparsed(parse_status, zones.quarantine(hourly.MALFORMED_BATCHES))
    return Arrays(
        parse_status, parse_timestamps(records.select(*BATCH_KEY, *LOG_COLUMNS))
    )


def validate_batch_files(
    spark: SparkSession,
    locations: Sequence[str],
    zones: Zones,
    max_body_bytes: int = 2**28,
) -> DataFrame:
    """Return a verdict for every file in `raw/`, of any size, and quarantine invalid batches.

    NOT_A_BATCH files are not opened and have no counts. The quarantine stores each body as a single
    value, so batches over `max_body_bytes` are listed without one. The raw zone is not modified.
    """
    listing = files.list_files(spark, locations, "raw/")
    counts = count_elements(
        RAW_BATCH.select(listing), RECORD_SCHEMA
    ).withColumnsRenamed({"elements": "record_count", "mistyped": "bad_record_count"})
    verdict = batch_verdict(superseded=lit(False))
    audit = listing.join(counts, "path", "left").withColumn("verdict", verdict)
    audit = materialize(audit, "audit")
    invalid_batches = files.with_bodies(
        audit.filter(col("verdict").isin(INVALID_VERDICTS)), max_body_bytes
    )
    quarantine_rows = invalid_batches.select(
        *hourly.AUDIT_COLUMNS, "last_modified", "body"
    )
    tables.write_report(quarantine_rows, zones.quarantine(hourly.INVALID_BATCHES))
    return audit.select(*hourly.AUDIT_COLUMNS)


def process_pending_batches(
    spark: SparkSession,
    locations: Sequence[str],
    zones: Zones,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    period: str = "",
) -> DataFrame:
    """Write a snapshot for each raw batch file whose snapshot is missing or stale.

    Returns every batch with the `reason` it was pending and its `outcome`: SKIPPED, PROCESSED or
    FAILED. Skipped files are not opened, and a failed batch stays pending. Alerts and failures are
    saved in `zones` before any snapshot, so an interrupted run loses none of them and a rerun
    completes the remaining work. A batch rewritten during a run is processed by the next run.
    """
    existing_snapshots = snapshot_files.find_snapshots(spark, locations, period)
    batches = manifest.with_pending_reason(
        find_batches(spark, locations, period), existing_snapshots, zones
    )
    batches = materialize(batches, "batches")
    parse_status = _process_files(
        batches.filter("reason IS NOT NULL"), locations, zones, thresholds
    )
    outcome = when(col("readable"), "PROCESSED").when(~col("readable"), "FAILED")
    return batches.join(parse_status.select("path", "readable"), "path", "left").select(
        *BATCH_KEY,
        "location",
        "reason",
        coalesce(outcome, lit("SKIPPED")).alias("outcome")
    )


def process_batch_files(
    spark: SparkSession,
    locations: Sequence[str],
    zones: Zones,
    batch_id: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Write the snapshot for one batch id, or for every batch, to the bucket of its raw file."""
    _process_files(
        find_batches(spark, locations, batch_id or ""), locations, zones, thresholds
    )


def run_landing_pipeline(
    logs: DataFrame, zones: Zones, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Land the rows as hourly batches, write their snapshots and return the latest one's alerts.

    The number of records read back from each batch is saved for `read_last_landing`.
    """
    batch_ids = write_raw_batches(logs, zones)
    record_counts = snapshot_landed_batches(logs.sparkSession, zones, batch_ids)
    tables.write_report(record_counts, zones.state(LAST_LANDING))
    return snapshot_files.check_zone_alerts(logs.sparkSession, zones, thresholds)


def read_last_landing(spark: SparkSession, zones: Zones) -> DataFrame:
    """Read the `landed_records` count per batch from the latest `run_landing_pipeline` run."""
    schema = "batch_id string, landed_records bigint"
    return tables.read_if_exists(spark, zones.state(LAST_LANDING), schema)


def snapshot_landed_batches(
    spark: SparkSession, zones: Zones, batch_ids: Sequence[str] | None = None
) -> DataFrame:
    """Write snapshots for the given landed or ingested batches, or for all of them.

    Returns each batch's `landed_records` count, computed in the same pass over its files. The
    undated batch gets no snapshot and is read only when the result is evaluated.
    """
    landed_logs = read_raw_zone(spark, zones)
    is_dated = col("batch_id") != UNDATED_BATCH_ID
    if batch_ids is not None:
        landed_logs = landed_logs.filter(col("batch_id").isin(list(batch_ids)))
    stats = materialize(batch_endpoint_stats(landed_logs.filter(is_dated)), "stats")
    snapshot_files.write_zone_snapshots(stats, zones)
    undated_counts = landed_logs.filter(~is_dated).select(
        "batch_id", lit(1).alias("total_requests")
    )
    request_counts = stats.select(*undated_counts.columns).union(undated_counts)
    return request_counts.groupBy("batch_id").agg(
        F.sum("total_requests").alias("landed_records")
    )


def _process_files(
    listing: DataFrame, locations: Sequence[str], zones: Zones, thresholds: Thresholds
) -> DataFrame:
    """Save the listed batches' outcomes, then their snapshots; return the files with `readable`."""
    batches = read_arrays(
        listing, RECORD_SCHEMA, ["endpoint", "status_code", "response_time_ms"]
    )
    if batches.files.isEmpty():
        return batches.files
    stats = materialize(
        batch_endpoint_stats(batches.elements, [*BATCH_KEY, "location"]), "stats"
    )
    hourly.save_outcomes(batches.files, stats, zones, thresholds)
    readable_files = batches.files.filter("readable")
    if not readable_files.isEmpty():
        with manifest.replacing_snapshots(readable_files, zones):
            snapshot_files.write_snapshots(
                stats, locations[0], readable_files, col("location")
            )
    return batches.files
