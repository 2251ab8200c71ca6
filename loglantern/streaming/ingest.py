"""Ingest the topic into the storage zones, and build snapshots and alerts from new raw batches."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, StringType, StructType

from loglantern.functions.metrics import (
    COUNT_COLUMNS,
    TOTAL_COLUMNS,
    request_total_aggs,
)
from loglantern.functions.times import parse_batch_id, utc_date
from loglantern.operators import reports
from loglantern.operators.alerts import DEFAULT_THRESHOLDS, Thresholds, endpoint_alerts
from loglantern.operators.statistics import endpoint_stats
from loglantern.plans import snapshot_files
from loglantern.plans.hourly import run_hourly_pipeline
from loglantern.plans.reporting import publish_reports
from loglantern.schemas import (
    ENDPOINT_STATS_SCHEMA,
    LOG_COLUMNS,
    MESSAGE_SCHEMA,
    MESSAGE_KEY,
    RECORD_SCHEMA,
    build_schema,
)
from loglantern.session import cached, run_concurrently
from loglantern.sources import tables
from loglantern.sources.zones import Zones, read_raw_zone, write_raw_zone
from loglantern.streaming.live_tables import update_top_error_clients
from loglantern.streaming.once import start_deduplicated_stream
from loglantern.streaming.runtime import (
    TableState,
    accumulate_by_date,
    make_sum_merge,
    repartition_small_batch,
    start_foreach_batch,
    write_epoch,
)

REJECTED_MESSAGES = "messages"
HOURLY_ALERTS = "hourly_alerts"

_LANDED_SCHEMA = StructType([*MESSAGE_SCHEMA.fields[:2], *RECORD_SCHEMA.fields])
_HOURLY_ALERT_SCHEMA = build_schema(
    batch_id=StringType(),
    **{field.name: field.dataType for field in ENDPOINT_STATS_SCHEMA},
    rule=StringType(),
    value=DoubleType(),
    threshold=DoubleType(),
    message=StringType(),
)

_log = logging.getLogger(__name__)


def ingest_log_stream(
    messages: DataFrame, zones: Zones, trigger_interval: str | None = None
) -> StreamingQuery:
    """Write each valid message to the raw zone exactly once and quarantine the rest unchanged."""

    def write_batch(decoded: DataFrame, epoch: int) -> None:
        with cached(_drop_accepted_payloads(decoded)) as batch_df:
            _land_micro_batch(batch_df, zones, epoch)

    return start_deduplicated_stream(
        messages, write_batch, zones, "ingest", trigger_interval
    )


def read_rejected_messages(spark: SparkSession, zones: Zones) -> DataFrame:
    """Read the quarantined messages with their original payloads."""
    return tables.read_if_exists(
        spark, zones.quarantine(REJECTED_MESSAGES), MESSAGE_SCHEMA
    )


def read_ingested_messages(spark: SparkSession, zones: Zones) -> DataFrame:
    """Return one row per ingested message: its record, or only partition and offset if rejected."""
    accepted = read_raw_zone(spark, zones, schema=_LANDED_SCHEMA).select(
        *MESSAGE_KEY, lit(True).alias("accepted"), "batch_id", *LOG_COLUMNS
    )
    rejected = read_rejected_messages(spark, zones).select(
        *MESSAGE_KEY, lit(False).alias("accepted")
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def process_new_batches(
    uploads: DataFrame,
    zones: Zones,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run the hourly pipeline on each new version in a stream of raw objects, in any order."""

    def process_batch(new_versions: DataFrame, epoch: int) -> None:
        run_hourly_pipeline(
            repartition_small_batch(new_versions), zones, thresholds=thresholds
        )

    return start_foreach_batch(
        uploads, process_batch, zones, "new_batches", trigger_interval
    )


def topic_to_alerts(
    messages: DataFrame,
    zones: Zones,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run the end-to-end pipeline: raw zone, hourly snapshots, alerts and six standard reports.

    All stages are idempotent and run in the same micro-batch, so one checkpoint covers a failure in
    any of them. Snapshots and reports are updated incrementally from saved totals, without
    rereading the raw zone. The snapshot file under the zones' root is overwritten for each hour
    that a micro-batch affects.
    """
    job_name = "topic_to_alerts"
    running_totals = TableState(zones.state(f"{job_name}/report_totals"))

    def update_hourly_outputs(logs: DataFrame, epoch: int) -> None:
        keys = ["log_date", "batch_id"]
        increments = logs.groupBy("batch_id", "endpoint").agg(*request_total_aggs())
        increments = increments.withColumn("log_date", utc_date(parse_batch_id()))
        merge = make_sum_merge([*keys, "endpoint"], TOTAL_COLUMNS)
        state_df, dates = accumulate_by_date(
            increments, merge, zones.state(f"{job_name}/hourly_totals"), epoch
        )
        updated_batches = state_df.filter(col("epoch") == epoch).select("batch_id")
        with cached(endpoint_stats(merge(state_df), *keys)) as stats:
            alerts = endpoint_alerts(stats, thresholds)
            tables.overwrite_date_partitions(
                alerts, zones.analytics(HOURLY_ALERTS), "log_date", dates
            )
            snapshot_files.write_zone_snapshots(
                stats.join(updated_batches, "batch_id", "semi"), zones
            )

    def refresh_reports(logs: DataFrame, epoch: int) -> None:
        increments = reports.report_totals(logs)
        is_client_dimension = col("dimension") == "client_ip"
        other_increments = increments.filter(~is_client_dimension)
        totals = running_totals.add(
            epoch, other_increments, reports.merge_report_totals
        )
        client_counts = increments.filter(is_client_dimension).select(
            "client_ip", *COUNT_COLUMNS
        )
        top_clients = update_top_error_clients(
            client_counts, zones.state(job_name), epoch, reports.DEFAULT_TOP_CLIENTS
        )
        top_clients = top_clients.withColumn("dimension", lit("client_ip"))
        totals = totals.unionByName(top_clients, allowMissingColumns=True)
        publish_reports(reports.build_standard_reports(totals), zones.analytics)

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        if _log.isEnabledFor(logging.INFO):
            _log.info("micro-batch %d has %d new messages", epoch, batch_df.count())
        run_concurrently(
            batch_df.sparkSession,
            lambda: _land_micro_batch(batch_df, zones, epoch),
            lambda: update_hourly_outputs(batch_df.filter("accepted"), epoch),
            lambda: refresh_reports(batch_df.filter("accepted"), epoch),
        )

    return start_deduplicated_stream(
        messages,
        process_batch,
        zones,
        job_name,
        trigger_interval,
        keep=_drop_accepted_payloads,
    )


def topic_to_health(
    messages: DataFrame, zones: Zones, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Catch up with the topic, save the latest snapshot's alerts and return its health status."""
    topic_to_alerts(messages, zones, thresholds).awaitTermination()
    latest_snapshot = snapshot_files.read_latest_snapshots(
        messages.sparkSession, [zones.root]
    )
    snapshot_files.check_alerts(latest_snapshot, zones, thresholds)
    return snapshot_files.health_status(latest_snapshot, thresholds)


def read_hourly_alerts(spark: SparkSession, zones: Zones) -> DataFrame:
    """Read the current alerts from `topic_to_alerts`, with their statistics and messages."""
    return tables.read_if_exists(
        spark, zones.analytics(HOURLY_ALERTS), _HOURLY_ALERT_SCHEMA
    )


def _drop_accepted_payloads(decoded: DataFrame) -> DataFrame:
    """Set the payload to null for accepted messages, keeping it only for rejected ones."""
    return decoded.withColumn("payload", when(~col("accepted"), col("payload")))


def _land_micro_batch(decoded: DataFrame, zones: Zones, epoch: int) -> None:
    accepted = decoded.filter("accepted").select(
        *MESSAGE_KEY, *LOG_COLUMNS, "batch_id", lit(epoch).alias("epoch")
    )
    rejected = decoded.filter(~col("accepted")).select(*MESSAGE_SCHEMA.fieldNames())
    write_raw_zone(accepted, zones, "epoch")
    write_epoch(rejected, zones.quarantine(REJECTED_MESSAGES), epoch)
