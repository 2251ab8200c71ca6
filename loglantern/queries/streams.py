"""Topic queries and streaming jobs that run until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from loglantern.functions.times import MICROS_PER_HOUR
from loglantern.operators import delivery, records, snapshots
from loglantern.plans import hourly, snapshot_files
from loglantern.queries import inputs
from loglantern.schemas import BATCH_KEY, LOG_SCHEMA, MESSAGE_SCHEMA, RECORD_SCHEMA
from loglantern.session import new_scratch_path
from loglantern.sources.tables import read_table, stream_table
from loglantern.sources.topic import DEFAULT_TOPIC, send_messages
from loglantern.streaming import clocked, ingest, live_tables, windows
from loglantern.streaming.replay import replay


def publish_log_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every log row to a directory-backed topic and return the published messages."""
    destination = f"{new_scratch_path(spark, 'topics')}/{DEFAULT_TOPIC}"
    send_messages(records.encode_messages(inputs.logs(spark, folder)), destination)
    message = col("payload").cast("string")
    published_df = read_table(spark, destination, MESSAGE_SCHEMA).select(
        message.alias("message"), from_json(message, RECORD_SCHEMA).alias("record")
    )
    return published_df.select(lit(DEFAULT_TOPIC).alias("topic"), "message", "record.*")


def topic_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report lost and redelivered messages per topic partition."""
    return delivery.topic_delivery_audit(inputs.table(spark, folder, "log_messages"))


def ingest_lag_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lag between request time and topic arrival, grouped by arrival hour."""
    return delivery.ingest_lag_by_hour(inputs.table(spark, folder, "log_messages"))


def message_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile message fields, including their JSON types and when they were first and last seen."""
    return delivery.message_field_profile(inputs.table(spark, folder, "log_messages"))


def ingest_log_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest messages into the raw zone and return each one marked as landed or rejected."""
    zones = inputs.scratch_zones(spark)
    ingest.ingest_log_stream(inputs.topic(spark, folder), zones).awaitTermination()
    return ingest.read_ingested_messages(spark, zones)


def process_new_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Process raw objects as a stream of uploads and return the current alerts."""
    zones = inputs.scratch_zones(spark)
    uploads_df = inputs.stream_raw_objects(spark, folder)
    ingest.process_new_batches(uploads_df, zones).awaitTermination()
    alerts_df = hourly.read_batch_alerts(spark, zones)
    return alerts_df.select(*BATCH_KEY, "endpoint", "rule", "value", "total_requests")


def topic_to_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the end-to-end pipeline from messages to reports and return the hourly alerts."""
    zones = inputs.scratch_zones(spark)
    ingest.topic_to_alerts(inputs.topic(spark, folder), zones).awaitTermination()
    alerts_df = ingest.read_hourly_alerts(spark, zones)
    return alerts_df.select(
        "batch_id", "endpoint", "rule", "value", "total_requests", "error_count"
    )


def topic_to_health_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the topic pipeline and alert check on one root and return each snapshot's status."""
    zones = inputs.scratch_zones(spark)
    health_df = ingest.topic_to_health(inputs.topic(spark, folder), zones)
    summary_df = snapshots.summarise_snapshots(
        *snapshot_files.read_snapshots(spark, [zones.root])
    )
    current_df = health_df.select("batch_id", "status", lit(True).alias("is_current"))
    fallback_status = when(col("alert_count") > 0, "ALERT").otherwise("HEALTHY")
    return (
        summary_df.join(current_df, "batch_id", "full")
        .fillna(0)
        .select(
            "batch_id",
            "total_requests",
            "endpoint_count",
            "alert_count",
            coalesce("status", fallback_status).alias("status"),
            col("is_current").isNotNull().alias("is_current"),
        )
    )


def stream_slow_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the slow requests in the topic, with redelivered messages deduplicated."""
    zones = inputs.scratch_zones(spark)
    live_tables.feed_slow_requests(
        inputs.topic(spark, folder), zones
    ).awaitTermination()
    return live_tables.read_live_table(spark, zones, live_tables.SLOW_REQUESTS)


def stream_status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the topic's status code counts and percentages per date."""
    zones = inputs.scratch_zones(spark)
    live_tables.track_status_distribution(
        inputs.topic(spark, folder), zones
    ).awaitTermination()
    return live_tables.read_live_table(spark, zones, live_tables.STATUS_DISTRIBUTION)


def stream_top_error_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten clients with the most errors in the topic."""
    zones = inputs.scratch_zones(spark)
    live_tables.track_top_error_clients(
        inputs.topic(spark, folder), zones
    ).awaitTermination()
    return live_tables.read_live_table(spark, zones, live_tables.TOP_ERROR_CLIENTS)


def stream_late_records(spark: SparkSession, folder: str) -> DataFrame:
    """Count on-time and late requests per hour, saving the late records for correction."""
    zones = inputs.scratch_zones(spark)
    live_tables.separate_late_records(
        inputs.topic(spark, folder), zones
    ).awaitTermination()
    return live_tables.read_live_table(spark, zones, live_tables.PUNCTUALITY)


def stream_latency_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return messages whose latency exceeds their endpoint's p99 in the log table."""
    zones = inputs.scratch_zones(spark)
    messages_df = inputs.topic(spark, folder)
    history_df = inputs.logs(spark, folder)
    live_tables.flag_latency_outliers(messages_df, history_df, zones).awaitTermination()
    return live_tables.read_live_table(spark, zones, live_tables.LATENCY_OUTLIERS)


def stream_hourly_endpoint_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-endpoint statistics for each closed hourly window of the log stream."""
    zones = inputs.scratch_zones(spark)
    logs_df = inputs.logs(spark, folder).select(*windows.ENDPOINT_COLUMNS)
    replay(logs_df, windows.emit_hourly_stats, zones)
    return windows.read_monitor_table(spark, zones, windows.HOURLY_STATS)


def stream_endpoint_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alerts for each closed hourly window of the log stream."""
    zones = inputs.scratch_zones(spark)
    logs_df = inputs.logs(spark, folder).select(*windows.ENDPOINT_COLUMNS)
    replay(logs_df, windows.emit_hourly_alerts, zones)
    return windows.read_monitor_table(spark, zones, windows.HOURLY_ALERTS)


def stream_alerts_into_outage(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly alerts for a stream that goes idle; wall-clock time closes the last window."""
    zones = inputs.scratch_zones(spark)
    logs_df = inputs.logs(spark, folder)
    max_event_micros = logs_df.agg(F.max(unix_micros("timestamp"))).first()[0] or 0
    stream_df = stream_table(spark, inputs.table_path(folder, "api_logs"), LOG_SCHEMA)
    idle_stream_df = windows.with_wall_clock(
        stream_df, now=timestamp_micros(lit(max_event_micros + 2 * MICROS_PER_HOUR))
    )
    windows.emit_hourly_alerts(idle_stream_df, zones).awaitTermination()
    return windows.read_monitor_table(spark, zones, windows.HOURLY_ALERTS)


def clocked_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Check the topic at the end of each hour, including idle ones, and return the saved checks."""
    zones = inputs.scratch_zones(spark)
    clocked.replay_checks(inputs.table(spark, folder, "log_messages"), zones)
    return clocked.read_checks(spark, zones).drop("threshold", "message")


def stream_sliding_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return error rate breaches per endpoint over a one-hour window sliding every ten minutes."""
    zones = inputs.scratch_zones(spark)
    logs_df = inputs.logs(spark, folder).select(*windows.ENDPOINT_COLUMNS)
    replay(logs_df, windows.emit_early_warnings, zones)
    return windows.read_monitor_table(spark, zones, windows.EARLY_WARNINGS)


def stream_alert_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hours in which an alert started or cleared."""
    zones = inputs.scratch_zones(spark)
    logs_df = inputs.logs(spark, folder).select(*windows.ENDPOINT_COLUMNS)
    replay(logs_df, windows.emit_alert_transitions, zones)
    return windows.read_monitor_table(spark, zones, windows.ALERT_TRANSITIONS)


def stream_client_error_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-client bursts of ten or more errors, each within a minute of the previous one."""
    zones = inputs.scratch_zones(spark)
    logs_df = inputs.logs(spark, folder).select(*windows.CLIENT_COLUMNS)
    replay(logs_df, windows.detect_error_bursts, zones)
    return windows.read_error_bursts(spark, zones)
