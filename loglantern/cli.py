"""Command-line interface with one subcommand per job. Locations are local paths or Hadoop URIs."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loglantern.operators import records, reports, snapshots
from loglantern.operators.alerts import DEFAULT_THRESHOLDS, Thresholds
from loglantern.operators.versions import SNAPSHOT, get_current_versions
from loglantern.plans import (
    buckets,
    history,
    hourly,
    log_table,
    recovery,
    reporting,
    snapshot_files,
)
from loglantern.plans.restore import restore_buckets
from loglantern.queries.catalog import discover_queries
from loglantern.schemas import LOG_SCHEMA, MESSAGE_SCHEMA, OBJECT_SCHEMA
from loglantern.session import build_session
from loglantern.sources import files, objects, tables, topic
from loglantern.sources.json_arrays import Arrays
from loglantern.sources.zones import Zones, write_raw_batches
from loglantern.streaming import clocked, ingest, late, live_tables, windows

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame | None]

_LIVE_TABLE_JOBS = {
    "slow-requests": live_tables.feed_slow_requests,
    "status-distribution": live_tables.track_status_distribution,
    "top-error-clients": live_tables.track_top_error_clients,
    "late-records": live_tables.separate_late_records,
}
_MONITORS = {
    "hourly-stats": (windows.emit_hourly_stats, windows.HOURLY_STATS),
    "hourly-alerts": (windows.emit_hourly_alerts, windows.HOURLY_ALERTS),
    "early-warnings": (windows.emit_early_warnings, windows.EARLY_WARNINGS),
    "alert-transitions": (windows.emit_alert_transitions, windows.ALERT_TRANSITIONS),
    "error-bursts": (windows.detect_error_bursts, windows.CLOSED_BURSTS),
}


def _batch_id(text: str) -> str:
    time_format = "%Y-%m-%d-%H-%M"
    with suppress(ValueError):
        if datetime.datetime.strptime(text, time_format).strftime(time_format) == text:
            return text
    raise argparse.ArgumentTypeError(
        f"{text!r} is not a time of the form yyyy-MM-dd-HH-mm"
    )


def _moment(text: str) -> datetime.datetime:
    timestamp = datetime.datetime.fromisoformat(text)
    return (
        timestamp
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=datetime.timezone.utc)
    )


_ARGUMENT_SPECS = {
    "records": {"help": "raw log records, with timestamps as text"},
    "logs": {"help": "a typed log table in Parquet"},
    "raw": {"help": "the raw zone's object table, or its buckets with --files"},
    "processed": {
        "help": "the processed zone's object table, or its buckets with --files"
    },
    "topic": {"help": "kafka://host:port/topic, or a folder of messages"},
    "zones": {"type": Zones, "help": "the root of the storage zones"},
    "buckets": {"help": "one bucket of plain files, or FOLDER/* for all in a folder"},
    "target": {"help": "the folder that holds one folder per bucket"},
    "statistics": {
        "help": "endpoint statistics in Parquet, each with its bucket and batch_id"
    },
    "moment": {
        "type": _moment,
        "help": "an ISO-8601 date and time, UTC unless it has an offset",
    },
    "statement": {"help": "a Spark SQL statement over the table api_logs"},
    "query": {
        "choices": sorted(discover_queries()),
        "metavar": "query",
        "help": "see list-queries",
    },
    "folder": {"help": "a data folder with the five tables"},
    "table": {"choices": list(_LIVE_TABLE_JOBS)},
    "monitor": {"choices": list(_MONITORS)},
    "--format": {
        "choices": ["parquet", "json"],
        "default": "parquet",
        "help": "of the records",
    },
    "--files": {
        "action": "store_true",
        "help": "read plain files instead of an object table",
    },
    "--batch-id": {
        "type": _batch_id,
        "help": "one batch, as yyyy-MM-dd-HH-mm (default: all)",
    },
    "--period": {"default": "", "help": "the start of the batch ids, such as 2025-03"},
    "--clock": {"action": "store_true", "help": "let the wall clock close periods too"},
    "--replay": {
        "action": "store_true",
        "help": "take a folder of messages in order, then end",
    },
    "--max-error-rate": {"type": float, "default": DEFAULT_THRESHOLDS.max_error_rate},
    "--max-avg-ms": {"type": float, "default": DEFAULT_THRESHOLDS.max_avg_ms},
    "--keep-days": {"type": int, "default": log_table.RETENTION_DAYS},
    "--every": {
        "help": "keep running at an interval such as '1 hour' (default: catch up and end)"
    },
}
_THRESHOLD_OPTIONS = ("--max-error-rate", "--max-avg-ms")

_COMMANDS: dict[Command, Sequence[str]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, then show its result or write it to `--output`."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query in discover_queries().items():
            print(f"{name:31} {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.getActiveSession() or build_session()
    spark.sparkContext.setLogLevel(args.spark_log)
    result = args.command(spark, args)
    if result is not None and args.output:
        tables.write_report(result, args.output)
    elif result is not None:
        result.show(args.rows, truncate=120)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loglantern", description=__doc__)
    parser.add_argument("--output", help="save the command's result here as Parquet")
    parser.add_argument(
        "--rows", type=int, default=50, help="rows of the result to show"
    )
    parser.add_argument(
        "--spark-log",
        choices=["ERROR", "WARN", "INFO"],
        default="ERROR",
        help="level of Spark's own log",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENT_SPECS[argument])
        subparser.set_defaults(command=command)
    list_parser = subparsers.add_parser(
        "list-queries", help="Name and describe the named queries."
    )
    list_parser.set_defaults(command=None)
    return parser


def _register_command(*arguments: str) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand of the same name with the given arguments."""

    def register(command: Command) -> Command:
        _COMMANDS[command] = arguments
        return command

    return register


def _read_logs(spark: SparkSession, args: Arguments) -> DataFrame:
    return tables.read_table(spark, args.logs, LOG_SCHEMA)


def _read_zone_objects(spark: SparkSession, args: Arguments, zone: str) -> DataFrame:
    """Read a zone's objects. Snapshots may not exist yet, but a missing raw zone is a bad path."""
    location = getattr(args, zone)
    missing_ok = zone == "processed"
    if args.files:
        return objects.read_object_files(spark, location, zone, missing_ok)
    return objects.read_objects(spark, location, missing_ok)


def _resolve_bucket_locations(spark: SparkSession, pattern: str) -> list[str]:
    locations = files.list_bucket_locations(spark, pattern)
    if not locations:
        raise FileNotFoundError(f"no bucket at {pattern}")
    return locations


def _read_batch_files(spark: SparkSession, args: Arguments) -> Arrays:
    locations = _resolve_bucket_locations(spark, args.raw)
    return buckets.read_batch_files(spark, locations, args.zones, args.batch_id or "")


def _read_latest_snapshot_files(spark: SparkSession, args: Arguments) -> Arrays:
    return snapshot_files.read_latest_snapshots(
        spark, files.list_bucket_locations(spark, args.processed)
    )


def _build_thresholds(args: Arguments) -> Thresholds:
    return Thresholds(args.max_error_rate, args.max_avg_ms)


@_register_command("records", "zones", "--format")
def process_logs(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the error-rate, status-code and slow-request reports for raw records."""
    return reporting.process_logs(spark, args.records, args.zones, args.format)[
        "error_rates"
    ]


@_register_command("logs", "zones")
def sql_reports(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the six standard reports for a log table."""
    published_reports = reporting.publish_standard_reports(spark, args.logs, args.zones)
    return reporting.describe_reports(published_reports)


@_register_command("logs", "statement")
def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run an ad hoc SQL statement against a log table."""
    return reports.query_logs(_read_logs(spark, args), args.statement)


@_register_command("logs", "topic")
def publish(spark: SparkSession, args: Arguments) -> None:
    """Publish each row of a log table to the topic as a JSON message."""
    topic.send_messages(records.encode_messages(_read_logs(spark, args)), args.topic)


@_register_command("logs", "zones", "--batch-id")
def land(spark: SparkSession, args: Arguments) -> None:
    """Land a log table in the raw zone, as hourly batches or as one named batch."""
    write_raw_batches(_read_logs(spark, args), args.zones, args.batch_id)


@_register_command("raw", "zones", "--files", "--batch-id", *_THRESHOLD_OPTIONS)
def hourly_batch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build snapshots and alerts from raw batches; --files writes snapshots next to the input."""
    thresholds = _build_thresholds(args)
    if args.files:
        locations = _resolve_bucket_locations(spark, args.raw)
        buckets.process_batch_files(
            spark, locations, args.zones, args.batch_id, thresholds
        )
    else:
        hourly.run_hourly_pipeline(
            _read_zone_objects(spark, args, "raw"),
            args.zones,
            args.batch_id,
            thresholds,
        )
    return hourly.read_batch_alerts(spark, args.zones, args.batch_id)


@_register_command("buckets", "zones", "--period", *_THRESHOLD_OPTIONS)
def catch_up(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write snapshot files for new or modified raw batch files."""
    locations = _resolve_bucket_locations(spark, args.buckets)
    return buckets.process_pending_batches(
        spark, locations, args.zones, _build_thresholds(args), args.period
    )


@_register_command("raw", "zones", "--files", "--batch-id")
def read_batches(spark: SparkSession, args: Arguments) -> DataFrame:
    """Parse raw batches into typed log rows and report malformed batches."""
    if args.files:
        return _read_batch_files(spark, args).elements
    return hourly.read_batches(
        _read_zone_objects(spark, args, "raw"), args.zones, args.batch_id
    )


@_register_command("zones", "--batch-id", *_THRESHOLD_OPTIONS)
def hourly_landed(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write snapshot files for landed or ingested batches and check the latest for alerts."""
    buckets.snapshot_landed_batches(
        spark, args.zones, args.batch_id and [args.batch_id]
    )
    return snapshot_files.check_zone_alerts(spark, args.zones, _build_thresholds(args))


@_register_command("logs", "zones", *_THRESHOLD_OPTIONS)
def land_to_alerts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Land a log table by hour, write hourly snapshot files and check the latest for alerts."""
    return buckets.run_landing_pipeline(
        _read_logs(spark, args), args.zones, _build_thresholds(args)
    )


@_register_command("raw", "zones", "--files", "--batch-id")
def salvage(spark: SparkSession, args: Arguments) -> DataFrame:
    """Recover valid records from failed raw batches and report the count per batch."""
    if args.files:
        locations = _resolve_bucket_locations(spark, args.raw)
        recovery.salvage_batch_files(spark, locations, args.zones, args.batch_id or "")
    else:
        recovery.salvage_batches(
            _read_zone_objects(spark, args, "raw"), args.zones, args.batch_id
        )
    return recovery.read_salvage_report(spark, args.zones)


@_register_command("zones", "target", "--batch-id")
def export_snapshots(spark: SparkSession, args: Arguments) -> None:
    """Export the current snapshots as plain files, one per site and batch."""
    snapshots_df = SNAPSHOT.select(
        hourly.read_saved_snapshots(spark, args.zones), args.batch_id
    )
    objects.export_object_files(get_current_versions(snapshots_df), args.target)


@_register_command("statistics", "target")
def write_snapshots(spark: SparkSession, args: Arguments) -> None:
    """Write a table of endpoint statistics as snapshot files, one per site and batch."""
    snapshot_files.write_snapshots(spark.read.parquet(args.statistics), args.target)


@_register_command("buckets", "--period")
def list_snapshots(spark: SparkSession, args: Arguments) -> DataFrame:
    """List each bucket's snapshot files, newest first, without opening them."""
    return snapshot_files.list_snapshots(
        spark, _resolve_bucket_locations(spark, args.buckets), args.period
    )


@_register_command("raw", "processed", "moment", "target")
def restore(spark: SparkSession, args: Arguments) -> DataFrame:
    """Restore batches and snapshots from the raw and processed object tables to a point in time."""
    zone_dfs = [
        objects.read_objects(spark, path, False) for path in (args.raw, args.processed)
    ]
    return restore_buckets(*zone_dfs, lit(args.moment), args.target)


@_register_command("processed", "zones", "--files", *_THRESHOLD_OPTIONS)
def check_alerts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Generate alert messages from each site's latest snapshot."""
    thresholds = _build_thresholds(args)
    if args.files:
        return snapshot_files.check_alerts(
            _read_latest_snapshot_files(spark, args), args.zones, thresholds
        )
    return hourly.check_alerts(
        _read_zone_objects(spark, args, "processed"), args.zones, thresholds
    )


@_register_command("processed", "--files", *_THRESHOLD_OPTIONS)
def health(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report each site's health status from its latest snapshot."""
    if args.files:
        return snapshot_files.health_status(
            _read_latest_snapshot_files(spark, args), _build_thresholds(args)
        )
    latest_snapshots = snapshots.parse_latest_snapshots(
        _read_zone_objects(spark, args, "processed")
    )
    return snapshots.health_status(latest_snapshots, _build_thresholds(args))


@_register_command("raw", "zones", "--files")
def validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate the raw zone and copy invalid batches to quarantine."""
    if args.files:
        return buckets.validate_batch_files(
            spark, _resolve_bucket_locations(spark, args.raw), args.zones
        )
    return hourly.validate_raw_zone(_read_zone_objects(spark, args, "raw"), args.zones)


@_register_command("raw", "zones", "--files", "--batch-id")
def load_table(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load raw batches into the date-partitioned log table."""
    if args.files:
        log_table.load_batch_files(_read_batch_files(spark, args), args.zones)
    else:
        log_table.load_log_table(
            _read_zone_objects(spark, args, "raw"), args.zones, args.batch_id
        )
    return log_table.describe_log_table(spark, args.zones)


@_register_command("zones", "--batch-id")
def load_landed(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load landed or ingested batches from the zones into the log table."""
    log_table.load_landed_batches(spark, args.zones, args.batch_id)
    return log_table.describe_log_table(spark, args.zones)


@_register_command("records", "zones", "--format")
def merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge incoming records into the log table without creating duplicates."""
    incoming_df = tables.read_records(spark, args.records, args.format)
    return log_table.merge_records(incoming_df, args.zones)


@_register_command("zones", "--keep-days")
def expire(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replace log table rows older than the retention period with hourly rollups."""
    log_table.expire_old_logs(spark, args.zones, args.keep_days)
    return log_table.describe_retention(spark, args.zones)


@_register_command("processed", "zones", "--files")
def import_history(spark: SparkSession, args: Arguments) -> None:
    """Import stored snapshots into the statistics history."""
    if args.files:
        locations = files.list_bucket_locations(spark, args.processed)
        history.import_snapshot_files(
            snapshot_files.read_snapshots(spark, locations), args.zones
        )
    else:
        history.import_snapshots(
            _read_zone_objects(spark, args, "processed"), args.zones
        )


@_register_command("raw", "zones", "--files", "--batch-id")
def backfill_history(spark: SparkSession, args: Arguments) -> None:
    """Reprocess raw batches and replace their rows in the statistics history."""
    if args.files:
        history.backfill_batch_files(_read_batch_files(spark, args), args.zones)
    else:
        history.backfill_batches(
            _read_zone_objects(spark, args, "raw"), args.zones, args.batch_id
        )


@_register_command("topic", "zones", "--every")
def ingest_topic(spark: SparkSession, args: Arguments) -> None:
    """Stream the topic into the raw zone, routing invalid messages to a dead-letter output."""
    messages = topic.stream_messages(spark, args.topic)
    ingest.ingest_log_stream(messages, args.zones, args.every).awaitTermination()


@_register_command("raw", "zones", "--every", *_THRESHOLD_OPTIONS)
def process_new_batches(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update snapshots and alerts as new versions arrive in the raw zone's object table."""
    uploads = tables.stream_table(
        spark, args.raw, OBJECT_SCHEMA, tables.BYTES_PER_MICRO_BATCH
    )
    query = ingest.process_new_batches(
        uploads, args.zones, _build_thresholds(args), args.every
    )
    query.awaitTermination()
    return hourly.read_batch_alerts(spark, args.zones)


@_register_command("topic", "zones", "--every", *_THRESHOLD_OPTIONS)
def topic_to_alerts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the end-to-end pipeline from the topic to snapshots, reports and alerts."""
    messages = topic.stream_messages(spark, args.topic)
    ingest.topic_to_alerts(
        messages, args.zones, _build_thresholds(args), args.every
    ).awaitTermination()
    return ingest.read_hourly_alerts(spark, args.zones)


@_register_command("topic", "zones", *_THRESHOLD_OPTIONS)
def topic_to_health(spark: SparkSession, args: Arguments) -> DataFrame:
    """Process the topic's backlog, then report health status from the latest saved snapshot."""
    messages = topic.stream_messages(spark, args.topic)
    return ingest.topic_to_health(messages, args.zones, _build_thresholds(args))


@_register_command("topic", "zones", "--replay", *_THRESHOLD_OPTIONS)
def clocked_alerts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run alert checks at the end of every hour, even when the topic is idle."""
    if args.replay:
        stored_messages = tables.read_table(spark, args.topic, MESSAGE_SCHEMA)
        clocked.replay_checks(stored_messages, args.zones, _build_thresholds(args))
    else:
        messages = topic.stream_messages(spark, args.topic)
        clocked.start_scheduled_checks(
            messages, args.zones, _build_thresholds(args)
        ).awaitTermination()
    return clocked.read_checks(spark, args.zones)


@_register_command("table", "topic", "zones", "--every")
def live_table(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update a live table from the topic."""
    messages = topic.stream_messages(spark, args.topic)
    _LIVE_TABLE_JOBS[args.table](
        messages, args.zones, every=args.every
    ).awaitTermination()


@_register_command("topic", "logs", "zones", "--every")
def flag_outliers(spark: SparkSession, args: Arguments) -> None:
    """Flag messages that exceed their endpoint's p99 latency in a baseline log table."""
    messages = topic.stream_messages(spark, args.topic)
    baseline_logs = _read_logs(spark, args)
    live_tables.flag_latency_outliers(
        messages, baseline_logs, args.zones, args.every
    ).awaitTermination()


@_register_command("monitor", "logs", "zones", "--every", "--clock")
def monitor(spark: SparkSession, args: Arguments) -> None:
    """Run an event-time monitor on a log table stream and save late requests separately."""
    logs = tables.stream_table(spark, args.logs, LOG_SCHEMA)
    if args.clock:
        logs = windows.with_wall_clock(logs)
    start_monitor, name = _MONITORS[args.monitor]
    save_late_requests = partial(late.save_late_requests, spark, args.zones, name)
    streaming_query = start_monitor(logs, args.zones, every=args.every)
    windows.await_monitor(
        streaming_query, save_late_requests if name in late.MONITOR_PERIODS else None
    )


@_register_command("query", "folder")
def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query against a data directory."""
    return discover_queries()[args.query](spark, args.folder)
