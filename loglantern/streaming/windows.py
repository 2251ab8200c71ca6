"""Event-time monitoring of a stream of typed log rows that arrives roughly in time order.

A window closes once a request arrives with an event time `delay_minutes` past its end. Only closed
windows emit rows. Late requests are dropped here and captured by `late.save_late_requests`;
`topic_to_alerts` updates its hourly results instead. If `with_wall_clock` is applied to the stream,
wall-clock time also closes windows.
"""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from loglantern.functions.metrics import (
    COUNT_COLUMNS,
    error_percentage,
    is_error,
    is_server_error,
    all_not_null,
    request_count_aggs,
    request_total_aggs,
    sum_columns,
)
from loglantern.functions.times import MICROS_PER_MINUTE, periods_since_epoch
from loglantern.operators.alerts import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    endpoint_alerts,
    evaluate_alert_rules,
)
from loglantern.operators.scaling import with_run_number
from loglantern.operators.statistics import hourly_stats_from_totals
from loglantern.session import cached
from loglantern.sources import tables
from loglantern.sources.zones import Zones
from loglantern.streaming.runtime import (
    TableState,
    start_parquet_append,
    start_foreach_batch,
    with_heartbeats,
    write_epoch,
)

DELAY_MINUTES = 10
PANE_MINUTES = 10
# Input columns of the endpoint monitors and the client monitor, respectively.
ENDPOINT_COLUMNS = ["timestamp", "endpoint", "status_code", "response_time_ms"]
CLIENT_COLUMNS = ["timestamp", "client_ip", "status_code"]

HOURLY_STATS = "closed_hour_stats"
HOURLY_ALERTS = "closed_hour_alerts"
EARLY_WARNINGS = "early_warnings"
ALERT_TRANSITIONS = "alert_transitions"
CLOSED_BURSTS = "error_bursts"
OPEN_BURSTS = "open_error_bursts"

_BURST_SCHEMA = (
    "client_ip string, first_error timestamp, last_error timestamp, error_count bigint, "
    "server_errors bigint"
)
_SCHEMAS = {
    HOURLY_STATS: "batch_id string, endpoint string, total_requests bigint, error_count bigint, "
    "error_rate double, avg_response_time_ms double",
    HOURLY_ALERTS: "batch_id string, endpoint string, rule string, value double, message string",
    EARLY_WARNINGS: "endpoint string, period_start timestamp, total_requests bigint, "
    "error_count bigint, error_rate double",
    ALERT_TRANSITIONS: "endpoint string, rule string, hour_start timestamp, state string",
    CLOSED_BURSTS: _BURST_SCHEMA,
    OPEN_BURSTS: _BURST_SCHEMA,
}
_REPORT_INTERVAL_SECONDS = 30

_log = logging.getLogger(__name__)


def with_wall_clock(logs: DataFrame, now: Column | None = None) -> DataFrame:
    """Add heartbeats so that wall-clock time, or `now`, advances the watermark and closes windows.

    This lets the last hour before an outage raise its alerts. The source must deliver all pending
    data in each micro-batch, or the watermark would advance past its backlog.
    """
    return with_heartbeats(logs, now).withColumn(
        "timestamp", coalesce("timestamp", "tick")
    )


def await_monitor(
    query: StreamingQuery, on_poll: Callable[[], object] | None = None
) -> int:
    """Wait for a monitor to terminate, logging dropped late data and returning the total count.

    Spark counts dropped rows after partial aggregation, so each one represents the late requests of
    one endpoint and window in one task. `on_poll` is called every 30 seconds and on termination.
    """
    dropped_by_batch: dict[int, int] = {}
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(_REPORT_INTERVAL_SECONDS)
        for progress in query.recentProgress:
            dropped_count = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            if dropped_count and progress.batchId not in dropped_by_batch:
                dropped_by_batch[progress.batchId] = dropped_count
                _log.warning(
                    "micro-batch %d dropped %d late groups of requests",
                    progress.batchId,
                    dropped_count,
                )
        if on_poll:
            on_poll()
    return sum(dropped_by_batch.values())


def read_monitor_table(spark: SparkSession, zones: Zones, name: str) -> DataFrame:
    """Read one of this module's output tables from the analytics zone."""
    return tables.read_if_exists(spark, zones.analytics(name), _SCHEMAS[name])


def closed_hour_totals(
    logs: DataFrame, delay_minutes: int = DELAY_MINUTES
) -> DataFrame:
    """Aggregate request totals by `hour_start` and endpoint, emitting rows as each window closes."""
    return (
        _with_watermark(logs, delay_minutes)
        .groupBy(window("timestamp", "1 hour"), "endpoint")
        .agg(*request_total_aggs())
        .withColumn("hour_start", col("window.start"))
        .drop("window")
    )


def emit_hourly_stats(
    logs: DataFrame,
    zones: Zones,
    delay_minutes: int = DELAY_MINUTES,
    every: str | None = None,
) -> StreamingQuery:
    """Append per-endpoint statistics for each closed hourly window."""
    stats = hourly_stats_from_totals(closed_hour_totals(logs, delay_minutes))
    return start_parquet_append(
        stats, zones.analytics(HOURLY_STATS), zones, HOURLY_STATS, every
    )


def emit_hourly_alerts(
    logs: DataFrame,
    zones: Zones,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    delay_minutes: int = DELAY_MINUTES,
    every: str | None = None,
) -> StreamingQuery:
    """Append alerts for each closed hourly window; an ongoing breach fires every hour."""
    stats = hourly_stats_from_totals(closed_hour_totals(logs, delay_minutes))
    alerts = endpoint_alerts(stats, thresholds).select(
        "batch_id", "endpoint", "rule", "value", "message"
    )
    return start_parquet_append(
        alerts, zones.analytics(HOURLY_ALERTS), zones, HOURLY_ALERTS, every
    )


def emit_early_warnings(
    logs: DataFrame,
    zones: Zones,
    max_rate: float = DEFAULT_THRESHOLDS.max_error_rate,
    min_requests: int = 10,
    delay_minutes: int = DELAY_MINUTES,
    every: str | None = None,
) -> StreamingQuery:
    """Append a warning when an endpoint's error rate exceeds `max_rate` in a one-hour window.

    The window slides every ten minutes. Requests are counted once in ten-minute panes, which are
    then summed into the sliding windows.
    """
    panes = (
        _with_watermark(logs, delay_minutes)
        .groupBy(window("timestamp", f"{PANE_MINUTES} minutes"), "endpoint")
        .agg(*request_count_aggs())
    )
    total_requests = col("total_requests")
    warnings = (
        panes.groupBy(window("window", "1 hour", f"{PANE_MINUTES} minutes"), "endpoint")
        .agg(*sum_columns(*COUNT_COLUMNS))
        .filter(
            (total_requests >= min_requests)
            & (col("error_count") * 100 > total_requests * max_rate)
        )
        .select(
            "endpoint",
            col("window.start").alias("period_start"),
            *COUNT_COLUMNS,
            error_percentage().alias("error_rate"),
        )
    )
    return start_parquet_append(
        warnings, zones.analytics(EARLY_WARNINGS), zones, EARLY_WARNINGS, every
    )


def emit_alert_transitions(
    logs: DataFrame,
    zones: Zones,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    delay_minutes: int = DELAY_MINUTES,
    every: str | None = None,
) -> StreamingQuery:
    """Append a row only when an alert starts (FIRING) or clears (RESOLVED).

    Hours without requests cause no transitions. Only firing alerts are kept in state.
    """
    firing_state = TableState(zones.state(f"{ALERT_TRANSITIONS}/firing"))
    alert_window = Window.partitionBy("endpoint", "rule").orderBy("hour_start")
    is_breached = col("broken")

    def write_transitions(hourly_totals: DataFrame, epoch: int) -> None:
        rule_results = evaluate_alert_rules(hourly_totals, thresholds).select(
            "endpoint", "rule", "hour_start", is_breached
        )
        timeline = firing_state.before(epoch, rule_results).withColumn(
            "carried", lit(True)
        )
        timeline = timeline.unionByName(
            rule_results.withColumn("carried", lit(False))
        ).withColumns(
            {
                "changed": is_breached
                != lag(is_breached, default=False).over(alert_window),
                "latest": lead(is_breached).over(alert_window).isNull(),
            }
        )
        with cached(
            timeline.filter(col("changed") | (col("latest") & is_breached))
        ) as events:
            state = when(is_breached, "FIRING").otherwise("RESOLVED").alias("state")
            transitions = events.filter(col("changed") & ~col("carried"))
            transitions = transitions.select("endpoint", "rule", "hour_start", state)
            write_epoch(transitions, zones.analytics(ALERT_TRANSITIONS), epoch)
            firing_state.save(
                epoch,
                events.filter(col("latest") & is_breached).select(
                    *rule_results.columns
                ),
            )

    totals_stream = closed_hour_totals(logs, delay_minutes)
    return start_foreach_batch(
        totals_stream, write_transitions, zones, ALERT_TRANSITIONS, every
    )


def detect_error_bursts(
    logs: DataFrame,
    zones: Zones,
    min_errors: int = 10,
    max_gap: int = MICROS_PER_MINUTE,
    delay_minutes: int = DELAY_MINUTES,
    every: str | None = None,
) -> StreamingQuery:
    """Detect per-client runs of at least `min_errors` errors, each within `max_gap` of the last.

    A burst is appended once no further error can extend it. Until then it appears in the open
    bursts table, so ongoing attacks are visible. Errors are pre-aggregated into time buckets before
    the shuffle to avoid skew: a session window would send all of a busy client's errors to one task.
    """
    open_runs_state = TableState(zones.state(f"{CLOSED_BURSTS}/unfinished"))
    start_micros = unix_micros("first_error")
    end_micros = unix_micros("last_error")

    def update_bursts(errors: DataFrame, epoch: int) -> None:
        buckets = errors.groupBy(
            "client_ip", periods_since_epoch("timestamp", max_gap).alias("cell")
        ).agg(
            F.min("timestamp").alias("first_error"),
            F.max("timestamp").alias("last_error"),
            count("*").alias("error_count"),
            count_if(is_server_error()).alias("server_errors"),
        )
        buckets = buckets.drop("cell")
        intervals = open_runs_state.before(epoch, buckets).unionByName(buckets)
        runs = (
            with_run_number(intervals, ["client_ip"], start_micros, end_micros, max_gap)
            .groupBy("client_ip", "run")
            .agg(
                F.min("first_error").alias("first_error"),
                F.max("last_error").alias("last_error"),
                *sum_columns("error_count", "server_errors"),
            )
            .drop("run")
        )
        with cached(runs):
            # The latest error is always in an open run, so the max event time survives idle epochs.
            max_event_time = lit(runs.agg(F.max(end_micros)).first()[0]).cast("bigint")
            is_closed = (
                max_event_time - end_micros
                > max_gap + delay_minutes * MICROS_PER_MINUTE
            )
            is_burst = col("error_count") >= min_errors
            write_epoch(
                runs.filter(is_closed & is_burst), zones.analytics(CLOSED_BURSTS), epoch
            )
            open_runs = open_runs_state.save(epoch, runs.filter(~is_closed))
        tables.write_report(open_runs.filter(is_burst), zones.analytics(OPEN_BURSTS))

    errors = logs.filter(is_error() & all_not_null("timestamp", "client_ip"))
    errors = errors.select("client_ip", "timestamp", "status_code")
    return start_foreach_batch(errors, update_bursts, zones, CLOSED_BURSTS, every)


def read_error_bursts(spark: SparkSession, zones: Zones) -> DataFrame:
    """Read all error bursts detected so far, both closed and open."""
    closed_bursts = read_monitor_table(spark, zones, CLOSED_BURSTS)
    return closed_bursts.union(read_monitor_table(spark, zones, OPEN_BURSTS))


def _with_watermark(logs: DataFrame, delay_minutes: int) -> DataFrame:
    watermarked_df = logs.filter(all_not_null("timestamp")).withWatermark(
        "timestamp", f"{delay_minutes} minutes"
    )
    if "tick" not in logs.columns:
        return watermarked_df
    # Drop heartbeats with an event-time predicate; Spark would push any other below the watermark.
    return watermarked_df.filter(~col("tick").eqNullSafe(col("timestamp")))
