"""Hourly alert checks on the topic, triggered by the clock rather than by message arrival.

An event-time monitor closes a window only when a later request arrives, so the hour before a total
outage stays open until the outage ends. Here messages are assigned to hours by broker receipt time,
and heartbeats keep the stream running while the topic is idle. Every hour is checked and saved,
including hours with no alerts or no messages.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from loglantern.functions.metrics import TOTAL_COLUMNS, request_total_aggs
from loglantern.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_hour_to_timestamp,
    periods_since_epoch,
)
from loglantern.operators.alerts import (
    ALERT_COLUMNS,
    DEFAULT_THRESHOLDS,
    Thresholds,
    endpoint_alerts,
)
from loglantern.operators.records import decode_payloads
from loglantern.operators.statistics import endpoint_stats
from loglantern.session import cached
from loglantern.sources import tables
from loglantern.sources.zones import Zones
from loglantern.streaming.once import first_deliveries
from loglantern.streaming.replay import ROWS_PER_MICRO_BATCH, replay
from loglantern.streaming.runtime import (
    JsonState,
    TableState,
    make_sum_merge,
    start_foreach_batch,
    with_heartbeats,
    write_epoch,
)

SCHEDULED_CHECKS = "clocked_checks"
UNCHECKED_REQUESTS = "unchecked_requests"
# Maximum delay between the broker receiving a message and it becoming visible to consumers.
GRACE_PERIOD = 10 * MICROS_PER_SECOND

_CHECK_SCHEMA = (
    "checked_at timestamp, checked_requests bigint, endpoint string, rule string, value double, "
    "threshold double, message string"
)
_UNCHECKED_SCHEMA = (
    "hour_start timestamp, endpoint string, total_requests bigint, error_count bigint"
)
# The first unchecked hour, and version counters for the deduplication ledger and the totals.
_INITIAL_STATE = {"hour": None, "ledger": 0, "totals": 0}

_log = logging.getLogger(__name__)


def start_scheduled_checks(
    messages: DataFrame,
    zones: Zones,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    every: str | None = "10 seconds",
    now: Column | None = None,
    grace: int = GRACE_PERIOD,
) -> StreamingQuery:
    """Check each UTC hour once, `grace` after it ends according to the wall clock or `now`.

    While messages are arriving, their receipt times drive the watermark, so a backlog is processed
    hour by hour and no hour is checked early. Requests that still arrive after their hour's check
    are counted in the quarantine zone. A micro-batch with nothing to process writes no tables.
    """
    progress_store = JsonState(
        zones.state(f"{SCHEDULED_CHECKS}/progress"), _INITIAL_STATE
    )
    open_totals = TableState(zones.state(f"{SCHEDULED_CHECKS}/totals"))
    ledger_path = zones.state(f"{SCHEDULED_CHECKS}/delivered")
    hour = col("hour")

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        spark = batch_df.sparkSession
        state = progress_store.before(spark, epoch)
        earliest_receipt, watermark = _get_receipt_progress(batch_df)
        if watermark is None:
            progress_store.save(spark, epoch, state)
            return
        start_hour = state["hour"]
        if start_hour is None:
            start_hour = (
                watermark - grace if earliest_receipt is None else earliest_receipt
            ) // MICROS_PER_HOUR
        end_hour = max(start_hour, (watermark - grace) // MICROS_PER_HOUR)
        new_messages = batch_df.drop("tick").limit(0)
        if earliest_receipt is not None:
            deliveries = batch_df.filter(col("tick").isNull()).drop("tick")
            new_messages = first_deliveries(deliveries, ledger_path, state["ledger"])
            state["ledger"] += 1
        if earliest_receipt is not None or start_hour < end_hour:
            increments = _hourly_totals(new_messages)
            partial_totals = open_totals.before(
                state["totals"], increments
            ).unionByName(increments)
            with cached(
                make_sum_merge(["hour", "endpoint"], TOTAL_COLUMNS)(partial_totals)
            ) as totals:
                open_totals.save(state["totals"], totals.filter(hour >= end_hour))
                if start_hour < end_hour:
                    checks = build_hourly_checks(
                        totals, start_hour, end_hour, thresholds
                    )
                    write_epoch(checks, zones.analytics(SCHEDULED_CHECKS), epoch)
                if (
                    earliest_receipt is not None
                    and earliest_receipt // MICROS_PER_HOUR < start_hour
                ):
                    _quarantine_late_requests(
                        totals.filter(hour < start_hour), zones, epoch
                    )
            state["totals"] += 1
        progress_store.save(spark, epoch, state | {"hour": end_hour})

    return start_foreach_batch(
        with_heartbeats(messages, now), process_batch, zones, SCHEDULED_CHECKS, every
    )


def replay_checks(
    messages: DataFrame,
    zones: Zones,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    batch_rows: int = ROWS_PER_MICRO_BATCH,
) -> None:
    """Run the checks over a stored topic in receipt order, followed by one idle hour."""
    last_hour = messages.agg(
        F.max(periods_since_epoch("received_at", MICROS_PER_HOUR))
    ).first()[0]
    if last_hour is None:
        return
    options = {
        "every": None,
        "now": epoch_hour_to_timestamp(lit(last_hour + 2)),
        "grace": 0,
    }

    def start_query(stream: DataFrame, zones: Zones) -> StreamingQuery:
        start_scheduled_checks(stream, zones, thresholds, **options).awaitTermination()
        # Run again, because a heartbeat advances the watermark only when the topic is idle.
        return start_scheduled_checks(stream, zones, thresholds, **options)

    replay(messages, start_query, zones, batch_rows, by="received_at")


def build_hourly_checks(
    totals: DataFrame, start_hour: int, end_hour: int, thresholds: Thresholds
) -> DataFrame:
    """Return the alerts for [start_hour, end_hour). An hour with none gets a row with a null rule."""
    due_totals = totals.filter(col("hour").between(start_hour, end_hour - 1))
    hours = totals.sparkSession.range(start_hour, end_hour, numPartitions=1)
    request_counts = (
        due_totals.select("hour", "total_requests")
        .union(hours.select("id", lit(0)))
        .groupBy("hour")
        .agg(F.sum("total_requests").alias("checked_requests"))
    )
    alerts = endpoint_alerts(endpoint_stats(due_totals, "hour"), thresholds)
    return request_counts.join(alerts, "hour", "left").select(
        epoch_hour_to_timestamp(col("hour") + 1).alias("checked_at"),
        "checked_requests",
        *ALERT_COLUMNS,
    )


def read_checks(spark: SparkSession, zones: Zones) -> DataFrame:
    """Read all completed checks, with their alerts and alert messages."""
    return tables.read_if_exists(
        spark, zones.analytics(SCHEDULED_CHECKS), _CHECK_SCHEMA
    )


def read_unchecked_requests(spark: SparkSession, zones: Zones) -> DataFrame:
    """Read counts of requests that missed their hour's check, by hour, endpoint and micro-batch."""
    return tables.read_if_exists(
        spark, zones.quarantine(UNCHECKED_REQUESTS), _UNCHECKED_SCHEMA
    )


def _get_receipt_progress(batch_df: DataFrame) -> tuple[int | None, int | None]:
    """Return a micro-batch's earliest receipt time, if any, and its watermark, in microseconds.

    A partition with a backlog delivers messages in every micro-batch, so the watermark is the
    latest receipt time of the slowest partition that delivered, or the heartbeat time if none did.
    An empty file produces a micro-batch for which both values are None.
    """
    received_micros = unix_micros("received_at")
    partition_bounds = batch_df.groupBy("msg_partition").agg(
        F.min(received_micros).alias("first"),
        F.max(coalesce(received_micros, unix_micros("tick"))).alias("last"),
    )
    return tuple(partition_bounds.agg(F.min("first"), F.min("last")).first())


def _hourly_totals(messages: DataFrame) -> DataFrame:
    hour = periods_since_epoch("received_at", MICROS_PER_HOUR).alias("hour")
    accepted = decode_payloads(messages).filter("accepted")
    return accepted.groupBy(hour, "endpoint").agg(*request_total_aggs())


def _quarantine_late_requests(late_totals: DataFrame, zones: Zones, epoch: int) -> None:
    if count := late_totals.agg(F.sum("total_requests")).first()[0]:
        path = zones.quarantine(UNCHECKED_REQUESTS)
        write_epoch(
            late_totals.withColumn("hour_start", epoch_hour_to_timestamp(col("hour"))),
            path,
            epoch,
        )
        _log.warning(
            "%d requests came after their hour's check and are counted in %s",
            count,
            path,
        )
