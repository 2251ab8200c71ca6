"""Tables updated incrementally from the topic. Late and out-of-order messages are never dropped."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from loglantern.functions.metrics import (
    COUNT_COLUMNS,
    SLOW_THRESHOLD_MS,
    is_error,
    is_slow,
    all_not_null,
    request_count_aggs,
)
from loglantern.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    hour_start,
    micros_between,
    utc_date,
)
from loglantern.operators import reports
from loglantern.operators.latency import compute_latency_thresholds
from loglantern.operators.scaling import (
    join_lookup,
    filter_by_key_values,
    top_n_with_rank,
)
from loglantern.schemas import LOG_COLUMNS, MESSAGE_KEY
from loglantern.session import cached
from loglantern.sources import tables
from loglantern.sources.zones import Zones
from loglantern.streaming.once import start_deduplicated_stream
from loglantern.streaming.runtime import (
    COMPACTION_THRESHOLD,
    TableState,
    accumulate_by_date,
    make_sum_merge,
    write_epoch,
)

SLOW_REQUESTS = "live_slow_requests"
STATUS_DISTRIBUTION = "live_status_distribution"
TOP_ERROR_CLIENTS = "live_top_error_clients"
PUNCTUALITY = "hourly_punctuality"
LATE_RECORDS = "late_records"
LATENCY_OUTLIERS = "latency_outliers"

_MESSAGE_KEY_DDL = "msg_partition bigint, msg_offset bigint"
_SCHEMAS = {
    SLOW_REQUESTS: f"{_MESSAGE_KEY_DDL}, timestamp timestamp, endpoint string, method string, "
    "status_code bigint, response_time_ms bigint",
    STATUS_DISTRIBUTION: "log_date date, status_code bigint, count bigint, percentage double",
    TOP_ERROR_CLIENTS: "place int, client_ip string, total_requests bigint, error_count bigint",
    PUNCTUALITY: "hour_start timestamp, on_time_requests bigint, on_time_errors bigint, "
    "late_requests bigint, late_errors bigint",
    LATE_RECORDS: f"{_MESSAGE_KEY_DDL}, received_at timestamp, timestamp timestamp, endpoint string, "
    "method string, status_code bigint, response_time_ms bigint, client_ip string, "
    "request_id string, payload binary",
    LATENCY_OUTLIERS: f"{_MESSAGE_KEY_DDL}, endpoint string, response_time_ms bigint, limit_ms bigint",
}


def read_live_table(spark: SparkSession, zones: Zones, name: str) -> DataFrame:
    """Read one of the analytics tables maintained by this module's jobs."""
    return tables.read_if_exists(spark, zones.analytics(name), _SCHEMAS[name])


def feed_slow_requests(
    messages: DataFrame,
    zones: Zones,
    threshold_ms: int = SLOW_THRESHOLD_MS,
    every: str | None = None,
) -> StreamingQuery:
    """Append each request slower than `threshold_ms`, with its message's partition and offset."""

    def append_batch(decoded: DataFrame, epoch: int) -> None:
        slow_requests = decoded.filter(is_slow(threshold_ms))
        columns = [*MESSAGE_KEY, *reports.SLOW_REQUEST_COLUMNS]
        write_epoch(
            slow_requests.select(*columns), zones.analytics(SLOW_REQUESTS), epoch
        )

    return start_deduplicated_stream(
        messages, append_batch, zones, SLOW_REQUESTS, every
    )


def track_status_distribution(
    messages: DataFrame, zones: Zones, every: str | None = None
) -> StreamingQuery:
    """Maintain the daily request count and percentage for each status code."""

    def process_batch(decoded: DataFrame, epoch: int) -> None:
        keys = ["log_date", "status_code"]
        logs = decoded.filter("accepted").withColumn("log_date", utc_date())
        increments = logs.groupBy(*keys).count()
        merge = make_sum_merge(keys, ["count"])
        path = zones.state(f"{STATUS_DISTRIBUTION}/counts")
        state_df, _ = accumulate_by_date(increments, merge, path, epoch)
        counts = merge(state_df)
        daily_totals = state_df.groupBy("log_date").agg(
            F.sum("count").alias("all_requests")
        )
        percentage = reports.rounded_percentage(col("count"), col("all_requests"))
        distribution = join_lookup(counts, daily_totals, ["log_date"]).withColumn(
            "percentage", percentage
        )
        distribution = distribution.drop("all_requests")
        tables.overwrite_partitions(
            distribution, zones.analytics(STATUS_DISTRIBUTION), ["log_date"]
        )

    return start_deduplicated_stream(
        messages, process_batch, zones, STATUS_DISTRIBUTION, every
    )


def track_top_error_clients(
    messages: DataFrame,
    zones: Zones,
    n: int = reports.DEFAULT_TOP_CLIENTS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the top `n` clients by error count."""

    def process_batch(decoded: DataFrame, epoch: int) -> None:
        increments = (
            decoded.filter("accepted").groupBy("client_ip").agg(*request_count_aggs())
        )
        top_clients = update_top_error_clients(
            increments, zones.state(TOP_ERROR_CLIENTS), epoch, n
        )
        ranked = top_n_with_rank(top_clients, reports.error_count_ordering(), n)
        tables.write_report(ranked, zones.analytics(TOP_ERROR_CLIENTS))

    return start_deduplicated_stream(
        messages, process_batch, zones, TOP_ERROR_CLIENTS, every
    )


def update_top_error_clients(
    increments: DataFrame, path: str, epoch: int, n: int
) -> DataFrame:
    """Accumulate a micro-batch's per-client counts and return totals for the top `n` by errors.

    Counts only increase, so the only candidates are the previous top `n` and clients with errors in
    this micro-batch. A new candidate must also reach the previous lowest top-`n` count, so at least
    one of its partial counts must be 1/`COMPACTION_THRESHOLD` of that value or more. Both filters
    are pushed down and the files are sorted by client, so only pages near the candidates are read.
    """
    top_state = TableState(f"{path}/leaders")
    merge = make_sum_merge(["log_date", "client_ip"], COUNT_COLUMNS)
    undated = increments.withColumn("log_date", lit(None).cast("date"))
    state_df, updated_dates = accumulate_by_date(
        undated, merge, f"{path}/clients", epoch, order=["client_ip"]
    )
    previous_top = top_state.before(epoch, increments)
    error_count = col("error_count")
    if not updated_dates:
        return top_state.save(epoch, previous_top)
    previous_counts = [row[0] for row in previous_top.select(error_count).collect()]
    # A list shorter than `n` may come from a run with a smaller `n`, so it cannot be used to prune.
    if len(previous_counts) >= n:
        with_new_errors = state_df.filter(
            (col("epoch") == epoch) & (error_count > 0)
        ).select("client_ip")
        heavy_hitters = state_df.filter(
            error_count >= math.ceil(min(previous_counts) / COMPACTION_THRESHOLD)
        ).select("client_ip")
        candidates = previous_top.select("client_ip").union(
            with_new_errors.intersect(heavy_hitters)
        )
        state_df = filter_by_key_values(state_df, candidates, "client_ip")
    error_clients = (
        merge(state_df).filter(col("error_count") > 0).select(*increments.columns)
    )
    return top_state.save(
        epoch, error_clients.orderBy(*reports.error_count_ordering()).limit(n)
    )


def separate_late_records(
    messages: DataFrame,
    zones: Zones,
    grace: int = 10 * MICROS_PER_MINUTE,
    every: str | None = None,
) -> StreamingQuery:
    """Count on-time and late requests separately per hour, and save the late records in full.

    A message is late if the broker received it at least `grace` after the end of its request's
    hour. This depends only on the message, not on the order in which the stream is read.
    """
    is_late = micros_between(hour_start(), "received_at") >= MICROS_PER_HOUR + grace
    count_conditions = {
        "on_time_requests": ~is_late,
        "on_time_errors": ~is_late & is_error(),
        "late_requests": is_late,
        "late_errors": is_late & is_error(),
    }
    merge = make_sum_merge(["log_date", "hour_start"], list(count_conditions))

    def process_batch(decoded: DataFrame, epoch: int) -> None:
        # Only late messages are saved in full, so cache just the columns needed to count the rest.
        late_record = when(
            is_late, struct(*MESSAGE_KEY, "received_at", *LOG_COLUMNS, "payload")
        )
        logs = decoded.filter(all_not_null("timestamp")).select(
            "received_at", "timestamp", "status_code", late_record.alias("record")
        )
        count_aggs = [
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ]
        group_cols = [utc_date().alias("log_date"), hour_start().alias("hour_start")]
        with cached(logs):
            write_epoch(
                logs.filter(is_late).select("record.*"),
                zones.analytics(LATE_RECORDS),
                epoch,
            )
            increments = logs.groupBy(*group_cols).agg(*count_aggs)
            state_df, _ = accumulate_by_date(
                increments, merge, zones.state(f"{PUNCTUALITY}/counts"), epoch
            )
        tables.overwrite_partitions(
            merge(state_df), zones.analytics(PUNCTUALITY), ["log_date"]
        )

    return start_deduplicated_stream(messages, process_batch, zones, PUNCTUALITY, every)


def flag_latency_outliers(
    messages: DataFrame, history: DataFrame, zones: Zones, every: str | None = None
) -> StreamingQuery:
    """Append each request that exceeds its endpoint's p99 latency in `history`.

    The thresholds are computed and saved once at startup, so micro-batches only look them up.
    """
    thresholds = compute_latency_thresholds(history)
    path = zones.state(f"{LATENCY_OUTLIERS}/limits")
    tables.write_report(thresholds, path)

    def append_batch(decoded: DataFrame, epoch: int) -> None:
        saved_thresholds = tables.read_table(
            decoded.sparkSession, path, thresholds.schema
        )
        outliers = (
            decoded.join(saved_thresholds, "endpoint")
            .filter(col("response_time_ms") > col("limit_ms"))
            .select(*MESSAGE_KEY, "endpoint", "response_time_ms", "limit_ms")
        )
        write_epoch(outliers, zones.analytics(LATENCY_OUTLIERS), epoch)

    return start_deduplicated_stream(
        messages, append_batch, zones, LATENCY_OUTLIERS, every
    )
