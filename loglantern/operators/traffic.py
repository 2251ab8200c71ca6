"""Traffic analytics: rollups, route statistics, trends, inactivity gaps and concurrency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    grouping,
    inline,
    lead,
    lit,
    map_from_entries,
    median,
    sequence,
    struct,
    timestamp_micros,
    try_add,
    try_element_at,
    try_multiply,
    unix_micros,
    when,
)

from loglantern.functions.addresses import extract_route
from loglantern.functions.metrics import (
    COUNT_COLUMNS,
    TOTAL_COLUMNS,
    error_percentage,
    mean_latency,
    all_not_null,
    request_total_aggs,
    sum_columns,
)
from loglantern.functions.numbers import floor_div
from loglantern.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MILLISECOND,
    MICROS_PER_SECOND,
    epoch_hour_to_timestamp,
    hour_of_day,
    is_weekend,
    micros_between,
    periods_since_epoch,
    utc_date,
)

_SWEEP_BLOCK = 10 * MICROS_PER_SECOND


def daily_status_rollup(logs: DataFrame) -> DataFrame:
    """Count requests by status class per date, endpoint and method, with subtotals.

    `level` is the number of grouping columns, from 3 down to 0 for the grand total, and
    distinguishes a subtotal from a null key. Subtotals are computed from pre-aggregated groups
    rather than from the raw rows.
    """
    keys = ["log_date", "endpoint", "method"]
    status_classes = {
        f"status_{digit}xx": col("status_code").between(digit * 100, digit * 100 + 99)
        for digit in range(2, 6)
    }
    base_totals = (
        logs.withColumn("log_date", utc_date())
        .groupBy(*keys)
        .agg(
            *request_total_aggs(),
            *[count_if(cond).alias(name) for name, cond in status_classes.items()],
        )
    )
    level = len(keys) - sum(grouping(key).cast("int") for key in keys)
    rolled_up = base_totals.rollup(*keys).agg(
        level.alias("level"), *sum_columns(*TOTAL_COLUMNS, *status_classes)
    )
    return rolled_up.select(
        "level",
        *keys,
        "total_requests",
        *status_classes,
        (col("total_requests") - sum(map(col, status_classes))).alias("status_other"),
        mean_latency().alias("avg_response_time_ms"),
    )


def route_template_stats(logs: DataFrame) -> DataFrame:
    """Compute statistics per route, normalising ids, query strings and spelling variants.

    Requests are aggregated by path first, so each distinct path is normalised only once.
    """
    return (
        logs.groupBy("endpoint")
        .agg(*request_total_aggs())
        .groupBy(extract_route().alias("route"))
        .agg(count("endpoint").alias("path_count"), *sum_columns(*TOTAL_COLUMNS))
        .select(
            "route",
            "path_count",
            *COUNT_COLUMNS,
            mean_latency().alias("avg_response_time_ms"),
        )
    )


def week_over_week_change(logs: DataFrame) -> DataFrame:
    """Compare each endpoint's last seven UTC dates with the previous seven.

    The current week ends on the date of the latest request. `presence` is NEW, GONE or BOTH.
    """
    last_day = periods_since_epoch(F.max("timestamp"), MICROS_PER_DAY)
    start_time = logs.agg(timestamp_micros((last_day - 13) * MICROS_PER_DAY)).scalar()
    weekly_totals = (
        logs.filter(col("timestamp") >= start_time)
        .withColumn(
            "current", micros_between(start_time, "timestamp") >= 7 * MICROS_PER_DAY
        )
        .groupBy("endpoint", "current")
        .agg(*request_total_aggs())
    )

    def pivot_by_week(metric: Column, name: str) -> list[Column]:
        return [
            F.max(when(~col("current"), metric)).alias(f"previous_{name}"),
            F.max(when(col("current"), metric)).alias(f"current_{name}"),
        ]

    presence = (
        when(F.min("current"), "NEW").when(F.max("current"), "BOTH").otherwise("GONE")
    )
    comparison = weekly_totals.groupBy("endpoint").agg(
        presence.alias("presence"),
        *pivot_by_week(col("total_requests"), "requests"),
        *pivot_by_week(error_percentage(), "error_rate"),
        *pivot_by_week(mean_latency(), "avg_ms"),
    )
    previous_avg_ms = col("previous_avg_ms")
    return comparison.fillna(0, ["previous_requests", "current_requests"]).withColumn(
        "latency_ratio",
        when(previous_avg_ms > 0, col("current_avg_ms") / previous_avg_ms),
    )


def endpoint_silences(
    logs: DataFrame, min_share: float = 0.005, max_gap_micros: int = MICROS_PER_HOUR
) -> DataFrame:
    """Find gaps longer than `max_gap_micros` for endpoints with at least `min_share` of requests.

    A gap that extends to the table's latest request is `ongoing`. Requests are grouped into time
    bins of width `max_gap_micros`. A qualifying gap cannot fit inside one bin, so only the first
    and last request of each bin are needed.
    """
    requests = logs.filter(all_not_null("timestamp", "endpoint"))
    global_stats = requests.agg(
        struct(count("*").alias("n"), F.max("timestamp").alias("latest"))
    )
    time_bins = requests.groupBy(
        "endpoint", periods_since_epoch("timestamp", max_gap_micros).alias("cell")
    ).agg(
        count("*").alias("n"),
        F.min("timestamp").alias("first_request"),
        F.max("timestamp").alias("silent_from"),
    )
    endpoint_window = Window.partitionBy("endpoint").orderBy("cell")
    unbounded_window = endpoint_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gap_micros = micros_between("silent_from", "silent_until")
    return (
        time_bins.withColumns(
            {
                "resumed": lead("first_request").over(endpoint_window),
                "n": F.sum("n").over(unbounded_window),
            }
        )
        .withColumn("overall", global_stats.scalar())
        .withColumn("silent_until", coalesce("resumed", "overall.latest"))
        .filter(
            (col("n") / col("overall.n") >= min_share) & (gap_micros > max_gap_micros)
        )
        .select(
            "endpoint",
            "silent_from",
            "silent_until",
            floor_div(gap_micros, MICROS_PER_SECOND).alias("silent_seconds"),
            col("resumed").isNull().alias("ongoing"),
        )
    )


def peak_concurrency(logs: DataFrame) -> DataFrame:
    """Return each hour's peak in-flight request count, measured at request starts, and its time.

    Runs a sweep line over start and end events in three stages, so that no task processes the
    full timeline: events are merged into short blocks, blocks into hours, and hours into a running
    total.
    """
    start = unix_micros("timestamp")
    end = try_add(start, try_multiply("response_time_ms", lit(MICROS_PER_MILLISECOND)))
    events = array(
        struct(start.alias("at"), lit(1).alias("change")),
        struct(end.alias("at"), lit(-1).alias("change")),
    )
    deltas = (
        logs.filter(all_not_null("timestamp") & (col("response_time_ms") > 0))
        .select(inline(events))
        .filter(all_not_null("at"))
        .groupBy("at")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("started"),
        )
        .withColumn("peak", when(col("started") > 0, col("change")))
        .withColumn("peak_at", col("at"))
    )
    hourly_spans = _merge_sweep_spans(
        _merge_sweep_spans(deltas, _SWEEP_BLOCK), MICROS_PER_HOUR
    )
    return (
        hourly_spans.withColumn(
            "peak", _concurrency_before(Window.orderBy("at")) + col("peak")
        )
        .filter(col("started") > 0)
        .select(
            timestamp_micros("at").alias("hour_start"),
            col("started").alias("requests_started"),
            col("peak").alias("peak_in_flight"),
            timestamp_micros("peak_at").alias("peak_at"),
        )
    )


def seasonal_traffic_anomalies(logs: DataFrame, tolerance: float = 5.0) -> DataFrame:
    """Classify each hour as SPIKE, DROP or NORMAL against its seasonal baseline.

    The baseline covers the same hour on days of the same type (weekday or weekend): `usual` is the
    median and `spread` the median absolute deviation. Every date with requests is zero-filled to
    24 hours, so that a logging outage shows up as a drop.
    """
    counts_by_day = (
        logs.filter(all_not_null("timestamp"))
        .groupBy(
            periods_since_epoch("timestamp", MICROS_PER_DAY).alias("day"),
            hour_of_day().alias("hour"),
        )
        .count()
        .groupBy("day")
        .agg(map_from_entries(collect_list(struct("hour", "count"))).alias("counts"))
    )
    hourly_counts = counts_by_day.withColumn(
        "hour", explode(sequence(lit(0), lit(23)))
    ).select(
        "hour",
        epoch_hour_to_timestamp(col("day") * 24 + col("hour")).alias("hour_start"),
        coalesce(try_element_at("counts", "hour"), lit(0)).alias("request_count"),
    )
    baseline_window = Window.partitionBy("hour", "weekend")
    deviation = col("request_count") - col("usual")
    threshold = tolerance * greatest("spread", lit(1.0))
    verdict = (
        when(deviation > threshold, "SPIKE")
        .when(-deviation > threshold, "DROP")
        .otherwise("NORMAL")
    )
    return (
        hourly_counts.withColumn("weekend", is_weekend("hour_start"))
        .withColumn("usual", median("request_count").over(baseline_window))
        .withColumn("spread", median(F.abs(deviation)).over(baseline_window))
        .select(
            "hour_start", "request_count", "usual", "spread", verdict.alias("verdict")
        )
    )


def _concurrency_before(window: Window) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum("change").over(preceding_rows), lit(0))


def _merge_sweep_spans(spans: DataFrame, length: int) -> DataFrame:
    """Merge spans into longer ones. `peak` is relative to the concurrency at the span's start."""
    span_window = Window.partitionBy("span").orderBy("at")
    max_peak = F.min(
        when(all_not_null("peak"), struct((-col("peak")).alias("depth"), "peak_at"))
    )
    return (
        spans.withColumn("span", floor_div(col("at"), length) * length)
        .withColumn("peak", _concurrency_before(span_window) + col("peak"))
        .groupBy("span")
        .agg(*sum_columns("change", "started"), max_peak.alias("best"))
        .select(
            col("span").alias("at"),
            "change",
            "started",
            (-col("best.depth")).alias("peak"),
            "best.peak_at",
        )
    )
