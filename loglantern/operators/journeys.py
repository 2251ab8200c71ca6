"""Client behavior over time: sessions, endpoint transitions, retries and auth failure streaks.

A single gateway IP can account for a large share of all traffic. To handle this skew, no step sorts
all of a hot client's requests in one task. Duplicate rows are aggregated first, requests are sorted
within short time buckets, and only one summary row per bucket is sorted per client.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from loglantern.functions.metrics import (
    COUNT_COLUMNS,
    null_as_false,
    is_error,
    is_server_error,
    is_slow,
    is_success,
    all_not_null,
    request_count_aggs,
    sum_columns,
)
from loglantern.functions.numbers import exact_sum, safe_divide
from loglantern.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    micros_between,
    periods_since_epoch,
)
from loglantern.operators.scaling import (
    HOT_KEY_ROWS,
    join_lookup,
    semi_join_keys,
    split_hot_keys,
    with_hot_key_flag,
    with_lead_columns,
    with_run_number,
)

SESSION_GAP = 30 * MICROS_PER_MINUTE
DENIED_STATUSES = [401, 403]
# A task needs less than 1 KB of memory per request that it sorts and aggregates.
ROWS_PER_TASK = 250_000


def client_sessions(
    logs: DataFrame,
    max_gap: int = SESSION_GAP,
    busy_rows: int = HOT_KEY_ROWS,
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return one row per client session, splitting on inactivity longer than `max_gap`.

    All requests in a time bucket of width `max_gap` belong to the same session, so hot clients are
    sessionized by bucket and the result is joined back to their requests. The remaining clients are
    repartitioned so that each task processes at most roughly `task_rows` requests.
    """
    requests = logs.filter(all_not_null("client_ip", "timestamp"))
    regular_requests, hot_requests = split_hot_keys(requests, "client_ip", busy_rows)
    # Size partitions by row count: requests use far more memory than their shuffle size suggests.
    parallelism = logs.sparkSession.sparkContext.defaultParallelism
    regular_requests = regular_requests.repartition(
        max(parallelism, math.ceil(logs.count() / task_rows)), "client_ip"
    )

    def aggregate_by_endpoint(df: DataFrame, group_column: str) -> DataFrame:
        return df.groupBy("client_ip", group_column, "endpoint").agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            *request_count_aggs(),
            count_if(is_slow()).alias("slow_count"),
        )

    def aggregate_sessions(
        endpoint_totals: DataFrame, endpoint_count: Column
    ) -> DataFrame:
        return endpoint_totals.groupBy("client_ip", "run").agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *sum_columns(*COUNT_COLUMNS, "slow_count"),
            endpoint_count.alias("endpoint_count"),
        )

    epoch_micros = unix_micros("timestamp")
    bucket_key = ["client_ip", "cell"]
    regular_totals = aggregate_by_endpoint(
        with_run_number(
            regular_requests, ["client_ip"], epoch_micros, epoch_micros, max_gap
        ),
        "run",
    )
    hot_requests = hot_requests.withColumn(
        "cell", periods_since_epoch("timestamp", max_gap)
    )
    time_buckets = hot_requests.groupBy(*bucket_key).agg(
        F.min(epoch_micros).alias("start"), F.max(epoch_micros).alias("end")
    )
    time_buckets = with_run_number(
        time_buckets, ["client_ip"], col("start"), col("end"), max_gap
    )
    hot_totals = join_lookup(
        aggregate_by_endpoint(hot_requests, "cell"), time_buckets, bucket_key
    )
    return (
        aggregate_sessions(regular_totals, count("endpoint"))
        .union(aggregate_sessions(hot_totals, count_distinct("endpoint")))
        .drop("run")
    )


def endpoint_transitions(
    logs: DataFrame, max_gap: int = SESSION_GAP, busy_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Count client transitions between endpoints, split by whether the first request failed.

    Requests with the same timestamp are ordered by endpoint, with errors last. `share` is the
    fraction of all transitions from that endpoint and outcome.
    """
    source_key = ["from_endpoint", "after_error"]
    sort_columns = ["timestamp", *source_key]
    request_counts = (
        logs.filter(all_not_null("client_ip", "timestamp", "endpoint"))
        .withColumns(
            {"from_endpoint": col("endpoint"), "after_error": null_as_false(is_error())}
        )
        .groupBy("client_ip", *sort_columns)
        .count()
    )
    request_counts = with_hot_key_flag(
        request_counts, "client_ip", busy_rows, weight=col("count")
    )
    time_bucket = when(
        col("busy"), periods_since_epoch("timestamp", MICROS_PER_MINUTE)
    ).otherwise(0)
    requests_with_next = with_lead_columns(
        request_counts,
        ["client_ip"],
        time_bucket,
        sort_columns,
        ["timestamp", "from_endpoint"],
    )
    is_within_gap = null_as_false(
        micros_between("timestamp", "next_timestamp") <= max_gap
    )
    next_endpoint = col("next_from_endpoint")
    # N identical requests yield N - 1 self-transitions, plus one to the next distinct request.
    transitions = array(
        struct(
            col("from_endpoint").alias("to_endpoint"), (col("count") - 1).alias("steps")
        ),
        struct(
            next_endpoint.alias("to_endpoint"),
            is_within_gap.cast("bigint").alias("steps"),
        ),
    )
    transition_counts = (
        requests_with_next.select(*source_key, inline(transitions))
        .filter(col("steps") > 0)
        .groupBy(*source_key, "to_endpoint")
        .agg(F.sum("steps").alias("transitions"))
    )
    source_totals = transition_counts.groupBy(*source_key).agg(
        F.sum("transitions").alias("departures")
    )
    return join_lookup(transition_counts, source_totals, source_key).select(
        *transition_counts.columns,
        safe_divide(col("transitions"), col("departures")).alias("share"),
    )


def failure_recovery(
    logs: DataFrame, max_wait: int = 5 * MICROS_PER_MINUTE
) -> DataFrame:
    """Compute server error recovery counts and recovery times per endpoint.

    A failure is recovered if the same client, endpoint and method succeeds within `max_wait`. That
    success falls in the failure's time bucket or the next, so each failure is replicated to both.
    Successes far outnumber failures, so only those sharing a bucket with a matching failure are
    sorted.
    """
    retry_key = ["client_ip", "endpoint", "method"]
    time_bucket = periods_since_epoch("timestamp", max_wait)
    is_failure = col("failed")
    candidate_buckets = when(is_failure, array(time_bucket, time_bucket + 1)).otherwise(
        array(time_bucket)
    )
    attempts = (
        logs.filter(
            all_not_null(*retry_key, "timestamp") & (is_server_error() | is_success())
        )
        .select(*retry_key, "timestamp", is_server_error().alias("failed"))
        .withColumn("block", explode(candidate_buckets))
        .withColumn("cell", xxhash64(*retry_key, "block"))
    )
    attempts = (
        semi_join_keys(attempts, attempts.filter(is_failure).select("cell").distinct())
        .groupBy(*retry_key, "block", "timestamp", "failed")
        .count()
    )
    # Sort newest first, with failures first on ties, so a failure's frame has only later successes.
    lookahead_window = (
        Window.partitionBy(*retry_key, "block")
        .orderBy(desc("timestamp"), desc("failed"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    wait_micros = micros_between("timestamp", F.min("success_at"))
    failures = (
        attempts.withColumn(
            "success_at",
            F.min(when(~is_failure, col("timestamp"))).over(lookahead_window),
        )
        .filter(is_failure)
        .groupBy(*retry_key, "timestamp", "count")
        .agg(when(wait_micros <= max_wait, wait_micros).alias("wait"))
    )
    recovered_count = F.sum(when(all_not_null("wait"), col("count")).otherwise(0))
    total_wait = exact_sum(col("wait") * col("count"))
    return failures.groupBy("endpoint").agg(
        F.sum("count").alias("failures"),
        recovered_count.alias("recovered"),
        (safe_divide(total_wait, recovered_count) / MICROS_PER_SECOND).alias(
            "avg_wait_seconds"
        ),
        (F.max("wait") / MICROS_PER_SECOND).alias("max_wait_seconds"),
    )


def auth_failure_streaks(logs: DataFrame, min_denials: int = 10) -> DataFrame:
    """Find each client's streaks of at least `min_denials` denials, and its next success.

    Only a success ends a streak, and denials come first on timestamp ties. A streak is therefore
    all denials that share the same next success, which is looked up in the denial's own minute,
    falling back to the first success in any later minute. Clients with too few total denials are
    filtered out before sorting.
    """
    minute_key = ["client_ip", "minute"]
    has_denied_status = col("status_code").isin(DENIED_STATUSES)
    is_denied = col("denied")
    attempts = logs.filter(
        all_not_null("client_ip", "timestamp") & (has_denied_status | is_success())
    ).select(
        "client_ip",
        periods_since_epoch("timestamp", MICROS_PER_MINUTE).alias("minute"),
        "timestamp",
        has_denied_status.alias("denied"),
        when(has_denied_status, col("endpoint")).alias("endpoint"),
    )
    denial_counts = attempts.filter(is_denied).groupBy("client_ip").count()
    attempts = semi_join_keys(
        attempts, denial_counts.filter(col("count") >= min_denials).drop("count")
    )
    first_success = F.min(when(~is_denied, col("timestamp")))

    later_minutes_window = (
        Window.partitionBy("client_ip")
        .orderBy(desc("minute"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_success_by_minute = (
        attempts.groupBy(*minute_key)
        .agg(
            first_success.alias("first_success"), F.max(is_denied).alias("has_denials")
        )
        .withColumn("later_success", F.min("first_success").over(later_minutes_window))
        .filter("has_denials")
        .select(*minute_key, "later_success")
    )
    rest_of_minute_window = (
        Window.partitionBy(*minute_key)
        .orderBy(desc("timestamp"), "denied")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    denials = (
        attempts.groupBy(*attempts.columns)
        .count()
        .withColumn("near_success", first_success.over(rest_of_minute_window))
        .filter(is_denied)
    )
    return (
        join_lookup(denials, later_success_by_minute, minute_key)
        .groupBy(
            "client_ip", coalesce("near_success", "later_success").alias("succeeded_at")
        )
        .agg(
            F.min("timestamp").alias("first_denied"),
            F.max("timestamp").alias("last_denied"),
            F.sum("count").alias("denials"),
            count_distinct("endpoint").alias("endpoint_count"),
        )
        .filter(col("denials") >= min_denials)
        .select(
            "client_ip",
            "first_denied",
            "last_denied",
            "denials",
            "endpoint_count",
            "succeeded_at",
        )
    )
