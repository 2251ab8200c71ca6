"""Error and load metrics by client and subnet."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    struct,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from loglantern.functions.addresses import extract_subnet
from loglantern.functions.metrics import (
    COUNT_COLUMNS,
    all_not_null,
    request_count_aggs,
    sum_columns,
)
from loglantern.functions.numbers import floor_div
from loglantern.functions.times import MICROS_PER_MINUTE, utc_date
from loglantern.operators.reports import (
    DEFAULT_TOP_CLIENTS,
    client_error_counts,
    error_count_ordering,
    rounded_percentage,
)
from loglantern.operators.scaling import (
    HOT_KEY_ROWS,
    top_n_per_group,
    top_n_with_rank,
    with_hot_key_flag,
)


def daily_top_error_clients(logs: DataFrame, n: int = DEFAULT_TOP_CLIENTS) -> DataFrame:
    """Return the top `n` clients by error count per date, with their previous day's rank, if any."""
    daily_counts = (
        logs.filter(all_not_null("timestamp"))
        .groupBy(utc_date().alias("log_date"), "client_ip")
        .agg(*request_count_aggs())
        .filter(col("error_count") > 0)
    )
    client_window = Window.partitionBy("client_ip").orderBy(unix_date("log_date"))
    return top_n_per_group(
        daily_counts, ["log_date"], error_count_ordering(), n
    ).select(
        "log_date",
        "place",
        "client_ip",
        *COUNT_COLUMNS,
        F.max("place").over(client_window.rangeBetween(-1, -1)).alias("previous_place"),
    )


def top_clients_by_error_rate(
    logs: DataFrame, n: int = DEFAULT_TOP_CLIENTS, min_requests: int = 20
) -> DataFrame:
    """Return the top `n` clients by error rate among those with at least `min_requests` requests."""
    error_rate = rounded_percentage(col("error_count"), col("total_requests"))
    clients = (
        client_error_counts(logs)
        .filter(col("total_requests") >= min_requests)
        .withColumn("error_rate_pct", error_rate)
    )
    return top_n_with_rank(
        clients, [desc("error_rate_pct"), *error_count_ordering()], n
    )


def subnet_error_counts(logs: DataFrame) -> DataFrame:
    """Count requests, errors and clients per IPv4 /24 subnet; other clients share a null subnet."""
    is_failing_client = all_not_null("client_ip") & (col("error_count") > 0)
    return (
        logs.groupBy("client_ip")
        .agg(*request_count_aggs())
        .groupBy(extract_subnet(col("client_ip")).alias("subnet"))
        .agg(
            *sum_columns(*COUNT_COLUMNS),
            F.count("client_ip").alias("client_count"),
            count_if(is_failing_client).alias("failing_clients"),
        )
    )


def client_peak_rates(
    logs: DataFrame,
    limit: int = 20,
    window_micros: int = MICROS_PER_MINUTE,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Return each client's peak load, when it first occurred, and the request count over `limit`.

    A request's load is the client's request count in the sliding window of `window_micros` ending
    at that request, computed as the difference of two running totals. To mitigate skew, a hot
    client's rows are bucketed into time blocks of that length and replicated into the next block,
    so each window partition holds every row needed to compute its own loads.
    """
    event_micros = col("at")
    count = col("count")
    load = col("load")
    requests = logs.filter(all_not_null("client_ip", "timestamp"))
    timestamp_counts = requests.groupBy(
        "client_ip", unix_micros("timestamp").alias("at")
    ).count()
    source_block = when(col("busy"), floor_div(event_micros, window_micros)).otherwise(
        0
    )
    target_blocks = when(col("busy"), array(source_block, source_block + 1)).otherwise(
        array(source_block)
    )
    block_window = Window.partitionBy("client_ip", "block").orderBy(event_micros)
    running_total = F.sum(count).over(
        block_window.rangeBetween(Window.unboundedPreceding, 0)
    )
    expired_total = F.sum(count).over(
        block_window.rangeBetween(Window.unboundedPreceding, -window_micros)
    )
    return (
        with_hot_key_flag(timestamp_counts, "client_ip", hot_key_rows, weight=count)
        .withColumn("block", explode(target_blocks))
        .withColumn("load", running_total - coalesce(expired_total, lit(0)))
        .filter(col("block") == source_block)
        .groupBy("client_ip")
        .agg(
            F.sum(count).alias("total_requests"),
            F.max(load).alias("peak_load"),
            timestamp_micros(F.min(struct(-load, event_micros))["at"]).alias("peak_at"),
            F.sum(when(load > limit, count).otherwise(0)).alias("over_limit"),
        )
    )
