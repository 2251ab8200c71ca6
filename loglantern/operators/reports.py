"""Standard reports on request logs.

Each report is derived from per-group totals. Partial aggregation reduces a hot endpoint or client
to one row per task before the shuffle, and totals that were persisted or accumulated from a stream
produce the same report as the underlying log rows.

Strings are compared exactly, null forms its own group, and duplicate rows are all counted.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, lit, when

from loglantern.functions.metrics import (
    SLOW_THRESHOLD_MS,
    TOTAL_COLUMNS,
    is_slow,
    mean_latency,
    request_count_aggs,
    request_total_aggs,
    sum_columns,
)
from loglantern.functions.numbers import divide_and_round, to_decimal
from loglantern.functions.times import hour_of_day

LOG_VIEW = "api_logs"
DEFAULT_TOP_CLIENTS = 10
SLOW_REQUEST_COLUMNS = [
    "timestamp",
    "endpoint",
    "method",
    "status_code",
    "response_time_ms",
]


def overall_error_rate(logs: DataFrame) -> DataFrame:
    """Return one row of total requests, errors and error rate; (0, null, null) for empty input."""
    return _overall_error_rate(_aggregate_totals(logs))


def endpoint_error_rates(logs: DataFrame) -> DataFrame:
    """Return requests, errors, error rate and mean latency per endpoint, highest rate first."""
    return _endpoint_error_rates(_aggregate_totals(logs, "endpoint"))


def slowest_endpoints(logs: DataFrame) -> DataFrame:
    """Return the mean, maximum and minimum latency per endpoint, slowest first."""
    return _slowest_endpoints(_aggregate_totals(logs, "endpoint"))


def status_code_distribution(logs: DataFrame) -> DataFrame:
    """Return the count and percentage of requests per status code, sorted by code."""
    return _status_code_distribution(logs.groupBy("status_code").count())


def traffic_by_hour(logs: DataFrame) -> DataFrame:
    """Return the request count and mean latency per UTC hour of the day, across all dates."""
    return _traffic_by_hour(_aggregate_totals(logs, hour_of_day().alias("hour")))


def client_error_counts(logs: DataFrame) -> DataFrame:
    """Return request and error counts for each client with at least one error."""
    return _client_error_counts(_aggregate_totals(logs, "client_ip"))


def top_error_clients(logs: DataFrame, n: int = DEFAULT_TOP_CLIENTS) -> DataFrame:
    """Return the `n` clients with the most errors, breaking ties by IP address."""
    return top_clients_by_error_count(_aggregate_totals(logs, "client_ip"), n)


def top_clients_by_error_count(
    client_counts: DataFrame, n: int = DEFAULT_TOP_CLIENTS
) -> DataFrame:
    """Return the `n` clients with the most errors, given counts with one row per client."""
    return _client_error_counts(client_counts).orderBy(*error_count_ordering()).limit(n)


def error_count_ordering() -> list[Column]:
    """Return the sort order shared by all rankings of clients by error count."""
    return [desc("error_count"), asc("client_ip")]


def endpoint_summary(logs: DataFrame) -> DataFrame:
    """Return requests, errors and unrounded mean latency per endpoint, unsorted."""
    return _aggregate_totals(logs, "endpoint").select(
        "endpoint",
        "total_requests",
        "error_count",
        mean_latency().alias("avg_response_time_ms"),
    )


def status_code_counts(logs: DataFrame) -> DataFrame:
    """Return the request count per status code, sorted by code."""
    return logs.groupBy("status_code").count().orderBy("status_code")


def slow_requests(logs: DataFrame, threshold_ms: int = SLOW_THRESHOLD_MS) -> DataFrame:
    """Return the requests that took longer than `threshold_ms`."""
    return logs.filter(is_slow(threshold_ms)).select(*SLOW_REQUEST_COLUMNS)


def query_logs(logs: DataFrame, statement: str) -> DataFrame:
    """Register `logs` as the temporary view `api_logs` and run a Spark SQL statement."""
    logs.createOrReplaceTempView(LOG_VIEW)
    return logs.sparkSession.sql(statement)


def report_totals(logs: DataFrame) -> DataFrame:
    """Compute the totals for all six standard reports, labelled by `dimension`.

    Each dimension scans only the columns it needs. This is several times faster than grouping sets,
    which aggregate every row once per set, carrying all keys and metrics.
    """
    logs_with_hour = logs.withColumn("hour", hour_of_day())
    totals = {
        "endpoint": _aggregate_totals(logs, "endpoint"),
        "status_and_hour": logs_with_hour.groupBy("status_code", "hour").agg(
            *request_total_aggs()
        ),
        "client_ip": logs.groupBy("client_ip").agg(*request_count_aggs()),
    }
    labelled = [df.withColumn("dimension", lit(name)) for name, df in totals.items()]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)


def merge_report_totals(totals: DataFrame) -> DataFrame:
    """Merge `report_totals` rows computed from different subsets of the logs."""
    return totals.groupBy(
        "dimension", "endpoint", "status_code", "hour", "client_ip"
    ).agg(
        *sum_columns(*TOTAL_COLUMNS),
        F.max("max_response_time_ms").alias("max_response_time_ms"),
        F.min("min_response_time_ms").alias("min_response_time_ms"),
    )


def build_standard_reports(totals: DataFrame) -> dict[str, DataFrame]:
    """Build the six standard reports, keyed by name, from the output of `report_totals`."""
    endpoint_totals, status_hour_totals, client_totals = (
        totals.filter(col("dimension") == name)
        for name in ("endpoint", "status_and_hour", "client_ip")
    )
    status_counts = status_hour_totals.groupBy("status_code").agg(
        F.sum("total_requests").alias("count")
    )
    return {
        "overall_error_rate": _overall_error_rate(status_hour_totals),
        "endpoint_error_rates": _endpoint_error_rates(endpoint_totals),
        "slowest_endpoints": _slowest_endpoints(endpoint_totals),
        "status_code_distribution": _status_code_distribution(status_counts),
        "traffic_by_hour": _traffic_by_hour(
            status_hour_totals.groupBy("hour").agg(*sum_columns(*TOTAL_COLUMNS))
        ),
        "top_error_clients": top_clients_by_error_count(client_totals),
    }


def rounded_percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, rounded for reporting."""
    return divide_and_round(to_decimal(part) * 100, total)


def _aggregate_totals(logs: DataFrame, *keys: Column | str) -> DataFrame:
    return logs.groupBy(*keys).agg(*request_total_aggs(), *_latency_range_aggregates())


def _latency_range_aggregates() -> list[Column]:
    return [
        F.max("response_time_ms").alias("max_response_time_ms"),
        F.min("response_time_ms").alias("min_response_time_ms"),
    ]


def _rounded_mean_latency() -> Column:
    mean = divide_and_round(col("latency_sum"), col("latency_count"))
    return mean.alias("avg_response_time_ms")


def _overall_error_rate(totals: DataFrame) -> DataFrame:
    requests = F.sum("total_requests")
    errors = F.sum("error_count")
    return totals.agg(
        coalesce(requests, lit(0)).alias("total_requests"),
        when(requests > 0, errors).alias("total_errors"),
        rounded_percentage(errors, requests).alias("error_rate_pct"),
    )


def _endpoint_error_rates(totals: DataFrame) -> DataFrame:
    rate = rounded_percentage(col("error_count"), col("total_requests"))
    return totals.select(
        "endpoint",
        "total_requests",
        "error_count",
        rate.alias("error_rate_pct"),
        _rounded_mean_latency(),
    ).orderBy(desc("error_rate_pct"), "endpoint")


def _slowest_endpoints(totals: DataFrame) -> DataFrame:
    return totals.select(
        "endpoint",
        _rounded_mean_latency(),
        "max_response_time_ms",
        "min_response_time_ms",
    ).orderBy(desc("avg_response_time_ms"), "endpoint")


def _status_code_distribution(counts: DataFrame) -> DataFrame:
    percentage = rounded_percentage(col("count"), col("all_requests"))
    return (
        counts.withColumn("all_requests", counts.agg(F.sum("count")).scalar())
        .select("status_code", "count", percentage.alias("percentage"))
        .orderBy("status_code")
    )


def _traffic_by_hour(totals: DataFrame) -> DataFrame:
    requests = col("total_requests").alias("request_count")
    return totals.select("hour", requests, _rounded_mean_latency()).orderBy("hour")


def _client_error_counts(totals: DataFrame) -> DataFrame:
    clients_with_errors = totals.filter(col("error_count") > 0)
    return clients_with_errors.select("client_ip", "total_requests", "error_count")
