"""Error and slow-request predicates, and the base aggregates used to derive all metrics.

Totals are additive across hours, sites and micro-batches; rates and means are computed from them
last. A row with a null status counts as a request but not an error. Means ignore null latencies.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from loglantern.functions.numbers import exact_sum, safe_divide

# The status code thresholds are inclusive; the latency threshold is exclusive.
MIN_ERROR_STATUS = 400
MIN_SERVER_ERROR_STATUS = 500
SLOW_THRESHOLD_MS = 500

COUNT_COLUMNS = ["total_requests", "error_count"]
TOTAL_COLUMNS = [*COUNT_COLUMNS, "latency_count", "latency_sum"]


def is_error(min_status: int = MIN_ERROR_STATUS) -> Column:
    """Return whether the request failed, or null if its status is null."""
    return col("status_code") >= min_status


def is_server_error() -> Column:
    """Return whether the request failed with a server error, or null if its status is null."""
    return is_error(MIN_SERVER_ERROR_STATUS)


def is_success() -> Column:
    """Return whether the response was 2xx or 3xx, or null if its status is null."""
    return col("status_code").between(200, MIN_ERROR_STATUS - 1)


def is_slow(threshold_ms: int = SLOW_THRESHOLD_MS) -> Column:
    """Return whether the latency exceeds the threshold, or null if the latency is null."""
    return col("response_time_ms") > threshold_ms


def null_as_false(condition: Column) -> Column:
    """Coalesce a nullable condition to false."""
    return coalesce(condition, lit(False))


def all_not_null(*columns: str) -> Column:
    """Return whether all of the columns are non-null."""
    condition = lit(True)
    for column in columns:
        condition &= col(column).isNotNull()
    return condition


def request_count_aggs() -> list[Column]:
    """Return the aggregations that compute `COUNT_COLUMNS` from log rows."""
    return [
        count("*").alias("total_requests"),
        count_if(is_error()).alias("error_count"),
    ]


def request_total_aggs() -> list[Column]:
    """Return the aggregations that compute `TOTAL_COLUMNS` from log rows."""
    return [
        *request_count_aggs(),
        count("response_time_ms").alias("latency_count"),
        exact_sum(col("response_time_ms")).alias("latency_sum"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregation for each column, aliased to the original name."""
    return [F.sum(column).alias(column) for column in columns]


def error_percentage() -> Column:
    """Compute the unrounded error percentage from aggregated totals."""
    return safe_divide(col("error_count") * 100.0, col("total_requests"))


def mean_latency() -> Column:
    """Compute the unrounded mean latency from aggregated totals; null if there are no latencies."""
    return safe_divide(col("latency_sum"), col("latency_count"))
