"""Reliability metrics: rolling health, daily error-rate changes, error budgets and hotspots."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    inline,
    lit,
    struct,
    trunc,
    when,
)

from loglantern.functions.addresses import extract_route
from loglantern.functions.metrics import (
    COUNT_COLUMNS,
    TOTAL_COLUMNS,
    error_percentage,
    is_error,
    is_server_error,
    mean_latency,
    all_not_null,
    request_count_aggs,
    sum_columns,
)
from loglantern.functions.numbers import safe_divide, to_decimal
from loglantern.functions.times import MICROS_PER_HOUR, periods_since_epoch, utc_date
from loglantern.operators.scaling import join_lookup
from loglantern.operators.statistics import hourly_totals

_SEGMENT_COLUMNS = ["log_date", "endpoint", "method", "client_ip"]


def rolling_endpoint_health(logs: DataFrame) -> DataFrame:
    """Return each endpoint's hourly request count and 24-hour rolling metrics up to that hour."""
    hour_window = Window.partitionBy("endpoint").orderBy(
        periods_since_epoch("hour_start", MICROS_PER_HOUR)
    )
    rolling_window = hour_window.rangeBetween(-23, 0)
    return (
        hourly_totals(logs)
        .withColumn("hour_requests", col("total_requests"))
        .withColumns({name: F.sum(name).over(rolling_window) for name in TOTAL_COLUMNS})
        .select(
            "endpoint",
            "hour_start",
            "hour_requests",
            col("total_requests").alias("requests_24h"),
            col("error_count").alias("errors_24h"),
            error_percentage().alias("error_rate_24h"),
            mean_latency().alias("avg_response_time_24h"),
        )
    )


def error_rate_change_drivers(logs: DataFrame) -> DataFrame:
    """Decompose the day-over-day change in overall error rate by route, in percentage points.

    `rate_effect` comes from the change in the route's own error rate. `mix_effect` comes from the
    change in its traffic share, weighted by how far its error rate is from the overall rate
    (Kitagawa, 1955). Summed over a date's routes, the effects equal the total change. A route with
    traffic on only one of the two dates has only a mix effect.
    """
    metric_names = [*COUNT_COLUMNS, *(f"previous_{name}" for name in COUNT_COLUMNS)]
    date = col("log_date")
    counts = [col(name) for name in COUNT_COLUMNS]
    zeros = [lit(0)] * 2

    def build_entry(log_date: Column, *values: Column) -> Column:
        fields = [
            value.cast("bigint").alias(name)
            for value, name in zip(values, metric_names)
        ]
        return struct(log_date.alias("log_date"), *fields)

    entries = array(
        build_entry(date, *counts, *zeros), build_entry(date + 1, *zeros, *counts)
    )
    route_totals = (
        logs.filter(all_not_null("timestamp"))
        .groupBy("endpoint", utc_date().alias("log_date"))
        .agg(*request_count_aggs())
        .select(extract_route().alias("route"), inline(entries))
        .groupBy("log_date", "route")
        .agg(*sum_columns(*metric_names))
    )
    daily_totals = route_totals.groupBy("log_date").agg(
        struct(*sum_columns(*metric_names)).alias("whole")
    )

    def error_rate(prefix: str) -> Column:
        return safe_divide(
            col(f"{prefix}error_count") * 100.0, col(f"{prefix}total_requests")
        )

    def traffic_share(name: str) -> Column:
        return safe_divide(col(name), col(f"whole.{name}"))

    old_rate = coalesce(error_rate("previous_"), error_rate(""))
    new_rate = coalesce(error_rate(""), error_rate("previous_"))
    old_share = traffic_share("previous_total_requests")
    new_share = traffic_share("total_requests")
    excess_rate_sum = (old_rate + new_rate) - (
        error_rate("whole.previous_") + error_rate("whole.")
    )
    return (
        join_lookup(route_totals, daily_totals, ["log_date"])
        .filter(old_share.isNotNull() & new_share.isNotNull())
        .select(
            "log_date",
            "route",
            col("previous_total_requests").alias("previous_requests"),
            "total_requests",
            error_rate("previous_").alias("previous_error_rate"),
            error_rate("").alias("error_rate"),
            ((new_rate - old_rate) * (old_share + new_share) / 2).alias("rate_effect"),
            ((new_share - old_share) * excess_rate_sum / 2).alias("mix_effect"),
        )
    )


def error_budget_burn(logs: DataFrame, budget_percent: float = 5) -> DataFrame:
    """Compute the fraction of the month-to-date server error budget used, per endpoint and day."""
    daily_counts = (
        logs.filter(all_not_null("timestamp"))
        .groupBy("endpoint", utc_date().alias("log_date"))
        .agg(
            count("*").alias("requests"), count_if(is_server_error()).alias("failures")
        )
    )
    month_to_date_window = Window.partitionBy(
        "endpoint", trunc("log_date", "month")
    ).orderBy("log_date")
    budget = Fraction(str(budget_percent)) / 100
    spent = col("month_failures") * budget.denominator
    allowed = col("month_requests") * budget.numerator
    return daily_counts.withColumns(
        {
            f"month_{name}": F.sum(name).over(month_to_date_window)
            for name in ("requests", "failures")
        }
    ).withColumns(
        {"budget_used": safe_divide(spent, allowed), "exhausted": spent > allowed}
    )


def error_hotspots(
    logs: DataFrame, min_errors: int = 10, min_share: float = 0.001, min_lift: float = 2
) -> DataFrame:
    """Find the combinations of date, endpoint, method and client where errors are concentrated.

    A segment groups by one or more of these dimensions and leaves the others null. It is returned if
    it has at least `min_errors` errors, at least `min_share` of all errors, and an error rate of at
    least `min_lift` times the overall rate.

    Each dimension value in a qualifying segment must meet the error count threshold on its own, so
    a column has at most 1 / `min_share` candidate values. All other values are set to null before
    aggregation, which keeps the input to the cube small.
    """
    logs_with_date = logs.withColumn("log_date", utc_date())
    total_requests, total_errors = logs_with_date.agg(*request_count_aggs()).first()
    error_threshold = max(
        min_errors, math.ceil(Fraction(str(min_share)) * total_errors)
    )
    candidates = (
        logs_with_date.filter(is_error())
        .groupingSets([[column] for column in _SEGMENT_COLUMNS], *_SEGMENT_COLUMNS)
        .count()
        .filter(col("count") >= error_threshold)
        .collect()
    )
    pruned_dimensions = []
    for column in _SEGMENT_COLUMNS:
        values = [row[column] for row in candidates if row[column] is not None]
        pruned_dimensions.append(
            when(col(column).isin(values), col(column)).alias(column)
        )

    grouped_column_count = sum(1 - grouping(column) for column in _SEGMENT_COLUMNS)
    non_null_count = sum(
        all_not_null(column).cast("int") for column in _SEGMENT_COLUMNS
    )
    lift_threshold = Fraction(str(min_lift))
    observed = to_decimal(col("error_count")) * total_requests
    expected = to_decimal(col("total_requests")) * total_errors
    return (
        logs_with_date.groupBy(*pruned_dimensions)
        .agg(*request_count_aggs())
        .cube(*_SEGMENT_COLUMNS)
        .agg(grouped_column_count.alias("fixed"), *sum_columns(*COUNT_COLUMNS))
        .filter((col("fixed") > 0) & (col("fixed") == non_null_count))
        .filter(col("error_count") >= error_threshold)
        .filter(
            observed * lift_threshold.denominator >= expected * lift_threshold.numerator
        )
        .select(
            *_SEGMENT_COLUMNS,
            *COUNT_COLUMNS,
            safe_divide(observed, expected).alias("lift"),
        )
    )
