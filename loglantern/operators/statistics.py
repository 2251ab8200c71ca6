"""Endpoint statistics per batch or per hour, as stored in snapshots and evaluated by alerts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from loglantern.functions.metrics import (
    COUNT_COLUMNS,
    mean_latency,
    all_not_null,
    request_total_aggs,
)
from loglantern.functions.numbers import safe_divide, round_double
from loglantern.functions.times import hour_start, hourly_batch_id


def endpoint_stats(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Convert totals per key and endpoint to the key columns and `ENDPOINT_STATS_SCHEMA` fields."""
    # Divide before multiplying: the floating-point operation order affects how ties are rounded.
    error_rate = safe_divide(col("error_count"), col("total_requests")) * 100
    return totals.select(
        *keys,
        "endpoint",
        *COUNT_COLUMNS,
        round_double(error_rate).alias("error_rate"),
        round_double(mean_latency()).alias("avg_response_time_ms"),
    )


def batch_endpoint_stats(
    logs: DataFrame, keys: Sequence[str] = ("batch_id",)
) -> DataFrame:
    """Compute statistics per batch and endpoint, where the `keys` columns identify a batch."""
    return endpoint_stats(
        logs.groupBy(*keys, "endpoint").agg(*request_total_aggs()), *keys
    )


def hourly_totals(logs: DataFrame) -> DataFrame:
    """Compute request totals per `hour_start` and endpoint, excluding null timestamps."""
    return (
        logs.filter(all_not_null("timestamp"))
        .groupBy(hour_start().alias("hour_start"), "endpoint")
        .agg(*request_total_aggs())
    )


def hourly_stats_from_totals(totals: DataFrame) -> DataFrame:
    """Convert hourly totals to statistics, using the start of the hour as `batch_id`."""
    return endpoint_stats(totals, hourly_batch_id("hour_start").alias("batch_id"))


def hourly_endpoint_stats(logs: DataFrame) -> DataFrame:
    """Compute statistics per UTC hour and endpoint."""
    return hourly_stats_from_totals(hourly_totals(logs))
