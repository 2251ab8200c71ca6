"""Endpoint analyses on the log table: latency, traffic and reliability."""

from pyspark.sql import DataFrame, SparkSession

from loglantern.operators import (
    groups,
    incidents,
    latency,
    quality,
    reliability,
    traffic,
)
from loglantern.queries import inputs


def log_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate, incomplete and invalid rows per date."""
    return quality.log_quality_report(inputs.logs(spark, folder))


def endpoint_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact median and tail latency per endpoint."""
    return latency.endpoint_latency_percentiles(inputs.logs(spark, folder))


def latency_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count each endpoint's requests in eight latency bins."""
    return latency.latency_histogram(inputs.logs(spark, folder))


def slowest_requests_per_endpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Return each endpoint's five slowest requests above the slow-request threshold."""
    return latency.slowest_requests_per_endpoint(inputs.logs(spark, folder))


def latency_shift_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Find the date on which each endpoint's share of slow requests changed most."""
    return latency.latency_shift_dates(inputs.logs(spark, folder))


def smoothed_latency_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each endpoint's hourly mean latency with an outlier-resistant baseline."""
    return latency.smoothed_latency_baseline(inputs.logs(spark, folder))


def daily_status_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests by status class per date, endpoint and method, with subtotals."""
    return traffic.daily_status_rollup(inputs.logs(spark, folder))


def route_template_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute statistics per route template, normalizing ids and path variants."""
    return traffic.route_template_stats(inputs.logs(spark, folder))


def week_over_week_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each endpoint's last seven days with the previous seven."""
    return traffic.week_over_week_change(inputs.logs(spark, folder))


def endpoint_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of more than an hour between requests to high-traffic endpoints."""
    return traffic.endpoint_silences(inputs.logs(spark, folder))


def peak_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the maximum number of concurrent requests in each hour."""
    return traffic.peak_concurrency(inputs.logs(spark, folder))


def seasonal_traffic_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each hour's traffic with a baseline from the same hour on similar days."""
    return traffic.seasonal_traffic_anomalies(inputs.logs(spark, folder))


def rolling_endpoint_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return each endpoint's hourly request metrics alongside its trailing 24-hour metrics."""
    return reliability.rolling_endpoint_health(inputs.logs(spark, folder))


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive hours in which an endpoint triggered the same alert rule."""
    return incidents.alert_episodes(inputs.logs(spark, folder))


def alert_episode_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the clients affected by each incident and flag incidents dominated by one client."""
    return incidents.alert_episode_impact(inputs.logs(spark, folder))


def alert_threshold_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Count the hourly alerts and incidents that alternative thresholds would have raised."""
    return incidents.alert_threshold_backtest(inputs.logs(spark, folder))


def error_rate_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each route's contribution to the day-over-day change in the overall error rate."""
    return reliability.error_rate_change_drivers(inputs.logs(spark, folder))


def error_budget_burn(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each endpoint's monthly server error budget consumed to date."""
    return reliability.error_budget_burn(inputs.logs(spark, folder))


def error_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Find the combinations of date, endpoint, method and client where errors are concentrated."""
    return reliability.error_hotspots(inputs.logs(spark, folder))


def cofailing_endpoint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group endpoints that fail in the same hours."""
    return groups.cofailing_endpoint_groups(inputs.logs(spark, folder))
