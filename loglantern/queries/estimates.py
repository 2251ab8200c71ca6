"""Sketch, sampling and model queries on the log table."""

from pyspark.sql import DataFrame, SparkSession

from loglantern.models import anomalies, clusters, forecast, requests, routes
from loglantern.operators import sketches
from loglantern.plans import reporting
from loglantern.queries import inputs


def approx_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and all-time latency percentiles per endpoint from stored sketches."""
    return reporting.update_latency_sketches(
        inputs.logs(spark, folder), inputs.scratch_zones(spark)
    )


def approx_distinct_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct clients per endpoint for each date and its trailing week."""
    return sketches.approx_distinct_clients(inputs.logs(spark, folder))


def approx_heavy_error_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: (client, endpoint) pairs with a significant share of all errors."""
    return sketches.approx_heavy_error_sources(inputs.logs(spark, folder))


def sample_logs_keep_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return all errors and slow requests, plus a weighted 10% sample of the rest."""
    return sketches.sample_logs_keep_failures(inputs.logs(spark, folder))


def predict_request_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the error probability of each request in the last week."""
    return requests.predict_request_errors(inputs.logs(spark, folder))


def predict_response_time(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the typical latency of each request in the last week."""
    return requests.predict_response_time(inputs.logs(spark, folder))


def forecast_hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual hourly requests per high-traffic endpoint for the last week."""
    return forecast.forecast_hourly_traffic(inputs.logs(spark, folder))


def cluster_client_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    """Group clients into five clusters by behaviour."""
    return clusters.cluster_client_behaviour(inputs.logs(spark, folder))


def detect_anomalous_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Rank endpoint-hours by their deviation from the endpoint's own baseline."""
    return anomalies.detect_anomalous_hours(inputs.logs(spark, folder))


def discover_route_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each endpoint to a route template inferred from the request paths."""
    return routes.discover_route_templates(inputs.logs(spark, folder))
