"""Client analyses on the log table: rankings, sessions and attack detection."""

from pyspark.sql import DataFrame, SparkSession

from loglantern.operators import clients, groups, incidents, journeys
from loglantern.queries import inputs


def daily_top_error_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten clients by error count per date, with their previous day's rank."""
    return clients.daily_top_error_clients(inputs.logs(spark, folder))


def top_clients_by_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten clients by error rate among those with at least 20 requests."""
    return clients.top_clients_by_error_rate(inputs.logs(spark, folder))


def subnet_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests, errors and clients per IPv4 /24 subnet."""
    return clients.subnet_error_counts(inputs.logs(spark, folder))


def client_peak_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each client's peak 60-second window and its requests over the rate limit."""
    return clients.client_peak_rates(inputs.logs(spark, folder))


def alert_top_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three clients by error count for each hourly error-rate alert."""
    return incidents.alert_top_clients(inputs.logs(spark, folder))


def client_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each client's requests and count the errors and slow responses per session."""
    return journeys.client_sessions(inputs.logs(spark, folder))


def endpoint_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the endpoints that clients call next, after a success and after an error."""
    return journeys.endpoint_transitions(inputs.logs(spark, folder))


def failure_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often and how quickly a call succeeds on retry after a server error."""
    return journeys.failure_recovery(inputs.logs(spark, folder))


def auth_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of ten or more auth failures per client, and whether a success followed."""
    return journeys.auth_failure_streaks(inputs.logs(spark, folder))


def probing_client_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group clients that probe the same nonexistent paths."""
    return groups.probing_client_groups(inputs.logs(spark, folder))
