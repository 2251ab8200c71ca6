"""The standard reports and the jobs that publish them."""

from pyspark.sql import DataFrame, SparkSession

from loglantern.operators import alerts, records, reports, statistics
from loglantern.plans import reporting
from loglantern.queries import inputs

CALLS_BY_METHOD = """
SELECT endpoint,
       method,
       count(*) AS total_requests,
       count_if(status_code BETWEEN 400 AND 499) AS client_errors,
       count_if(status_code >= 500) AS server_errors,
       count(DISTINCT client_ip) AS distinct_clients
FROM api_logs
GROUP BY endpoint, method
"""


def overall_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total requests, total errors and the error percentage."""
    return reports.overall_error_rate(inputs.logs(spark, folder))


def endpoint_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute requests, errors, error percentage and mean latency per endpoint, worst rate first."""
    return reports.endpoint_error_rates(inputs.logs(spark, folder))


def slowest_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean, maximum and minimum latency per endpoint, slowest first."""
    return reports.slowest_endpoints(inputs.logs(spark, folder))


def status_code_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each status code's count and percentage of all requests."""
    return reports.status_code_distribution(inputs.logs(spark, folder))


def traffic_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Compute request count and mean latency per UTC hour of the day."""
    return reports.traffic_by_hour(inputs.logs(spark, folder))


def top_error_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten clients by error count."""
    return reports.top_error_clients(inputs.logs(spark, folder))


def client_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests and errors for each client with at least one error."""
    return reports.client_error_counts(inputs.logs(spark, folder))


def sql_over_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Count 4xx and 5xx errors and distinct clients per endpoint and method using Spark SQL."""
    return reports.query_logs(inputs.logs(spark, folder), CALLS_BY_METHOD)


def parse_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw records into typed log rows and flag errors."""
    return records.flag_errors(inputs.read_parsed_logs(spark, folder))


def status_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw records per status code."""
    return reports.status_code_counts(inputs.read_parsed_logs(spark, folder))


def slow_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests in `log_records` with a response time above 500 ms."""
    return reports.slow_requests(inputs.read_parsed_logs(spark, folder))


def endpoint_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute requests, errors and unrounded mean latency per endpoint in the log table."""
    return reports.endpoint_summary(inputs.logs(spark, folder))


def hourly_endpoint_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute snapshot statistics per UTC hour and endpoint, including the log table's last hour."""
    return statistics.hourly_endpoint_stats(inputs.logs(spark, folder))


def high_error_rate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the endpoint-hours in the log table that trigger the error-rate alert."""
    return alerts.high_error_rate_alerts(hourly_endpoint_stats(spark, folder))


def slow_endpoint_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the endpoint-hours in the log table that trigger the latency alert."""
    return alerts.slow_endpoint_alerts(hourly_endpoint_stats(spark, folder))


def process_logs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three reports for the raw records and return the `error_rates` report."""
    source = inputs.table_path(folder, "log_records")
    return reporting.process_logs(spark, source, inputs.scratch_zones(spark))[
        "error_rates"
    ]


def sql_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the six standard reports and return the row count and requests covered for each."""
    source = inputs.table_path(folder, "api_logs")
    published_reports = reporting.publish_standard_reports(
        spark, source, inputs.scratch_zones(spark)
    )
    return reporting.describe_reports(published_reports)
