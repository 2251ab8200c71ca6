"""Jobs that write reports. Each run overwrites the previous run's reports."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from loglantern.operators import reports, sketches
from loglantern.operators.records import parse_timestamps
from loglantern.schemas import LOG_SCHEMA
from loglantern.session import run_concurrently
from loglantern.sources.tables import (
    overwrite_partitions,
    read_if_exists,
    read_records,
    read_table,
    write_report,
)
from loglantern.sources.zones import Zones

LATENCY_SKETCHES = "latency_summaries"
REPORT_TOTALS = "report_totals"

_REQUEST_COUNT_COLUMNS = ("total_requests", "count", "request_count")


def process_logs(
    spark: SparkSession, source: str, zones: Zones, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Build the `error_rates`, `status_codes` and `slow_requests` reports from raw records.

    The reports are written to the processed zone, then read back and returned. Each needs only a
    few columns, so three column-pruned scans are cheaper than caching the input.
    """
    logs = parse_timestamps(read_records(spark, source, file_format))
    reports_by_name = {
        "error_rates": reports.endpoint_summary(logs),
        "status_codes": reports.status_code_counts(logs),
        "slow_requests": reports.slow_requests(logs),
    }
    return publish_reports(reports_by_name, zones.processed)


def publish_standard_reports(
    spark: SparkSession, source: str, zones: Zones
) -> dict[str, DataFrame]:
    """Write the six standard reports for a log table to the analytics zone.

    The shared aggregates are written first so that no report has to rescan the logs. The table
    remains registered as the temporary view `api_logs`.
    """
    read_table(spark, source, LOG_SCHEMA).createOrReplaceTempView(reports.LOG_VIEW)
    totals = reports.report_totals(spark.table(reports.LOG_VIEW))
    saved_totals = publish_reports({REPORT_TOTALS: totals}, zones.state)[REPORT_TOTALS]
    return publish_reports(
        reports.build_standard_reports(saved_totals), zones.analytics
    )


def publish_reports(
    reports_by_name: Mapping[str, DataFrame], get_path: Callable[[str], str]
) -> dict[str, DataFrame]:
    """Write each report as Parquet to `get_path(name)`, then read them back and return them."""
    spark = next(iter(reports_by_name.values())).sparkSession
    run_concurrently(
        spark,
        *[
            partial(write_report, reports_by_name[name], get_path(name))
            for name in reports_by_name
        ]
    )
    return {
        name: read_table(spark, get_path(name), reports_by_name[name].schema)
        for name in reports_by_name
    }


def describe_reports(reports_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Return each report's row count and, if it has a request count column, its total requests."""

    def describe_report(name: str) -> DataFrame:
        report = reports_by_name[name]
        count_columns = [
            column for column in _REQUEST_COUNT_COLUMNS if column in report.columns
        ]
        requests_covered = (
            F.sum(count_columns[0]) if count_columns else lit(None).cast("bigint")
        )
        return report.agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            requests_covered.alias("requests_covered"),
        )

    return reduce(DataFrame.union, map(describe_report, reports_by_name))


def update_latency_sketches(logs: DataFrame, zones: Zones) -> DataFrame:
    """Write latency sketches for the dates in `logs`; return percentiles from all stored sketches.

    `logs` must contain complete days. Other date partitions are preserved, so all-time percentiles
    remain available after the underlying logs expire.
    """
    path = zones.processed(LATENCY_SKETCHES)
    new_sketches = sketches.build_latency_sketches(logs)
    overwrite_partitions(new_sketches, path, ["log_date"])
    all_sketches = read_if_exists(logs.sparkSession, path, new_sketches.schema)
    return sketches.percentiles_from_sketches(all_sketches)
