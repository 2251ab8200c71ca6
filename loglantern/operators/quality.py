"""Data-quality counts for the log table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from loglantern.functions.metrics import all_not_null, sum_columns
from loglantern.functions.times import utc_date
from loglantern.schemas import LOG_COLUMNS

# The HTTP methods documented by the API, and the range of valid HTTP status codes.
DOCUMENTED_METHODS = ["GET", "POST", "PUT", "DELETE"]
VALID_STATUS_RANGE = (100, 599)


def log_quality_report(logs: DataFrame) -> DataFrame:
    """Count duplicate rows, incomplete rows, invalid values and reused request IDs per UTC date.

    Nulls count as incomplete, not invalid. A request ID is reused if it appears in multiple distinct
    rows on the same date. Rows are aggregated in three steps: by all log columns, by request ID and
    by date.
    """

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    count_aggs = {
        "total_rows": F.sum("count"),
        "repeated_rows": F.sum(col("count") - 1),
        "incomplete_rows": count_rows_where(~all_not_null(*LOG_COLUMNS)),
        "invalid_status": count_rows_where(
            ~col("status_code").between(*VALID_STATUS_RANGE)
        ),
        "negative_latency": count_rows_where(col("response_time_ms") < 0),
        "unknown_method": count_rows_where(~col("method").isin(DOCUMENTED_METHODS)),
    }
    counts_by_request_id = (
        logs.groupBy(*LOG_COLUMNS)
        .count()
        .groupBy(utc_date().alias("log_date"), "request_id")
        .agg(*[agg.alias(name) for name, agg in count_aggs.items()])
    )
    is_reused = all_not_null("request_id") & (
        col("total_rows") - col("repeated_rows") > 1
    )
    return counts_by_request_id.groupBy("log_date").agg(
        *sum_columns(*count_aggs), count_if(is_reused).alias("reused_request_ids")
    )
