"""Alert rules for high error rate and high mean latency.

The rules are independent, so an endpoint can trigger neither, one or both. They compare metrics
rounded to two decimal places, and a value equal to its threshold does not trigger an alert.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    inline,
    lit,
    struct,
    when,
)

from loglantern.functions.numbers import (
    format_plain_decimal,
    quotient_exceeds,
    to_decimal,
)

# Rule names and their message templates, with placeholders for the endpoint and metric value.
HIGH_ERROR_RATE = "HIGH_ERROR_RATE"
SLOW_ENDPOINT = "SLOW_ENDPOINT"
_MESSAGE_TEMPLATES = {
    HIGH_ERROR_RATE: "HIGH ERROR RATE: %s has %s%% error rate",
    SLOW_ENDPOINT: "SLOW ENDPOINT: %s avg response %sms",
}
_UNKNOWN_ENDPOINT = "None"

ALERT_COLUMNS = ["endpoint", "rule", "value", "threshold", "message"]


@dataclass(frozen=True)
class Thresholds:
    """The maximum error percentage and mean latency allowed without triggering an alert."""

    max_error_rate: float = 30.0
    max_avg_ms: float = 500.0


DEFAULT_THRESHOLDS = Thresholds()


def endpoint_alerts(
    stats: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per input row and violated rule, with the error rate alert first.

    Adds `rule`, `value`, `threshold` and `message` to the columns of `stats`. Also supports
    streaming DataFrames.
    """
    alerts = stats.select("*", inline(alert_candidates(thresholds)))
    return alerts.filter(col("rule").isNotNull())


def high_error_rate_alerts(
    stats: DataFrame, max_rate: float = DEFAULT_THRESHOLDS.max_error_rate
) -> DataFrame:
    """Return only the error rate alerts."""
    alerts = endpoint_alerts(stats, Thresholds(max_error_rate=max_rate))
    return alerts.filter(col("rule") == HIGH_ERROR_RATE)


def slow_endpoint_alerts(
    stats: DataFrame, max_avg_ms: float = DEFAULT_THRESHOLDS.max_avg_ms
) -> DataFrame:
    """Return only the latency alerts."""
    alerts = endpoint_alerts(stats, Thresholds(max_avg_ms=max_avg_ms))
    return alerts.filter(col("rule") == SLOW_ENDPOINT)


def alert_count(stats: Column, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Count the rules (0 to 2) violated by a statistics struct."""
    error_flag = when(stats["error_rate"] > thresholds.max_error_rate, 1).otherwise(0)
    latency_flag = when(
        stats["avg_response_time_ms"] > thresholds.max_avg_ms, 1
    ).otherwise(0)
    return error_flag + latency_flag


def alert_candidates(thresholds: Thresholds, *extra_columns: str) -> Column:
    """Build an array with one entry per rule: an alert struct if violated, otherwise null."""

    def build_alert(rule: str, metric: str, threshold: float) -> Column:
        endpoint = coalesce("endpoint", lit(_UNKNOWN_ENDPOINT))
        message = format_string(
            _MESSAGE_TEMPLATES[rule], endpoint, format_plain_decimal(col(metric))
        )
        alert = struct(
            *extra_columns,
            lit(rule).alias("rule"),
            col(metric).alias("value"),
            lit(float(threshold)).alias("threshold"),
            message.alias("message"),
        )
        return when(col(metric) > threshold, alert)

    return array(
        build_alert(HIGH_ERROR_RATE, "error_rate", thresholds.max_error_rate),
        build_alert(SLOW_ENDPOINT, "avg_response_time_ms", thresholds.max_avg_ms),
    )


def exceeds_error_threshold(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Evaluate the error rate rule on aggregated totals using exact arithmetic."""
    scaled_errors = to_decimal(col("error_count")) * 100
    return quotient_exceeds(
        scaled_errors, col("total_requests"), thresholds.max_error_rate
    )


def evaluate_alert_rules(
    totals: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per input row and `rule`, with a `broken` flag computed in exact arithmetic."""
    is_slow = quotient_exceeds(
        col("latency_sum"), col("latency_count"), thresholds.max_avg_ms
    )
    conditions = {
        HIGH_ERROR_RATE: exceeds_error_threshold(thresholds),
        SLOW_ENDPOINT: is_slow,
    }
    rule_results = [
        struct(lit(rule).alias("rule"), is_violated.alias("broken"))
        for rule, is_violated in conditions.items()
    ]
    return totals.select("*", inline(array(*rule_results)))
