"""Incident analysis for hourly alerts: episodes, client impact and threshold backtesting."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    first,
    inline,
    lit,
    struct,
    when,
)

from loglantern.functions.metrics import (
    COUNT_COLUMNS,
    null_as_false,
    is_slow,
    all_not_null,
    request_count_aggs,
    sum_columns,
)
from loglantern.functions.numbers import safe_divide
from loglantern.functions.times import (
    MICROS_PER_HOUR,
    epoch_hour_to_timestamp,
    hour_start,
    periods_since_epoch,
)
from loglantern.operators.alerts import (
    DEFAULT_THRESHOLDS,
    HIGH_ERROR_RATE,
    SLOW_ENDPOINT,
    Thresholds,
    exceeds_error_threshold,
    evaluate_alert_rules,
)
from loglantern.operators.reports import error_count_ordering
from loglantern.operators.scaling import join_lookup, top_n_per_group, with_run_number
from loglantern.operators.statistics import endpoint_stats, hourly_totals

_HOUR_KEY = ["endpoint", "hour_start"]
_EPISODE_KEY = ["endpoint", "rule", "run"]


def alert_episodes(
    logs: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Group consecutive hours in which an endpoint breached the same rule into episodes."""
    return (
        _find_hourly_breaches(logs, thresholds)
        .groupBy(*_EPISODE_KEY)
        .agg(
            *_episode_bounds(), count("*").alias("hours"), *sum_columns(*COUNT_COLUMNS)
        )
        .drop("run")
    )


def alert_episode_impact(
    logs: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count the clients that called the endpoint during each episode, and those affected.

    A request is affected if it failed during an error-rate episode or was slow during a latency
    episode. `top_client_share` is the largest share of affected requests from a single known
    client: near 1 the episode is isolated to one client, near 0 it is widespread.
    """
    client_hourly = _aggregate_hourly_by_client(
        logs, *request_count_aggs(), count_if(is_slow()).alias("slow_count")
    )
    episodes = (
        _find_hourly_breaches(logs, thresholds)
        .groupBy(*_HOUR_KEY)
        .agg(collect_list(struct("rule", "run")).alias("episodes"))
    )
    is_error_rule = col("rule") == HIGH_ERROR_RATE
    affected_count = when(is_error_rule, col("error_count")).otherwise(
        col("slow_count")
    )
    client_impact = (
        join_lookup(client_hourly, episodes, _HOUR_KEY)
        .select("*", inline("episodes"))
        .groupBy(*_EPISODE_KEY, "client_ip")
        .agg(*_episode_bounds(), F.sum(affected_count).alias("hit"))
    )
    known_client_affected_count = when(all_not_null("client_ip"), col("hit"))
    return (
        client_impact.groupBy(*_EPISODE_KEY)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            count("client_ip").alias("client_count"),
            count_if(known_client_affected_count > 0).alias("clients_hit"),
            F.sum("hit").alias("requests_hit"),
            safe_divide(F.max(known_client_affected_count), F.sum("hit")).alias(
                "top_client_share"
            ),
        )
        .drop("run")
    )


def alert_top_clients(
    logs: DataFrame, n: int = 3, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the top `n` clients by error count for each hourly error-rate alert."""
    client_hourly = _aggregate_hourly_by_client(logs, *request_count_aggs())
    alerts = (
        client_hourly.groupBy(*_HOUR_KEY)
        .agg(*sum_columns(*COUNT_COLUMNS))
        .filter(exceeds_error_threshold(thresholds))
        .select(*_HOUR_KEY, col("error_count").alias("alert_errors"))
    )
    clients_with_errors = client_hourly.filter(col("error_count") > 0)
    top_clients = top_n_per_group(
        clients_with_errors, _HOUR_KEY, error_count_ordering(), n
    )
    return join_lookup(top_clients, alerts, _HOUR_KEY).select(
        *_HOUR_KEY,
        "place",
        "client_ip",
        col("total_requests").alias("client_requests"),
        col("error_count").alias("client_errors"),
        "alert_errors",
        safe_divide(col("error_count"), col("alert_errors")).alias("error_share"),
    )


def alert_threshold_backtest(
    logs: DataFrame,
    error_rates: Sequence[float] = (10, 20, 30, 50),
    mean_latencies_ms: Sequence[float] = (250, 500, 1000, 2000),
    min_requests: Sequence[int] = (1, 10),
) -> DataFrame:
    """Backtest the hourly alert rules, returning the alert volume for each configuration.

    A configuration is a rule, its threshold and the minimum hourly requests for an endpoint to be
    evaluated. `episodes` counts the alerts that were not already firing in the previous hour, and
    `requests_covered` counts the requests in hours with an alert.
    """
    rules = [(HIGH_ERROR_RATE, "error_rate", rate) for rate in error_rates]
    rules += [
        (SLOW_ENDPOINT, "avg_response_time_ms", latency)
        for latency in mean_latencies_ms
    ]
    hour_window = Window.partitionBy("endpoint").orderBy(
        periods_since_epoch("hour_start", MICROS_PER_HOUR)
    )
    hourly_stats = (
        endpoint_stats(hourly_totals(logs), "hour_start")
        .withColumn(
            "now", struct("total_requests", "error_rate", "avg_response_time_ms")
        )
        .withColumn("before", first("now").over(hour_window.rangeBetween(-1, -1)))
    )

    def evaluate_config(
        rule: str, metric: str, threshold: float, min_count: int
    ) -> Column:
        def should_alert(stats: Column) -> Column:
            return null_as_false(
                (stats[metric] > threshold) & (stats["total_requests"] >= min_count)
            )

        return struct(
            lit(rule).alias("rule"),
            lit(float(threshold)).alias("threshold"),
            lit(min_count).alias("min_requests"),
            should_alert(col("now")).alias("fires"),
            should_alert(col("before")).alias("fired"),
        )

    evaluations = [
        evaluate_config(*rule, min_count)
        for rule, min_count in product(rules, min_requests)
    ]
    config_key = ["rule", "threshold", "min_requests"]
    is_firing = col("fires")
    count_aggs = {
        "alerts": count_if(is_firing),
        "episodes": count_if(is_firing & ~col("fired")),
        "requests_covered": F.sum(when(is_firing, col("total_requests")).otherwise(0)),
    }
    return (
        hourly_stats.select("endpoint", "total_requests", inline(array(*evaluations)))
        .groupBy(*config_key, "endpoint")
        .agg(*[agg.alias(name) for name, agg in count_aggs.items()])
        .groupBy(*config_key)
        .agg(
            *sum_columns(*count_aggs),
            count_if(col("alerts") > 0).alias("endpoint_count"),
        )
        .orderBy(*config_key)
    )


def _aggregate_hourly_by_client(logs: DataFrame, *aggregates: Column) -> DataFrame:
    logs_with_hour = logs.filter(all_not_null("timestamp")).withColumn(
        "hour_start", hour_start()
    )
    return logs_with_hour.groupBy(*_HOUR_KEY, "client_ip").agg(*aggregates)


def _find_hourly_breaches(logs: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return one row per endpoint, hour and breached rule; consecutive hours share a `run`."""
    epoch_hour = periods_since_epoch("hour_start", MICROS_PER_HOUR)
    breaches = evaluate_alert_rules(hourly_totals(logs), thresholds).filter("broken")
    return with_run_number(
        breaches, ["endpoint", "rule"], epoch_hour, epoch_hour, max_gap=1
    )


def _episode_bounds() -> list[Column]:
    last_hour = periods_since_epoch(F.max("hour_start"), MICROS_PER_HOUR)
    return [
        F.min("hour_start").alias("started_at"),
        epoch_hour_to_timestamp(last_hour + 1).alias("ended_at"),
    ]
