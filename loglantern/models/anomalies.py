"""Detect hours in which an endpoint deviates from its own baseline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    expm1,
    get,
    greatest,
    lead,
    least,
    lit,
    log,
    log1p,
    median,
    pmod,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    var_pop,
    when,
)

from loglantern.functions.metrics import is_error, is_server_error, all_not_null
from loglantern.functions.numbers import floor_div, safe_divide
from loglantern.functions.times import (
    MICROS_PER_HOUR,
    epoch_hour_to_timestamp,
    is_weekend,
    periods_since_epoch,
)
from loglantern.operators.scaling import join_lookup
from loglantern.session import materialize

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826
# With at least this many active hours, an endpoint's baseline uses only its own history.
_MIN_HISTORY_HOURS = 7 * 24


def detect_anomalous_hours(logs: DataFrame) -> DataFrame:
    """Score and rank each endpoint's active hours and the inactive periods that follow them.

    Four signals are compared with the endpoint's baseline: traffic for that time of day, client
    error rate, server error rate and typical latency. Each residual is scaled by its sampling
    noise, so that one error in two requests carries little weight, and then by the signal's usual
    spread for the endpoint. The shorter the history, the more the error and latency baselines
    shrink towards the pooled values of all endpoints. `score` is the Euclidean norm of the four
    residuals, `main_signal` names the largest, and `place` 1 is an endpoint's most anomalous row.

    An inactive period is a single row, however many `hours` it spans, and is compared with the
    total requests expected during it. The final one extends to the last hour in the table, so an
    endpoint that stops receiving traffic is detected.
    """
    endpoint_window = Window.partitionBy("endpoint")
    requests = col("requests")
    latency_count = col("timed")
    active_hours = materialize(_aggregate_active_hours(logs), "active-hours")
    history_fraction = least(
        count_if(requests > 0).over(endpoint_window) / _MIN_HISTORY_HOURS, lit(1.0)
    )
    history_weight = col("history") * col("history")

    def shrink_to_pooled(estimate: Column, pooled: Column) -> Column:
        return (
            history_weight * estimate
            + (1 - history_weight) * active_hours.agg(pooled).scalar()
        )

    def estimate_baseline_rate(count_col: str) -> Column:
        endpoint_rate = (F.sum(count_col).over(endpoint_window) + 0.5) / (
            F.sum(requests).over(endpoint_window) + 1
        )
        return shrink_to_pooled(
            endpoint_rate, (F.sum(count_col) + 0.5) / (F.sum(requests) + 1)
        )

    log_ms = col("log_ms")
    within_hour_sum_sq = F.sum(col("log_variance") * latency_count)
    pooled_mean = safe_divide(F.sum(log_ms * latency_count), F.sum(latency_count))
    pooled_mean_sq = safe_divide(
        within_hour_sum_sq + F.sum(log_ms * log_ms * latency_count),
        F.sum(latency_count),
    )
    endpoint_variance = safe_divide(
        within_hour_sum_sq.over(endpoint_window),
        F.sum(latency_count).over(endpoint_window),
    )
    periods = _with_expected_requests(
        _with_inactive_periods(active_hours), active_hours
    ).withColumn("history", history_fraction)
    with_baselines = periods.withColumns(
        {
            "usual_client_error_share": estimate_baseline_rate("client_errors"),
            "usual_server_error_share": estimate_baseline_rate("server_errors"),
            "usual_log_ms": shrink_to_pooled(
                median(log_ms).over(endpoint_window), pooled_mean
            ),
            "variance": shrink_to_pooled(
                endpoint_variance, pooled_mean_sq - pooled_mean * pooled_mean
            )
            + 0.01,
        }
    )
    traffic_residual = 2 * (
        sqrt(requests + 0.375) - sqrt(col("usual_requests") + 0.375)
    )
    residuals = {
        "TRAFFIC": traffic_residual * col("history"),
        "CLIENT_ERRORS": _binomial_deviance_residual(
            "client_errors", "usual_client_error_share"
        ),
        "SERVER_ERRORS": _binomial_deviance_residual(
            "server_errors", "usual_server_error_share"
        ),
        "LATENCY": (log_ms - col("usual_log_ms"))
        * sqrt(latency_count / col("variance")),
    }

    def scale_by_mad(signal: str) -> Column:
        spread = (
            history_weight
            * _MAD_TO_STDDEV
            * median(F.abs(signal)).over(endpoint_window)
        )
        return coalesce(F.abs(signal) / greatest(spread, lit(1.0)), lit(0.0))

    strongest_signal = greatest(
        *[
            struct(col(name).alias("size"), lit(name).alias("name"))
            for name in residuals
        ]
    )
    return (
        with_baselines.withColumns(residuals)
        .withColumns({signal: scale_by_mad(signal) for signal in residuals})
        .withColumn("score", F.round(sqrt(sum(col(s) * col(s) for s in residuals)), 6))
        .select(
            "endpoint",
            epoch_hour_to_timestamp(col("hour")).alias("hour_start"),
            "hours",
            row_number()
            .over(endpoint_window.orderBy(desc("score"), "hour"))
            .alias("place"),
            "score",
            strongest_signal["name"].alias("main_signal"),
            requests,
            "usual_requests",
            safe_divide(col("client_errors"), requests).alias("client_error_share"),
            "usual_client_error_share",
            safe_divide(col("server_errors"), requests).alias("server_error_share"),
            "usual_server_error_share",
            expm1("log_ms").alias("typical_ms"),
            expm1("usual_log_ms").alias("usual_ms"),
        )
        .orderBy(desc("score"), "endpoint", "hour_start")
    )


def _aggregate_active_hours(logs: DataFrame) -> DataFrame:
    log_ms = when(col("response_time_ms") >= 0, log1p("response_time_ms"))
    return (
        logs.filter(all_not_null("timestamp"))
        .groupBy(
            "endpoint", periods_since_epoch("timestamp", MICROS_PER_HOUR).alias("hour")
        )
        .agg(
            F.count("*").alias("requests"),
            count_if(is_error() & ~is_server_error()).alias("client_errors"),
            count_if(is_server_error()).alias("server_errors"),
            F.count(log_ms).alias("timed"),
            avg(log_ms).alias("log_ms"),
            var_pop(log_ms).alias("log_variance"),
        )
    )


def _with_inactive_periods(active_hours: DataFrame) -> DataFrame:
    """Add an `hours` duration column and a zero-request row for each gap after an active hour."""
    hour = col("hour")
    next_hour = lead(hour).over(Window.partitionBy("endpoint").orderBy(hour))
    gap_hours = (
        coalesce(next_hour, active_hours.agg(F.max(hour) + 1).scalar()) - hour - 1
    )
    inactive_periods = active_hours.select(
        "endpoint",
        (hour + 1).alias("hour"),
        gap_hours.alias("hours"),
        lit(0).alias("requests"),
    )
    active_periods = active_hours.withColumn("hours", lit(1))
    return active_periods.unionByName(
        inactive_periods.filter("hours > 0"), allowMissingColumns=True
    )


def _with_expected_requests(periods: DataFrame, active_hours: DataFrame) -> DataFrame:
    """Add `usual_requests`, the sum of the median request counts for the hours in each period.

    Medians are computed per hour of day and day type (weekday or weekend). They only cover days on
    which the endpoint had requests, so outages do not become part of the baseline.
    """
    hour = col("hour")
    day_type_window = Window.partitionBy("endpoint", "weekend")
    # Counts are sorted descending, so days with no requests in a slot implicitly come last.
    # The index is at least 1, so a single observation cannot set the baseline.
    median_index = greatest((col("days") / 2).cast("int"), lit(1))
    slots = (
        active_hours.withColumn("weekend", is_weekend(epoch_hour_to_timestamp(hour)))
        .withColumn(
            "days", size(collect_set(floor_div(hour, 24)).over(day_type_window))
        )
        .groupBy(
            "endpoint", "weekend", "days", pmod(hour, lit(24)).alias("hour_of_day")
        )
        .agg(sort_array(collect_list("requests"), asc=False).alias("counts"))
        .withColumn("usual", get("counts", median_index))
    )
    profile = collect_list(struct("weekend", "hour_of_day", "usual")).alias("profile")
    profiles = slots.filter(all_not_null("usual")).groupBy("endpoint").agg(profile)

    def sum_expected_before(end_hour: Column, slot: Column) -> Column:
        # Count days from the Monday three days before the epoch.
        days = floor_div(end_hour - slot["hour_of_day"] + 23, 24) + 3
        weekend_days = 2 * floor_div(days, 7) + greatest(pmod(days, lit(7)) - 5, lit(0))
        return slot["usual"] * when(slot["weekend"], weekend_days).otherwise(
            days - weekend_days
        )

    def add_slot(acc: Column, slot: Column) -> Column:
        return (
            acc
            + sum_expected_before(hour + col("hours"), slot)
            - sum_expected_before(hour, slot)
        )

    expected_requests = aggregate("profile", lit(0.0), add_slot)
    joined = join_lookup(periods, profiles, ["endpoint"], "left")
    return joined.withColumn(
        "usual_requests", coalesce(expected_requests, lit(0.0))
    ).drop("profile")


def _binomial_deviance_residual(count_col: str, baseline_rate_col: str) -> Column:
    """Return the square root of the binomial deviance (roughly |z|), or null without requests."""

    def deviance_term(observed: Column, expected: Column) -> Column:
        return when(
            observed > 0, observed * log(safe_divide(observed, expected))
        ).otherwise(0.0)

    requests = col("requests")
    count = col(count_col)
    rate = col(baseline_rate_col)
    deviance = 2 * (
        deviance_term(count, requests * rate)
        + deviance_term(requests - count, requests * (1 - rate))
    )
    return when(requests > 0, sqrt(greatest(deviance, lit(0.0))))
