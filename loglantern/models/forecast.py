"""Week-ahead forecast of hourly request counts for high-traffic endpoints."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    median,
    pmod,
    sequence,
    try_divide,
    when,
)

from loglantern.functions.metrics import all_not_null
from loglantern.functions.numbers import floor_div
from loglantern.functions.times import (
    MICROS_PER_HOUR,
    epoch_hour_to_timestamp,
    is_weekend,
    periods_since_epoch,
)
from loglantern.models.holdout import TEST_DAYS, hold_out_last_week
from loglantern.session import materialize


def forecast_hourly_traffic(logs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return forecast and actual hourly requests for the last week, trained on earlier data.

    Only endpoints with at least `min_share` of the training requests are forecast. The forecast
    averages two estimates over all training days with traffic: the endpoint's own median for that
    hour on weekdays or weekends, and its recent traffic share times the same median pooled across
    these endpoints. Medians make the forecast robust to incidents and outages.
    """
    requests = logs.filter(all_not_null("timestamp", "endpoint"))
    split = hold_out_last_week(requests)
    endpoint_counts = split.train.groupBy("endpoint").count()
    busy_endpoints = endpoint_counts.filter(
        col("count") / endpoint_counts.agg(F.sum("count")).scalar() >= min_share
    )
    busy_endpoints = materialize(busy_endpoints.select("endpoint"), "busy-endpoints")

    first_test_hour = split.first_test_day * 24
    # Safe to broadcast: there are at most 1 / min_share busy endpoints.
    hourly_counts = (
        requests.join(broadcast(busy_endpoints), "endpoint", "semi")
        .groupBy(
            "endpoint", periods_since_epoch("timestamp", MICROS_PER_HOUR).alias("hour")
        )
        .count()
    )
    hourly_counts = materialize(hourly_counts, "hourly-counts")
    hour = col("hour")
    test_days = logs.sparkSession.range(
        split.first_test_day, split.first_test_day + TEST_DAYS
    )
    days = (
        hourly_counts.select(floor_div(hour, 24).alias("id"))
        .union(test_days)
        .distinct()
    )
    hourly_grid = (
        days.select(
            explode(sequence(col("id") * 24, col("id") * 24 + 23)).alias("hour")
        )
        .withColumn("endpoints", busy_endpoints.agg(collect_list("endpoint")).scalar())
        .select(explode("endpoints").alias("endpoint"), hour)
        .join(hourly_counts, ["endpoint", "hour"], "left")
        .fillna(0, ["count"])
        .withColumns(
            {
                "day": floor_div(hour, 24),
                "hour_of_day": pmod(hour, lit(24)),
                "weekend": is_weekend(epoch_hour_to_timestamp(hour)),
            }
        )
    )
    forecast = when(col("weekend"), col("on_weekends")).otherwise(col("on_weekdays"))
    profiles = _build_seasonal_profiles(
        hourly_grid.filter(hour < first_test_hour), split.first_test_day - TEST_DAYS
    )
    return (
        hourly_grid.filter(hour >= first_test_hour)
        .join(profiles, ["endpoint", "hour_of_day"], "left")
        .select(
            "endpoint",
            epoch_hour_to_timestamp(hour).alias("hour_start"),
            col("count").alias("actual_requests"),
            coalesce(forecast, lit(0.0)).alias("forecast_requests"),
        )
    )


def _build_seasonal_profiles(history: DataFrame, first_recent_day: int) -> DataFrame:
    """Estimate requests `on_weekdays` and `on_weekends` per endpoint and hour of day."""

    def sum_counts_over(*keys: str) -> Column:
        return F.sum("count").over(Window.partitionBy(*keys))

    def median_with_fallback(column: str, condition: Column) -> Column:
        return coalesce(median(when(condition, col(column))), median(column))

    def estimate_requests(day_filter: Column) -> Column:
        recent_share = median_with_fallback("share", col("day") >= first_recent_day)
        return (
            median_with_fallback("count", day_filter)
            + recent_share * median_with_fallback("pooled", day_filter)
        ) / 2

    daily_share = try_divide(sum_counts_over("day", "endpoint"), sum_counts_over("day"))
    return (
        history.withColumns(
            {"share": daily_share, "pooled": sum_counts_over("day", "hour")}
        )
        .filter(all_not_null("share"))
        .groupBy("endpoint", "hour_of_day")
        .agg(
            estimate_requests(~col("weekend")).alias("on_weekdays"),
            estimate_requests(col("weekend")).alias("on_weekends"),
        )
    )
