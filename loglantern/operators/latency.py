"""Endpoint latency analysis: distributions, slowest requests, change points and baselines."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from loglantern.functions.metrics import (
    SLOW_THRESHOLD_MS,
    is_slow,
    mean_latency,
    all_not_null,
)
from loglantern.functions.numbers import safe_divide, to_decimal
from loglantern.functions.times import utc_date
from loglantern.operators.scaling import (
    top_n_per_group,
    nearest_rank_percentile,
    with_running_total,
)
from loglantern.operators.statistics import hourly_totals
from loglantern.schemas import LOG_COLUMNS

PERCENTILES = (50, 95, 99)
HISTOGRAM_BOUNDS_MS = (50, 100, 250, 500, 1000, 2000, 10000)

_BASELINE_SCHEMA = (
    "endpoint string, hour_start timestamp, avg_ms double, baseline_ms double"
)


def filter_valid_latencies(logs: DataFrame) -> DataFrame:
    """Drop requests with a null or negative latency."""
    return logs.filter(col("response_time_ms") >= 0)


def endpoint_latency_percentiles(
    logs: DataFrame, slow_ms: int = SLOW_THRESHOLD_MS
) -> DataFrame:
    """Compute exact p50, p95 and p99 latency and the share of slow requests per endpoint."""
    slow_count = F.sum(when(is_slow(slow_ms), col("count")).otherwise(0))
    return (
        _build_latency_distribution(logs)
        .groupBy("endpoint")
        .agg(
            F.sum("count").alias("measured_requests"),
            *[
                nearest_rank_percentile("response_time_ms", p).alias(f"p{p}_ms")
                for p in PERCENTILES
            ],
            safe_divide(slow_count, F.sum("count")).alias("slow_share"),
        )
    )


def compute_latency_thresholds(
    logs: DataFrame, percentile: int = 99, min_requests: int = 100
) -> DataFrame:
    """Compute `limit_ms`, a historical latency percentile, for endpoints with enough samples."""
    return (
        _build_latency_distribution(logs.filter(all_not_null("endpoint")))
        .filter(col("group_total") >= min_requests)
        .groupBy("endpoint")
        .agg(nearest_rank_percentile("response_time_ms", percentile).alias("limit_ms"))
    )


def latency_histogram(
    logs: DataFrame, bounds_ms: Sequence[int] = HISTOGRAM_BOUNDS_MS
) -> DataFrame:
    """Build a latency histogram per endpoint; the overflow bin has a null `upper_ms`."""
    upper_bounds = sorted(bounds_ms)
    count_aggs = [count_if(col("response_time_ms") <= bound) for bound in upper_bounds]
    endpoint_counts = (
        filter_valid_latencies(logs)
        .groupBy("endpoint")
        .agg(array(lit(0).cast("bigint"), *count_aggs, count("*")).alias("within"))
    )
    cumulative_counts = col("within")
    bins = [
        struct(
            lit(bound).cast("bigint").alias("upper_ms"),
            (cumulative_counts[i + 1] - cumulative_counts[i]).alias("request_count"),
            safe_divide(
                cumulative_counts[i + 1], cumulative_counts[len(upper_bounds) + 1]
            ).alias("cumulative_share"),
        )
        for i, bound in enumerate([*upper_bounds, None])
    ]
    return endpoint_counts.select("endpoint", inline(array(*bins)))


def slowest_requests_per_endpoint(
    logs: DataFrame, n: int = 5, slow_ms: int = SLOW_THRESHOLD_MS
) -> DataFrame:
    """Return each endpoint's top `n` slow requests by latency, as examples to investigate."""
    tiebreakers = ["timestamp", "request_id", "client_ip", "method", "status_code"]
    ordering = [desc("response_time_ms"), *map(asc, tiebreakers)]
    slowest = top_n_per_group(logs.filter(is_slow(slow_ms)), ["endpoint"], ordering, n)
    return slowest.select("place", *LOG_COLUMNS)


def latency_shift_dates(
    logs: DataFrame, min_requests: int = 50, slow_ms: int = SLOW_THRESHOLD_MS
) -> DataFrame:
    """Find the most likely change-point date in each endpoint's share of slow requests.

    Each candidate split is scored by the squared difference between the shares before and after it,
    weighted by the request counts of both sides. Each side needs at least `min_requests` requests.
    Ties go to the earliest date.
    """
    daily_counts = (
        logs.filter(all_not_null("timestamp", "response_time_ms"))
        .groupBy("endpoint", utc_date().alias("shift_date"))
        .agg(count("*").alias("requests"), count_if(is_slow(slow_ms)).alias("slow"))
    )
    date_window = Window.partitionBy("endpoint").orderBy("shift_date")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    split_totals = {}
    for name in ("requests", "slow"):
        split_totals[f"{name}_before"] = F.sum(name).over(preceding_window)
        split_totals[f"{name}_after"] = F.sum(name).over(full_window) - F.sum(
            name
        ).over(preceding_window)
    requests_before = col("requests_before")
    requests_after = col("requests_after")
    scaled_diff = (
        to_decimal(col("slow_after")) * requests_before
        - to_decimal(col("slow_before")) * requests_after
    )
    approx_score = (
        F.pow(scaled_diff.cast("double"), 2) / requests_before / requests_after
    )
    # Prefilter in double precision so that only the best split and near ties are scored exactly.
    candidate_splits = (
        daily_counts.withColumns(split_totals)
        .filter(
            (requests_before >= min_requests)
            & (requests_after >= min_requests)
            & (scaled_diff != 0)
        )
        .withColumn(
            "is_close",
            approx_score >= F.max(approx_score).over(full_window) * (1 - 1e-9),
        )
        .filter("is_close")
        .withColumn(
            "score",
            _exact_score_sort_key(
                scaled_diff, to_decimal(requests_before) * requests_after
            ),
        )
    )
    return top_n_per_group(
        candidate_splits, ["endpoint"], [desc("score"), asc("shift_date")], 1
    ).select(
        "endpoint",
        "shift_date",
        requests_before,
        requests_after,
        safe_divide(col("slow_before"), requests_before).alias("slow_share_before"),
        safe_divide(col("slow_after"), requests_after).alias("slow_share_after"),
    )


def smoothed_latency_baseline(
    logs: DataFrame, alpha: float = 0.25, max_ratio: float = 2.0
) -> DataFrame:
    """Compare each endpoint's hourly mean latency with a baseline from its earlier hours.

    The baseline is an exponentially weighted moving average with smoothing factor `alpha`. Each
    hourly mean is capped at `max_ratio` times the baseline to limit the influence of spikes. The cap
    makes the calculation recursive, which window functions cannot express, so the sorted hourly rows
    are streamed through Python with only the current endpoint and next baseline as state.
    """

    def add_baselines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_endpoint, next_baseline = object(), 0.0
        for batch in batches:
            baselines = []
            for endpoint, avg_ms in zip(
                batch["endpoint"].to_pylist(), batch["avg_ms"].to_pylist()
            ):
                baseline = next_baseline if endpoint == current_endpoint else avg_ms
                baselines.append(baseline)
                current_endpoint = endpoint
                next_baseline = (1 - alpha) * baseline + alpha * min(
                    avg_ms, max_ratio * baseline
                )
            yield batch.append_column("baseline_ms", pa.array(baselines, pa.float64()))

    return (
        hourly_totals(logs.filter(col("response_time_ms") > 0))
        .select("endpoint", "hour_start", mean_latency().alias("avg_ms"))
        .repartition("endpoint")
        .sortWithinPartitions("endpoint", "hour_start")
        .mapInArrow(add_baselines, _BASELINE_SCHEMA)
        .withColumn("ratio", col("avg_ms") / col("baseline_ms"))
    )


def _build_latency_distribution(logs: DataFrame) -> DataFrame:
    """Count requests per endpoint and latency in whole milliseconds, with running totals.

    The result stays small regardless of an endpoint's request volume.
    """
    counts = (
        filter_valid_latencies(logs).groupBy("endpoint", "response_time_ms").count()
    )
    return with_running_total(
        counts, ["endpoint"], col("response_time_ms"), col("count")
    )


def _exact_score_sort_key(scaled_diff: Column, size_product: Column) -> Column:
    """Return a binary key that sorts exactly like `scaled_diff ** 2 / size_product`.

    The key is binary because the exact score can overflow every SQL numeric type.
    """

    @arrow_udf("binary")
    def encode_sort_key(diffs: pa.Array, divisors: pa.Array) -> pa.Array:
        # Distinct quotients with divisors below 2^128 differ within 256 fractional bits.
        pairs = zip(diffs.to_pylist(), divisors.to_pylist())
        scores = [(int(diff) ** 2 << 256) // int(divisor) for diff, divisor in pairs]
        return pa.array([score.to_bytes(48, "big") for score in scores], pa.binary())

    return encode_sort_key(scaled_diff, size_product)
