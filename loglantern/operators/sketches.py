"""Approximate aggregations using mergeable sketches, and weighted sampling of the logs."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    left,
    length,
    lit,
    log,
    pmod,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
    when,
    xxhash64,
)

from loglantern.functions.metrics import null_as_false, is_error, is_slow, all_not_null
from loglantern.functions.numbers import floor_div
from loglantern.functions.times import utc_date
from loglantern.operators.latency import PERCENTILES, filter_valid_latencies
from loglantern.operators.scaling import (
    nearest_rank_percentile,
    repeat_rows,
    with_running_total,
)
from loglantern.schemas import LOG_COLUMNS
from loglantern.session import materialize

# Width ratio of consecutive latency bins, which bounds the relative error at 0.8%.
_BIN_GROWTH_FACTOR = 1.016
_ZERO_BIN = -1
# Client sketches retain 2^14 hashes: exact up to that cardinality, 0.8% standard error above it.
_LOG_SKETCH_SIZE = 14
_MERGE_GROUPS = 64


def build_latency_sketches(logs: DataFrame) -> DataFrame:
    """Build one sketch per endpoint and date, with logarithmic histogram counts in `bins`.

    As in DDSketch (Masson, Rim and Lee, 2019), any percentile estimated from the bins has a bounded
    relative error, and sketches are merged by summing counts. Latencies of up to an hour need at
    most a thousand bins.
    """
    latency = col("response_time_ms")
    bin_index = ceil(log(latency) / math.log(_BIN_GROWTH_FACTOR)).cast("int")
    return (
        filter_valid_latencies(logs)
        .filter(all_not_null("timestamp"))
        .withColumn("bin", when(latency == 0, _ZERO_BIN).otherwise(bin_index))
        .groupBy("endpoint", utc_date().alias("log_date"), "bin")
        .count()
        .groupBy("endpoint", "log_date")
        .agg(sort_array(collect_list(struct("bin", "count"))).alias("bins"))
    )


def percentiles_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate latency percentiles per endpoint and date; a null `log_date` rolls up all dates."""
    keys = ["endpoint", "log_date"]
    bins = (
        sketches.withColumn("log_date", explode(array("log_date", lit(None))))
        .select(*keys, inline("bins"))
        .groupBy(*keys, "bin")
        .agg(F.sum("count").alias("count"))
    )
    bin_estimate = F.pow(lit(_BIN_GROWTH_FACTOR), "bin") * (
        2 / (_BIN_GROWTH_FACTOR + 1)
    )
    latency = when(col("bin") == _ZERO_BIN, 0.0).otherwise(bin_estimate)
    return (
        with_running_total(bins, keys, col("bin"), col("count"))
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("measured_requests"),
            *[
                nearest_rank_percentile(latency, p).alias(f"p{p}_ms")
                for p in PERCENTILES
            ],
        )
    )


def approx_distinct_clients(logs: DataFrame) -> DataFrame:
    """Estimate distinct clients per endpoint for each date and its trailing seven-day window.

    Theta sketches retain the smallest hashes, so row order and duplicates do not affect estimates.
    """
    daily_sketches = (
        logs.filter(all_not_null("client_ip", "timestamp"))
        .groupBy("endpoint", utc_date().alias("log_date"))
        .agg(
            count("*").alias("total_requests"),
            # Hash first, because the sketch ignores empty strings.
            theta_sketch_agg(xxhash64("client_ip"), _LOG_SKETCH_SIZE).alias("clients"),
        )
    )
    weekly_window = (
        Window.partitionBy("endpoint")
        .orderBy(unix_date("log_date"))
        .rangeBetween(-6, 0)
    )
    weekly_sketch = theta_union_agg("clients", _LOG_SKETCH_SIZE).over(weekly_window)
    return daily_sketches.select(
        "endpoint",
        "log_date",
        "total_requests",
        theta_sketch_estimate("clients").alias("clients_day"),
        theta_sketch_estimate(weekly_sketch).alias("clients_7d"),
    )


def approx_heavy_error_sources(logs: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Estimate error counts for (client, endpoint) pairs causing at least `min_share` of errors.

    Each task builds one fixed-size frequent-items sketch, and the sketches are merged in two
    stages; the pairs themselves are never shuffled. Estimates are off by less than a quarter of
    `min_share` of all errors, so every heavy hitter is found and no pair with half that share is.
    """
    max_items_tracked = lit(math.ceil(20 / min_share))
    top_k = lit(math.ceil(2 / min_share))
    pair_key = concat(
        length("client_ip").cast("string"), lit(":"), "client_ip", "endpoint"
    )
    partial_sketches = (
        logs.filter(is_error() & all_not_null("client_ip", "endpoint"))
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            call_function("approx_top_k_accumulate", pair_key, max_items_tracked).alias(
                "sketch"
            ),
            count("*").alias("errors"),
        )
    )
    # Group by a constant so that input without errors yields no rows instead of an empty sketch.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("errors").alias("total_errors"),
    )
    frequent_items = call_function("approx_top_k_estimate", col("sketch"), top_k)
    key_parts = split("item", ":", 2)
    client_length = key_parts[0].cast("int")
    return (
        merged_sketch.select(inline(frequent_items), "total_errors")
        .filter(col("count") >= 0.75 * min_share * col("total_errors"))
        .select(
            left(key_parts[1], client_length).alias("client_ip"),
            substr(key_parts[1], client_length + 1).alias("endpoint"),
            col("count").alias("estimated_errors"),
            "total_errors",
        )
    )


def sample_logs_keep_failures(logs: DataFrame, sample_interval: int = 10) -> DataFrame:
    """Keep all errors and slow requests with `weight` 1, and one in `sample_interval` of the rest.

    Sampling is based on a row hash, so it is deterministic and independent of row order. Duplicates
    would all be kept or all be dropped, so rows that occur more than twice are counted and
    downsampled proportionally. Finding them requires shuffling only the hashes.
    """
    is_error_or_slow = null_as_false(is_error() | is_slow())
    hash_bucket = pmod("hash", lit(sample_interval))
    hashed = logs.select(*LOG_COLUMNS, xxhash64(*LOG_COLUMNS).alias("hash"))
    hash_counts = hashed.filter(~is_error_or_slow).groupBy("hash").count()
    duplicate_hashes = materialize(
        hash_counts.filter(col("count") > 2).select("hash"), "copied-rows"
    )
    sampled = (
        hashed.filter(is_error_or_slow | (hash_bucket == 0))
        .join(duplicate_hashes.withColumn("copied", lit(True)), "hash", "left")
        .filter(is_error_or_slow | col("copied").isNull())
        .select(
            *LOG_COLUMNS,
            when(is_error_or_slow, 1).otherwise(sample_interval).alias("weight"),
        )
    )
    downsampled_duplicates = (
        hashed.filter(~is_error_or_slow)
        .join(duplicate_hashes, "hash", "semi")
        .groupBy(*LOG_COLUMNS)
        .agg(floor_div(count("*") + F.min(hash_bucket), sample_interval).alias("kept"))
    )
    return sampled.union(
        repeat_rows(downsampled_duplicates, "kept").withColumn(
            "weight", lit(sample_interval)
        )
    )
