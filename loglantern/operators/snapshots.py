"""Snapshots in the processed zone: JSON arrays of endpoint statistics, one per site and batch.

A site's latest snapshot is the one with the highest batch id, regardless of write time. An empty
or unreadable snapshot still counts as the latest; there is no fallback to an older one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    inline,
    lit,
    octet_length,
    struct,
    when,
)

from loglantern.functions.metrics import error_percentage
from loglantern.functions.numbers import safe_divide
from loglantern.functions.strict_json import with_parsed_array
from loglantern.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    parse_batch_id,
    hour_start,
    periods_since_epoch,
    utc_date,
)
from loglantern.operators.alerts import (
    ALERT_COLUMNS,
    DEFAULT_THRESHOLDS,
    Thresholds,
    alert_count,
    endpoint_alerts,
)
from loglantern.operators.scaling import (
    top_n_per_group,
    repartition_if_few_files,
    with_running_total,
)
from loglantern.operators.versions import SNAPSHOT, drop_superseded_versions
from loglantern.schemas import BATCH_KEY, ENDPOINT_STATS_SCHEMA, STATS_COLUMNS
from loglantern.session import materialize_small

# Maximum number of key ranges pushed down to the scan for the latest snapshots.
MAX_RANGES = 32

_OBJECT_VERSION_KEY = ["bucket", "object_key", "version_id"]


def list_result_snapshots(objects: DataFrame) -> DataFrame:
    """List each snapshot with its current version and size; `recency` is 1 for a site's latest."""
    version = struct(
        "version_id",
        "last_modified",
        octet_length("body").cast("long").alias("size_bytes"),
    )
    listing = (
        SNAPSHOT.select(objects)
        .groupBy(*BATCH_KEY)
        .agg(count("*").alias("version_count"), F.max(version).alias("current"))
    )
    return (
        with_recency_rank(listing)
        .select(
            *BATCH_KEY,
            "current.version_id",
            "version_count",
            "current.last_modified",
            "current.size_bytes",
            "recency",
        )
        .orderBy("bucket", "recency")
    )


def with_recency_rank(listing: DataFrame) -> DataFrame:
    """Add `recency`, which ranks each bucket's batch ids latest first, computed in daily blocks."""
    day = periods_since_epoch(parse_batch_id(), MICROS_PER_DAY)
    ranked = with_running_total(listing, ["bucket"], col("batch_id"), lit(1), block=day)
    recency = (col("group_total") - col("running_total") + 1).cast("int")
    return ranked.select(*listing.columns, recency.alias("recency"))


def parse_snapshots(objects: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Parse the current version of each snapshot into `elements`, which is null if unreadable."""
    return with_elements(
        repartition_if_few_files(
            drop_superseded_versions(SNAPSHOT.select(objects, batch_id)), *BATCH_KEY
        )
    )


def get_latest_snapshot_pointers(objects: DataFrame) -> DataFrame:
    """Return `batch_id`, `object_key` and `version_id` of each site's latest snapshot, or nulls."""
    latest = get_latest_per_bucket(
        objects.select(*_OBJECT_VERSION_KEY, SNAPSHOT.batch_id().alias("batch_id"))
    )
    has_snapshot = col("batch_id").isNotNull()
    return latest.select(
        *BATCH_KEY,
        *[when(has_snapshot, col(c)).alias(c) for c in _OBJECT_VERSION_KEY[1:]],
    )


def parse_latest_snapshots(objects: DataFrame) -> DataFrame:
    """Return one row per site with its latest snapshot parsed; `batch_id` is null if it has none.

    The pointers from `get_latest_snapshot_pointers` are pushed down to the body scan as narrow
    range predicates, so only the matching files and row groups are read. A decommissioned site adds
    one such range, without pulling in the data written since its last snapshot.
    """
    pointers = materialize_small(get_latest_snapshot_pointers(objects), "pointers")
    valid_pointers = pointers.filter(col("batch_id").isNotNull())
    snapshots = (
        objects.filter(_build_pushdown_filter(valid_pointers))
        .select(*_OBJECT_VERSION_KEY, "body")
        .join(valid_pointers, _OBJECT_VERSION_KEY)
    )
    sites_without_snapshot = pointers.filter(col("batch_id").isNull())
    return with_elements(
        snapshots.unionByName(sites_without_snapshot, allowMissingColumns=True)
    )


def get_latest_per_bucket(listing: DataFrame) -> DataFrame:
    """Return the row with the highest batch id in each bucket, breaking ties by highest version."""
    order_by = [desc("batch_id"), desc("version_id")]
    return top_n_per_group(listing, ["bucket"], order_by, 1).drop("place")


def with_elements(snapshots: DataFrame) -> DataFrame:
    """Parse each body into `elements`, which is null if the snapshot is unreadable."""
    parsed = with_parsed_array(
        snapshots, col("body"), ENDPOINT_STATS_SCHEMA, "elements"
    )
    return parsed.select(*BATCH_KEY, "version_id", "object_key", "elements")


def explode_snapshot_stats(snapshots: DataFrame) -> DataFrame:
    """Explode parsed snapshots into statistics rows, each with its `bucket` and `batch_id`."""
    return snapshots.select(*BATCH_KEY, inline("elements"))


def snapshot_alerts(
    snapshots: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the alerts raised by parsed snapshots. An ongoing breach fires in every snapshot."""
    return endpoint_alerts(explode_snapshot_stats(snapshots), thresholds).select(
        *BATCH_KEY, *ALERT_COLUMNS
    )


def latest_results(objects: DataFrame) -> DataFrame:
    """Return the statistics from each site's latest snapshot."""
    return explode_snapshot_stats(parse_latest_snapshots(objects))


def health_status(
    latest_snapshots: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Classify each row of `parse_latest_snapshots` as NO_DATA, UNREADABLE, ALERT or HEALTHY."""
    zero = lit(0).cast("long")
    num_alerts = aggregate(
        "elements", zero, lambda acc, stats: acc + alert_count(stats, thresholds)
    )
    health_columns = {
        "readable": col("elements").isNotNull(),
        "alert_count": num_alerts,
    }
    return classify_site_health(latest_snapshots.withColumns(health_columns))


def classify_site_health(latest_snapshots: DataFrame) -> DataFrame:
    """Derive each site's status from the `readable` flag and `alert_count` of its snapshot."""
    status = (
        when(col("batch_id").isNull(), "NO_DATA")
        .when(~col("readable"), "UNREADABLE")
        .when(col("alert_count") > 0, "ALERT")
        .otherwise("HEALTHY")
    )
    num_alerts = coalesce("alert_count", lit(0)).alias("alert_count")
    return latest_snapshots.select(*BATCH_KEY, status.alias("status"), num_alerts)


def summarise_snapshots(
    listing: DataFrame, stats: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count endpoints, requests, errors and alerts per listed snapshot; null if not `readable`."""
    aggregates = {
        "endpoint_count": count("*"),
        "total_requests": F.sum("total_requests"),
        "error_count": F.sum("error_count"),
        "alert_count": F.sum(alert_count(struct(*STATS_COLUMNS), thresholds)),
    }
    totals = stats.groupBy(*BATCH_KEY).agg(
        *[agg.alias(name) for name, agg in aggregates.items()]
    )
    counts = [
        when(col("readable"), coalesce(name, lit(0))).alias(name) for name in aggregates
    ]
    return listing.join(totals, BATCH_KEY, "left").select(
        *BATCH_KEY, "object_key", "readable", *counts
    )


def snapshot_daily_rollup(objects: DataFrame) -> DataFrame:
    """Compute daily totals per endpoint across all sites, using only snapshots.

    A rerun supersedes earlier snapshots from the same clock hour. Stored means are weighted by
    request count, and elements with no requests are excluded.
    """
    snapshots = SNAPSHOT.select(objects).withColumn(
        "hour", hour_start(parse_batch_id())
    )
    hourly_snapshots = with_elements(
        repartition_if_few_files(
            drop_superseded_versions(snapshots, ["bucket", "hour"]), *BATCH_KEY
        )
    )
    requests = col("total_requests")
    mean = col("avg_response_time_ms")
    stats = (
        hourly_snapshots.select(
            "bucket", utc_date(parse_batch_id()).alias("stat_date"), inline("elements")
        )
        .filter(requests > 0)
        .groupBy("stat_date", "endpoint")
        .agg(
            count_distinct("bucket").alias("site_count"),
            F.sum(requests).alias("total_requests"),
            coalesce(F.sum("error_count"), lit(0)).alias("error_count"),
            safe_divide(
                F.sum(mean * requests), F.sum(when(mean.isNotNull(), requests))
            ).alias("mean"),
        )
    )
    return stats.select(
        "stat_date",
        "endpoint",
        "site_count",
        "total_requests",
        "error_count",
        error_percentage().alias("error_rate"),
        col("mean").alias("avg_response_time_ms"),
    )


def _build_pushdown_filter(pointers: DataFrame) -> Column:
    """Build a range predicate covering `pointers` that Parquet can test against min/max statistics.

    Pointers in the same hour share a range, so the range count is bounded by the time span. Above
    `MAX_RANGES`, the closest ranges are merged, so only the largest gaps are skipped.
    """
    bounds = [
        array(F.min(name), F.max(name)).alias(name) for name in _OBJECT_VERSION_KEY
    ]
    hourly_bounds = sorted(
        pointers.groupBy(periods_since_epoch(parse_batch_id(), MICROS_PER_HOUR))
        .agg(*bounds)
        .collect()
    )
    if not hourly_bounds:
        return lit(False)
    indices_by_gap = sorted(
        range(1, len(hourly_bounds)),
        key=lambda i: hourly_bounds[i - 1][0] - hourly_bounds[i][0],
    )
    split_points = [0, *sorted(indices_by_gap[: MAX_RANGES - 1]), len(hourly_bounds)]

    def build_range_predicate(start: int, end: int) -> str:
        bounds_by_column = {
            name: [x for row in hourly_bounds[start:end] for x in row[name]]
            for name in _OBJECT_VERSION_KEY
        }
        return " AND ".join(
            f"{name} >= {_to_sql_literal(min(values))} AND {name} <= {_to_sql_literal(max(values))}"
            for name, values in bounds_by_column.items()
        )

    # Use a SQL string so that hundreds of comparisons need only one JVM call.
    return expr(" OR ".join(map(build_range_predicate, split_points, split_points[1:])))


def _to_sql_literal(value: str | int) -> str:
    """Format `value` as a SQL literal. Strings are hex-encoded to avoid escaping."""
    return (
        f"CAST(X'{value.encode().hex()}' AS STRING)"
        if isinstance(value, str)
        else f"{value}L"
    )
