"""Snapshots as plain files, `processed/results_<batch id>.json`: writing, listing and checking.

A snapshot is handled as rows throughout, one per endpoint, so it can be of any size. A location is
any that the session can write to, and one without a scheme lies on its default file system.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import StringType

from loglantern.operators import snapshots
from loglantern.operators.alerts import DEFAULT_THRESHOLDS, Thresholds
from loglantern.operators.versions import SNAPSHOT
from loglantern.plans import hourly
from loglantern.schemas import (
    BATCH_KEY,
    ENDPOINT_STATS_SCHEMA,
    STATS_COLUMNS,
    build_schema,
)
from loglantern.session import cached, create_local_df, materialize, materialize_small
from loglantern.sources import files, named_files
from loglantern.sources.hadoop import Storage
from loglantern.sources.json_arrays import Arrays, read_arrays
from loglantern.sources.zones import Zones


def write_snapshots(
    stats: DataFrame,
    root: str,
    batches: DataFrame | None = None,
    location: Column | None = None,
) -> None:
    """Overwrite the snapshot of each batch in `stats`, leaving other snapshots unchanged.

    Each snapshot is written to its `bucket` folder under `root`, unless `location` is given. Any
    batch in `batches` that has no statistics gets an empty snapshot.
    """
    folder = files.bucket_folder(root) if location is None else location
    path = concat_ws("/", folder, SNAPSHOT.key(_validated_batch_id())).alias("path")
    rows = stats.select(path, struct(*STATS_COLUMNS).alias("element"))
    if batches is not None:
        rows = rows.unionByName(batches.select(path), allowMissingColumns=True)
    named_files.write_arrays(rows, root)


def write_zone_snapshots(stats: DataFrame, zones: Zones) -> None:
    """Overwrite the snapshot of each `batch_id` in `stats` under `zones.root`."""
    write_snapshots(stats, zones.root, location=lit(zones.root))


def export_stored_snapshots(
    objects: DataFrame, target: str, zones: Zones, batch_id: str | None = None
) -> DataFrame:
    """Export the current snapshots in an object table to files, and report unreadable ones.

    Returns one row per snapshot with a `saved` flag and the `element_count`, `total_requests` and
    `error_count` read back from the target.
    """
    spark = objects.sparkSession
    with cached(snapshots.parse_snapshots(objects, batch_id)) as parsed:
        validation_results = hourly.validate_parsed_snapshots(parsed, zones)
        readable_keys = validation_results.filter("readable").select(*BATCH_KEY)
        write_snapshots(snapshots.explode_snapshot_stats(parsed), target, readable_keys)
    listing = find_snapshots(
        spark, files.list_bucket_locations(spark, f"{target}/*"), batch_id or ""
    )
    listing = materialize(listing.join(readable_keys, BATCH_KEY, "semi"), "written")
    exported = read_arrays(listing, ENDPOINT_STATS_SCHEMA)
    counts = snapshots.summarise_snapshots(*exported).drop("readable")
    return validation_results.join(counts, BATCH_KEY, "left").select(
        *BATCH_KEY,
        col("readable").alias("saved"),
        col("endpoint_count").alias("element_count"),
        *["total_requests", "error_count"],
    )


def find_snapshots(
    spark: SparkSession, locations: Sequence[str], period: str = ""
) -> DataFrame:
    """List the snapshot files whose batch id starts with `period`, such as `2025-03`."""
    return SNAPSHOT.select(files.list_files(spark, locations, SNAPSHOT.prefix + period))


def list_snapshots(
    spark: SparkSession, locations: Sequence[str], period: str = ""
) -> DataFrame:
    """List snapshot files with modification time and size; `recency` is 1 for a bucket's latest."""
    listing = snapshots.with_recency_rank(find_snapshots(spark, locations, period))
    return listing.select(*BATCH_KEY, "last_modified", "size_bytes", "recency").orderBy(
        "bucket", "recency"
    )


def read_snapshots(
    spark: SparkSession, locations: Sequence[str], period: str = ""
) -> Arrays:
    """Return the buckets' snapshot files and the statistics parsed from the readable ones."""
    return read_arrays(find_snapshots(spark, locations, period), ENDPOINT_STATS_SCHEMA)


def read_latest_snapshots(spark: SparkSession, locations: Sequence[str]) -> Arrays:
    """Like `read_snapshots`, but open only the latest snapshot in each bucket.

    A bucket with no snapshots is listed with a null `batch_id`.
    """
    latest_files = snapshots.get_latest_per_bucket(find_snapshots(spark, locations))
    latest_snapshots = read_arrays(
        materialize_small(latest_files, "pointers"), ENDPOINT_STATS_SCHEMA
    )
    bucket_rows = [
        (files.bucket_name(location),)
        for location in map(Storage(spark).qualified, locations)
    ]
    buckets = create_local_df(spark, bucket_rows, build_schema(bucket=StringType()))
    return latest_snapshots._replace(
        files=buckets.join(latest_snapshots.files, "bucket", "left")
    )


def health_status(
    latest_snapshots: Arrays, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Classify each bucket from `read_latest_snapshots` as NO_DATA, UNREADABLE, ALERT or HEALTHY."""
    return snapshots.classify_site_health(
        snapshots.summarise_snapshots(*latest_snapshots, thresholds)
    )


def check_alerts(
    latest_snapshots: Arrays, zones: Zones, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Save and return alerts for `read_latest_snapshots` output; report unreadable snapshots."""
    return hourly.save_alert_check(*latest_snapshots, zones, thresholds)


def check_zone_alerts(
    spark: SparkSession, zones: Zones, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Save and return the alerts for the latest snapshot under `zones.root`."""
    return check_alerts(read_latest_snapshots(spark, [zones.root]), zones, thresholds)


def _validated_batch_id() -> Column:
    batch_id = col("batch_id")
    unsafe_name_error = raise_error(format_string("not a safe file name: %s", batch_id))
    return when(batch_id.rlike(r"\A[\w+-]+\z"), batch_id).otherwise(unsafe_name_error)
