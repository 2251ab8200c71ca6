"""Pipeline monitoring: backlog, missed hourly runs, site freshness and snapshot reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    greatest,
    inline,
    lead,
    lit,
    struct,
    transform,
    when,
)

from loglantern.functions.times import (
    MICROS_PER_HOUR,
    parse_batch_id,
    epoch_hour_to_timestamp,
    periods_since_epoch,
)
from loglantern.operators.batches import evaluate_batches, parse_batches
from loglantern.operators.scaling import semi_join_keys
from loglantern.operators.snapshots import parse_snapshots
from loglantern.operators.versions import RAW_BATCH, SNAPSHOT, get_current_versions
from loglantern.schemas import BATCH_KEY


def unprocessed_batches(
    raw_objects: DataFrame, snapshot_objects: DataFrame
) -> DataFrame:
    """Return the batches that a catch-up run must process, without reading object bodies.

    The `reason` is NO_SNAPSHOT, or OUTDATED if the batch was rewritten after its snapshot.
    """

    def get_modified_times(versions: DataFrame, alias: str) -> DataFrame:
        return get_current_versions(versions).select(
            *BATCH_KEY, col("last_modified").alias(alias)
        )

    batches = get_modified_times(RAW_BATCH.select(raw_objects), "batch_modified")
    snapshots = get_modified_times(
        SNAPSHOT.select(snapshot_objects), "snapshot_modified"
    )
    reason = when(col("snapshot_modified").isNull(), "NO_SNAPSHOT").when(
        col("batch_modified") > col("snapshot_modified"), "OUTDATED"
    )
    return (
        batches.join(snapshots, BATCH_KEY, "left")
        .select(
            *BATCH_KEY, reason.alias("reason"), "batch_modified", "snapshot_modified"
        )
        .filter(col("reason").isNotNull())
    )


def missed_hourly_runs(objects: DataFrame) -> DataFrame:
    """Find gaps in each site's hourly batches, between its first and last batch."""
    epoch_hour = periods_since_epoch(parse_batch_id(), MICROS_PER_HOUR).alias("hour")
    batch_hours = RAW_BATCH.select(objects).select("bucket", epoch_hour).distinct()
    next_hour = lead("hour").over(Window.partitionBy("bucket").orderBy("hour"))
    return (
        batch_hours.withColumn("hours_missed", next_hour - col("hour") - 1)
        .filter(col("hours_missed") > 0)
        .select(
            "bucket",
            epoch_hour_to_timestamp(col("hour") + 1).alias("first_missed"),
            epoch_hour_to_timestamp(col("hour") + col("hours_missed")).alias(
                "last_missed"
            ),
            "hours_missed",
        )
    )


def site_freshness(
    raw_objects: DataFrame, snapshot_objects: DataFrame, max_lag_hours: int = 2
) -> DataFrame:
    """Compute how many hours each site's latest batch and snapshot lag the latest of any site.

    A snapshot can report healthy metrics while being days out of date. The `status` is NOT_LANDING
    if there is no batch within `max_lag_hours`, NOT_PROCESSING if there is a batch but no snapshot
    in that period, and CURRENT otherwise.
    """
    batch_ids = raw_objects.select("bucket", RAW_BATCH.batch_id().alias("newest_batch"))
    snapshot_ids = snapshot_objects.select(
        "bucket", SNAPSHOT.batch_id().alias("newest_snapshot")
    )
    latest_columns = ["newest_batch", "newest_snapshot"]
    sites = (
        batch_ids.unionByName(snapshot_ids, allowMissingColumns=True)
        .groupBy("bucket")
        .agg(
            *[F.max(parse_batch_id(column)).alias(column) for column in latest_columns]
        )
    )
    reference_time = sites.agg(F.max(greatest(*latest_columns))).scalar()
    batch_age, snapshot_age = (
        periods_since_epoch(reference_time, MICROS_PER_HOUR)
        - periods_since_epoch(column, MICROS_PER_HOUR)
        for column in latest_columns
    )
    status = (
        when(batch_age.isNull() | (batch_age > max_lag_hours), "NOT_LANDING")
        .when(snapshot_age.isNull() | (snapshot_age > max_lag_hours), "NOT_PROCESSING")
        .otherwise("CURRENT")
    )
    return sites.withColumns(
        {
            "batch_age_hours": batch_age,
            "snapshot_age_hours": snapshot_age,
            "status": status,
        }
    )


def reconcile_snapshots(
    raw_objects: DataFrame, snapshot_objects: DataFrame
) -> DataFrame:
    """Return endpoints whose stored statistics differ from those recomputed from the raw batch.

    Only readable batches with a readable snapshot are compared. The `finding` is MISSING if the
    endpoint is absent from the snapshot, EXTRA if it is absent from the batch, REPEATED if it is
    duplicated in the snapshot, and DIFFERENT otherwise. Use this to preview a backfill.
    """
    snapshot_keys = SNAPSHOT.select(snapshot_objects).select(*BATCH_KEY).distinct()
    batches = parse_batches(
        semi_join_keys(RAW_BATCH.select(raw_objects), snapshot_keys)
    )
    recomputed = evaluate_batches(batches).filter(~col("failed"))
    stored = parse_snapshots(snapshot_objects).filter(col("elements").isNotNull())

    def tag_source(elements: Column, is_stored: bool) -> Column:
        return transform(
            elements,
            lambda stats: struct(stats.alias("stats"), lit(is_stored).alias("stored")),
        )

    tagged_stats = concat(
        tag_source(col("old.elements"), True), tag_source(col("new.elements"), False)
    )
    stored_stats = col("old")
    recomputed_stats = col("new")
    finding = (
        when(stored_stats.isNull(), "MISSING")
        .when(recomputed_stats.isNull(), "EXTRA")
        .when(col("listings") > 1, "REPEATED")
        .when(stored_stats != recomputed_stats, "DIFFERENT")
    )
    return (
        stored.alias("old")
        .join(recomputed.alias("new"), BATCH_KEY)
        .select(*BATCH_KEY, inline(tagged_stats))
        .groupBy(*BATCH_KEY, col("stats.endpoint").alias("endpoint"))
        .agg(
            count_if("stored").alias("listings"),
            F.max(when(col("stored"), col("stats"))).alias("old"),
            F.max(when(~col("stored"), col("stats"))).alias("new"),
        )
        .select(
            *BATCH_KEY,
            "endpoint",
            finding.alias("finding"),
            stored_stats["total_requests"].alias("stored_requests"),
            recomputed_stats["total_requests"].alias("total_requests"),
            stored_stats["error_count"].alias("stored_errors"),
            recomputed_stats["error_count"].alias("error_count"),
        )
        .filter(col("finding").isNotNull())
    )
