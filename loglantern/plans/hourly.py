"""The hourly pipeline from raw batches to snapshots and alerts, and the snapshot alert check.

Malformed input never fails a job. It is recorded in the quarantine zone and counted in a warning.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_compact,
    col,
    current_timestamp,
    desc,
    greatest,
    inline,
    now,
    rank,
    size,
    sort_array,
    struct,
)

from loglantern.functions.metrics import null_as_false
from loglantern.functions.strict_json import to_json
from loglantern.functions.times import parse_batch_id, utc_date
from loglantern.operators import batches, snapshots
from loglantern.operators.alerts import (
    ALERT_COLUMNS,
    DEFAULT_THRESHOLDS,
    Thresholds,
    alert_candidates,
    endpoint_alerts,
)
from loglantern.operators.versions import SNAPSHOT, get_current_versions
from loglantern.schemas import BATCH_KEY, BATCH_OUTCOME_SCHEMA, OBJECT_SCHEMA
from loglantern.session import cached, materialize, run_concurrently
from loglantern.sources import tables
from loglantern.sources.objects import read_object_files, read_objects
from loglantern.sources.zones import Zones

SNAPSHOTS = "snapshots"
BATCH_OUTCOMES = "batch_outcomes"
CURRENT_ALERTS = "current_alerts"
MALFORMED_BATCHES = "malformed_batches"
UNREADABLE_SNAPSHOTS = "unreadable_snapshots"
INVALID_BATCHES = "broken_batches"
AUDIT_COLUMNS = (
    "version_id bucket object_key verdict record_count bad_record_count".split()
)

_PARTITION_COLUMN = "batch_date"
_PARSE_FAILURE_SCHEMA = (
    "bucket string, batch_id string, version_id bigint, object_key string"
)

_log = logging.getLogger(__name__)


def run_hourly_pipeline(
    raw_objects: DataFrame,
    zones: Zones,
    batch_id: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Save the snapshot and alerts for one batch id, or for every batch, across all sites.

    Snapshots are stored as `processed/results_<batch_id>.json` in the processed zone's object
    table; a failed batch gets none. Snapshots and outcomes carry the version of their source batch,
    and readers select the highest. A newer version therefore supersedes the results of an older one
    regardless of processing order, and reruns are idempotent.
    """
    spark = raw_objects.sparkSession
    path = zones.processed(SNAPSHOTS)
    evaluated = batches.evaluate_batches(
        batches.parse_batches(raw_objects, batch_id), thresholds
    )
    with cached(evaluated.withColumn(_PARTITION_COLUMN, _batch_date())) as dated:
        failures = tables.count_per_date(dated, _PARTITION_COLUMN, col("failed"))
        snapshot_objects = dated.filter(~col("failed")).select(
            "version_id",
            "bucket",
            SNAPSHOT.key(col("batch_id")).alias("object_key"),
            current_timestamp().alias("last_modified"),
            to_json(col("elements")).alias("body"),
            _PARTITION_COLUMN,
        )
        existing = tables.read_partitions(
            spark, path, OBJECT_SCHEMA, _PARTITION_COLUMN, list(failures)
        )
        new_snapshots = snapshot_objects.join(
            existing, ["bucket", "object_key", "version_id"], "anti"
        )
        run_concurrently(
            spark,
            partial(tables.append_partitions, new_snapshots, path, _PARTITION_COLUMN),
            partial(_write_outcomes, dated, zones, failures),
        )


def save_outcomes(
    examined: DataFrame,
    stats: DataFrame,
    zones: Zones,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Record whether each batch is `readable`, along with the alerts raised by its statistics.

    Alerts are stored as one row per endpoint, so there is no limit per batch. Failures that are
    already recorded are skipped.
    """
    spark = examined.sparkSession
    path = zones.analytics(BATCH_OUTCOMES)
    statuses = examined.select(
        *BATCH_KEY,
        "version_id",
        (~col("readable")).alias("failed"),
        _batch_date().alias(_PARTITION_COLUMN),
    )
    failures = tables.count_per_date(statuses, _PARTITION_COLUMN, col("failed"))
    existing = tables.read_partitions(
        spark, path, BATCH_OUTCOME_SCHEMA, _PARTITION_COLUMN, list(failures)
    )
    recorded = get_current_versions(existing).select(
        *BATCH_KEY, struct("*").alias("noted")
    )
    version = col("version_id")
    recorded_version = col("noted.version_id")
    is_known_failure = null_as_false(
        col("failed") & col("noted.failed") & (version <= recorded_version)
    )
    # A file restored with an older modification time still supersedes the recorded outcome.
    new_statuses = statuses.join(recorded, BATCH_KEY, "left").filter(~is_known_failure)
    new_statuses = new_statuses.withColumn(
        "version_id", greatest(version, recorded_version)
    )
    alerts = array_compact(alert_candidates(thresholds, "endpoint", "total_requests"))
    raised_alerts = stats.select(*BATCH_KEY, alerts.alias("alerts")).filter(
        size("alerts") > 0
    )
    outcomes = new_statuses.join(raised_alerts, BATCH_KEY, "left").withColumn(
        "last_modified", now()
    )
    tables.append_partitions(
        outcomes.select(*BATCH_OUTCOME_SCHEMA.fieldNames(), _PARTITION_COLUMN),
        path,
        _PARTITION_COLUMN,
    )
    _warn_if_failures(sum(failures.values()), "failed batches", path)


def read_saved_snapshots(spark: SparkSession, zones: Zones) -> DataFrame:
    """Read the snapshots saved in the zones as an object table.

    Snapshots of a batch whose current version failed are excluded, to avoid returning stale
    metrics.
    """
    object_key = SNAPSHOT.key(col("batch_id")).alias("object_key")
    failed_keys = read_failed_batches(spark, zones).select("bucket", object_key)
    saved_snapshots = read_objects(spark, zones.processed(SNAPSHOTS))
    valid_snapshots = saved_snapshots.join(
        failed_keys, failed_keys.columns, "anti"
    ).select(*OBJECT_SCHEMA.fieldNames())
    return valid_snapshots.union(read_object_files(spark, zones.root, "processed"))


def read_batch_alerts(
    spark: SparkSession, zones: Zones, batch_id: str | None = None
) -> DataFrame:
    """Read the alerts, with messages, for the current version of one batch id or of all batches."""
    outcomes = _read_current_outcomes(spark, zones)
    if batch_id is not None:
        outcomes = outcomes.filter(col("batch_id") == batch_id)
    return outcomes.select(*BATCH_KEY, inline("alerts"))


def read_failed_batches(spark: SparkSession, zones: Zones) -> DataFrame:
    """Return the batches whose current version could not be processed."""
    return (
        _read_current_outcomes(spark, zones)
        .filter("failed")
        .select(*BATCH_KEY, "version_id")
    )


def check_alerts(
    snapshot_objects: DataFrame,
    zones: Zones,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Save and return the alerts for each site's latest snapshot. Alerts do not fail the job."""
    with cached(snapshots.parse_latest_snapshots(snapshot_objects)) as latest_snapshots:
        stats = snapshots.explode_snapshot_stats(latest_snapshots)
        return save_alert_check(
            _select_parse_status(latest_snapshots, "elements"), stats, zones, thresholds
        )


def save_alert_check(
    examined: DataFrame,
    stats: DataFrame,
    zones: Zones,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Save and return the alerts for `stats`, and report unreadable snapshots."""
    spark = stats.sparkSession
    path = zones.analytics(CURRENT_ALERTS)
    alerts = endpoint_alerts(stats, thresholds).select(*BATCH_KEY, *ALERT_COLUMNS)
    run_concurrently(
        spark,
        partial(tables.write_report, alerts, path),
        partial(report_unparsed, examined, zones.quarantine(UNREADABLE_SNAPSHOTS)),
    )
    return tables.read_table(spark, path, alerts.schema)


def read_batches(
    raw_objects: DataFrame, zones: Zones, batch_id: str | None = None
) -> DataFrame:
    """Return the typed log rows of one batch id, or of all batches, and report malformed batches.

    Each body is parsed once; its parse status and records are materialized in the same pass.
    """
    parsed = batches.parse_batches(raw_objects, batch_id)
    return batches.explode_batch_logs(
        validate_parsed_batches(parsed, zones, col("records"))
    )


def validate_parsed_batches(
    parsed: DataFrame, zones: Zones, *extra_columns: Column
) -> DataFrame:
    """Report malformed batches; return all, materialized with `readable` and `extra_columns`."""
    examined = materialize(
        _select_parse_status(parsed, "records", *extra_columns), "batches"
    )
    report_unparsed(examined, zones.quarantine(MALFORMED_BATCHES))
    return examined


def validate_parsed_snapshots(parsed: DataFrame, zones: Zones) -> DataFrame:
    """Report unreadable snapshots and return all snapshots with a `readable` flag."""
    examined = materialize(_select_parse_status(parsed, "elements"), "snapshots")
    report_unparsed(examined, zones.quarantine(UNREADABLE_SNAPSHOTS))
    return examined


def report_unparsed(examined: DataFrame, path: str) -> None:
    """Upsert unreadable objects into the report at `path` and remove those now `readable`."""
    examined = examined.filter(col("batch_id").isNotNull())
    is_unreadable = ~col("readable")
    failures = tables.count_per_date(
        examined.withColumn(_PARTITION_COLUMN, _batch_date()),
        _PARTITION_COLUMN,
        is_unreadable,
    )
    unparsed = examined.filter(is_unreadable).select(
        *BATCH_KEY, "version_id", "object_key"
    )
    _replace_batches_in_partitions(unparsed, examined, path, list(failures))
    _warn_if_failures(sum(failures.values()), "broken objects", path)


def read_parse_failures(
    spark: SparkSession, zones: Zones, table_name: str
) -> DataFrame:
    """Read the `MALFORMED_BATCHES` or `UNREADABLE_SNAPSHOTS` quarantine table."""
    return read_batch_table(spark, zones.quarantine(table_name), _PARSE_FAILURE_SCHEMA)


def replace_batches(rows: DataFrame, examined: DataFrame, path: str) -> None:
    """Replace a table's rows for the `examined` batches with `rows`, leaving others unchanged."""
    dates = tables.distinct_dates(
        examined.withColumn(_PARTITION_COLUMN, _batch_date()), _PARTITION_COLUMN
    )
    _replace_batches_in_partitions(rows, examined, path, dates)


def read_batch_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table maintained by `replace_batches`."""
    return tables.read_if_exists(
        spark, path, f"{schema}, {_PARTITION_COLUMN} date"
    ).drop(_PARTITION_COLUMN)


def validate_raw_zone(raw_objects: DataFrame, zones: Zones) -> DataFrame:
    """Return a verdict for every stored version and copy invalid batches to the quarantine zone."""
    audit = materialize(batches.audit_raw_objects(raw_objects), "audit")
    invalid_batches = audit.filter(col("verdict").isin(batches.INVALID_VERDICTS))
    tables.write_report(invalid_batches, zones.quarantine(INVALID_BATCHES))
    return audit.select(*AUDIT_COLUMNS)


def _batch_date() -> Column:
    return utc_date(parse_batch_id())


def _write_outcomes(
    dated: DataFrame, zones: Zones, failures: dict[str | None, int]
) -> None:
    spark = dated.sparkSession
    path = zones.analytics(BATCH_OUTCOMES)
    outcomes = dated.withColumns(
        {"last_modified": current_timestamp(), "alerts": sort_array("alerts")}
    ).select(*BATCH_OUTCOME_SCHEMA.fieldNames(), _PARTITION_COLUMN)
    existing = tables.read_partitions(
        spark, path, BATCH_OUTCOME_SCHEMA, _PARTITION_COLUMN, list(failures)
    )
    new_outcomes = outcomes.join(
        get_current_versions(existing), [*BATCH_KEY, "version_id", "alerts"], "anti"
    )
    tables.append_partitions(new_outcomes, path, _PARTITION_COLUMN)
    _warn_if_failures(sum(failures.values()), "failed batches", path)


def _replace_batches_in_partitions(
    rows: DataFrame, examined: DataFrame, path: str, dates: list
) -> None:
    spark = rows.sparkSession
    rows = rows.withColumn(_PARTITION_COLUMN, _batch_date())
    tables.commit_staged_upsert(spark, path, rows.schema, _PARTITION_COLUMN)
    existing = tables.read_partitions(
        spark, path, rows.schema, _PARTITION_COLUMN, dates
    )
    tables.upsert_by_key(
        rows, examined.select(*BATCH_KEY), existing, path, _PARTITION_COLUMN
    )


def _select_parse_status(
    parsed: DataFrame, content_column: str, *extra_columns: Column
) -> DataFrame:
    readable = col(content_column).isNotNull().alias("readable")
    return parsed.select(
        *BATCH_KEY, "version_id", "object_key", readable, *extra_columns
    )


def _read_current_outcomes(spark: SparkSession, zones: Zones) -> DataFrame:
    """Read all outcome rows written by the latest run of each batch's highest version."""
    outcomes = tables.read_if_exists(
        spark, zones.analytics(BATCH_OUTCOMES), BATCH_OUTCOME_SCHEMA
    )
    newest_first = Window.partitionBy(*BATCH_KEY).orderBy(
        desc("version_id"), desc("last_modified")
    )
    return (
        outcomes.withColumn("place", rank().over(newest_first))
        .filter("place = 1")
        .drop("place")
    )


def _warn_if_failures(count: int, description: str, path: str) -> None:
    if count:
        _log.warning("%d %s are listed in %s", count, description, path)
