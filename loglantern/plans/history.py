"""The history of endpoint statistics: one table of all batches, partitioned by batch date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loglantern.operators.batches import explode_batch_logs, parse_batches
from loglantern.operators.snapshots import parse_snapshots, explode_snapshot_stats
from loglantern.operators.statistics import batch_endpoint_stats
from loglantern.plans import hourly
from loglantern.schemas import BATCH_KEY, ENDPOINT_STATS_SCHEMA, STATS_COLUMNS
from loglantern.sources.json_arrays import Arrays
from loglantern.sources.zones import Zones

HISTORY_TABLE = "endpoint_stats"

_STATS_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in ENDPOINT_STATS_SCHEMA
)
_HISTORY_SCHEMA = f"bucket string, batch_id string, {_STATS_DDL}, origin string"


def import_snapshots(snapshot_objects: DataFrame, zones: Zones) -> None:
    """Upsert the statistics of all readable snapshots into the history, with `origin` STORED."""
    snapshots = parse_snapshots(snapshot_objects)
    _upsert_history(
        explode_snapshot_stats(snapshots),
        hourly.validate_parsed_snapshots(snapshots, zones),
        "STORED",
        zones,
    )


def import_snapshot_files(snapshots: Arrays, zones: Zones) -> None:
    """Like `import_snapshots`, but for plain files of any size read by `read_snapshots`."""
    hourly.report_unparsed(
        snapshots.files, zones.quarantine(hourly.UNREADABLE_SNAPSHOTS)
    )
    _upsert_history(
        snapshots.elements.select(*BATCH_KEY, *STATS_COLUMNS),
        snapshots.files,
        "STORED",
        zones,
    )


def backfill_batches(
    raw_objects: DataFrame, zones: Zones, batch_id: str | None = None
) -> None:
    """Recompute readable batches and replace their history rows, with `origin` RECOMPUTED.

    Rows for endpoints that are no longer in a batch are deleted. Other batches are unchanged.
    """
    batches = parse_batches(raw_objects, batch_id)
    stats = batch_endpoint_stats(explode_batch_logs(batches), BATCH_KEY)
    _upsert_history(
        stats, hourly.validate_parsed_batches(batches, zones), "RECOMPUTED", zones
    )


def backfill_batch_files(batches: Arrays, zones: Zones) -> None:
    """Like `backfill_batches`, but for plain files read by `buckets.read_batch_files`."""
    _upsert_history(
        batch_endpoint_stats(batches.elements, BATCH_KEY),
        batches.files,
        "RECOMPUTED",
        zones,
    )


def read_history(spark: SparkSession, zones: Zones) -> DataFrame:
    """Read the history table: batch key, endpoint statistics and `origin`."""
    return hourly.read_batch_table(
        spark, zones.processed(HISTORY_TABLE), _HISTORY_SCHEMA
    )


def _upsert_history(
    stats: DataFrame, parse_status: DataFrame, origin: str, zones: Zones
) -> None:
    rows = stats.withColumn("origin", lit(origin))
    hourly.replace_batches(
        rows, parse_status.filter("readable"), zones.processed(HISTORY_TABLE)
    )
