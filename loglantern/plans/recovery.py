"""Job that recovers valid records from corrupt raw batches. The raw zone is never modified."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from loglantern.operators import batches, salvage
from loglantern.operators.records import parse_timestamps
from loglantern.plans.buckets import find_batches
from loglantern.plans.hourly import read_batch_table, replace_batches
from loglantern.schemas import BATCH_KEY, RECORD_SCHEMA
from loglantern.session import materialize, materialize_small
from loglantern.sources.files import with_bodies
from loglantern.sources.json_arrays import count_elements, read_segments
from loglantern.sources.zones import Zones

RECOVERED_RECORDS = "recovered_records"
SALVAGE_REPORT = "salvage_report"

_RECOVERED_RECORDS_SCHEMA = (
    "bucket string, batch_id string, position bigint, damage string, timestamp timestamp, "
    "endpoint string, method string, status_code bigint, response_time_ms bigint, "
    "client_ip string, request_id string"
)
_SALVAGE_REPORT_SCHEMA = (
    "bucket string, batch_id string, version_id bigint, damage string, recovered bigint"
)


def salvage_batches(
    raw_objects: DataFrame, zones: Zones, batch_id: str | None = None
) -> None:
    """Save the valid records from corrupt batches and a count per batch, including zero counts.

    A batch's results from earlier runs are overwritten, or deleted if the batch is now valid.
    """
    current_batches = batches.get_current_batches(raw_objects, batch_id)
    failed_batches = batches.with_records(current_batches, "body").filter(
        col("records").isNull()
    )
    corrupt_batches = materialize(
        salvage.classify_corrupt_batches(failed_batches), "damaged"
    )
    batch_keys = materialize(current_batches.select(*BATCH_KEY), "examined")
    _save_salvage_results(
        batch_keys, corrupt_batches, salvage.recover_records(corrupt_batches), zones
    )


def salvage_batch_files(
    spark: SparkSession,
    locations: Sequence[str],
    zones: Zones,
    period: str = "",
    max_element_bytes: int = 2**28,
) -> None:
    """Like `salvage_batches`, but for plain files of any size, read element by element in parallel.

    Only files that fail validation are read twice, and only their corrupt elements are parsed in
    Python. A file with an element larger than `max_element_bytes` is reported as UNREADABLE.
    """
    listing = materialize(find_batches(spark, locations, period), "batches")
    valid_files = count_elements(listing, RECORD_SCHEMA).filter("mistyped = 0")
    failed_files = materialize(listing.join(valid_files, "path", "anti"), "failed")
    segments = read_segments(failed_files, RECORD_SCHEMA, max_element_bytes)
    corruption_types, elements = salvage.salvage_segments(segments)
    array_batches = failed_files.join(corruption_types, "path").select(
        "path", *BATCH_KEY, "damage"
    )
    array_batches = materialize(array_batches, "arrays")
    records = elements.join(array_batches, "path").select(
        *BATCH_KEY, "position", "damage", "element.*"
    )

    # A file starting with `{` holds at most one element, so read it as a single value.
    object_files = failed_files.join(
        segments.filter("position = 0 AND closer = '{'"), "path", "semi"
    )
    bodies = with_bodies(
        materialize_small(object_files, "braced"), max_element_bytes
    ).filter("body IS NOT NULL")
    object_batches = materialize(salvage.classify_corrupt_batches(bodies), "objects")
    classified = array_batches.drop("path").union(
        object_batches.select(*BATCH_KEY, "damage")
    )
    corrupt_batches = failed_files.join(classified, BATCH_KEY, "left").fillna(
        {"damage": salvage.UNREADABLE}
    )
    recovered = parse_timestamps(records).union(salvage.recover_records(object_batches))
    _save_salvage_results(
        listing.select(*BATCH_KEY),
        corrupt_batches,
        materialize(recovered, "recovered"),
        zones,
    )


def read_recovered_records(spark: SparkSession, zones: Zones) -> DataFrame:
    """Read the recovered log rows with their batch key, position and batch corruption type."""
    return read_batch_table(
        spark, zones.processed(RECOVERED_RECORDS), _RECOVERED_RECORDS_SCHEMA
    )


def read_salvage_report(spark: SparkSession, zones: Zones) -> DataFrame:
    """Read the corruption type and recovered record count of each corrupt batch."""
    return read_batch_table(
        spark, zones.quarantine(SALVAGE_REPORT), _SALVAGE_REPORT_SCHEMA
    )


def _save_salvage_results(
    batch_keys: DataFrame, corrupt_batches: DataFrame, records: DataFrame, zones: Zones
) -> None:
    counts = records.groupBy(*BATCH_KEY).agg(count("*").alias("recovered"))
    report = corrupt_batches.select(*BATCH_KEY, "version_id", "damage").join(
        counts, BATCH_KEY, "left"
    )
    replace_batches(records, batch_keys, zones.processed(RECOVERED_RECORDS))
    replace_batches(
        report.fillna({"recovered": 0}), batch_keys, zones.quarantine(SALVAGE_REPORT)
    )
