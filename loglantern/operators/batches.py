"""Parsing and validation of raw zone batches: JSON arrays of log records, one per site and run.

Validation is all-or-nothing. If a batch's current version is not an array of records matching
the schema, it yields no rows and there is no fallback to an older version.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    explode_outer,
    flatten,
    inline,
    sort_array,
    struct,
    when,
)

from loglantern.functions.strict_json import with_element_validity, with_parsed_array
from loglantern.operators.alerts import DEFAULT_THRESHOLDS, Thresholds, alert_candidates
from loglantern.operators.records import parse_timestamps
from loglantern.operators.scaling import join_lookup, repartition_if_few_files
from loglantern.operators.statistics import batch_endpoint_stats
from loglantern.operators.versions import RAW_BATCH, drop_superseded_versions
from loglantern.schemas import BATCH_KEY, RECORD_SCHEMA, STATS_COLUMNS

INVALID_VERDICTS = ["MALFORMED", "BAD_RECORDS"]


def get_current_batches(objects: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Return the unparsed current version of each batch, optionally filtered by `batch_id`."""
    return drop_superseded_versions(RAW_BATCH.select(objects, batch_id))


def with_records(batches: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse each body into a `records` array, which is null if the batch is malformed."""
    parsed = with_parsed_array(batches, col("body"), RECORD_SCHEMA, "records")
    return parsed.select(
        *BATCH_KEY, "version_id", "object_key", "records", *extra_columns
    )


def parse_batches(objects: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Return one row per current batch with its parsed `records`."""
    return with_records(
        repartition_if_few_files(get_current_batches(objects, batch_id), *BATCH_KEY)
    )


def explode_batch_logs(batches: DataFrame) -> DataFrame:
    """Explode parsed batches into typed log rows, each with its `bucket` and `batch_id`."""
    return parse_timestamps(batches.select(*BATCH_KEY, inline("records")))


def read_raw_batches(objects: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Return the typed log rows of all current batches, optionally filtered by `batch_id`."""
    return explode_batch_logs(parse_batches(objects, batch_id))


def evaluate_batches(
    batches: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per parsed batch with a `failed` flag, snapshot `elements` and `alerts`.

    `elements` is empty for an empty batch and null for a failed one. Collecting it is safe because
    it never has more entries than the source records, which already fit in a single row.
    """
    group_keys = [*BATCH_KEY, "version_id", "failed"]
    records = batches.withColumn("failed", col("records").isNull()).select(
        *group_keys, explode_outer("records").alias("record")
    )
    logs = records.select(
        *group_keys, col("record").isNotNull().alias("real"), "record.*"
    )
    stats = batch_endpoint_stats(logs, [*group_keys, "real"])
    alerts = array_compact(alert_candidates(thresholds, "endpoint", "total_requests"))
    elements = sort_array(collect_list(when(col("real"), struct(*STATS_COLUMNS))))
    return stats.groupBy(*group_keys).agg(
        when(~col("failed"), elements).alias("elements"),
        flatten(collect_list(when(col("real"), alerts))).alias("alerts"),
    )


def audit_raw_objects(objects: DataFrame) -> DataFrame:
    """Return the `verdict`, `record_count` and `bad_record_count` of every stored version.

    The verdict is the first match among NOT_A_BATCH, SUPERSEDED, MALFORMED (not a JSON array),
    BAD_RECORDS, EMPTY and OK. `body` is kept only when it is invalid, so valid bodies are never
    carried through the join that identifies superseded versions.
    """
    join_keys = ["bucket", "object_key"]
    parsed = with_parsed_array(
        repartition_if_few_files(objects, "version_id"),
        col("body"),
        RECORD_SCHEMA,
        "records",
    )
    is_valid = col("records").isNotNull()
    pruned = parsed.withColumn("body", when(~is_valid, col("body")))
    validated = with_element_validity(pruned, col("body"), RECORD_SCHEMA, "checks")
    record_count = coalesce(array_size("records"), array_size("checks"))
    invalid_count = array_size(array_remove("checks", True))
    version_counts = validated.select(
        "version_id",
        *join_keys,
        "last_modified",
        "body",
        record_count.cast("long").alias("record_count"),
        when(is_valid, 0)
        .otherwise(invalid_count)
        .cast("long")
        .alias("bad_record_count"),
    )
    current_versions = objects.groupBy(*join_keys).agg(
        F.max("version_id").alias("current_version")
    )
    verdict = batch_verdict(superseded=col("version_id") < col("current_version"))
    return (
        join_lookup(version_counts, current_versions, join_keys)
        .withColumn("verdict", verdict)
        .drop("current_version")
    )


def batch_verdict(superseded: Column) -> Column:
    """Classify an object version from its `object_key`, `record_count` and `bad_record_count`."""
    return (
        when(RAW_BATCH.batch_id().isNull(), "NOT_A_BATCH")
        .when(superseded, "SUPERSEDED")
        .when(col("record_count").isNull(), "MALFORMED")
        .when(col("bad_record_count") > 0, "BAD_RECORDS")
        .when(col("record_count") == 0, "EMPTY")
        .otherwise("OK")
    )
