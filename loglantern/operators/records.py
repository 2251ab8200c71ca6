"""Conversions between JSON records, topic messages and typed log rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from loglantern.functions.metrics import MIN_ERROR_STATUS, null_as_false, is_error
from loglantern.functions.strict_json import to_json, with_parsed_object
from loglantern.functions.times import format_iso, hourly_batch_id, parse_iso
from loglantern.schemas import LOG_COLUMNS, RECORD_SCHEMA


def logs_from_records(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    """Create a typed log DataFrame from a few in-memory records. Missing fields are null."""
    rows = [tuple(record.get(name) for name in LOG_COLUMNS) for record in records]
    return parse_timestamps(spark.createDataFrame(rows, RECORD_SCHEMA))


def parse_timestamps(records: DataFrame) -> DataFrame:
    """Parse the ISO-8601 strings in `timestamp`. Unparseable values become null."""
    return records.withColumn("timestamp", parse_iso(col("timestamp")))


def flag_errors(logs: DataFrame, min_status: int = MIN_ERROR_STATUS) -> DataFrame:
    """Add `is_error`: 1 if the status code is at least `min_status`, otherwise 0."""
    return logs.withColumn("is_error", null_as_false(is_error(min_status)).cast("int"))


def encode_messages(logs: DataFrame) -> DataFrame:
    """Serialize each log row to a UTF-8 JSON `payload` with exactly the seven log fields."""
    records = logs.withColumn("timestamp", format_iso())
    return records.select(to_json(struct(*LOG_COLUMNS)).cast("binary").alias("payload"))


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Add `accepted` and the seven record fields, which are null for a rejected message.

    A payload is accepted if it is a single valid UTF-8 JSON object with the expected field types.
    """
    decoded = with_parsed_object(
        messages, col("payload").cast("string"), RECORD_SCHEMA, "record"
    )
    return decoded.select(
        *messages.columns, col("record").isNotNull().alias("accepted"), "record.*"
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode payloads into typed log columns and assign a `batch_id` to each accepted message.

    The batch is the hour of the request `timestamp`, falling back to `received_at` if it is null.
    """
    decoded = parse_timestamps(decode_payloads(messages))
    batch_id = hourly_batch_id(coalesce("timestamp", "received_at"))
    return decoded.withColumn("batch_id", when(col("accepted"), batch_id))
