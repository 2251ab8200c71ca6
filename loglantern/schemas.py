"""Explicit schemas for all data the library reads. Every field is nullable."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(**fields: DataType) -> StructType:
    """Build a schema from the given fields, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# A request serialized as JSON, with the timestamp as an unparsed ISO-8601 string.
RECORD_SCHEMA = build_schema(
    timestamp=StringType(),
    endpoint=StringType(),
    method=StringType(),
    status_code=LongType(),
    response_time_ms=LongType(),
    client_ip=StringType(),
    request_id=StringType(),
)

# A request in the log table. `request_id` is randomly generated and is not a unique key.
LOG_SCHEMA = StructType(
    [StructField("timestamp", TimestampType()), *RECORD_SCHEMA.fields[1:]]
)

# A single delivery of a topic message. Rows with the same partition and offset are duplicates.
MESSAGE_SCHEMA = build_schema(
    msg_partition=LongType(),
    msg_offset=LongType(),
    received_at=TimestampType(),
    payload=BinaryType(),
)

# An object version in a site's bucket. The highest `version_id` per key is the current version.
OBJECT_SCHEMA = build_schema(
    version_id=LongType(),
    bucket=StringType(),
    object_key=StringType(),
    last_modified=TimestampType(),
    body=StringType(),
)

# A snapshot entry: one endpoint's metrics for one batch. `error_rate` is a percentage.
ENDPOINT_STATS_SCHEMA = build_schema(
    endpoint=StringType(),
    total_requests=LongType(),
    error_count=LongType(),
    error_rate=DoubleType(),
    avg_response_time_ms=DoubleType(),
)

# The hourly pipeline's result for one version of a batch.
BATCH_OUTCOME_SCHEMA = build_schema(
    bucket=StringType(),
    batch_id=StringType(),
    version_id=LongType(),
    last_modified=TimestampType(),
    failed=BooleanType(),
    alerts=ArrayType(
        build_schema(
            endpoint=StringType(),
            total_requests=LongType(),
            rule=StringType(),
            value=DoubleType(),
            threshold=DoubleType(),
            message=StringType(),
        )
    ),
)

LOG_COLUMNS = LOG_SCHEMA.fieldNames()
STATS_COLUMNS = ENDPOINT_STATS_SCHEMA.fieldNames()
MESSAGE_KEY = ["msg_partition", "msg_offset"]
BATCH_KEY = ["bucket", "batch_id"]
