"""Read and write the log topic, backed by Kafka or a Parquet directory that emulates it.

A location is either `kafka://host:port[,host:port]/topic` or a path. Kafka requires Spark's
`spark-sql-kafka` package on the classpath.
"""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from loglantern.schemas import MESSAGE_SCHEMA
from loglantern.sources.tables import BYTES_PER_MICRO_BATCH, stream_table

DEFAULT_TOPIC = "api-logs"

_KAFKA_SCHEME = "kafka://"
_MESSAGES_PER_MICRO_BATCH = 200_000_000
# `monotonically_increasing_id` stores the row number within a task in its lower 33 bits.
_IDS_PER_TASK = 2**33


def parse_kafka_address(location: str) -> tuple[str, str] | None:
    """Return the bootstrap servers and topic of a Kafka location, or None for a path."""
    if not location.startswith(_KAFKA_SCHEME):
        return None
    servers, _, topic = location.removeprefix(_KAFKA_SCHEME).partition("/")
    return servers, topic or DEFAULT_TOPIC


def stream_messages(spark: SparkSession, location: str) -> DataFrame:
    """Stream the topic from the beginning as `MESSAGE_SCHEMA` rows, in bounded micro-batches."""
    address = parse_kafka_address(location)
    if address is None:
        return stream_table(spark, location, MESSAGE_SCHEMA, BYTES_PER_MICRO_BATCH)
    servers, topic = address
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(_MESSAGES_PER_MICRO_BATCH),
        # Allow multiple tasks to read a single hot topic partition.
        "minPartitions": str(spark.sparkContext.defaultParallelism),
    }
    return from_kafka_rows(spark.readStream.format("kafka").options(**options).load())


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Rename and cast the columns of Spark's Kafka source to match `MESSAGE_SCHEMA`."""
    return kafka_df.select(
        col("partition").cast("bigint").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("received_at"),
        col("value").alias("payload"),
    )


def send_messages(payloads: DataFrame, location: str) -> None:
    """Send each `payload` as a message with no key, blocking until all are delivered.

    For a Parquet directory, each task of each call writes its own topic partition with consecutive
    offsets, so (partition, offset) pairs never collide and there are no gaps to suggest data loss.
    """
    address = parse_kafka_address(location)
    if address is None:
        first_partition = lit(secrets.randbits(62)).cast("bigint")
        messages = payloads.select(
            (first_partition + spark_partition_id()).alias("msg_partition"),
            (monotonically_increasing_id() % _IDS_PER_TASK).alias("msg_offset"),
            current_timestamp().alias("received_at"),
            "payload",
        )
        messages.write.mode("append").parquet(location)
        return
    servers, topic = address
    options = {"kafka.bootstrap.servers": servers, "kafka.acks": "all", "topic": topic}
    payloads.select(col("payload").alias("value")).write.format("kafka").options(
        **options
    ).save()
