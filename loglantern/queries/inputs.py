"""Readers for the tables in a data folder, and scratch zones for queries that run jobs."""

from pyspark.sql import DataFrame, SparkSession

from loglantern import schemas
from loglantern.operators.records import parse_timestamps
from loglantern.session import new_scratch_path
from loglantern.sources.tables import BYTES_PER_MICRO_BATCH, read_table, stream_table
from loglantern.sources.topic import stream_messages
from loglantern.sources.zones import Zones

SCHEMAS = {
    "api_logs": schemas.LOG_SCHEMA,
    "log_records": schemas.RECORD_SCHEMA,
    "log_messages": schemas.MESSAGE_SCHEMA,
    "raw_objects": schemas.OBJECT_SCHEMA,
    "snapshot_objects": schemas.OBJECT_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Return the path of table `name` in the data folder."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from the data folder with its declared schema."""
    return read_table(spark, table_path(folder, name), SCHEMAS[name])


def logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the typed log table, `api_logs`."""
    return table(spark, folder, "api_logs")


def read_parsed_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw `log_records` table and parse it into typed log rows."""
    return parse_timestamps(table(spark, folder, "log_records"))


def stream_raw_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Read `raw_objects` as a stream with a bounded micro-batch size."""
    path = table_path(folder, "raw_objects")
    return stream_table(spark, path, schemas.OBJECT_SCHEMA, BYTES_PER_MICRO_BATCH)


def topic(spark: SparkSession, folder: str) -> DataFrame:
    """Read `log_messages` as a stream."""
    return stream_messages(spark, table_path(folder, "log_messages"))


def scratch_zones(spark: SparkSession) -> Zones:
    """Return empty zones in the cluster's shared scratch directory."""
    return Zones(new_scratch_path(spark, "zones"))
