"""Recover the late requests that an event-time monitor dropped after their window had closed.

Spark only reports how many rows it drops. However, a monitor's checkpoint records each micro-batch's
input files and watermark, so exactly those requests can be reread. The timestamp filter is pushed
down to the scan, so only the Parquet footer is read for files with no late requests.
"""

import json
import logging
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros

from loglantern.functions.times import MICROS_PER_HOUR, MICROS_PER_MINUTE
from loglantern.schemas import LOG_SCHEMA
from loglantern.sources import files, tables
from loglantern.sources.hadoop import Storage
from loglantern.sources.zones import Zones
from loglantern.streaming import windows
from loglantern.streaming.runtime import checkpoint_path, write_epoch

LATE_REQUESTS = "late_requests"
# Window duration in microseconds for each monitor that drops late requests.
MONITOR_PERIODS = {
    windows.HOURLY_STATS: MICROS_PER_HOUR,
    windows.HOURLY_ALERTS: MICROS_PER_HOUR,
    windows.ALERT_TRANSITIONS: MICROS_PER_HOUR,
    windows.EARLY_WARNINGS: windows.PANE_MINUTES * MICROS_PER_MINUTE,
}

_LAST_EXAMINED_MARKER = "late_requests_examined"

_log = logging.getLogger(__name__)


class _StreamPosition(NamedTuple):
    """A micro-batch's watermark in microseconds and its file source log offset (`delivery`)."""

    watermark: int
    delivery: int


def save_late_requests(spark: SparkSession, zones: Zones, monitor: str) -> int:
    """Quarantine the rows that a log file monitor dropped, and return the number saved.

    Processes the micro-batches committed since the last call and is safe to rerun after a failure.
    Spark retains only `spark.sql.streaming.minBatchesToRetain` micro-batches; older ones are
    skipped with a warning.
    """
    storage = Storage(spark)
    checkpoint = checkpoint_path(zones, monitor)
    planned, committed = (
        _list_epochs(storage, f"{checkpoint}/{log_dir}")
        for log_dir in ("offsets", "commits")
    )
    last_examined, saved_count = _last_examined_epoch(storage, zones.state(monitor)), 0
    for epoch in sorted(
        epoch for epoch in committed if epoch > last_examined and epoch - 1 in planned
    ):
        if epoch > last_examined + 1:
            _log.warning(
                "micro-batches %d to %d are too old to examine",
                last_examined + 1,
                epoch - 1,
            )
        previous, current = (
            _read_stream_position(storage, checkpoint, epoch_id)
            for epoch_id in (epoch - 1, epoch)
        )
        # A micro-batch drops requests in windows closed by the previous micro-batch's watermark.
        late_cutoff = previous.watermark - previous.watermark % MONITOR_PERIODS[monitor]
        batch_df = _read_source_batches(
            spark, checkpoint, range(previous.delivery + 1, current.delivery + 1)
        )
        late_df = batch_df.filter(col("timestamp") < timestamp_micros(lit(late_cutoff)))
        if count := late_df.count():
            write_epoch(late_df, _late_requests_path(zones, monitor), epoch)
            _log.warning(
                "%d late requests are saved in %s",
                count,
                _late_requests_path(zones, monitor),
            )
        storage.write_text(
            f"{zones.state(monitor)}/{_LAST_EXAMINED_MARKER}", str(epoch)
        )
        last_examined, saved_count = epoch, saved_count + count
    return saved_count


def read_late_requests(spark: SparkSession, zones: Zones, monitor: str) -> DataFrame:
    """Read the late log rows saved so far, which are missing from the monitor's results."""
    return tables.read_if_exists(spark, _late_requests_path(zones, monitor), LOG_SCHEMA)


def _late_requests_path(zones: Zones, monitor: str) -> str:
    return zones.quarantine(f"{LATE_REQUESTS}/{monitor}")


def _list_epochs(storage: Storage, log_dir: str) -> set[int]:
    return {int(file.name) for file in storage.files(log_dir) if file.name.isdigit()}


def _last_examined_epoch(storage: Storage, state_dir: str) -> int:
    """Return the epoch in the marker file, or 0 if the file is missing or empty.

    Epoch 0 never drops rows. A marker left empty by a failure only causes reprocessing.
    """
    has_marker = any(
        file.size for file in storage.files(state_dir, _LAST_EXAMINED_MARKER)
    )
    return (
        int(storage.read_text(f"{state_dir}/{_LAST_EXAMINED_MARKER}"))
        if has_marker
        else 0
    )


def _read_stream_position(
    storage: Storage, checkpoint: str, epoch: int
) -> _StreamPosition:
    version, metadata, offset = storage.read_text(
        f"{checkpoint}/offsets/{epoch}"
    ).split("\n")[:3]
    if version != "v1":
        raise ValueError(f"{checkpoint} has the unknown format {version!r}")
    log_offset = -1 if offset == "-" else json.loads(offset)["logOffset"]
    return _StreamPosition(json.loads(metadata)["batchWatermarkMs"] * 1000, log_offset)


def _read_source_batches(
    spark: SparkSession, checkpoint: str, log_offsets: range
) -> DataFrame:
    """Read the input rows for a range of file source log offsets.

    Collecting the file paths is safe because the stream has already held them on the driver.
    """
    if not log_offsets:
        return tables.create_empty_df(spark, LOG_SCHEMA)
    log_names = ",".join(f"{offset},{offset}.compact" for offset in log_offsets)
    entries = spark.read.json(
        f"{checkpoint}/sources/0/{{{log_names}}}", "path string, batchId bigint"
    )
    input_files = entries.filter(
        col("batchId").between(log_offsets[0], log_offsets[-1])
    ).collect()
    return files.scan_files(
        spark,
        [Row(path=unquote(file.path)) for file in input_files],
        "parquet",
        LOG_SCHEMA,
    )
