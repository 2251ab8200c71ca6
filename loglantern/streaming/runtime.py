"""Helpers for starting streaming queries and writing micro-batch output idempotently.

On restart, Spark replays the uncommitted micro-batch with the same input and the same batch ID, or
epoch. All writes here are keyed by epoch, so a replay overwrites the output of the first attempt
instead of duplicating it.
"""

import json
import threading
from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, from_json, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loglantern.functions.metrics import sum_columns
from loglantern.session import cached, default_settings
from loglantern.sources import tables
from loglantern.sources.hadoop import Storage
from loglantern.sources.zones import Zones

BatchHandler = Callable[[DataFrame, int], None]
MergeFunction = Callable[[DataFrame], DataFrame]

# Maximum number of state parts per date; exceeding it triggers compaction.
COMPACTION_THRESHOLD = 8

# RocksDB keeps open-window state off the executor heap; changelog checkpoints upload only changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Start queries one at a time, because each copies the session configuration on startup.
_QUERY_START_LOCK = threading.Lock()


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: BatchHandler,
    zones: Zones,
    job_name: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `batch_handler(df, epoch)` for each micro-batch.

    `every` sets a processing-time trigger such as "1 hour". Without it, the query processes all
    available data and stops.
    """
    with _QUERY_START_LOCK, default_settings(stream.sparkSession, _STATE_STORE_CONF):
        return _configure_writer(
            stream.writeStream.foreachBatch(batch_handler), zones, job_name, every
        ).start()


def start_parquet_append(
    stream: DataFrame, path: str, zones: Zones, job_name: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends a stream to a Parquet table with exactly-once semantics."""
    with _QUERY_START_LOCK, default_settings(stream.sparkSession, _STATE_STORE_CONF):
        return _configure_writer(
            stream.writeStream.format("parquet"), zones, job_name, every
        ).start(path)


def checkpoint_path(zones: Zones, job_name: str) -> str:
    """Return the checkpoint location of a streaming job."""
    return zones.state(f"{job_name}/checkpoint")


def with_heartbeats(stream: DataFrame, now: Column | None = None) -> DataFrame:
    """Add heartbeat rows containing only a `tick`: the wall-clock time, or `now` if given.

    A long-running query gets one heartbeat per micro-batch, so it never idles; an available-now
    query gets one in its first micro-batch. A replayed micro-batch keeps its original timestamp.
    """
    reader = stream.sparkSession.readStream.format("rate-micro-batch")
    rate_stream = reader.options(rowsPerBatch=1, numPartitions=1).load()
    heartbeats = rate_stream.select(
        (current_timestamp() if now is None else now).alias("tick")
    )
    return stream.unionByName(heartbeats, allowMissingColumns=True)


def repartition_small_batch(df: DataFrame) -> DataFrame:
    """Repartition a micro-batch with fewer partitions than cores to parallelize expensive work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    """Write a micro-batch to its own `epoch` partition of a table."""
    tables.write_report(df.hint("rebalance"), f"{path}/epoch={epoch}")


def make_sum_merge(keys: Sequence[str], metric_columns: Sequence[str]) -> MergeFunction:
    """Return a merge function that groups by `keys` and sums `metric_columns`."""
    return lambda df: df.groupBy(*keys).agg(*sum_columns(*metric_columns))


def accumulate_by_date(
    increments: DataFrame,
    merge: MergeFunction,
    path: str,
    epoch: int,
    date_column: str = "log_date",
    order: Sequence[str] = (),
) -> tuple[DataFrame, list]:
    """Save increments by date and return the current state of the affected dates, plus those dates.

    A late record updates its own date, however old, without reading any other date. Rows are tagged
    with their `epoch` and sorted by `order` within each file. Call this exactly once per epoch.

    Each date has at most `COMPACTION_THRESHOLD` parts, each in a numbered slot directory. At that
    limit, `merge` compacts the small, recent parts into one. An index tracks the active slots, and
    an epoch writes only to slots that the previous epoch's index does not reference. This makes
    replays idempotent and reuses superseded slots, so storage does not grow with the epoch count.
    """
    spark = increments.sparkSession
    index = JsonState(f"{path}/_index", {})
    batch_df = increments.withColumn("epoch", lit(epoch).cast("bigint"))
    # Maps each date partition to the [slot, row count] of its parts, oldest first.
    parts_by_date = index.before(spark, epoch)

    def read_parts(parts: dict[str, list]) -> DataFrame:
        slot_paths = [
            f"{path}/{partition}/slot={slot}"
            for partition in parts
            for slot, _ in parts[partition]
        ]
        if not slot_paths:
            return tables.create_empty_df(spark, batch_df.schema)
        df = (
            spark.read.schema(batch_df.schema)
            .option("basePath", path)
            .parquet(*slot_paths)
        )
        return df.select(*batch_df.columns)

    def assign_slots(df: DataFrame, slots: dict[str, int]) -> DataFrame:
        slot_map = from_json(lit(json.dumps(slots)), "map<string,int>")
        return df.select(
            *batch_df.columns,
            slot_map[tables.partition_name_column(date_column)].alias("slot"),
        )

    with cached(batch_df):
        counts_by_date = tables.count_per_date(batch_df, date_column, lit(True))
        new_slots = {}
        compacted_slots = {}
        superseded_parts = {}
        for date, row_count in counts_by_date.items():
            partition = tables.partition_name(date_column, date)
            active_parts = parts_by_date.setdefault(partition, [])
            used_slots = {slot for slot, _ in active_parts}
            free_slots = (slot for slot in count() if slot not in used_slots)
            if len(active_parts) >= COMPACTION_THRESHOLD:
                skip_count = _count_parts_to_skip([size for _, size in active_parts])
                superseded_parts[partition], compacted_slots[partition] = active_parts[
                    skip_count:
                ], next(free_slots)
                active_parts[skip_count:] = [
                    [
                        compacted_slots[partition],
                        sum(size for _, size in active_parts[skip_count:]),
                    ]
                ]
            new_slots[partition] = next(free_slots)
            active_parts.append([new_slots[partition], row_count])
        output_df = assign_slots(batch_df, new_slots)
        if superseded_parts:
            compacted_df = merge(read_parts(superseded_parts)).withColumn(
                "epoch", lit(epoch - 1)
            )
            output_df = output_df.union(assign_slots(compacted_df, compacted_slots))
        if new_slots:
            tables.overwrite_partitions(
                output_df, path, [date_column, "slot"], order=order
            )
    index.save(spark, epoch, parts_by_date)
    return read_parts(
        {partition: parts_by_date[partition] for partition in new_slots}
    ), list(counts_by_date)


class JsonState:
    """Small JSON state persisted between micro-batches in two alternating files."""

    def __init__(self, path: str, first: dict) -> None:
        self._path, self._first = path, first

    def before(self, spark: SparkSession, epoch: int) -> dict:
        """Return the previous epoch's state, or the initial state `first` for epoch 0."""
        if epoch == 0:
            return dict(self._first)
        return json.loads(
            Storage(spark).read_text(f"{_state_slot_path(self._path, epoch - 1)}.json")
        )

    def save(self, spark: SparkSession, epoch: int, state: dict) -> None:
        """Save this epoch's state."""
        Storage(spark).write_text(
            f"{_state_slot_path(self._path, epoch)}.json", json.dumps(state)
        )


class TableState:
    """DataFrame state persisted between micro-batches.

    Epochs alternate between two directories, so a replayed epoch finds the previous state intact
    and storage does not grow with the epoch count.
    """

    def __init__(self, path: str) -> None:
        self._path = path

    def before(self, epoch: int, template_df: DataFrame) -> DataFrame:
        """Read the previous epoch's state using the schema of `template_df`."""
        if epoch == 0:
            return tables.create_empty_df(template_df.sparkSession, template_df.schema)
        return tables.read_table(
            template_df.sparkSession,
            _state_slot_path(self._path, epoch - 1),
            template_df.schema,
        )

    def save(self, epoch: int, state: DataFrame) -> DataFrame:
        """Save this epoch's state and read it back from storage."""
        tables.write_report(state, _state_slot_path(self._path, epoch))
        return tables.read_table(
            state.sparkSession, _state_slot_path(self._path, epoch), state.schema
        )

    def add(self, epoch: int, df: DataFrame, merge: MergeFunction) -> DataFrame:
        """Merge `df` into the previous state, then save and return the result."""
        return self.save(epoch, merge(self.before(epoch, df).unionByName(df)))


def _state_slot_path(path: str, epoch: int) -> str:
    return f"{path}/{'odd' if epoch % 2 else 'even'}"


def _count_parts_to_skip(sizes: list[int]) -> int:
    """Count the oldest parts compaction skips: up to the last one larger than all newer combined."""
    skip_count = len(sizes) - 2
    while skip_count > 0 and sizes[skip_count - 1] <= sum(sizes[skip_count:]):
        skip_count -= 1
    return skip_count


def _configure_writer(
    writer: DataStreamWriter, zones: Zones, job_name: str, every: str | None
) -> DataStreamWriter:
    writer = writer.option("checkpointLocation", checkpoint_path(zones, job_name))
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
