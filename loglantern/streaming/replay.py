"""Replay a stored, possibly unsorted table as a stream in timestamp order."""

import re
from collections.abc import Callable
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from loglantern.functions.metrics import all_not_null
from loglantern.session import new_scratch_path
from loglantern.sources.hadoop import FileStatus, Storage
from loglantern.sources.zones import Zones
from loglantern.streaming.windows import await_monitor

ROWS_PER_MICRO_BATCH = 200_000_000

_ROWS_PER_FILE = 10_000_000
_BYTES_PER_STATE_STORE = 2**21
# Spark part file names contain the task's partition ID and a per-task file counter.
_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*-c(\d+)\.")


def replay(
    df: DataFrame,
    start: Callable[[DataFrame, Zones], StreamingQuery],
    zones: Zones,
    batch_rows: int = ROWS_PER_MICRO_BATCH,
    by: str = "timestamp",
) -> None:
    """Run a streaming job over rows with a non-null `by` timestamp, sorted so that none is late.

    The table is scanned twice regardless of size: once to sample range partition boundaries and
    once to write sorted files. A single stream reads those files in order, at most `batch_rows`
    rows per micro-batch, so windows close as it progresses and state stays bounded. Pass only the
    columns that the job needs.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(df.sparkSession, "replay")
    rows_per_file = min(batch_rows, _ROWS_PER_FILE)
    # Break ties by input partition ID to avoid skew when many rows share a timestamp.
    timestamped_df = df.filter(all_not_null(by)).withColumn(
        "_task", spark_partition_id()
    )
    sorted_df = (
        timestamped_df.repartitionByRange(by, "_task")
        .sortWithinPartitions(by)
        .drop("_task")
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        f"{scratch_dir}/sorted"
    )
    input_bytes = _enqueue_files_in_order(
        Storage(spark), f"{scratch_dir}/sorted", f"{scratch_dir}/queue"
    )
    reader = _create_sized_session(spark, input_bytes).readStream.schema(df.schema)
    stream = reader.option("maxFilesPerTrigger", batch_rows // rows_per_file).parquet(
        f"{scratch_dir}/queue"
    )
    if await_monitor(start(stream, zones)):
        raise RuntimeError(
            f"rows were dropped as late; {scratch_dir} does not keep the order of files"
        )


def _enqueue_files_in_order(storage: Storage, staging_dir: str, queue_dir: str) -> int:
    """Move files to `queue_dir` with increasing modification times and return their total bytes.

    The file stream source reads the oldest files first. Object stores ignore an explicitly set
    modification time, but assign a new one when a file is moved.
    """

    def sort_key(file: FileStatus) -> list[int]:
        return [int(number) for number in _PART_FILE_PATTERN.match(file.name).groups()]

    files = sorted(storage.files(staging_dir, "part-"), key=sort_key)
    for index, file in enumerate(files):
        target_path = f"{queue_dir}/{index:09}.parquet"
        storage.move(f"{staging_dir}/{file.name}", target_path)
        storage.set_modified(target_path, files[0].modified + 1000 * index)
    return sum(file.size for file in files)


def _create_sized_session(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Clone the session, capping shuffle partitions (one state store each) to fit the input size."""
    session = spark.newSession()
    partitions_key = "spark.sql.shuffle.partitions"
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Static configs cannot be set, but are application-wide and so already shared.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    target_partitions = max(
        spark.sparkContext.defaultParallelism, input_bytes // _BYTES_PER_STATE_STORE
    )
    session.conf.set(
        partitions_key, min(target_partitions, int(spark.conf.get(partitions_key)))
    )
    return session
