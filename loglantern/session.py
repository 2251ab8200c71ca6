"""SparkSession setup, shared scratch storage and helpers for multi-output jobs."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Maximum number of rows that `materialize_small` keeps on the driver.
PINNED_ROWS = 20_000

_MAX_CONCURRENT_JOBS = 8


def build_session(
    name: str = "loglantern", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs. `spark-submit` sets master and resources."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Streams rerun the same plans in every micro-batch; these two settings reduce the overhead.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return (
        SparkSession.builder.appName(name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        base_dir = _local_scratch_dir()
    return f"{base_dir.rstrip('/')}/loglantern/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to shared scratch storage as Parquet and read the result back.

    This survives executor loss, truncates lineage, and gives the planner real size statistics
    for choosing between a broadcast join and a shuffle join.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_small(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a narrow DataFrame on the driver, or via `materialize` above `PINNED_ROWS`."""
    arrow_table = rows.limit(PINNED_ROWS + 1).toArrow()
    if len(arrow_table) > PINNED_ROWS:
        return materialize(rows, label)
    return rows.sparkSession.createDataFrame(arrow_table, rows.schema)


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from driver-side rows, using Arrow to avoid Python workers."""
    row_dicts = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply Spark settings within a `with` block, without overriding any that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within a `with` block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently; return their results or raise the first error.

    Populate any shared cache first, or each action may recompute it on different executors.
    """
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module: str) -> None:
    """Serialize a module's functions by value so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module])


@cache
def _local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="loglantern-")
