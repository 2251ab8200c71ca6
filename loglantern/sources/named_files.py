"""Writing files that must bear a given name, such as `processed/results_<batch id>.json`.

Spark's writers choose their own file names. So the tasks write each file into a folder of its own
in a hidden staging area, Spark commits that as it does any output, and the files are then renamed
to their `path`. A lost executor or a stop thus leaves no partial file, and a rerun replaces only
the files that it writes. The staging area lies under `root`, which should share a file system with
the paths; a file for any other is copied there by the driver.

Under a `file:` root, the tasks write the drafts and rename them themselves; see `mounted`.
"""

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lag,
    lead,
    length,
    lit,
    sha2,
    substring,
    unix_millis,
    when,
)

from loglantern.functions.strict_json import to_json
from loglantern.operators.scaling import repartition_if_few_files
from loglantern.session import cached, materialize, run_concurrently, new_scratch_path
from loglantern.sources import mounted
from loglantern.sources.files import paginate
from loglantern.sources.hadoop import Storage

_MAX_CONCURRENT_RENAMES = 16
# Up to this many files, Spark's writer finishes before Python workers would have started.
_MAX_DRIVER_WRITTEN_FILES = 16


def write_arrays(rows: DataFrame, root: str) -> None:
    """Write the `element` structs of each `path` as a sorted JSON array, one element per line.

    A null element only ensures that its file exists, as `[]` if it has no other elements. Elements
    are sorted on disk and streamed to the file, so an array is never held in memory as one value.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    window = Window.partitionBy("file").orderBy("element")
    has_element = col("element").isNotNull()
    line = concat(
        when(col("follows"), " ").otherwise("["),
        coalesce(to_json(col("element")), lit("")),
        when(col("precedes"), ",").otherwise("]"),
    )
    neighbour_flags = {
        "follows": lag(has_element, default=False).over(window),
        "precedes": lead(lit(True), default=False).over(window),
    }
    storage = Storage(rows.sparkSession)
    with cached(rows.select("path", "element")) as elements, storage.staging(
        root
    ) as staging:
        paths = elements.select("path").distinct()
        use_executors = (
            storage.local_path(root)
            and paths.limit(_MAX_DRIVER_WRITTEN_FILES + 1).count()
            > _MAX_DRIVER_WRITTEN_FILES
        )
        lines = (
            elements.select(
                col("path").alias("file") if use_executors else _file_id(), "element"
            )
            .repartition(num_partitions, "file")
            .withColumns(neighbour_flags)
            .filter(has_element | ~col("precedes"))
            .sortWithinPartitions("file", "element")
        )
        if use_executors:
            data = concat(line, lit("\n")).cast("binary").alias("data")
            is_last = (~col("precedes")).alias("last")
            chunks = lines.select(
                col("file").alias("path"), _null_modified_time(), data, is_last
            )
            _write_on_executors(chunks, storage, staging, root)
        else:
            lines.select("file", line).write.partitionBy("file").text(
                f"{staging}/0A", "none"
            )
            _commit_staged_files(
                paths.select("*", _null_modified_time(), lit("0A").alias("ending")),
                storage,
                staging,
            )


def write_bodies(objects: DataFrame, root: str, modified: Column | None = None) -> None:
    """Write each `body` byte for byte to its `path`. Paths must be unique.

    If given, `modified` sets the modification time of the files, except on object stores.
    """
    modified_ms = (
        _null_modified_time()
        if modified is None
        else unix_millis(modified).alias("modified")
    )
    data = coalesce(col("body").cast("binary"), lit(b"")).alias("data")
    bodies = repartition_if_few_files(objects, "path").select("path", modified_ms, data)
    storage = Storage(objects.sparkSession)
    with storage.staging(root) as staging:
        if storage.local_path(root):
            _write_on_executors(
                bodies.withColumn("last", lit(True)), storage, staging, root
            )
        else:
            _write_as_text(bodies, storage, staging)


def _write_on_executors(
    chunks: DataFrame, storage: Storage, staging: str, root: str
) -> None:
    uncommitted = mounted.write_files(
        chunks, storage.local_path(staging), root, storage.local_path(root)
    )
    _move_staged_files(
        materialize(uncommitted.hint("rebalance"), "drafts"),
        storage,
        attrgetter("draft"),
    )


def _write_as_text(bodies: DataFrame, storage: Storage, staging: str) -> None:
    """Write the `data` of each `path` using Spark's text writer.

    The writer appends a line separator to every row. To preserve the exact bytes, bodies are
    partitioned by their last byte, which is stripped and then used as that partition's separator.
    """
    spark, data = bodies.sparkSession, col("data")
    rows = bodies.select(
        "path",
        "modified",
        substring(data, 1, length(data) - 1).cast("string").alias("start"),
        F.hex(substring(data, -1, 1)).alias("ending"),
    )
    scratch_path = new_scratch_path(spark, "bodies")
    rows.write.partitionBy("ending").parquet(scratch_path)
    partitioned = spark.read.schema(rows.schema).parquet(scratch_path)

    def stage_partition(last_byte: str) -> None:
        prefixes = partitioned.filter(col("ending") == last_byte).select(
            _file_id(), "start"
        )
        writer = prefixes.write.partitionBy("file").option("encoding", "ISO-8859-1")
        writer.text(f"{staging}/{last_byte}", "none", lineSep=chr(int(last_byte, 16)))

    # There are at most 256 distinct last bytes. An empty body's `ending` is read back as null.
    last_bytes = [
        last_byte
        for (last_byte,) in partitioned.select("ending").distinct().collect()
        if last_byte
    ]
    run_concurrently(
        spark, *[partial(stage_partition, last_byte) for last_byte in last_bytes]
    )
    _commit_staged_files(partitioned.drop("start").hint("rebalance"), storage, staging)


def _null_modified_time() -> Column:
    return lit(None).cast("bigint").alias("modified")


def _file_id() -> Column:
    return sha2("path", 256).alias("file")


def _commit_staged_files(files: DataFrame, storage: Storage, staging: str) -> None:
    """Move each staged file to its `path`. Rows without an `ending` produce empty files."""

    def resolve_staged_path(file: Row) -> str:
        folder = f"{staging}/{file.ending}/file={hashlib.sha256(file.path.encode()).hexdigest()}"
        if not file.ending:
            storage.write_text(f"{folder}/part-empty", "")
        (part_file,) = storage.files(folder, "part-")
        return f"{folder}/{part_file.name}"

    _move_staged_files(files, storage, resolve_staged_path)


def _move_staged_files(
    files: DataFrame, storage: Storage, resolve_staged_path: Callable[[Row], str]
) -> None:
    def move(file: Row) -> None:
        storage.move(resolve_staged_path(file), file.path)
        if file.modified is not None:
            storage.set_modified(file.path, file.modified)

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        for page in paginate(files.toLocalIterator()):
            list(pool.map(move, page))
