"""Executor-side I/O for many small files on a file system mounted on every node.

A `file:` location needs no configuration or credentials, so tasks can open its files directly.
This avoids a driver call per file, as well as the subprocess that Hadoop's local file system
spawns for each file and directory it creates.
"""

import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from loglantern.session import register_pickle_by_value

register_pickle_by_value(__name__)

Batches = Iterator[pa.RecordBatch]

_FILE_SCHEME_PATTERN = r"\Afile:(?://)?(?=/[^/])"
_MAX_BATCH_ROWS = 10_000
_MAX_BATCH_BYTES = 2**23
_CONTENT_ARROW_SCHEMA = pa.schema({"path": pa.string(), "content": pa.binary()})
_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "bucket": pa.string(),
        "location": pa.string(),
        "name": pa.string(),
        "size": pa.int64(),
        "modified": pa.int64(),
    }
)
_STAGED_FILE_ARROW_SCHEMA = pa.schema(
    {"draft": pa.string(), "path": pa.string(), "modified": pa.int64()}
)


def is_mounted() -> Column:
    """Return whether `path` is a `file:` location."""
    return col("path").rlike(_FILE_SCHEME_PATTERN)


def to_local_path(location: str) -> str | None:
    """Convert a `file:` location to a local path. Return None for any other location."""
    return (
        re.sub(_FILE_SCHEME_PATTERN, "", location)
        if re.match(_FILE_SCHEME_PATTERN, location)
        else None
    )


def list_folders(buckets: DataFrame, folder: str, prefix: str) -> DataFrame:
    """List `bucket`, `location`, `name`, `size` and `modified` for files in each bucket's `folder`.

    Fails if one of the folders is not visible to the executor that lists it.
    """

    def list_partition(batches: Batches) -> Batches:
        rows = (
            (bucket, location, *file)
            for batch in batches
            for bucket, location in zip(*batch.to_pydict().values())
            for file in iter_folder_files(f"{to_local_path(location)}/{folder}", prefix)
        )
        return to_arrow_batches(rows, _LISTING_ARROW_SCHEMA, lambda row: len(row[1]))

    schema = "bucket string, location string, name string, size bigint, modified bigint"
    return buckets.select("bucket", "location").mapInArrow(list_partition, schema)


def iter_folder_files(folder: str, prefix: str) -> Iterator[tuple[str, int, int]]:
    """Yield each file's name, size and mtime in ms, skipping checksum files as Hadoop does."""
    with os.scandir(folder) as entries:
        for entry in entries:
            is_checksum = entry.name.startswith(".") and entry.name.endswith(".crc")
            if entry.name.startswith(prefix) and not is_checksum and entry.is_file():
                with suppress(FileNotFoundError):
                    status = entry.stat()
                    yield entry.name, status.st_size, status.st_mtime_ns // 10**6


def write_files(
    chunks: DataFrame, staging: str, root: str, local_root: str
) -> DataFrame:
    """Stream the `data` of each `path` to a file under `staging`, then rename it into place.

    A file's chunks must be consecutive within one task, with the final chunk flagged as `last`. The
    file's modification time is set to `modified` (in milliseconds) unless that is null.
    `local_root` is the local path of `root`.

    Returns the staged path (`draft`), `path` and `modified` of files that only Hadoop can commit.
    """
    write = partial(
        _write_partition, staging=staging, root=root.rstrip("/"), local_root=local_root
    )
    uncommitted_schema = "draft string, path string, modified bigint"
    return chunks.select("path", "modified", "data", "last").mapInArrow(
        write, uncommitted_schema
    )


def with_contents(files: DataFrame) -> DataFrame:
    """Add the binary `content` of each `path`, matching Spark's `binaryFile` reader."""

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            offset = 0
            for contents in to_arrow_batches(
                read_files([batch]), _CONTENT_ARROW_SCHEMA, lambda row: len(row[1])
            ):
                yield batch.slice(offset, len(contents)).append_column(
                    "content", contents["content"]
                )
                offset += len(contents)

    return files.mapInArrow(
        read_partition, files.withColumn("content", lit(b"")).schema
    )


def read_files(batches: Batches) -> Iterator[tuple[str, bytes]]:
    """Yield each `path` with its content. Runs inside a task."""
    for batch in batches:
        for path in batch["path"].to_pylist():
            with open(
                re.sub(_FILE_SCHEME_PATTERN, "", path), "rb", buffering=0
            ) as file:
                yield path, file.read()


def to_arrow_batches(
    rows: Iterable[tuple], schema: pa.Schema, row_size: Callable[[tuple], int]
) -> Batches:
    """Group rows into Arrow batches bounded by row count and total `row_size`."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += row_size(row)
        if len(buffer) >= _MAX_BATCH_ROWS or buffered_bytes >= _MAX_BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def _write_partition(
    batches: Batches, staging: str, root: str, local_root: str
) -> Batches:
    # Each task attempt gets its own directory. This fails on a node that does not share `staging`.
    os.mkdir(attempt_dir := f"{staging}/{uuid.uuid4().hex}")
    rows = chain.from_iterable(map(_concat_file_chunks, batches))
    for file_index, ((path, modified), chunks) in enumerate(
        groupby(rows, itemgetter(0, 1))
    ):
        with open(staged_path := f"{attempt_dir}/{file_index}", "wb") as file:
            for _, _, is_last, data in chunks:
                file.write(data)
        if not is_last:
            # A failed or killed task simply ends the worker's input, leaving the file truncated.
            raise EOFError(f"the pieces of {path} broke off")
        if modified is not None:
            os.utime(staged_path, ns=(modified * 10**6,) * 2)
        target_path = _resolve_local_path(path, root, local_root)
        if target_path is None or not _try_commit_file(staged_path, target_path):
            yield pa.record_batch(
                [[f"file:{staged_path}"], [path], [modified]],
                schema=_STAGED_FILE_ARROW_SCHEMA,
            )


def _concat_file_chunks(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Return `path`, `modified`, `last` and the concatenated `data` of each file in a batch."""
    run_ends = pc.run_end_encode(batch["path"]).run_ends
    data = batch["data"]
    chunks_per_file = pa.ListArray.from_arrays([0, *run_ends.to_pylist()], data)
    concatenated = pc.binary_join(chunks_per_file, pa.scalar(b"", data.type))
    files = batch.select(["path", "modified", "last"]).take(pc.subtract(run_ends, 1))
    return zip(*files.to_pydict().values(), (value.as_py() for value in concatenated))


def _resolve_local_path(path: str, root: str, local_root: str) -> str | None:
    if path.startswith(f"{root}/"):
        return local_root + path.removeprefix(root)
    return to_local_path(path)


def _try_commit_file(staged_path: str, target_path: str) -> bool:
    """Move a staged file into place. Return False on failure or if a checksum would go stale."""
    folder, name = os.path.split(target_path)
    if os.access(f"{folder}/.{name}.crc", os.F_OK):
        return False
    if not os.path.isdir(folder):
        os.makedirs(folder, exist_ok=True)
    # Linux serializes cross-directory renames per file system, but creates hard links concurrently.
    with suppress(OSError):
        os.link(staged_path, target_path)
        os.unlink(staged_path)
        return True
    try:
        os.replace(staged_path, target_path)
    except OSError:
        return False
    return True
