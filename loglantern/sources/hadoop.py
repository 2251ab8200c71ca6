"""List, resolve and move files via Hadoop, using the session's configuration and credentials.

A location is a URI or a path on the session's default file system. These calls run on the driver
and mainly handle metadata; the contents of data files are read and written by Spark tasks.
"""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import starmap
from typing import NamedTuple

from py4j.java_gateway import JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from loglantern.sources import mounted


class FileStatus(NamedTuple):
    """Metadata for a directory entry. `modified` is in epoch milliseconds."""

    name: str
    size: int
    modified: int


class Storage:
    """Thread-safe client for any Hadoop file system accessible to the session."""

    def __init__(self, spark: SparkSession) -> None:
        self._gateway = spark.sparkContext._gateway
        self._package = spark._jvm.org.apache.hadoop.fs
        self._path = self._package.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def qualified(self, location: str) -> str:
        """Return the fully qualified location, in the format Spark uses to report file paths."""
        fs, path = self._open(location)
        return fs.makeQualified(path).toString().rstrip("/")

    def local_path(self, location: str) -> str | None:
        """Return the OS path for a `file:` location, or None for any other file system."""
        fs, path = self._open(location)
        if fs.getUri().getScheme() != "file":
            return None
        return fs.makeQualified(path).toUri().getPath()

    def is_folder(self, location: str) -> bool:
        """Return whether the location is an existing directory."""
        fs, path = self._open(location)
        return fs.isDirectory(path)

    def is_absent(self, pattern: str) -> bool:
        """Return whether a location, or the base directory of a glob pattern, is missing."""
        base_path = re.sub(r"[^/]*[\\*?\[{].*", "", pattern, flags=re.DOTALL)
        fs, path = self._open(base_path.removesuffix("/") if base_path else ".")
        return not fs.exists(path)

    def folders(self, location: str) -> Iterator[str]:
        """Iterate over the names of a directory's immediate subdirectories."""
        return (
            name for name, status in self._entries(location) if status.isDirectory()
        )

    def files(self, location: str, prefix: str = "") -> Iterator[FileStatus]:
        """Iterate over a directory's files whose names start with `prefix`, including empty files.

        Results are unordered and fetched one page at a time. A missing directory yields nothing.
        """
        if (local_dir := self.local_path(location)) is not None:
            return starmap(
                FileStatus,
                (
                    mounted.iter_folder_files(local_dir, prefix)
                    if os.path.isdir(local_dir)
                    else ()
                ),
            )
        return (
            FileStatus(name, status.getLen(), status.getModificationTime())
            for name, status in self._entries(location)
            if name.startswith(prefix) and status.isFile()
        )

    def move(self, source: str, target: str) -> None:
        """Move a file to `target`, overwriting any existing file.

        Readers never see a partial file. The replacement is atomic on local disks and HDFS; on an
        object store the target may be missing briefly.
        """
        target_fs, target_path = self._open(target)
        source_fs, source_path = self._open(source)
        target_fs.mkdirs(target_path.getParent())
        is_local = target_fs.getUri().getScheme() in ("file", "viewfs")
        # If the target has a checksum file, replace that too; copying the source generates one.
        has_checksum = is_local and target_fs.exists(self._checksum(target_path))
        if has_checksum or self._volume(source_fs, source_path) != self._volume(
            target_fs, target_path
        ):
            temp_path = self._path(target_path.getParent(), f".{uuid.uuid4().hex}.tmp")
            self._package.FileUtil.copy(
                source_fs, source_path, target_fs, temp_path, False, self._settings
            )
            source_path = temp_path
        if is_local and not has_checksum:
            # Delete the source's local checksum file, since other programs would not update it.
            target_fs.delete(self._checksum(source_path), False)
        if not self._renamed(target_fs, source_path, target_path):
            rename_enum = getattr(self._package, "Options$Rename")
            options = self._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            file_context = self._package.FileContext.getFileContext(
                target_fs.getUri(), self._settings
            )
            file_context.rename(source_path, target_path, options)

    def set_modified(self, location: str, epoch_millis: int) -> None:
        """Set a file's modification time. This is a no-op on object stores."""
        fs, path = self._open(location)
        fs.setTimes(path, epoch_millis, -1)

    def read_text(self, location: str) -> str:
        """Read a small file as text."""
        fs, path = self._open(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, location: str, text: str) -> None:
        """Create or overwrite a small text file."""
        fs, path = self._open(location)
        stream = fs.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    @contextmanager
    def staging(self, root: str) -> Iterator[str]:
        """Yield a staging directory under `root`, hidden from Spark readers and deleted on exit."""
        staging_dir = f"{root.rstrip('/')}/_staging-{uuid.uuid4().hex}"
        fs, path = self._open(staging_dir)
        fs.mkdirs(path)
        try:
            yield staging_dir
        finally:
            fs.delete(path, True)

    def _open(self, location: str) -> tuple[JavaObject, JavaObject]:
        # The trailing slash makes a bucket root, such as `s3a://logs`, an absolute path.
        path = self._path(f"{location}/")
        return path.getFileSystem(self._settings), path

    def _entries(self, location: str) -> Iterator[tuple[str, JavaObject]]:
        fs, path = self._open(location)
        if fs.isDirectory(path):
            statuses = fs.listStatusIterator(path)
            while statuses.hasNext():
                status = statuses.next()
                yield status.getPath().getName(), status

    def _checksum(self, path: JavaObject) -> JavaObject:
        return self._path(path.getParent(), f".{path.getName()}.crc")

    def _volume(self, fs: JavaObject, path: JavaObject) -> str:
        """Return the file system URI or mount point within which `path` can be renamed."""
        uri = fs.getUri().toString()
        return (
            fs.getEnclosingRoot(path).toString() if uri.startswith("viewfs:") else uri
        )

    def _renamed(
        self, fs: JavaObject, source_path: JavaObject, target_path: JavaObject
    ) -> bool:
        """Try a plain rename and return whether it succeeded; it usually fails if the target exists."""
        try:
            return fs.rename(source_path, target_path)
        except Py4JJavaError as error:
            already_exists_class = "org.apache.hadoop.fs.FileAlreadyExistsException"
            if not is_instance_of(
                self._gateway, error.java_exception, already_exists_class
            ):
                raise
            return False
