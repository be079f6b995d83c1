"""Folders on the cluster's file system, written to a hidden path and published by atomic rename.

Output is never overwritten or deleted in place, so readers still see the last complete result
if a job fails midway. Like streaming checkpoints, this needs a file system with atomic renames.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, closing, contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

VERSION_PATTERN = "v" + "[0-9]" * 6
MAX_FOOTER_BYTES = 16 << 10


class Folder:
    """A path on any Hadoop-compatible file system that Spark can access."""

    def __init__(
        self, spark: SparkSession, path: str, parent: Folder | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._parent = parent

    def __truediv__(self, child: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{child}", self)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        if self._parent:
            return self._parent._file_system
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _statuses(self, pattern: str):
        """Return the ``FileStatus`` entries that match a glob pattern; Hadoop sorts them by path."""
        return self._file_system.globStatus((self / pattern)._hadoop_path) or []

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._statuses(pattern))

    def glob(self, pattern: str) -> list[Folder]:
        """List the entries that match a glob pattern, in path order."""
        return [
            Folder(self.spark, status.getPath().toString(), self)
            for status in self._statuses(pattern)
        ]

    def last(self, pattern: str) -> Folder | None:
        """Return the last child in name order that matches a glob pattern."""
        statuses = self._statuses(pattern)
        return self / statuses[-1].getPath().getName() if statuses else None

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def has_parquet_rows(self) -> bool:
        """Return whether this folder's Parquet output has any rows, without running a Spark job.

        An empty write produces no partition folders and at most one footer-only file.
        """
        entries = self._statuses("{part-*,*=*}")
        if (
            len(entries) != 1
            or entries[0].isDirectory()
            or entries[0].getLen() > MAX_FOOTER_BYTES
        ):
            return len(entries) > 0
        input_file_cls = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        )
        reader_cls = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        with closing(
            reader_cls.open(
                input_file_cls.fromStatus(entries[0], self._file_system.getConf())
            )
        ) as reader:
            return reader.getRecordCount() > 0

    def write_json(self, name: str, document: dict) -> None:
        """Write a small JSON metadata file, which must not already exist."""
        stream = self._file_system.create((self / name)._hadoop_path, False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()

    def read_json(self, name: str) -> dict:
        stream = self._file_system.open((self / name)._hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def temporary_child(self, prefix: str, scope: ExitStack | None = None) -> Folder:
        """Create a uniquely named subfolder that is deleted when ``scope`` closes or the application exits."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        file_system = child._file_system
        path = child._hadoop_path
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        if scope:
            scope.callback(file_system.cancelDeleteOnExit, path)
            scope.callback(file_system.delete, path, True)
        return child

    @contextmanager
    def publishing(self, name: str) -> Iterator[Folder]:
        """Yield a hidden folder to write to, and rename it to ``name`` only if the block succeeds."""
        pending = self / f"_pending-{uuid.uuid4().hex}"
        target = self / name
        try:
            yield pending
            if target.exists() or not self._file_system.rename(
                pending._hadoop_path, target._hadoop_path
            ):
                raise OSError(
                    f"could not publish {target.path}; is another job writing to it?"
                )
        except Exception:
            self._file_system.delete(pending._hadoop_path, True)
            raise

    def has_version(self) -> bool:
        return self.count(VERSION_PATTERN) > 0

    def current_version(self) -> Folder:
        """Return the latest published version of this folder's contents."""
        version = self.last(VERSION_PATTERN)
        if not version:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return version

    def old_versions(self) -> list[Folder]:
        """List the superseded versions, for a retention job to remove."""
        return self.glob(VERSION_PATTERN)[:-1]

    def new_version(self) -> AbstractContextManager[Folder]:
        """Yield a folder to write to, and publish it as the next version on success."""
        version_number = (
            int(self.current_version().name[1:]) if self.has_version() else 0
        )
        return self.publishing(f"v{version_number + 1:06d}")
