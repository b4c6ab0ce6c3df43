"""Paths on the cluster's file system (HDFS, an object store or a shared mount)."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

from duecourse.errors import StorageError


@dataclass(frozen=True)
class ClusterPath:
    """A path accessible to the driver and executors. Use for listings and small metadata files."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> ClusterPath:
        return ClusterPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a UTF-8 text file with the same guarantees as :meth:`create`."""
        self.create(text.encode("utf-8"))

    def create(self, content: bytes) -> None:
        """Create a file atomically, failing if the path already exists."""
        temp_path = ClusterPath(self.spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.rename(self)

    def rename(self, target: ClusterPath) -> None:
        """Rename this file, failing if ``target`` already exists."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise StorageError(
                f"Cannot create {target.uri}; is another job writing there?"
            )


class ScratchFolder(ClusterPath):
    """A randomly named temporary folder. This is the only kind of path the library deletes."""

    def __init__(self, parent: ClusterPath):
        super().__init__(parent.spark, (parent / f"scratch-{uuid.uuid4().hex}").uri)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder immediately instead of on application exit."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
