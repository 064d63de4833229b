"""Directory listings and small marker files on any Hadoop-compatible file system."""

import uuid
from copy import copy

from pyspark.sql import SparkSession


class Location:
    """A path on HDFS, an object store or local disk, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return self._nearby(f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path is a file rather than a directory."""
        return self._file_system.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return [entries[index].getPath().getName() for index in range(len(entries))]

    def size(self) -> int:
        """Return the directory's total size in bytes, or zero if it does not exist."""
        if not self.exists():
            return 0
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def create(self, text: str = "") -> None:
        """Atomically create a small file, failing if it already exists."""
        staging_file = (
            self._nearby(f"{self.path}.{uuid.uuid4().hex}.draft") if text else self
        )
        stream = self._file_system.create(staging_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if text and (self.exists() or not staging_file._move_to(self)):
            raise FileExistsError(self.path)

    def read(self) -> str:
        """Read a small file as text."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove(self) -> None:
        """Recursively delete a directory. Use only on scratch directories this process created."""
        self._file_system.delete(self._hadoop_path, True)

    @property
    def _hadoop_path(self):
        return self._path_class(self.path)

    def _nearby(self, path: str) -> "Location":
        """Return a Location for another path on the same file system, without a JVM call."""
        location = copy(self)
        location.path = path.rstrip("/")
        return location

    def _move_to(self, target: "Location") -> bool:
        return self._file_system.rename(self._hadoop_path, target._hadoop_path)
