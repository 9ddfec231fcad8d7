"""Small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed with the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_class(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._root).toUri().toASCIIString()

    def names(self) -> list[str]:
        """List the names of the files and subdirectories, non-recursively."""
        if not self._fs.exists(self._root):
            return []
        return [entry.getPath().getName() for entry in self._fs.listStatus(self._root)]

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a file atomically, or raise FileExistsError if it already exists."""
        temp_path = self._child(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(
                f"{self._child(name).toString()} was written by another job"
            )

    def remove(self, name: str) -> None:
        self._fs.delete(self._child(name), True)

    def _child(self, name: str):
        return self._path_class(self._root, name)
