"""Read and write small text files through Spark's Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class TextFileStore:
    """A directory of write-once text files."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._root = path
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, pattern: str) -> Iterator[str]:
        """Return file names matching a glob in descending order; empty if the directory is missing."""
        sorted_statuses = self._fs.globStatus(self._path(self._root, pattern)) or []
        return (status.getPath().getName() for status in reversed(sorted_statuses))

    def read(self, name: str) -> str:
        """Return the contents of a file."""
        stream = self._fs.open(self._path(self._root, name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Create a file atomically, raising `FileExistsError` if it already exists."""
        temp_path = self._path(self._root, f".{uuid.uuid4().hex}.draft")
        target_path = self._path(self._root, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self._root}/{name} was written by another job")
