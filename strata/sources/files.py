"""File operations that Spark does not expose, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def list_data_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Recursively list file ``path``, ``length`` and ``modificationTime`` without reading data."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(list(paths)).drop("content")


class Folder:
    """A directory on local disk, HDFS or an object store. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._hadoop_path(self / pattern)) or []

    def uri(self) -> str:
        """Return the directory's normalized, fully qualified URI."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._fs.exists(self._hadoop_path(self / name))

    def names(self, pattern: str, modified_before: float | None = None) -> list[str]:
        """List sorted base names matching a glob, optionally only those older than a Unix time."""
        return [
            entry.getPath().getName()
            for entry in self._glob(pattern)
            if modified_before is None
            or entry.getModificationTime() / 1000 < modified_before
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last base name matching a glob, or None if none match."""
        entries = self._glob(pattern)
        return entries[-1].getPath().getName() if entries else None

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._fs.mkdirs(self._hadoop_path(self / name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        source = self._hadoop_path(self / name)
        target = self._hadoop_path(self / new_name)
        if self._fs.exists(target):
            raise FileExistsError(f"{self / new_name} was written by another job")
        if not self._fs.rename(source, target):
            raise OSError(f"Could not rename {self / name} to {new_name}")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        stream = self._fs.create(self._hadoop_path(self / name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
