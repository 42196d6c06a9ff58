"""Paths on the cluster's file systems: local disk, HDFS or an object store."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class Location:
    """A path resolved with Spark's Hadoop configuration. Intended for small control files."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def size_bytes(self) -> int:
        """Return the size of a file, or the recursive size of a directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this directory matching a glob, or None."""
        matches = self._file_system.globStatus((self / pattern)._hadoop_path)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically. Never overwrites an existing file."""
        temp_path = Location(self.spark, f"{self.path}.{uuid4().hex}.tmp")._hadoop_path
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_path, self._hadoop_path):
            raise FileExistsError(self.path)

    @contextmanager
    def temporary_subfolder(self) -> Iterator["Location"]:
        """Create a uniquely named subdirectory and delete it when the block exits."""
        staging_dir = self / f"staging-{uuid4().hex}"
        staging_dir._file_system.mkdirs(staging_dir._hadoop_path)
        try:
            yield staging_dir
        finally:
            staging_dir._file_system.delete(staging_dir._hadoop_path, True)

    def arrow_uri(self) -> str:
        """Return the absolute URI that tasks use to access this path through ``pyarrow.fs``."""
        uri = self._file_system.makeQualified(self._hadoop_path).toUri()
        scheme = ARROW_SCHEMES.get(uri.getScheme(), uri.getScheme())
        return f"{scheme}://{uri.getAuthority() or ''}{quote(uri.getPath())}"

    @cached_property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
