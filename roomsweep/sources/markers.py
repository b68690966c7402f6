"""Empty marker files that record completed work on any file system Spark can write to.

Creating an empty file is atomic, even on object stores without atomic renames.
Data is written before its marker, so data without a marker is never treated as complete.
"""

from __future__ import annotations

from urllib.parse import quote, unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class MarkerStore:
    """Manages the marker files in a directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._folder = self._path(folder)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the existing marker names in sorted order."""
        if not self._files.exists(self._folder):
            return []
        return sorted(
            unquote(status.getPath().getName())
            for status in self._files.listStatus(self._folder)
        )

    def has(self, name: str) -> bool:
        """Return whether the marker exists, without listing the directory."""
        return self._files.exists(self._marker(name))

    def has_any(self, prefix: str) -> bool:
        """Return whether any name starts with ``prefix``, stopping at the first match. The directory must exist."""
        entries = self._files.listStatusIterator(self._folder)
        while entries.hasNext():
            if entries.next().getPath().getName().startswith(prefix):
                return True
        return False

    def total_bytes(self) -> int:
        """Return the total size of all files in the directory, which must exist."""
        return self._files.getContentSummary(self._folder).getLength()

    def mounted_path(self) -> str | None:
        """Return the directory's absolute path if it is on a local or mounted file system, otherwise None."""
        uri = self._files.makeQualified(self._folder).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def add(self, name: str) -> None:
        """Create a marker, which must not already exist."""
        self._files.create(self._marker(name), False).close()

    def _marker(self, name: str) -> JavaObject:
        return self._path(self._folder, quote(name, safe="=,"))
