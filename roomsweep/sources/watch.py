"""Detect input files that change while a job is reading them.

An export is scanned more than once, and a retried task rereads its split. If the booking system overwrites a file
in between, offsets from one scan would be applied to different content, silently dropping classes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Row, SparkSession


class FilesChanged(RuntimeError):
    """Raised when input files changed during a read, so the data may mix two versions."""


class FileWatcher:
    """Detect changes using a digest of the names, sizes and modification times of all files under ``paths``.

    File contents are not read. Empty files and hidden files (names starting with ``_`` or ``.``) are ignored.
    """

    def __init__(self, spark: SparkSession, paths: Sequence[str]) -> None:
        self._spark, self._paths = spark, list(paths)
        self._at_start = self._digest()

    def confirm_unchanged(self) -> None:
        """Raise ``FilesChanged`` if a file was modified, added, renamed or removed since the watcher was created."""
        if self._digest() != self._at_start:
            raise FilesChanged(
                f"Files changed while they were being read. Run the job again: {', '.join(self._paths)}"
            )

    def _digest(self) -> Row:
        files = self._spark.read.load(
            self._paths, "binaryFile", recursiveFileLookup=True
        ).filter("length > 0")
        return files.selectExpr(
            "sum(CAST(xxhash64(path, length, modificationTime) AS decimal(38)))"
        ).first()
