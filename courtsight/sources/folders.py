"""Directory operations on Spark's configured file system: HDFS, an object store or local disk."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

# Marker file that Spark creates in a directory once a write is fully committed.
SUCCESS_MARKER = "_SUCCESS"

_VERSION_PATTERN = re.compile(r"v\d{8}")


@dataclass(frozen=True)
class Folder:
    """A path wrapper for file system operations that Spark's readers and writers do not provide.

    Output is replaced by writing a new numbered version alongside the old one, so an interrupted
    job leaves the previous version readable.
    """

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> Folder:
        """Return this folder with a fully qualified path, including the file system scheme."""
        return Folder(
            self.spark, self._file_system.makeQualified(self._location).toString()
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._location)

    def is_complete(self) -> bool:
        """Return whether this directory contains a success marker."""
        return (self / SUCCESS_MARKER).exists()

    def mark_complete(self) -> None:
        """Write the success marker, unless Spark's committer has already done so."""
        if not self.is_complete():
            (self / SUCCESS_MARKER).write_text("")

    def write_text(self, text: str) -> None:
        """Create a small text file at this path, failing if it already exists."""
        stream = self._file_system.create(self._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Return the contents of the small text file at this path."""
        stream = self._file_system.open(self._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove(self) -> None:
        """Recursively delete this directory. Intended for directories created by this run."""
        self._file_system.delete(self._location, True)

    def versions(self) -> Iterator[Folder]:
        """Iterate over the committed version directories, newest first."""
        return filter(
            Folder.is_complete, (self / name for name in self._version_names())
        )

    def latest_version(self) -> Folder | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.versions(), None)

    def next_version(self) -> Folder:
        """Return an unused version path numbered after all existing versions, committed or not."""
        latest_name = max(self._version_names(), default="v0")
        return self / f"v{int(latest_name[1:]) + 1:08d}"

    def names(self) -> list[str]:
        """List the names of this directory's immediate children."""
        statuses = self._file_system.listStatus(self._location) if self.exists() else []
        return [status.getPath().getName() for status in statuses]

    def _version_names(self) -> list[str]:
        return sorted(filter(_VERSION_PATTERN.fullmatch, self.names()), reverse=True)


def version_globs_from(name: str) -> list[str]:
    """Return glob patterns that together match the given version and all later versions."""
    later_globs = (
        f"{name[:index]}[{int(digit) + 1}-9]*"
        for index, digit in enumerate(name)
        if digit in "012345678"
    )
    return [name, *later_globs]
