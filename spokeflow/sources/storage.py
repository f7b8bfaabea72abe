"""Path helpers for any file system available through the session's Hadoop configuration."""

from __future__ import annotations

import os
import re

from pyspark.sql import SparkSession


def escape_glob(path: str | os.PathLike) -> str:
    """Escape glob metacharacters so Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", os.fspath(path))


class Location:
    """A fully qualified path. ``str()`` returns the form Spark readers and writers accept."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(os.fspath(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, child: str) -> Location:
        return Location(self._spark, f"{self}/{child}")

    @property
    def uri(self) -> str:
        """The path as a percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    @property
    def path(self) -> str:
        """The path without scheme and host."""
        return self._path.toUri().getPath()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def touch(self) -> None:
        """Create an empty file and its parent directories, unless the path already exists."""
        self._files.createNewFile(self._path)
