"""Access to landing files, stored either in directories or in an archive table.

Both backends expose the same three views: the file listing, each file's first line and its
remaining lines. Lines are raw bytes split on LF; :mod:`spokeflow.sources.csv_files` decodes and
parses them.
"""

from __future__ import annotations

import math
import os
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.lookup import broadcast_if_small
from spokeflow.session import (
    checkpoint,
    checkpoint_with_metrics,
    get_shared_dir,
    get_max_task_bytes,
)
from spokeflow.sources import file_tasks
from spokeflow.sources.storage import Location

cloudpickle.register_pickle_by_value(file_tasks)

# Maps each byte to one character, so binary data can be split as text and re-encoded losslessly.
_BYTE_PRESERVING_CHARSET = "ISO-8859-1"
_MIN_TASK_BYTES = 256 * 1024
_MAX_RANGE_BYTES = 8 * 1024 * 1024


class Landing(Protocol):
    """A set of landing files, keyed by ``file_path``."""

    def files(self) -> DataFrame:
        """Return (file_path, size_bytes, modified_at) for every file, including empty ones."""

    def first_lines(self, files: DataFrame) -> DataFrame:
        """Return (file_path, line) for each file's first line, which is null for an empty file."""

    def lines(self, files: DataFrame, skip_lines: int) -> DataFrame:
        """Return (file_path, line) for each file's lines after the first ``skip_lines``."""


class LandingArchive:
    """Landing files stored as raw bytes in a table of (file_path, modified_at, file_bytes)."""

    def __init__(self, contents: DataFrame):
        self.contents = contents

    def files(self) -> DataFrame:
        size = F.octet_length("file_bytes").cast("bigint")
        return self.contents.select(
            "file_path", size.alias("size_bytes"), "modified_at"
        )

    def first_lines(self, files: DataFrame) -> DataFrame:
        line = F.substring_index(F.col("file_bytes").cast("string"), "\n", 1).cast(
            "binary"
        )
        has_bytes = F.octet_length("file_bytes") > 0
        return self._only(files).select(
            "file_path", F.when(has_bytes, line).alias("line")
        )

    def lines(self, files: DataFrame, skip_lines: int) -> DataFrame:
        raw_lines = F.split(F.decode("file_bytes", _BYTE_PRESERVING_CHARSET), "\n")
        lines_df = self._only(files).select(
            "file_path", F.posexplode(raw_lines).alias("no", "piece")
        )
        line = F.encode("piece", _BYTE_PRESERVING_CHARSET)
        return lines_df.filter(F.col("no") >= skip_lines).select(
            "file_path", line.alias("line")
        )

    def _only(self, files: DataFrame) -> DataFrame:
        paths_df = broadcast_if_small(files.select("file_path"))
        return self.contents.join(paths_df, "file_path", "left_semi")


class LandingZone:
    """Landing directories under ``root``. Each ``file_path`` is relative to the root."""

    def __init__(self, spark: SparkSession, root: str | os.PathLike):
        self.spark = spark
        self.root = Location(spark, root)
        self._folder = file_tasks.Folder(self.root.uri)

    def files(self) -> DataFrame:
        """List the current files, distributing the directories across Spark tasks."""
        listing = self._folders().mapInArrow(
            partial(file_tasks.list_files, self._folder),
            "path string, size_bytes bigint, modified_at timestamp_ntz",
        )
        return checkpoint(
            listing.select(self._file_path(F.col("path")), "size_bytes", "modified_at")
        )

    def first_lines(self, files: DataFrame) -> DataFrame:
        first_lines_df = self._paths(files).mapInArrow(
            partial(file_tasks.read_first_lines, self._folder),
            "path string, line binary",
        )
        return first_lines_df.select(self._file_path(F.col("path")), "line")

    def lines(self, files: DataFrame, skip_lines: int) -> DataFrame:
        """Read files in parallel byte ranges without collecting lines or paths to the driver."""
        bodies = self._paths(files).mapInArrow(
            partial(file_tasks.find_bodies, self._folder, skip_lines),
            "path string, start bigint, size bigint",
        )
        start, size = F.col("start"), F.col("size")
        bodies, metrics = checkpoint_with_metrics(
            bodies.filter(start < size), bytes=F.sum(size - start)
        )
        total_bytes = metrics["bytes"] or 1
        cores = self.spark.sparkContext.defaultParallelism
        num_tasks = max(
            math.ceil(total_bytes / get_max_task_bytes(self.spark)),
            min(cores, total_bytes // _MIN_TASK_BYTES),
        )
        range_bytes = min(math.ceil(total_bytes / num_tasks), _MAX_RANGE_BYTES)
        ranges = bodies.withColumn(
            "start", F.explode(F.sequence(start, size - 1, F.lit(range_bytes)))
        )
        chunks = (
            ranges.withColumn("stop", F.least(start + range_bytes, size))
            .repartition(num_tasks)
            .mapInArrow(
                partial(file_tasks.read_ranges, self._folder),
                "path string, lines array<binary>",
            )
        )
        file_chunks = chunks.select(self._file_path(F.col("path")), "lines")
        return file_chunks.select("file_path", F.explode("lines").alias("line"))

    def copy(self, copy_plan: DataFrame) -> DataFrame:
        """Copy each ``source_path`` to its ``target_path``; add ``size_bytes`` and ``sha256``."""
        path_cols = {
            side: self._path(F.col(f"{side}_path")) for side in ("source", "target")
        }
        return self._write(
            partial(file_tasks.copy_files, self._folder), copy_plan, path_cols
        )

    def merge(self, merge_plan: DataFrame, charset: str, header: str) -> DataFrame:
        """Write ``header`` and the data lines of ``source_paths`` to each ``target_path`` as UTF-8.

        Adds ``size_bytes`` and ``sha256``, which are null for a row without sources.
        """
        path_cols = {
            "sources": F.transform("source_paths", lambda path: self._path(path)),
            "target": self._path(F.col("target_path")),
        }
        task_fn = partial(file_tasks.merge_files, self._folder, charset, header)
        return self._write(task_fn, merge_plan, path_cols)

    def file_path_of(self, uri: Column) -> Column:
        """Convert a file URI reported by a Spark reader to its ``file_path``."""
        decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
        full_path = F.when(uri.contains("%"), decoded).otherwise(uri)
        root = str(self.root).partition(":")[2].strip("/") + "/"
        return self._file_path(
            F.substr(full_path, F.instr(full_path, root) + len(root))
        )

    def _write(
        self, task_fn, write_plan: DataFrame, path_cols: dict[str, Column]
    ) -> DataFrame:
        tasks_df = self._spread(write_plan.withColumns(path_cols), "target")
        schema = f"{tasks_df.schema.toDDL()}, size_bytes bigint, sha256 string"
        return checkpoint(tasks_df.mapInArrow(task_fn, schema).drop(*path_cols))

    def _path(self, file_path: Column) -> Column:
        """Map a ``file_path`` to its storage path relative to the root."""
        return file_path

    def _file_path(self, path: Column) -> Column:
        """Map a storage path back to its ``file_path``; the inverse of :meth:`_path`."""
        return path.alias("file_path")

    def _paths(self, files: DataFrame) -> DataFrame:
        return self._spread(
            files.select(self._path(F.col("file_path")).alias("path")), "path"
        )

    def _spread(self, df: DataFrame, key: str) -> DataFrame:
        """Repartition across all cores, since each row is small but triggers slow file I/O."""
        return df.repartition(self.spark.sparkContext.defaultParallelism, key)

    def _folders(self) -> DataFrame:
        """Expand directories breadth-first, stopping once there are enough to use all cores."""
        visited, frontier = [], [""]
        while (
            0 < len(frontier) < self.spark.sparkContext.defaultParallelism
            or not visited
        ):
            visited += frontier
            frontier = [
                child
                for folder in frontier
                for child in self._folder.entries(
                    folder, fs.FileType.Directory, deep=False
                )
                if child != file_tasks.STAGING_FOLDER
            ]
        recursive = [False] * len(visited) + [True] * len(frontier)
        return self.spark.createDataFrame(
            pa.table({"folder": visited + frontier, "deep": recursive})
        )


class CachedListing:
    """A landing source whose file listing is taken once and reused across loads."""

    def __init__(self, landing: Landing):
        self._files = landing.files()
        self.first_lines = landing.first_lines
        self.lines = landing.lines

    def files(self) -> DataFrame:
        return self._files


class WorkingCopy(LandingZone):
    """An archive extracted to a new scratch directory; the only backend that supports deletion.

    Path segments that could allow path traversal, or that Spark would ignore, are escaped.
    """

    def __init__(self, archive: LandingArchive):
        spark = archive.contents.sparkSession
        parent = Location(spark, get_shared_dir(spark))
        self._own_folder = file_tasks.ScratchFolder(parent.uri)
        super().__init__(spark, str(parent / self._own_folder.name))
        self.add(archive)

    def add(self, archive: LandingArchive) -> None:
        """Extract the files of ``archive`` into the working copy."""
        files = archive.contents.select(
            self._path(F.col("file_path")).alias("path"), "file_bytes"
        )
        self._run(file_tasks.write_files, files)

    def delete(self, files: DataFrame) -> int:
        """Eagerly delete ``files`` from the working copy and return the number deleted."""
        return self._run(file_tasks.remove_files, self._paths(files))

    def _run(self, task_fn, files: DataFrame) -> int:
        processed_df = files.mapInArrow(
            partial(task_fn, self._own_folder), "path string"
        )
        return checkpoint_with_metrics(processed_df, files=F.count("path"))[1]["files"]

    def _path(self, file_path: Column) -> Column:
        escaped = F.regexp_replace(F.regexp_replace(file_path, "%", "%25"), ":", "%3A")
        return F.regexp_replace(escaped, r"(?<=\A|/)(?=[._/]|\z)", "%_")

    def _file_path(self, path: Column) -> Column:
        for escaped, unescaped in (("%_", ""), ("%3A", ":"), ("%25", "%")):
            path = F.replace(path, F.lit(escaped), F.lit(unescaped))
        return path.alias("file_path")
