"""Read station-info spreadsheets as rows of string cells."""

from __future__ import annotations

import os
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from spokeflow.schemas import SHEET_CELLS, build_string_schema
from spokeflow.sources import workbook_tasks
from spokeflow.sources.storage import escape_glob

cloudpickle.register_pickle_by_value(workbook_tasks)


def workbook_files(spark: SparkSession, path: str | os.PathLike) -> DataFrame:
    """Recursively load the XLSX files at ``path`` as (file_path, file_bytes) rows."""
    reader = spark.read.format("binaryFile")
    files = reader.load(
        escape_glob(path), recursiveFileLookup=True, pathGlobFilter="*.xlsx"
    )
    return files.select("path", "content").toDF("file_path", "file_bytes")


def read_workbooks(files: DataFrame) -> DataFrame:
    """Parse the first sheet of each (file_path, file_bytes) row into the ``station_sheet`` schema.

    ``row_no`` is zero-based and counts blank rows. An unreadable file yields a single row with a
    null ``row_no``. Cells hold the stored value rather than the displayed one; empty and error
    cells are null.
    """
    return files.select("file_path", "file_bytes").mapInArrow(
        partial(workbook_tasks.sheet_rows, SHEET_CELLS),
        f"workbook string, row_no bigint, {build_string_schema(SHEET_CELLS)}",
    )
