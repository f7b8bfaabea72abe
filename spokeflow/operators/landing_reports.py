"""Landing zone reports: file inventory, missing periods and pre-load validation."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.file_names import (
    KIND_CHARSETS,
    OD_KINDS,
    extract_folder,
    classify_file_name,
    extract_file_name,
    period_file_name,
    extract_period,
    build_sibling_path,
)
from spokeflow.schemas import OD_HEADER
from spokeflow.session import checkpoint
from spokeflow.sources.csv_files import check_headers, field_count, read_lines
from spokeflow.sources.landing import Landing


def build_inventory(landing: Landing) -> DataFrame:
    """List every file with its folder, name, kind and period, derived from the path alone."""
    file_name = extract_file_name("file_path")
    return landing.files().select(
        "file_path",
        extract_folder("file_path").alias("folder"),
        file_name.alias("file_name"),
        classify_file_name(file_name).alias("kind"),
        extract_period(file_name).alias("period"),
        "size_bytes",
        "modified_at",
    )


def filter_by_kind(files: DataFrame, *kinds: str) -> DataFrame:
    """Filter a file inventory to the given ``kinds``."""
    return files.filter(F.col("kind").isin(*kinds))


def get_latest_snapshots(files: DataFrame) -> DataFrame:
    """Return (folder, file_path) for each folder's latest snapshot by file name."""
    latest_path = F.max_by("file_path", "file_name").alias("file_path")
    return filter_by_kind(files, "snapshot").groupBy("folder").agg(latest_path)


def build_staging_plan(files: DataFrame, period: str) -> DataFrame:
    """Plan the copy of each folder's latest snapshot to its ``period`` file, flagging overwrites.

    The paths are null for a folder without a snapshot.
    """
    snapshot_name = F.when(F.col("kind") == "snapshot", F.col("file_name"))
    folders = files.groupBy("folder").agg(
        F.max_by("file_path", snapshot_name).alias("source_path"),
        F.bool_or(F.col("period").eqNullSafe(period)).alias("has_target"),
    )
    return folders.select(
        "folder",
        "source_path",
        build_sibling_path("source_path", period_file_name(period)).alias(
            "target_path"
        ),
        (F.col("has_target") & F.col("source_path").isNotNull()).alias("replaced"),
    )


def missing_periods(files: DataFrame, expected_periods: Sequence[str]) -> DataFrame:
    """Return the expected periods whose file is ``absent`` or ``empty`` in each folder."""
    sizes = (
        files.groupBy("folder")
        .pivot("period", list(expected_periods))
        .max("size_bytes")
    )
    size = F.col("size_bytes")
    problem = F.when(size.isNull(), "absent").when(size == 0, "empty")
    periods = sizes.unpivot("folder", list(expected_periods), "period", "size_bytes")
    return periods.select("folder", "period", problem.alias("problem")).dropna(
        subset="problem"
    )


def check_od_files(landing: Landing, files: DataFrame | None = None) -> DataFrame:
    """Report each OD file's status, data row count and number of rows with a wrong field count.

    The status is empty, bad_header, no_rows or ok. Pass ``files`` to check part of the inventory.
    """
    files = build_inventory(landing) if files is None else files
    charsets = sorted({KIND_CHARSETS[kind] for kind in OD_KINDS})
    reports = []
    for charset in charsets:
        kinds = [kind for kind in OD_KINDS if KIND_CHARSETS[kind] == charset]
        headers = checkpoint(
            check_headers(landing, filter_by_kind(files, *kinds), charset, OD_HEADER)
        )
        lines = read_lines(landing, headers.filter(F.col("status") == "ok"), charset)
        counts = lines.groupBy("file_path").agg(
            F.count("*").alias("data_rows"),
            F.count_if(field_count("line") != len(OD_HEADER)).alias("ragged_rows"),
        )
        reports.append(headers.join(counts, "file_path", "left"))
    is_header_only = (F.col("status") == "ok") & F.col("data_rows").isNull()
    return (
        reduce(DataFrame.unionByName, reports)
        .withColumn(
            "status", F.when(is_header_only, "no_rows").otherwise(F.col("status"))
        )
        .fillna(0, ["data_rows", "ragged_rows"])
    )
