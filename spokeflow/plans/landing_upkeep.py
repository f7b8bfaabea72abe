"""Stage, merge and expire the period files in the landing folders."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.file_names import (
    KIND_CHARSETS,
    MERGED_FILE_NAME,
    MERGED_MONTHS,
    build_sibling_path,
)
from spokeflow.functions.periods import (
    RETENTION_DAYS,
    previous_period,
    previous_periods,
    retention_cutoff,
)
from spokeflow.operators.landing_reports import (
    check_od_files,
    build_inventory,
    build_staging_plan,
)
from spokeflow.schemas import OD_HEADER
from spokeflow.sources.landing import LandingZone, WorkingCopy

log = logging.getLogger(__name__)


def stage_previous_month(landing: LandingZone, run_date: date) -> DataFrame:
    """Copy each folder's latest snapshot to the previous month's period file.

    Returns one row per folder, with the size and SHA-256 of the staged file.
    """
    staged = landing.copy(
        build_staging_plan(build_inventory(landing), previous_period(run_date))
    )
    return staged.select(
        "folder", "source_path", "target_path", "size_bytes", "sha256", "replaced"
    )


def merge_recent_months(landing: LandingZone, run_date: date) -> DataFrame:
    """Merge each folder's valid period files from the last three months into one UTF-8 file.

    Returns one row per folder: source file and row counts, the merged file's size and SHA-256,
    ``missing_periods`` and ``refused_periods``. Folders with no valid sources are left unchanged.
    """
    periods = previous_periods(run_date, MERGED_MONTHS)
    files = build_inventory(landing)
    checked_files = check_od_files(landing, files.filter(F.col("period").isin(periods)))
    is_valid = F.col("status") == "ok"

    def collect_sorted(condition: Column, column: str) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col(column))))

    present_periods = collect_sorted(F.col("status").isNotNull(), "period")
    by_folder = files.join(checked_files, "file_path", "left").groupBy("folder")
    merge_plan = by_folder.agg(
        collect_sorted(is_valid, "file_path").alias("source_paths"),
        build_sibling_path(F.min("file_path"), MERGED_FILE_NAME).alias("target_path"),
        F.count_if(is_valid).alias("source_files"),
        F.zeroifnull(F.sum("data_rows")).alias("data_rows"),
        F.array_except(F.lit(periods), present_periods).alias("missing_periods"),
        collect_sorted(~is_valid, "period").alias("refused_periods"),
    )
    merged = landing.merge(merge_plan, KIND_CHARSETS["period"], ",".join(OD_HEADER))
    issue_cols = ("missing_periods", "refused_periods")
    counts = merged.agg(
        *[F.zeroifnull(F.sum(F.size(column))) for column in issue_cols]
    ).first()
    log.info("merged all folders but for %d missing and %d refused months", *counts)
    return merged.select(
        "folder", "source_files", "data_rows", "size_bytes", "sha256", *issue_cols
    )


def expire_period_files(
    landing: LandingZone, run_date: date, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Find period files older than the retention cutoff and, in a working copy, delete them.

    Files in the caller's own folders are never deleted, only reported. Returns (file_path, period,
    expired, deleted) for every file present before the cleanup.
    """
    cutoff = retention_cutoff(run_date, retention_days)
    is_expired = F.coalesce(F.col("period") < cutoff, F.lit(False))
    files = build_inventory(landing).select(
        "file_path", "period", is_expired.alias("expired")
    )
    if isinstance(landing, WorkingCopy):
        deleted_count = landing.delete(files.filter("expired"))
        log.info("deleted %d period files before %s", deleted_count, cutoff)
        return files.withColumn("deleted", F.col("expired"))
    log.info(
        "%d period files before %s can be deleted",
        files.filter("expired").count(),
        cutoff,
    )
    return files.withColumn("deleted", F.lit(False))
