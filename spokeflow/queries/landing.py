"""Queries for landing folder reports, file maintenance and bronze ingestion."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokeflow.functions.file_names import WORKBOOK_NAME, extract_file_name
from spokeflow.functions.periods import retained_periods
from spokeflow.operators.landing_reports import (
    check_od_files,
    build_inventory,
    missing_periods,
)
from spokeflow.plans import bronze
from spokeflow.plans.landing_upkeep import (
    expire_period_files,
    merge_recent_months,
    stage_previous_month,
)
from spokeflow.queries.common import RUN_DATE, read_archive
from spokeflow.sources import tables
from spokeflow.sources.inputs import read_input
from spokeflow.sources.landing import WorkingCopy
from spokeflow.sources.warehouse import ScratchWarehouse


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landing file with its kind, period, size and modification time.

    Classification matches the full file name, so backups and partial matches are labeled ``other``.
    """
    return build_inventory(read_archive(spark, data_dir))


def landing_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each OD file is loadable and count lines with fewer or more than ten fields.

    Run this before ingestion to catch empty uploads, wrong encodings and schema mismatches.
    """
    return check_od_files(read_archive(spark, data_dir))


def landing_missing_periods(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find missing or empty monthly uploads within the retention window.

    Returns one row per folder and month to re-request. Snapshots and merged files don't count as
    monthly uploads.
    """
    return missing_periods(
        build_inventory(read_archive(spark, data_dir)), retained_periods(run_date)
    )


def collect_previous_month(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Stage each folder's latest snapshot as the previous month's period file, in a working copy.

    Returns one row per folder with the staged file's size and checksum, or nulls if the folder has
    no snapshot.
    """
    return stage_previous_month(WorkingCopy(read_archive(spark, data_dir)), run_date)


def merge_monthly_files(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Merge each folder's EUC-KR uploads into a three-month UTF-8 file, in a working copy.

    Returns one row per folder with the merged file's size and checksum, or nulls if no upload is
    loadable.
    """
    merged = merge_recent_months(WorkingCopy(read_archive(spark, data_dir)), run_date)
    return merged.drop("missing_periods", "refused_periods")


def landing_clean_up(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Delete the period files older than about six months, in a working copy.

    Returns one row per file present before cleanup. Retention is based on the month in the file
    name, not the upload time.
    """
    return expire_period_files(
        WorkingCopy(read_archive(spark, data_dir)), run_date
    ).drop("expired")


def bronze_od_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each folder's latest snapshot (EUC-KR) and merged file (UTF-8) as raw strings.

    No casts or filters are applied, so silver can always be rebuilt from bronze. A file with an
    unexpected header produces no rows and is recorded as rejected.
    """
    warehouse = ScratchWarehouse(spark)
    landing = read_archive(spark, data_dir)
    bronze.load_snapshots(warehouse, landing)
    bronze.append_merged(warehouse, landing)
    return warehouse.read(tables.OD_LANDED)


def bronze_master_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the station master files as raw strings.

    These files supply ride coordinates. Duplicate and missing ids are preserved for auditing.
    """
    warehouse = ScratchWarehouse(spark)
    bronze.load_station_master(warehouse, read_archive(spark, data_dir))
    return warehouse.read(tables.STATION_MASTER)


def bronze_info_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the station-info exports, skipping title rows and normalizing ids to the OD format.

    The exports have no usable header, so columns are selected by position.
    """
    warehouse = ScratchWarehouse(spark)
    bronze.load_station_info(warehouse, read_archive(spark, data_dir))
    return warehouse.read(tables.STATION_INFO)


def bronze_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest station info from the uploaded XLSX workbooks, skipping title rows.

    Cells are read as their stored values. Unreadable workbooks are recorded as rejected.
    """
    warehouse = ScratchWarehouse(spark)
    uploads = read_input(spark, data_dir, "landing_workbooks")
    bronze.load_station_workbooks(
        warehouse, uploads.filter(extract_file_name("file_path") == WORKBOOK_NAME)
    )
    return warehouse.read(tables.WORKBOOK_INFO)
