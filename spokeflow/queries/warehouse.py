"""Jobs for a persistent warehouse, run here against one built from the landing archive."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.forecasting.outliers import MULTIPLIER
from spokeflow.functions.file_names import extract_file_name, extract_period
from spokeflow.plans import bronze, periods, reviews
from spokeflow.plans.monthly import run_monthly_batch
from spokeflow.queries.common import RUN_DATE, read_archive
from spokeflow.sources import tables
from spokeflow.sources.landing import LandingArchive, WorkingCopy
from spokeflow.sources.warehouse import ScratchWarehouse, Warehouse

log = logging.getLogger(__name__)

SECOND_DELIVERY_FROM = "202604"


def _load_two_deliveries(
    spark: SparkSession, data_dir: str, second_from: str
) -> tuple[WorkingCopy, Warehouse]:
    files = read_archive(spark, data_dir).contents
    is_later = F.coalesce(
        extract_period(extract_file_name("file_path")) >= second_from, F.lit(False)
    )
    landing = WorkingCopy(LandingArchive(files.filter(~is_later)))
    warehouse = ScratchWarehouse(spark)
    periods.load_periods_to_gold(landing, warehouse)
    landing.add(LandingArchive(files.filter(is_later)))
    periods.load_periods_to_gold(landing, warehouse)
    return landing, warehouse


def period_files_to_gold(
    spark: SparkSession, data_dir: str, second_from: str = SECOND_DELIVERY_FROM
) -> DataFrame:
    """Load monthly uploads through bronze and silver to gold, and return the net flow table.

    Period files arrive in two deliveries, the second starting at ``second_from``. Each is
    followed by an incremental run that overwrites only the affected months.
    """
    _, warehouse = _load_two_deliveries(spark, data_dir, second_from)
    for row in reviews.stored_row_counts(warehouse).collect():
        log.info("%s.%s holds %d rows", *row)
    return warehouse.read(tables.STATION_NET_FLOW)


def warehouse_retention_purge(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Purge expired periods' files and bronze rows from working copies, after a dry run.

    Returns file, byte and row counts per period, before and after. Gold outflow is retained.
    """
    landing, warehouse = _load_two_deliveries(spark, data_dir, SECOND_DELIVERY_FROM)
    dry_run = periods.purge_periods(landing, warehouse, run_date).filter("expired")
    totals = [
        F.zeroifnull(F.sum(f"{metric}_before")) for metric in ("files", "bytes", "rows")
    ]
    log.info(
        "a purge would take %d files of %d bytes, and %d rows",
        *dry_run.agg(*totals).first(),
    )
    return periods.purge_periods(landing, warehouse, run_date, apply=True)


def warehouse_station_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze, then count each station ID in the master, info and OD tables.

    Shows which of the two station lists covers the stations in the ride data.
    """
    warehouse = ScratchWarehouse(spark)
    landing = read_archive(spark, data_dir)
    bronze.load_snapshots(warehouse, landing)
    bronze.append_merged(warehouse, landing)
    bronze.load_station_master(warehouse, landing)
    bronze.load_station_info(warehouse, landing)
    return reviews.audit_stations(warehouse)


def warehouse_outlier_review(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    multiplier: float = MULTIPLIER,
) -> DataFrame:
    """Run the monthly batch, then evaluate its model per station from the stored tables.

    Reports each station's mean demand, largest morning prediction error, and holdout error before
    and after retraining without outliers.
    """
    warehouse = ScratchWarehouse(spark)
    run_monthly_batch(run_date, WorkingCopy(read_archive(spark, data_dir)), warehouse)
    return reviews.review_outliers(warehouse, multiplier)
