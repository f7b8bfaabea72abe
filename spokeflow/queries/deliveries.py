"""Incremental table updates for new deliveries: appends, reissues, upserts and retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators.recounts import deduplicate
from spokeflow.plans import flow_ledger, history, layers, refresh
from spokeflow.queries.common import read_master, read_raw, read_rides
from spokeflow.sources import tables
from spokeflow.sources.inputs import read_input
from spokeflow.sources.warehouse import ScratchWarehouse, Warehouse

RETENTION_RUN_DATE = date(2026, 10, 1)
DAILY_LOAD = "daily"


def _read_delivery(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw delivery, rejecting it if its columns do not match the history schema."""
    return read_input(spark, data_dir, table, exact=True)


def _create_warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = ScratchWarehouse(spark)
    history.overwrite_history(warehouse, read_raw(spark, data_dir))
    return warehouse


def bronze_append_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, append the daily deliveries and return all rows.

    Existing data files are not rewritten. A delivery with mismatched columns is rejected.
    """
    warehouse = _create_warehouse_with_history(spark, data_dir)
    history.append_delivery(
        warehouse, _read_delivery(spark, data_dir, "od_snapshot"), DAILY_LOAD
    )
    return warehouse.read(tables.OD_HISTORY)


def bronze_month_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history, overwrite the rows of a reissued file and return all rows.

    Rows are replaced by source file, regardless of their date. Other files are not rewritten.
    """
    warehouse = _create_warehouse_with_history(spark, data_dir)
    history.replace_files(warehouse, _read_delivery(spark, data_dir, "od_reissue"))
    return warehouse.read(tables.OD_HISTORY)


def bronze_retention(
    spark: SparkSession, data_dir: str, run_date: date = RETENTION_RUN_DATE
) -> DataFrame:
    """Load the history, drop expired periods and return per-file row counts before and after.

    Period files are retained for about six months, then their partitions are dropped without a
    rewrite.
    """
    return history.drop_expired_periods(
        _create_warehouse_with_history(spark, data_dir), run_date
    )


def od_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rides by OD key so that duplicates and revised counts don't inflate the flows.

    The key is date, time, aggregation basis, origin and destination. The row from the latest file
    is kept.
    """
    return deduplicate(read_rides(spark, data_dir))


def od_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history deduplicated by OD key, upsert the daily deliveries and return all rows.

    Incoming rows replace existing rows with the same key. ``outcome`` records whether each row was
    inserted, updated or kept.
    """
    warehouse = ScratchWarehouse(spark)
    refresh.overwrite_keyed_history(warehouse, read_rides(spark, data_dir))
    refresh.merge_delivery(warehouse, read_rides(spark, data_dir, "od_snapshot"))
    return warehouse.read(tables.OD_KEYED)


def net_flow_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the net flow table, then incrementally apply a reissued month and the daily deliveries.

    The result matches a full rebuild, but each delivery rewrites only the affected months.
    """
    warehouse = ScratchWarehouse(spark)
    master = read_master(spark, data_dir)
    reissue, daily = (
        _read_delivery(spark, data_dir, name) for name in ("od_reissue", "od_snapshot")
    )
    flow_ledger.replace_files(warehouse, read_raw(spark, data_dir), master)
    flow_ledger.replace_files(warehouse, reissue, master)
    flow_ledger.append_delivery(warehouse, daily, master, DAILY_LOAD)
    return warehouse.read(tables.STATION_NET_FLOW)


def station_master_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the master and silver tables, apply the next master version and report the changes.

    Returns one row per station in either version. Silver rows are updated with the new coordinates.
    """
    warehouse = ScratchWarehouse(spark)
    master = read_master(spark, data_dir)
    refresh.store_master(warehouse, master)
    layers.build_enriched(warehouse, read_raw(spark, data_dir), master)
    return refresh.refresh_master(
        warehouse, read_input(spark, data_dir, "station_master_next")
    )
