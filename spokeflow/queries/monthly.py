"""The end-to-end monthly batch, run on a working copy of the archived landing folders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators.audits import row_counts
from spokeflow.plans.monthly import read_flows_with_forecast, run_monthly_batch
from spokeflow.queries.common import RUN_DATE, read_archive
from spokeflow.session import scratch_path, unique_name
from spokeflow.sources import tables
from spokeflow.sources.landing import WorkingCopy
from spokeflow.sources.warehouse import ScratchWarehouse, Warehouse

COUNTED_TABLES = {
    "bronze_od": tables.OD_LANDED,
    "bronze_master": tables.STATION_MASTER,
    "bronze_info": tables.STATION_INFO,
    "silver_od_enriched": tables.OD_ENRICHED,
    "silver_rejects": tables.OD_REJECTS,
    "station_net_flow": tables.STATION_NET_FLOW,
    "rush_hour_rebalancing": tables.RUSH_HOUR_REBALANCING,
    "ml_features": tables.ML_FEATURES,
    "demand_forecast": tables.DEMAND_FORECAST,
    "model_runs": tables.MODEL_RUNS,
}


def monthly_batch(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the monthly batch end to end and return the stored flows with predictions.

    The batch stages the previous month's file, loads bronze, builds silver and gold, retrains the
    model and expires old files. It stops at the first failed step.
    """
    warehouse = ScratchWarehouse(spark)
    run_monthly_batch(run_date, WorkingCopy(read_archive(spark, data_dir)), warehouse)
    return read_flows_with_forecast(warehouse)


def monthly_batch_restart(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the batch with two restarts and return row counts to show that it resumes safely.

    The batch stops once midway through bronze and once after silver. Each attempt opens the tables
    under new namespaces, so it relies only on persisted state.
    """
    landing = WorkingCopy(read_archive(spark, data_dir))
    location = scratch_path(spark, "warehouse")
    for stop_after in ("bronze_snapshots", "silver", None):
        warehouse = Warehouse(spark, location, prefix=f"{unique_name('start')}_")
        run_monthly_batch(run_date, landing, warehouse, stop_after=stop_after)
    output_tables = {
        name: warehouse.read(table) for name, table in COUNTED_TABLES.items()
    }
    counts = row_counts(
        {"warehouse": output_tables, "landing": {"landing_files": landing.files()}}
    )
    return counts.select("table_name", "row_count").toDF("item", "item_count")
