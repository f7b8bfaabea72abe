"""Streaming jobs. Each processes all available input and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeflow.queries.common import read_archive, read_master, read_rides
from spokeflow.sources import tables
from spokeflow.sources.inputs import stream_input
from spokeflow.sources.landing import WorkingCopy
from spokeflow.sources.warehouse import ScratchWarehouse
from spokeflow.streaming import ingest, live_tables


def stream_period_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each period file in the landing folders into bronze exactly once.

    Files may arrive in any order. Empty files and files with a bad header are recorded as rejected.
    """
    warehouse = ScratchWarehouse(spark)
    ingest.ingest_period_files(WorkingCopy(read_archive(spark, data_dir)), warehouse)
    return warehouse.read(tables.OD_PERIODS)


def stream_od_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate historical data and daily deliveries before writing them to bronze.

    Only exact duplicates are dropped, however late they arrive. Recounts and invalid rows are kept.
    """
    warehouse = ScratchWarehouse(spark)
    ingest.deduplicate_deliveries(
        stream_input(spark, data_dir, "od_raw", "od_snapshot"), warehouse
    )
    return warehouse.read(tables.OD_UNIQUE)


def stream_silver_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and enrich the daily deliveries as they arrive.

    Applies the same validation rules as the batch job and quarantines invalid rows.
    """
    warehouse = ScratchWarehouse(spark)
    deliveries = stream_input(spark, data_dir, "od_snapshot")
    ingest.enrich_deliveries(deliveries, read_master(spark, data_dir), warehouse)
    return warehouse.read(tables.LIVE_OD_ENRICHED)


def stream_station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the net flow table from a stream of historical data.

    Rows are aggregated by event date however late they arrive, so the result matches the batch job.
    """
    warehouse = ScratchWarehouse(spark)
    deliveries = stream_input(spark, data_dir, "od_raw")
    live_tables.keep_net_flow_current(
        deliveries, read_master(spark, data_dir), warehouse
    )
    return warehouse.read(tables.LIVE_NET_FLOW)


def stream_rush_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top ten morning shortages per date as the daily deliveries arrive.

    A station drops out of the ranking when late data offsets its shortage, and may re-enter later.
    """
    warehouse = ScratchWarehouse(spark)
    deliveries = stream_input(spark, data_dir, "od_snapshot")
    live_tables.keep_rush_priority_current(
        deliveries, read_master(spark, data_dir), warehouse
    )
    return warehouse.read(tables.LIVE_RUSH_PRIORITY)


def stream_demand_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming station-hours whose outflow exceeds three times the baseline.

    The baseline is the station's historical mean for that weekday and hour.
    """
    warehouse = ScratchWarehouse(spark)
    deliveries = stream_input(spark, data_dir, "od_snapshot")
    live_tables.maintain_demand_alerts(
        deliveries, read_rides(spark, data_dir), warehouse
    )
    return warehouse.read(tables.DEMAND_ALERTS)
