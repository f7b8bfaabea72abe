"""Silver table queries, plus load and layer audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators import audits
from spokeflow.operators.recounts import overlap_by_date
from spokeflow.plans import layers
from spokeflow.queries.common import (
    read_info,
    read_master,
    read_net_flow,
    read_raw,
    read_rides,
)
from spokeflow.sources import tables
from spokeflow.sources.warehouse import ScratchWarehouse


def silver_od_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid OD rows to silver, typed and with coordinates, calendar, distance and speed.

    Returns one row per valid input row, including duplicates. Invalid rows are quarantined.
    """
    warehouse = ScratchWarehouse(spark)
    layers.build_silver(
        warehouse, read_raw(spark, data_dir), read_master(spark, data_dir)
    )
    return warehouse.read(tables.OD_ENRICHED)


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid OD rows, each with the first validation rule it fails.

    Rows keep their raw values so they can be returned to the provider or repaired.
    """
    warehouse = ScratchWarehouse(spark)
    layers.build_quarantine(warehouse, read_raw(spark, data_dir))
    return warehouse.read(tables.OD_REJECTS)


def silver_preview(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the earliest silver rows as a deterministic spot check after a load."""
    positions = layers.build_position_lookup(read_master(spark, data_dir))
    return audits.preview(read_rides(spark, data_dir), positions, count)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each bronze, silver and gold table.

    Silver and reject counts must sum to the raw count, and feature and net flow counts must match.
    """
    station_tables = {
        "station_master": read_master(spark, data_dir),
        "station_info": read_info(spark, data_dir),
    }
    derived = audits.derived_row_counts(
        read_raw(spark, data_dir), read_net_flow(spark, data_dir)
    )
    return audits.row_counts({"bronze": station_tables}).union(derived)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source file's row counts: valid, rejected, duplicate and late."""
    return audits.reconcile_loads(read_raw(spark, data_dir))


def load_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per date, what appending the daily deliveries would double-count.

    Shows whether the deliveries can be appended or must be merged.
    """
    return overlap_by_date(
        read_rides(spark, data_dir), read_rides(spark, data_dir, "od_snapshot")
    )


def flow_conservation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare silver trips to gold flows per date, reporting lost and double-counted arrivals."""
    return audits.audit_flow_conservation(
        read_rides(spark, data_dir), read_net_flow(spark, data_dir)
    )


def station_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station-hours whose inflow is overcounted because the ID has multiple names."""
    return audits.find_name_conflicts(read_net_flow(spark, data_dir))


def basis_double_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per date, how much rides reported under both aggregation bases inflate gold flows.

    A factor far from 2 also indicates that one basis was only partially delivered that day.
    """
    return audits.trips_by_basis(read_rides(spark, data_dir))
