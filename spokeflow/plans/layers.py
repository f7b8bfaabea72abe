"""Full refreshes of the silver and gold tables. Each build returns its table's row count."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokeflow.forecasting.features import build_feature_table
from spokeflow.functions.lookup import Lookup
from spokeflow.operators.flows import flow_sums, hourly_net_flow
from spokeflow.operators.rides import enrich, rejected_rows, parse_valid_rides
from spokeflow.operators.shortages import rush_flows
from spokeflow.operators.stations import station_positions
from spokeflow.session import run_concurrently
from spokeflow.sources import tables
from spokeflow.sources.warehouse import Warehouse


def build_position_lookup(master: DataFrame) -> Lookup:
    """Build a lookup of station master coordinates for joining to individual rides."""
    return Lookup(station_positions(master), "station_id")


def compute_net_flow(rides: DataFrame, master: DataFrame) -> DataFrame:
    """Compute the net-flow table rows for the given rides."""
    return hourly_net_flow(flow_sums(rides), station_positions(master))


def build_quarantine(warehouse: Warehouse, raw: DataFrame) -> int:
    """Overwrite the table of rejected rows."""
    return warehouse.replace(tables.OD_REJECTS, rejected_rows(raw)).rows


def build_enriched(warehouse: Warehouse, raw: DataFrame, master: DataFrame) -> int:
    """Overwrite the table of valid, enriched rides."""
    enriched_rides = enrich(parse_valid_rides(raw), build_position_lookup(master))
    return warehouse.replace(tables.OD_ENRICHED, enriched_rides).rows


def build_silver(warehouse: Warehouse, raw: DataFrame, master: DataFrame) -> int:
    """Split raw rows into the enriched and quarantine tables, and return the enriched row count."""
    enriched_count, _ = run_concurrently(
        warehouse.spark,
        lambda: build_enriched(warehouse, raw, master),
        lambda: build_quarantine(warehouse, raw),
    )
    return enriched_count


def build_net_flow(warehouse: Warehouse, rides: DataFrame, master: DataFrame) -> int:
    """Overwrite the table of flows per station, date and hour."""
    return warehouse.replace(
        tables.STATION_NET_FLOW, compute_net_flow(rides, master)
    ).rows


def build_rush(warehouse: Warehouse, net_flow: DataFrame) -> int:
    """Overwrite the table of morning-rush flows per station and date."""
    return warehouse.replace(tables.RUSH_HOUR_REBALANCING, rush_flows(net_flow)).rows


def build_features(warehouse: Warehouse, net_flow: DataFrame) -> int:
    """Overwrite the feature table, whose files are range-partitioned by station."""
    return warehouse.replace(tables.ML_FEATURES, build_feature_table(net_flow)).rows
