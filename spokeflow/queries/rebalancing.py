"""Queries for morning bike shortages, target stock levels and rebalancing transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators import shortages, stock, transfers
from spokeflow.operators.flows import filter_sides_by_basis
from spokeflow.plans import layers
from spokeflow.queries.common import (
    read_info,
    read_net_flow,
    read_positions,
    read_rides,
)
from spokeflow.queries.flows import net_flow_by_hour
from spokeflow.sources import tables
from spokeflow.sources.warehouse import ScratchWarehouse


def _read_rush_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return shortages.rush_flows(read_net_flow(spark, data_dir))


def _read_rush_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return shortages.rush_balances(read_rides(spark, data_dir))


def rush_hour_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return morning-rush flows per station and date.

    This table aggregates hours 7 to 9 of the net flow table and feeds the priority rankings.
    """
    warehouse = ScratchWarehouse(spark)
    layers.build_rush(warehouse, read_net_flow(spark, data_dir))
    return warehouse.read(tables.RUSH_HOUR_REBALANCING)


def rush_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate morning-rush flows by station across all dates.

    This distinguishes recurring shortages from one-off events.
    """
    return shortages.rush_flows(net_flow_by_hour(spark, data_dir), by=())


def rebalancing_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest morning shortages, ranked by rebalancing priority.

    A station can appear for multiple dates. Ties are broken by station id, date and name.
    """
    return shortages.top_rush_shortages(_read_rush_flows(spark, data_dir), 10)


def rebalancing_daily_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest morning shortages for each date.

    These are daily dispatch lists, so rows with a null station id or no shortage are excluded.
    """
    return shortages.rank_daily_shortages(_read_rush_flows(spark, data_dir), 10)


def net_flow_worst5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five station-hours with the lowest net flow, at any time of day.

    This shows whether the largest shortages occur outside the morning rush.
    """
    return shortages.top_hourly_shortages(read_net_flow(spark, data_dir), 5)


def district_rush_shortage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate morning-rush shortages by district.

    Use this to allocate trucks. Stations with no known district are grouped under null.
    """
    return shortages.district_shortage(
        _read_rush_flows(spark, data_dir), read_info(spark, data_dir)
    )


def rush_shortage_vs_docks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each station's morning-rush shortage exceeds its dock capacity.

    Affected stations need more docks or restocking during the rush.
    """
    return shortages.compare_shortage_to_docks(
        _read_rush_balances(spark, data_dir), read_info(spark, data_dir)
    )


def chronic_shortage_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations with a morning shortage on five or more consecutive working days.

    Returns one row per streak. These stations should be on a regular truck route.
    """
    return shortages.find_shortage_streaks(_read_rush_balances(spark, data_dir))


def station_daily_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bikes and free docks each station needed at the start of each day.

    A running total over time slots captures drawdowns that hourly or daily aggregates hide.
    """
    return stock.daily_drawdown(read_rides(spark, data_dir))


def station_target_stock(
    spark: SparkSession, data_dir: str, service_level: float = stock.SERVICE_LEVEL
) -> DataFrame:
    """Compute each station's start-of-day bike and free-dock targets for ``service_level``.

    The targets must jointly cover that share of days (90% by default). Each ride is counted once
    per direction so that the targets are comparable with physical dock capacity.
    """
    drawdown = stock.daily_drawdown(filter_sides_by_basis(read_rides(spark, data_dir)))
    return stock.target_stock(drawdown, read_info(spark, data_dir), service_level)


def rush_same_day_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each station's morning shortage is offset by same-day returns.

    Each ride is counted once per direction.
    """
    return stock.same_day_returns(filter_sides_by_basis(read_rides(spark, data_dir)))


def nearest_surplus_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest surplus station within 1 km for each morning shortage.

    A donor can match multiple stations; its surplus is allocated by the transfer plan.
    """
    return transfers.find_nearest_donors(
        _read_rush_balances(spark, data_dir), read_positions(spark, data_dir)
    )


def rebalancing_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each morning's transfers from surplus to shortage stations, shortest distance first.

    Transfers are limited to 1 km, and each station's total is capped at its surplus or shortage.
    """
    return transfers.plan_transfers(
        _read_rush_balances(spark, data_dir), read_positions(spark, data_dir)
    )
