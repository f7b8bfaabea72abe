"""Queries for flow aggregates at several grains and system usage summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeflow.functions.clock import in_morning_rush
from spokeflow.operators import flows, network, trade, usage
from spokeflow.plans import layers
from spokeflow.queries.common import (
    read_info,
    read_master,
    read_positions,
    read_raw,
    read_rides,
)
from spokeflow.sources import tables
from spokeflow.sources.inputs import read_input
from spokeflow.sources.warehouse import ScratchWarehouse


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return outflow, inflow and net flow per station, date and hour with departures.

    This gold table feeds rebalancing and forecasting. Negative net flow means a net loss of bikes.
    """
    warehouse = ScratchWarehouse(spark)
    layers.build_net_flow(
        warehouse, read_rides(spark, data_dir), read_master(spark, data_dir)
    )
    return warehouse.read(tables.STATION_NET_FLOW)


def net_flow_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flows by station and hour of day across all dates.

    This gives each station's daily profile. As in the gold table, hours without departures are
    omitted.
    """
    hourly_totals = flows.flow_sums(read_rides(spark, data_dir), ["hour"])
    return flows.net_flow(hourly_totals, read_positions(spark, data_dir), ["hour"])


def net_flow_all_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net flow per station-hour, including hours with only arrivals.

    Unlike the gold table, this ignores station names, so arrivals with a known station id are never
    dropped or double-counted.
    """
    return flows.balance(read_rides(spark, data_dir))


def net_flow_by_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net flow per station-hour, with outflow by departure time and inflow by arrival time.

    Most rides appear under both aggregation bases; here each is counted once per direction.
    """
    return flows.balance_by_basis(read_rides(spark, data_dir))


def trade_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net flow of goods from units sent and received per nation and day.

    Each line item is treated as a ride from the supplier's nation to the customer's.
    """
    table_names = ("lineitem", "orders", "customer", "supplier")
    inputs = [read_input(spark, data_dir, name) for name in table_names]
    return trade.nation_net_flow(trade.build_shipments(*inputs))


def day_part_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rides, distance and speed by day of week and day part.

    Use this to compare commuter and leisure usage. Speed is total distance divided by total time.
    """
    return usage.usage_by_day_part(read_rides(spark, data_dir))


def rush_top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's top three morning-rush destinations by trip count.

    These are the first pickup candidates when restocking the origin station.
    """
    return network.top_rush_destinations(read_rides(spark, data_dir))


def district_rush_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the morning-rush flows between districts that rebalancing must offset.

    Each ride is counted once, by departure time.
    """
    rides = read_rides(spark, data_dir)
    rush_rides = rides.filter(
        in_morning_rush() & (rides.agg_basis == flows.DEPARTURE_BASIS)
    )
    return network.district_flows(rush_rides, read_info(spark, data_dir))


def station_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into service areas that can be rebalanced independently.

    Areas are connected components, with an edge between stations that share at least 20 trips.
    """
    return network.find_service_areas(
        read_rides(spark, data_dir), read_master(spark, data_dir)
    )


def bike_drift_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the fleet distribution after 20 rides per bike with no rebalancing.

    The initial distribution is uniform, so stations with ``drift_ratio`` above 1 accumulate bikes.
    """
    return network.simulate_fleet_drift(
        read_rides(spark, data_dir), read_master(spark, data_dir)
    )


def approx_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of origins, listed origins and routes, per file and overall.

    Sketches make this a cheap check for files with incomplete network coverage. The overall row has
    a null ``source_file``.
    """
    return usage.estimate_coverage(
        read_raw(spark, data_dir), read_master(spark, data_dir)
    )


def approx_ride_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of speed and ride length per day part.

    The median, 90th and 99th percentiles help set thresholds for implausible rides.
    """
    return usage.ride_quantiles(read_rides(spark, data_dir))


def approx_busiest_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations that account for at least 1% of a day part's departures.

    These heavy hitters contribute most to rebalancing work and forecast error.
    """
    return usage.busiest_origins(read_rides(spark, data_dir))
