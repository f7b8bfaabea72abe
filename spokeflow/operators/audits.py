"""Reconciliation checks and data quality audits across the bronze, silver and gold layers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.clock import in_morning_rush
from spokeflow.functions.file_names import extract_period
from spokeflow.functions.lookup import Lookup
from spokeflow.functions.ranking import ascending
from spokeflow.functions.readings import read_integer
from spokeflow.operators.flows import (
    ARRIVAL_BASIS,
    DEPARTURE_BASIS,
    STATION_HOUR,
    inflow,
)
from spokeflow.operators.rides import with_coordinates, with_reject_reason
from spokeflow.schemas import DELIVERY_COLUMNS

_PREVIEW_ORDER = ("base_date", "base_time", "origin_id", "dest_id", "trips", "meters")
_PREVIEW_COLUMNS = (
    "base_date base_time hour day_part origin_id origin_lat origin_lon "
    "dest_id dest_lat dest_lon trips meters"
).split()


def _sum_if(condition: Column, value: Column) -> Column:
    return F.sum(F.when(condition, value).otherwise(0))


def row_counts(layers: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """Return (layer, table_name, row_count) for each table in each layer."""
    counts = [
        df.agg(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
        )
        for layer, tables in layers.items()
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def derived_row_counts(raw: DataFrame, net_flow: DataFrame) -> DataFrame:
    """Compute :func:`row_counts` for the raw and derived tables, scanning each input once."""

    def aggregate_counts(df: DataFrame, *counts: tuple[str, str, Column]) -> DataFrame:
        entries = [
            F.struct(F.lit(layer), F.lit(name), count) for layer, name, count in counts
        ]
        return df.agg(F.array(*entries).alias("counts")).select(F.inline("counts"))

    row_count = F.count("*")
    reject_count = F.count("reason")
    rush_key = F.when(
        in_morning_rush(), F.struct("station_id", "station_name", "base_date")
    )
    bronze_silver_counts = aggregate_counts(
        with_reject_reason(raw),
        ("bronze", "od_raw", row_count),
        ("silver", "silver_od_enriched", row_count - reject_count),
        ("silver", "silver_rejects", reject_count),
    )
    gold_counts = aggregate_counts(
        net_flow,
        ("gold", "station_net_flow", row_count),
        ("gold", "rush_hour_rebalancing", F.count_distinct(rush_key)),
        ("gold", "ml_features", row_count),
    )
    return bronze_silver_counts.union(gold_counts).toDF(
        "layer", "table_name", "row_count"
    )


def preview(rides: DataFrame, positions: Lookup, limit: int = 5) -> DataFrame:
    """Return the earliest rides with their coordinates, independent of input order."""
    order = ascending(*_PREVIEW_ORDER)
    earliest_rides = with_coordinates(rides.orderBy(*order).limit(limit), positions)
    return earliest_rides.select(*_PREVIEW_COLUMNS).orderBy(*order)


def reconcile_loads(raw: DataFrame) -> DataFrame:
    """Count the loaded, rejected, duplicate and late-arriving rows per source file.

    A row is late if it is valid and dated before the month of its source period file.
    """
    distinct_rows = raw.groupBy(*DELIVERY_COLUMNS).agg(F.count("*").alias("copies"))
    copies = F.col("copies")
    is_valid = F.col("reason").isNull()
    is_late = F.trim("base_date").substr(1, 6) < extract_period("source_file")
    return (
        with_reject_reason(distinct_rows)
        .groupBy("source_file")
        .agg(
            F.sum(copies).alias("raw_rows"),
            _sum_if(is_valid, copies).alias("valid_rows"),
            _sum_if(~is_valid, copies).alias("rejected_rows"),
            _sum_if(is_valid, copies * read_integer("trips")).alias("valid_trips"),
            F.sum(copies - 1).alias("repeated_rows"),
            _sum_if(is_valid & is_late, copies).alias("late_rows"),
        )
    )


def _aggregate_station_hours(net_flow: DataFrame) -> DataFrame:
    """Aggregate flows per station id and hour across station names, counting inflow once."""
    return net_flow.groupBy("station_id", *STATION_HOUR).agg(
        F.count("*").alias("name_count"),
        F.sum("outflow").alias("outflow"),
        F.max("inflow").alias("inflow"),
        (F.sum("inflow") - F.max("inflow")).alias("doubled_inflow"),
    )


def find_name_conflicts(net_flow: DataFrame) -> DataFrame:
    """Find station-hours where an id has multiple names, with the double-counted inflow."""
    flows_with_id = net_flow.filter(F.col("station_id").isNotNull())
    return _aggregate_station_hours(flows_with_id).filter(F.col("name_count") > 1)


def audit_flow_conservation(rides: DataFrame, net_flow: DataFrame) -> DataFrame:
    """Reconcile daily trip totals against the net-flow table.

    In a consistent table, outflow = trips and inflow = trips - lost_inflow + doubled_inflow.
    ``lost_inflow`` counts arrivals whose station id is null or has no net-flow row in that hour.
    """
    arrivals = inflow(rides).withColumnRenamed("inflow", "trips")
    total_inflow = F.col("inflow") + F.col("doubled_inflow")
    stored_flows = _aggregate_station_hours(net_flow).withColumn("inflow", total_inflow)
    measures = ("trips", "outflow", "inflow", "doubled_inflow")
    trip_sum, out_sum, in_sum, overcount = (
        F.zeroifnull(F.sum(c)).alias(c) for c in measures
    )
    is_unmatched = F.col("station_id").isNull() | (F.col("outflow") == 0)
    return (
        arrivals.unionByName(stored_flows, allowMissingColumns=True)
        .groupBy("station_id", *STATION_HOUR)
        .agg(trip_sum, out_sum, in_sum, overcount)
        .groupBy("base_date")
        .agg(
            trip_sum,
            out_sum,
            in_sum,
            _sum_if(is_unmatched, F.col("trips")).alias("lost_inflow"),
            overcount,
        )
    )


def trips_by_basis(rides: DataFrame) -> DataFrame:
    """Sum daily trips by aggregation basis: departure time, arrival time or other.

    Most rides are reported under both bases, and the gold tables sum all rows. ``inflation`` is
    the ratio of that total to departure trips, or null if there are no departures.
    """
    trips, basis = F.col("trips"), F.col("agg_basis")
    departure_trips = _sum_if(basis == DEPARTURE_BASIS, trips)
    arrival_trips = _sum_if(basis == ARRIVAL_BASIS, trips)
    return rides.groupBy("base_date").agg(
        departure_trips.alias("departure_trips"),
        arrival_trips.alias("arrival_trips"),
        (F.sum(trips) - departure_trips - arrival_trips).alias("other_trips"),
        F.try_divide(F.sum(trips), departure_trips).alias("inflation"),
    )
