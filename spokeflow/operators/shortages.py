"""Bike shortage metrics and rankings by station, district and time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.clock import (
    in_morning_rush,
    is_working_day,
    working_day_number,
)
from spokeflow.functions.ranking import ascending, top_rows, top_rows_per_group
from spokeflow.operators.flows import FLOWS, STATION_COLUMNS, balance
from spokeflow.operators.stations import station_districts, station_docks
from spokeflow.session import checkpoint_with_metrics


def rush_flows(
    net_flow: DataFrame, by: Sequence[str] = ("base_date", "dow")
) -> DataFrame:
    """Sum morning-rush flows, grouped by station and the ``by`` columns."""
    sums = [F.sum(flow).alias(f"rush_{flow}") for flow in FLOWS]
    return net_flow.filter(in_morning_rush()).groupBy(*STATION_COLUMNS, *by).agg(*sums)


def top_rush_shortages(rush_totals: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the morning-rush rows with the lowest net flow, with their rank as ``priority``."""
    order = ascending("rush_net_flow", "station_id", "base_date", "station_name")
    return top_rows(rush_totals, order, top_n, "priority")


def top_hourly_shortages(net_flow: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the station-hours with the lowest net flow, with their rank as ``priority``."""
    order = ascending("net_flow", "station_id", "base_date", "hour", "station_name")
    return top_rows(net_flow, order, top_n, "priority")


def rank_daily_shortages(rush_totals: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each date's largest shortages with a ``priority`` rank, excluding null station ids."""
    shortages = rush_totals.filter(
        F.col("station_id").isNotNull() & (F.col("rush_net_flow") < 0)
    )
    order = ascending("rush_net_flow", "station_id", "station_name")
    return top_rows_per_group(shortages, "base_date", order, top_n, "priority")


def district_shortage(rush_totals: DataFrame, info: DataFrame) -> DataFrame:
    """Compute each district's morning-rush bike shortage and its share of the total.

    Stations without a known district are grouped under null.
    """
    net_flow = F.col("rush_net_flow")
    totals = (
        rush_totals.join(station_districts(info), "station_id", "left")
        .groupBy("district")
        .agg(
            F.count_distinct("station_id").alias("stations"),
            F.sum(net_flow).alias("rush_net_flow"),
            F.count_if(net_flow < 0).alias("shortage_rows"),
            F.sum(F.greatest(-net_flow, F.lit(0))).alias("shortage_bikes"),
        )
    )
    totals, metrics = checkpoint_with_metrics(totals, bikes=F.sum("shortage_bikes"))
    share = F.try_divide("shortage_bikes", F.lit(metrics["bikes"] or 0))
    return totals.withColumn("shortage_share", share)


def rush_balances(rides: DataFrame) -> DataFrame:
    """Return morning-rush arrivals minus departures as (station_id, base_date, balance).

    Unlike :func:`rush_flows`, this counts arrivals in hours without departures and ignores names.
    """
    flows = balance(rides.filter(in_morning_rush()), ["base_date"])
    return flows.select("station_id", "base_date", F.col("net_flow").alias("balance"))


def compare_shortage_to_docks(balances: DataFrame, info: DataFrame) -> DataFrame:
    """Report how often and by how much each station's morning shortage exceeds its dock count."""
    shortage = F.greatest(-F.col("balance"), F.lit(0))
    return (
        balances.join(station_docks(info), "station_id")
        .groupBy("station_id", "docks")
        .agg(
            F.count("*").alias("rush_days"),
            F.count_if(shortage > F.col("docks")).alias("days_over_docks"),
            F.max(shortage).alias("worst_shortage"),
        )
        .withColumn("worst_ratio", F.col("worst_shortage") / F.col("docks"))
    )


def find_shortage_streaks(balances: DataFrame, min_days: int = 5) -> DataFrame:
    """Find streaks of at least ``min_days`` consecutive working days with a morning shortage."""
    shortage_days = balances.filter((F.col("balance") < 0) & is_working_day())
    row_number = F.row_number().over(
        Window.partitionBy("station_id").orderBy("base_date")
    )
    return (
        shortage_days.withColumn("run", working_day_number() - row_number)
        .groupBy("station_id", "run")
        .agg(
            F.min("base_date").alias("first_date"),
            F.max("base_date").alias("last_date"),
            F.count("*").alias("run_days"),
            F.sum(-F.col("balance")).alias("shortage_bikes"),
        )
        .filter(F.col("run_days") >= min_days)
        .drop("run")
    )
