"""Start-of-day stock requirements per station, and shortages offset by same-day returns."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.clock import (
    DAY_PART_HOURS,
    MORNING_RUSH,
    in_morning_rush,
    is_working_day,
)
from spokeflow.functions.ranking import sort_hash
from spokeflow.operators.flows import balance
from spokeflow.operators.stations import station_docks

SERVICE_LEVEL = 0.9
_STATION_DAY = ("station_id", "base_date")


def daily_drawdown(rides: DataFrame) -> DataFrame:
    """Compute the bikes and free docks each station needed at the start of each day.

    These come from the minimum and maximum of the cumulative net flow, starting at 0. Each
    station-day is shuffled once and aggregated incrementally, so its task holds one row per time
    slot regardless of ride volume.
    """
    keys = ("day_hash", *_STATION_DAY)
    window = (
        Window.partitionBy(*keys)
        .orderBy("base_time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    stock = F.col("stock")
    return (
        balance(rides, ["base_date", "base_time"], together=_STATION_DAY)
        .withColumn("day_hash", sort_hash(*_STATION_DAY))
        .withColumn("stock", F.sum("net_flow").over(window))
        .groupBy(*keys)
        .agg(
            F.greatest(-F.min(stock), F.lit(0)).alias("bikes_needed"),
            F.greatest(F.max(stock), F.lit(0)).alias("docks_needed"),
            F.min(F.when(stock < 0, F.struct(stock, "base_time")))["base_time"].alias(
                "low_time"
            ),
            F.sum("net_flow").alias("day_net_flow"),
        )
        .drop("day_hash")
    )


def target_stock(
    drawdown: DataFrame, station_info: DataFrame, service_level: float = SERVICE_LEVEL
) -> DataFrame:
    """Find the smallest (starting bikes, free docks) pair covering ``service_level`` of the days.

    Pairs are ranked by their sum, with ties broken by fewer bikes. Working days and weekends get
    separate targets, based on the station's days with rides, so the collected list is bounded by
    the date range. ``fits_docks`` indicates whether the station has capacity for both targets, and
    is null if the dock count is unknown.
    """
    days_by_docks = F.sort_array(
        F.collect_list(F.struct("docks_needed", "bikes_needed"))
    )
    by_day_type = drawdown.groupBy(
        "station_id", is_working_day().alias("working_day")
    ).agg(F.count("*").alias("ride_days"), days_by_docks.alias("days"))
    required_days = F.greatest(
        F.ceil(F.col("ride_days") * Decimal(str(service_level))), F.lit(1)
    )

    def build_candidate(bikes: Column) -> Column:
        covered_days = F.filter("days", lambda day: day["bikes_needed"] <= bikes)
        docks = F.try_element_at(covered_days, required_days.cast("int"))[
            "docks_needed"
        ]
        pair = bikes.alias("target_bikes"), docks.alias("target_free_docks")
        return F.when(docks.isNotNull(), F.struct(bikes + docks, *pair))

    best = F.array_min(
        F.transform(F.array_distinct("days.bikes_needed"), build_candidate)
    )
    targets = by_day_type.withColumn("best", best).select(
        "station_id",
        "working_day",
        "ride_days",
        "best.target_bikes",
        "best.target_free_docks",
    )
    fits = F.col("target_bikes") + F.col("target_free_docks") <= F.col("docks")
    return targets.join(station_docks(station_info), "station_id", "left").withColumn(
        "fits_docks", fits
    )


def same_day_returns(rides: DataFrame) -> DataFrame:
    """Compute how much of each station's morning shortage riders offset later the same day.

    Returned bikes need a larger starting stock rather than a truck transfer. A day's
    ``returned_bikes`` is its net gain after the rush, capped at the morning shortage.
    """
    from_rush_start = rides.filter(F.col("hour") >= min(DAY_PART_HOURS[MORNING_RUSH]))
    in_rush = F.col("in_rush")
    net_flow = F.col("net_flow")
    station_days = (
        balance(
            from_rush_start.withColumn("in_rush", in_morning_rush()),
            ["base_date", "in_rush"],
        )
        .groupBy(*_STATION_DAY)
        .agg(
            F.sum(F.when(in_rush, -net_flow)).alias("shortage"),
            F.greatest(F.sum(F.when(~in_rush, net_flow)), F.lit(0)).alias("gain"),
        )
    )
    return (
        station_days.filter(F.col("shortage") > 0)
        .groupBy("station_id")
        .agg(
            F.count("*").alias("shortage_days"),
            F.sum("shortage").alias("shortage_bikes"),
            F.sum(F.least("gain", "shortage")).alias("returned_bikes"),
        )
        .withColumn("returned_share", F.col("returned_bikes") / F.col("shortage_bikes"))
    )
