"""Detect station-hours with departures far above the station's weekday and hour baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.clock import day_of_week
from spokeflow.operators.flows import STATION_HOUR

ALERT_THRESHOLD_FACTOR = 3
_WEEKLY_SLOT_KEYS = ["station_id", "dow", "hour"]


def hourly_outflow(rides: DataFrame) -> DataFrame:
    """Sum departures per non-null station id, date and hour, regardless of station name."""
    return (
        rides.filter(F.col("origin_id").isNotNull())
        .groupBy(F.col("origin_id").alias("station_id"), *STATION_HOUR)
        .agg(F.sum("trips").alias("outflow"))
    )


def usual_outflow(rides: DataFrame) -> DataFrame:
    """Compute the historical baseline per station, weekday and hour.

    ``past_outflow`` is the total departures, and ``past_days`` the number of days with departures.
    """
    return (
        hourly_outflow(rides)
        .withColumn("dow", day_of_week())
        .groupBy(*_WEEKLY_SLOT_KEYS)
        .agg(F.sum("outflow").alias("past_outflow"), F.count("*").alias("past_days"))
    )


def demand_alerts(
    outflows: DataFrame, baseline: DataFrame, factor: int = ALERT_THRESHOLD_FACTOR
) -> DataFrame:
    """Return station-hours whose outflow strictly exceeds ``factor`` times the baseline average.

    ``outflows`` may contain several partial sums per station-hour. The comparison avoids division
    so that rounding cannot affect the result. Station-hours with no history produce no alert.
    """
    group_keys = ("station_id", *STATION_HOUR)
    totals = outflows.groupBy(*group_keys).agg(F.sum("outflow").alias("outflow"))
    past_outflow = F.col("past_outflow")
    past_days = F.col("past_days")
    return (
        totals.withColumn("dow", day_of_week())
        .join(baseline, _WEEKLY_SLOT_KEYS)
        .filter(F.col("outflow") * past_days > past_outflow * factor)
        .select(
            *group_keys, "outflow", (past_outflow / past_days).alias("usual_outflow")
        )
    )
