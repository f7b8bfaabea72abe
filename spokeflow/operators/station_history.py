"""Station name and activity history derived from rides, used to maintain the station lists."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.operators.flows import balance
from spokeflow.operators.stations import station_ids
from spokeflow.session import checkpoint

DORMANT_DAYS = 14


def build_name_history(rides: DataFrame) -> DataFrame:
    """List each station id's names, as origin or destination, with date ranges and trip totals.

    ``is_usual`` flags the id's name with the most trips, with ties broken by ascending name. Null
    ids and names are excluded, and a round trip counts at both endpoints.
    """
    endpoints = [
        F.struct(
            F.col(f"{end}_id").alias("station_id"),
            F.col(f"{end}_name").alias("station_name"),
        )
        for end in ("origin", "dest")
    ]
    names = checkpoint(
        rides.select("base_date", "trips", F.inline(F.array(*endpoints)))
        .dropna(subset=["station_id", "station_name"])
        .groupBy("station_id", "station_name")
        .agg(
            F.min("base_date").alias("first_date"),
            F.max("base_date").alias("last_date"),
            F.sum("trips").alias("trips"),
        )
    )
    most_used_name = F.min_by("station_name", F.struct(-F.col("trips"), "station_name"))
    top_names = names.groupBy("station_id").agg(most_used_name.alias("usual_name"))
    is_usual = F.col("station_name") == F.col("usual_name")
    return names.join(top_names, "station_id").select(
        *names.columns, is_usual.alias("is_usual")
    )


def classify_activity(
    rides: DataFrame, master: DataFrame, as_of: date, dormant_days: int = DORMANT_DAYS
) -> DataFrame:
    """Summarize each master station's activity through ``as_of`` and its ``status`` on that date.

    A station is ``unused`` if it has no rides, ``dormant`` if its last ride is at least
    ``dormant_days`` days old, and ``active`` otherwise.
    """
    activity = (
        balance(rides.filter(F.col("base_date") <= as_of), ["base_date"])
        .groupBy("station_id")
        .agg(
            F.min("base_date").alias("first_date"),
            F.max("base_date").alias("last_date"),
            F.count("*").alias("active_days"),
        )
    )
    idle_days = F.datediff(F.lit(as_of), "last_date")
    status = (
        F.when(idle_days.isNull(), "unused")
        .when(idle_days >= dormant_days, "dormant")
        .otherwise("active")
    )
    master_activity = station_ids(master).join(activity, "station_id", "left")
    return master_activity.fillna(0, "active_days").withColumn("status", status)
