"""Graph analysis of the station network, with stations as nodes and routes as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.clock import in_morning_rush
from spokeflow.functions.graph import connected_components
from spokeflow.functions.lookup import Lookup
from spokeflow.functions.ranking import top_rows_per_group
from spokeflow.operators.stations import station_districts, station_ids
from spokeflow.session import checkpoint, checkpoint_with_metrics

_STEPS_PER_CHECKPOINT = 5


def route_trips(rides: DataFrame) -> DataFrame:
    """Sum trips per origin-destination pair, excluding null station ids."""
    rides_with_ids = rides.dropna(subset=["origin_id", "dest_id"])
    return rides_with_ids.groupBy("origin_id", "dest_id").agg(
        F.sum("trips").alias("trips")
    )


def top_rush_destinations(rides: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each origin's top morning-rush destinations and trip shares, excluding round trips."""
    routes = route_trips(
        rides.filter(in_morning_rush() & (F.col("origin_id") != F.col("dest_id")))
    )
    totals = routes.groupBy("origin_id").agg(F.sum("trips").alias("total"))
    order = [F.desc("trips"), F.asc("dest_id")]
    top_routes = top_rows_per_group(routes, "origin_id", order, top_n, "dest_rank")
    share = F.col("trips") / F.col("total")
    return top_routes.join(totals, "origin_id").select(
        "origin_id", "dest_rank", "dest_id", "trips", share.alias("trip_share")
    )


def district_flows(rides: DataFrame, info: DataFrame) -> DataFrame:
    """Count trips and routes per origin and destination district, including within a district.

    Stations without a known district are grouped under null.
    """
    districts = Lookup(station_districts(info), "station_id")
    routes = route_trips(rides)
    routes = districts.attach(routes, "origin_id", origin_district="district")
    routes = districts.attach(routes, "dest_id", dest_district="district")
    return routes.groupBy("origin_district", "dest_district").agg(
        F.sum("trips").alias("trips"), F.count("*").alias("routes")
    )


def _filter_routes_by_stations(routes: DataFrame, stations: DataFrame) -> DataFrame:
    """Keep routes whose origin and destination are both in ``stations``.

    Uses inner joins because Spark would push semi-joins below the aggregate, onto the skewed rides.
    """
    for join_key in ("origin_id", "dest_id"):
        routes = routes.join(
            stations.select(F.col("station_id").alias(join_key)), join_key
        )
    return routes


def find_service_areas(
    rides: DataFrame, master: DataFrame, min_trips: int = 20
) -> DataFrame:
    """Group master stations into connected components over edges with at least ``min_trips`` trips.

    Edge weights sum both directions. Each area is labeled with its smallest station id.
    """
    stations = station_ids(master)
    edge_cols = ("origin_id", "dest_id")
    undirected_rides = rides.filter(F.col("origin_id") != F.col("dest_id")).withColumns(
        {"origin_id": F.least(*edge_cols), "dest_id": F.greatest(*edge_cols)}
    )
    edges = route_trips(undirected_rides).filter(F.col("trips") >= min_trips)
    labels = connected_components(
        _filter_routes_by_stations(edges, stations).select(*edge_cols)
    )
    members = stations.join(labels, F.col("station_id") == F.col("node"), "left")
    area_id = F.coalesce("label", "station_id").alias("area_id")
    members = checkpoint(members.select("station_id", area_id))
    area_sizes = Lookup(members.groupBy("area_id").count(), "area_id")
    station_areas = area_sizes.attach(members, "area_id", area_size="count")
    return station_areas.select("station_id", "area_id", "area_size")


def simulate_fleet_drift(
    rides: DataFrame, master: DataFrame, steps: int = 20
) -> DataFrame:
    """Compute each station's fleet share after ``steps`` Markov chain steps from a uniform start.

    Transition probabilities are proportional to route trips; a station without departures keeps
    its share. ``drift_ratio`` is the final share divided by the initial share.
    """
    stations, metrics = checkpoint_with_metrics(
        station_ids(master), stations=F.count("*")
    )
    routes = _filter_routes_by_stations(route_trips(rides), stations)
    self_loops = stations.select(
        F.col("station_id").alias("origin_id"),
        F.col("station_id").alias("dest_id"),
        F.lit(0).alias("trips"),
    )
    routes = routes.unionByName(self_loops).withColumnRenamed("origin_id", "station_id")
    totals = routes.groupBy("station_id").agg(F.sum("trips").alias("total"))
    prob = F.coalesce(F.try_divide("trips", "total"), F.lit(1.0)).alias("chance")
    transitions = checkpoint(
        routes.join(totals, "station_id").select("station_id", "dest_id", prob)
    )

    ratios = stations.withColumn("drift_ratio", F.lit(1.0))
    for step in range(steps):
        if step and step % _STEPS_PER_CHECKPOINT == 0:
            ratios = checkpoint(ratios)
        ratios = (
            transitions.join(ratios.hint("shuffle_hash"), "station_id")
            .groupBy(F.col("dest_id").alias("station_id"))
            .agg(F.sum(F.col("drift_ratio") * F.col("chance")).alias("drift_ratio"))
        )
    share = F.try_divide("drift_ratio", F.lit(metrics["stations"]))
    return ratios.select("station_id", share.alias("fleet_share"), "drift_ratio")
