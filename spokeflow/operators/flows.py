"""Outflow, inflow and net flow of stations.

The functions accept any DataFrame with ``origin_id``, ``dest_id`` and ``trips``, plus the time
columns to group ``by``. Both directions come from a single scan: each row is exploded into a
departure and an arrival, which are partially aggregated before the shuffle, so busy stations do
not cause skew. Net flow is inflow minus outflow; a negative value means the station loses bikes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.clock import with_calendar
from spokeflow.functions.ranking import sort_hash
from spokeflow.session import estimate_task_count

STATION_HOUR = ("base_date", "hour")
FLOWS = ("outflow", "inflow", "net_flow")
STATION_COLUMNS = ("station_id", "station_name", "lat", "lon")

# Values of agg_basis, indicating whether a row is bucketed by departure time or arrival time.
DEPARTURE_BASIS = "출발시간"
ARRIVAL_BASIS = "도착시간"


def _leg_struct(id_col: str, name: Column, outflow: Column, inflow: Column) -> Column:
    return F.struct(
        F.col(id_col).alias("station_id"),
        name.alias("station_name"),
        outflow.alias("outflow"),
        inflow.alias("inflow"),
    )


def _explode_legs(rides: DataFrame, by: Sequence[str]) -> DataFrame:
    """Explode each row into a departure (origin name, if any) and an arrival (null name)."""
    null_name = F.lit(None).cast("string")
    trips = F.col("trips")
    zero = F.lit(0)
    name = F.col("origin_name") if "origin_name" in rides.columns else null_name
    legs = F.array(
        _leg_struct("origin_id", name, trips, zero),
        _leg_struct("dest_id", null_name, zero, trips),
    )
    return rides.select(*by, F.inline(legs))


def _sum_legs(legs: DataFrame, *keys: str) -> DataFrame:
    return legs.groupBy(*keys).agg(
        *[F.sum(flow).alias(flow) for flow in ("outflow", "inflow")]
    )


def _with_net_flow(flows: DataFrame) -> DataFrame:
    return flows.withColumn("net_flow", F.col("inflow") - F.col("outflow"))


def outflow(rides: DataFrame, by: Sequence[str] = STATION_HOUR) -> DataFrame:
    """Sum departing trips per station id and name, including null keys."""
    keys = [
        F.col("origin_id").alias("station_id"),
        F.col("origin_name").alias("station_name"),
    ]
    return rides.groupBy(*keys, *by).agg(F.sum("trips").alias("outflow"))


def inflow(rides: DataFrame, by: Sequence[str] = STATION_HOUR) -> DataFrame:
    """Sum arriving trips per station id regardless of name, including null keys."""
    station_id = F.col("dest_id").alias("station_id")
    return rides.groupBy(station_id, *by).agg(F.sum("trips").alias("inflow"))


def balance(
    rides: DataFrame, by: Sequence[str] = STATION_HOUR, *, together: Sequence[str] = ()
) -> DataFrame:
    """Compute flows per non-null station id for each time bucket with a departure or arrival.

    If ``by`` is nearly as granular as the input, partial aggregation only wastes memory. In that
    case, pass partition keys as ``together``: rows are repartitioned first, with a partition count
    based on the row count, and later windows and aggregations on those keys need no extra shuffle.
    """
    legs = _explode_legs(rides.drop("origin_name"), by).filter(
        F.col("station_id").isNotNull()
    )
    if together:
        legs = legs.repartition(
            estimate_task_count(rides.sparkSession, 2 * rides.count()), *together
        )
    return _with_net_flow(_sum_legs(legs, "station_id", *by))


def filter_sides_by_basis(rides: DataFrame) -> DataFrame:
    """Keep ``origin_id`` only on departure-basis rows and ``dest_id`` only on arrival-basis rows.

    Other ids are set to null. Most rides appear under both bases, so this avoids double counting.
    """
    basis = F.col("agg_basis")
    masked_ids = {
        "origin_id": F.when(basis == DEPARTURE_BASIS, F.col("origin_id")),
        "dest_id": F.when(basis == ARRIVAL_BASIS, F.col("dest_id")),
    }
    return rides.withColumns(masked_ids)


def balance_by_basis(rides: DataFrame, by: Sequence[str] = STATION_HOUR) -> DataFrame:
    """Compute :func:`balance` with outflow by departure time and inflow by arrival time."""
    return balance(filter_sides_by_basis(rides), by)


def flow_sums(rides: DataFrame, by: Sequence[str] = STATION_HOUR) -> DataFrame:
    """Sum departures per station id and name, and arrivals per id with a null name.

    Results from separate batches can be combined with :func:`merge_flow_sums`.
    """
    return merge_flow_sums(_explode_legs(rides, by), by)


def merge_flow_sums(sums: DataFrame, by: Sequence[str] = STATION_HOUR) -> DataFrame:
    """Re-aggregate a union of :func:`flow_sums` results."""
    return _sum_legs(sums, "station_id", "station_name", *by)


def net_flow(sums: DataFrame, positions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute flows per station id, name and time bucket from :func:`flow_sums` output.

    Buckets without departures are dropped. Each name of an id gets the id's total inflow, and a
    null id gets zero. Coordinates are joined last, to the aggregates rather than the rides.
    """
    # Null ids can occur with every station name, so also partition them by name to avoid skew.
    keys = ("station_id", F.when(F.isnull("station_id"), F.col("station_name")), *by)
    arrivals = F.sum("inflow").over(Window.partitionBy(sort_hash(*keys), *keys))
    station_inflow = F.when(F.col("station_id").isNotNull(), arrivals).otherwise(0)
    departure_rows = sums.withColumn("inflow", station_inflow).filter(
        F.col("outflow") > 0
    )
    enriched_flows = _with_net_flow(departure_rows).join(
        positions, "station_id", "left"
    )
    return enriched_flows.select(*STATION_COLUMNS, *by, *FLOWS)


def hourly_net_flow(sums: DataFrame, positions: DataFrame) -> DataFrame:
    """Build the gold table: :func:`net_flow` per date and hour, with weekday and day part."""
    flows = with_calendar(net_flow(sums, positions, STATION_HOUR))
    return flows.select(
        *STATION_COLUMNS, "base_date", "dow", "day_part", "hour", *FLOWS
    )
