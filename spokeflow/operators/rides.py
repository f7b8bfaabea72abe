"""Parse raw string OD rows into typed rides, enriched silver rows and rejects.

An OD row counts the ``trips`` from one station to another in one five-minute slot. It is valid if
its date and time can be parsed, it has at least one trip, and its distance is non-negative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.clock import extract_hour, with_calendar
from spokeflow.functions.lookup import Lookup
from spokeflow.functions.readings import (
    read_date,
    read_integer,
    read_number,
    with_parsed_columns,
)
from spokeflow.schemas import OD_COLUMNS, require_columns


def _reject_reason(
    date_col: str, time_col: str, trips_col: str, meters_col: str
) -> Column:
    """Return the first validation rule that the parsed columns fail, or null if all pass."""
    return F.expr(f"""CASE WHEN {date_col} IS NULL THEN 'bad_date'
                 WHEN {time_col} IS NULL THEN 'bad_time'
                 WHEN {trips_col} IS NULL THEN 'bad_trips'
                 WHEN {trips_col} <= 0 THEN 'no_trips'
                 WHEN {meters_col} IS NULL THEN 'bad_meters'
                 WHEN {meters_col} < 0 THEN 'negative_meters' END""")


def parse_valid_rides(raw: DataFrame) -> DataFrame:
    """Return valid, typed rows with ``hour``, ``dow`` and ``day_part``. Duplicates are kept.

    The time is parsed first so that a downstream filter on the hour can skip parsing the rest.
    """
    require_columns(raw, OD_COLUMNS, "raw OD rows")
    with_parsed_time = with_parsed_columns(raw, base_time=read_integer("base_time"))
    parsed = with_parsed_columns(
        with_parsed_time,
        base_date=read_date("base_date"),
        trips=read_integer("trips"),
        meters=read_number("meters"),
    )
    reason = _reject_reason("base_date", "base_time", "trips", "meters")
    derived_cols = {"ride_minutes": read_number("ride_minutes"), "hour": extract_hour()}
    return with_calendar(parsed.filter(reason.isNull()).withColumns(derived_cols))


def with_reject_reason(raw: DataFrame) -> DataFrame:
    """Add the silver rejection ``reason`` to the raw rows, or null if the row is valid."""
    require_columns(raw, OD_COLUMNS, "raw OD rows")
    parsed_cols = {
        "read_date": read_date("base_date"),
        "read_time": read_integer("base_time"),
        "read_trips": read_integer("trips"),
        "read_meters": read_number("meters"),
    }
    reason = _reject_reason(*parsed_cols)
    return with_parsed_columns(raw, **parsed_cols).select(
        *raw.columns, reason.alias("reason")
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows rejected by :func:`parse_valid_rides`, each with its ``reason``."""
    return with_reject_reason(raw).filter(F.col("reason").isNotNull())


def speed_kmh(meters: Column, minutes: Column) -> Column:
    """Return the speed in km/h, or null if the duration is not positive."""
    return F.when(minutes > 0, F.try_divide(meters / 1000, minutes / 60))


def with_coordinates(rides: DataFrame, positions: Lookup) -> DataFrame:
    """Set origin and destination coordinates from ``positions``; unmatched stations get nulls."""
    for endpoint in ("origin", "dest"):
        columns = {f"{endpoint}_lat": "lat", f"{endpoint}_lon": "lon"}
        rides = positions.attach(rides.drop(*columns), f"{endpoint}_id", **columns)
    return rides


def enrich(rides: DataFrame, positions: Lookup) -> DataFrame:
    """Build silver rows: valid rides with coordinates, plus distance and speed to two decimals."""
    meters = F.col("meters")
    return with_coordinates(rides.drop("source_file"), positions).withColumns(
        {
            "km": F.round(meters / 1000, 2),
            "avg_kmh": F.round(speed_kmh(meters, F.col("ride_minutes")), 2),
        }
    )
