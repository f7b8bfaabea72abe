"""Column expressions for the local hour, day of week, day part and month."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Day part labels, ordered by code, and the hours each one covers.
MORNING_RUSH = "출근"
EVENING_RUSH = "퇴근"
NIGHT = "심야"
OFF_PEAK = "기타"
DAY_PARTS = (MORNING_RUSH, EVENING_RUSH, NIGHT, OFF_PEAK)
DAY_PART_HOURS = {
    MORNING_RUSH: (7, 8, 9),
    EVENING_RUSH: (18, 19, 20),
    NIGHT: (23, 24, 0, 1, 2, 3, 4, 5),
}


def extract_hour(time_column: str = "base_time") -> Column:
    """Extract the hour from a numeric HHMM time, without validating its range."""
    return F.floor(F.col(time_column) / 100)


def day_of_week(day: str = "base_date") -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1


def month_of(day: Column | str = "base_date") -> Column:
    """Return the month of a date as a yyyyMM integer."""
    return F.year(day) * 100 + F.month(day)


def classify_day_part(
    hour: str = "hour",
    parts: Mapping[str, Iterable[int]] = DAY_PART_HOURS,
    default: str = OFF_PEAK,
) -> Column:
    """Return the first label in ``parts`` that covers the hour, or ``default`` if none does."""
    labels = [
        F.when(F.expr(f"`{hour}` IN ({', '.join(map(str, hours))})"), label)
        for label, hours in parts.items()
    ]
    return F.coalesce(*labels, F.lit(default))


def in_morning_rush(hour: str = "hour") -> Column:
    """Return whether the hour is in the morning rush (07:00 to 09:59)."""
    hours = DAY_PART_HOURS[MORNING_RUSH]
    return F.col(hour).between(min(hours), max(hours))


def is_working_day(day: str = "base_date") -> Column:
    """Return whether the date falls on Monday to Friday. Holidays are not excluded."""
    return F.weekday(day) < 5


def working_day_number(day: str = "base_date") -> Column:
    """Return a sequential working day index in which Monday directly follows Friday."""
    monday = F.unix_date(day) - F.weekday(day)
    return F.floor(monday / 7) * 5 + F.weekday(day)


def with_calendar(df: DataFrame) -> DataFrame:
    """Add ``dow`` and ``day_part`` columns, derived from ``base_date`` and ``hour``."""
    return df.withColumns({"dow": day_of_week(), "day_part": classify_day_part()})
