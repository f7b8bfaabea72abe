"""The data dictionary: every stored table with its layer, columns and partitions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeflow.functions.clock import month_of
from spokeflow.functions.file_names import is_file_kind
from spokeflow.functions.readings import read_date
from spokeflow.schemas import (
    DELIVERY_COLUMNS,
    MASTER_COLUMNS,
    OD_COLUMNS,
    build_string_schema,
)

LAYERS = ("bronze", "silver", "gold")
# Key prefix and bucket count for the hash partitions shared by multiple files.
SHARED_KEY = "other-"
SHARED_KEYS = 16


@dataclass(frozen=True)
class Partition:
    """A partition column, either derived from each row or supplied by the writer."""

    name: str
    type: str
    derive: Callable[[], Column] | None = None


# Spark truncates an unpartitioned table before computing the new rows, but replaces a partition
# only after all rows are written. Tables that need no partitioning use this constant partition so
# that a failed overwrite does not lose data.
WHOLE = Partition("part", "int", lambda: F.lit(0))


@dataclass(frozen=True)
class Table:
    """A table definition. ``schema`` is the DDL for the columns exposed to readers."""

    layer: str
    name: str
    schema: str
    partitions: tuple[Partition, ...] = (WHOLE,)

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def columns(self) -> dict[str, str]:
        """Column names mapped to their data types."""
        return dict(field.split(" ", 1) for field in self.schema.split(", "))

    @property
    def stored_columns(self) -> dict[str, str]:
        """Column names and data types in storage order, with partition columns last."""
        keys = {partition.name: partition.type for partition in self.partitions}
        return {
            name: dtype for name, dtype in self.columns.items() if name not in keys
        } | keys


def file_key() -> Column:
    """Return the partition key for ``source_file``.

    Period and daily snapshot files are partitioned by name. All other names, including null, are
    hashed into a fixed set of buckets, so the partition count is bounded by the date range.
    """
    file_name = F.col("source_file")
    bucket_key = F.concat(
        F.lit(SHARED_KEY), F.pmod(F.hash(file_name), F.lit(SHARED_KEYS))
    )
    return F.when(is_file_kind(file_name, "period", "snapshot"), file_name).otherwise(
        bucket_key
    )


def text_day() -> Column:
    """Return the raw ``base_date`` as a yyyyMMdd integer, or 0 if it cannot be parsed."""
    return F.when(
        read_date("base_date").isNotNull(), F.trim("base_date").cast("int")
    ).otherwise(0)


MONTH = Partition("month", "int", month_of)
DAY = Partition("day", "int", lambda: month_of() * 100 + F.dayofmonth("base_date"))
TEXT_DAY = Partition("day", "int", text_day)
FILE = Partition("file_key", "string", file_key)
PERIOD = Partition("period", "string", lambda: F.col("period"))
LOAD = Partition("load", "string")
BATCH = Partition("batch_id", "bigint")

_STATION = "station_id string, station_name string, lat double, lon double"
_DELIVERY = build_string_schema(DELIVERY_COLUMNS)
_INFO = build_string_schema(
    "station_id station_no station_name district lat lon docks".split()
)
_REFUSED = "file_path string, status string"
_ENRICHED = (
    "base_date date, base_time int, hour bigint, agg_basis string, "
    "origin_id string, origin_name string, origin_lat double, origin_lon double, "
    "dest_id string, dest_name string, dest_lat double, dest_lon double, "
    "trips int, ride_minutes double, meters double, "
    "dow int, day_part string, km double, avg_kmh double"
)
_KEYED = (
    "base_date date, base_time int, agg_basis string, origin_id string, dest_id string, "
    "trips int, ride_minutes double, meters double, source_file string, outcome string"
)
_NET_FLOW = (
    f"{_STATION}, base_date date, dow int, day_part string, hour bigint, "
    "outflow bigint, inflow bigint, net_flow bigint"
)
_RUSH = (
    f"{_STATION}, base_date date, dow int, "
    "rush_outflow bigint, rush_inflow bigint, rush_net_flow bigint"
)
_DEMAND = (
    "station_id string, station_name string, base_date date, dow int, hour bigint, "
    "day_part string, outflow bigint"
)
_FLOW_SUMS = (
    "station_id string, station_name string, base_date date, hour bigint, "
    "outflow bigint, inflow bigint"
)
_OUTFLOW = "station_id string, base_date date, hour bigint, outflow bigint"

# Monthly batch tables.
OD_LANDED = Table(
    "bronze", "od_landed", build_string_schema(("file_path", *OD_COLUMNS)), (LOAD,)
)
REFUSED_FILES = Table("bronze", "refused_files", _REFUSED, (LOAD,))
EXPIRED_FILES = Table(
    "bronze", "expired_files", "file_path string, period string, deleted boolean"
)
STATION_MASTER = Table(
    "bronze", "station_master", build_string_schema(("file_path", *MASTER_COLUMNS))
)
STATION_INFO = Table("bronze", "station_info", f"file_path string, {_INFO}")
WORKBOOK_INFO = Table(
    "bronze", "workbook_info", f"file_path string, row_no bigint, {_INFO}"
)
OD_ENRICHED = Table("silver", "od_enriched", _ENRICHED, (MONTH,))
OD_REJECTS = Table("silver", "od_rejects", f"{_DELIVERY}, reason string")
STATION_NET_FLOW = Table("gold", "station_net_flow", _NET_FLOW, (MONTH,))
RUSH_HOUR_REBALANCING = Table("gold", "rush_hour_rebalancing", _RUSH, (MONTH,))
ML_FEATURES = Table("gold", "ml_features", _NET_FLOW)
DEMAND_FORECAST = Table(
    "gold", "demand_forecast", f"{_DEMAND}, is_test boolean, predicted_outflow bigint"
)
MODEL_RUNS = Table(
    "gold",
    "model_runs",
    "run_id string, run_name string, logged_at timestamp, params map<string,string>, "
    "total_rows bigint, stations bigint, test_rows bigint, metrics map<string,double>, "
    "model_path string",
    (Partition("run_id", "string"),),
)

# Tables updated incrementally with each delivery.
OD_HISTORY = Table("bronze", "od_history", _DELIVERY, (FILE, LOAD))
FILE_FLOW_LEDGER = Table(
    "silver",
    "file_flow_ledger",
    f"{_FLOW_SUMS}, source_file string",
    (MONTH, FILE, LOAD),
)
OD_KEYED = Table("silver", "od_keyed", _KEYED, (MONTH,))
NEW_DAYS_FORECAST = Table(
    "gold",
    "new_days_forecast",
    f"{_DEMAND}, known_station boolean, predicted_outflow bigint",
)

# Streaming tables. A ledger stores each day's running totals as of a micro-batch.
OD_PERIODS = Table(
    "bronze",
    "od_periods",
    build_string_schema(("file_path", "period", *OD_COLUMNS)),
    (PERIOD, BATCH),
)
REFUSED_PERIOD_FILES = Table("bronze", "refused_period_files", _REFUSED, (BATCH,))
PERIOD_OD_ENRICHED = Table("silver", "period_od_enriched", _ENRICHED, (MONTH, BATCH))
PERIOD_OD_REJECTS = Table("silver", "period_od_rejects", OD_REJECTS.schema, (BATCH,))
OD_UNIQUE = Table(
    "bronze", "od_unique", build_string_schema(OD_COLUMNS), (TEXT_DAY, BATCH)
)
LIVE_OD_ENRICHED = Table("silver", "live_od_enriched", _ENRICHED, (MONTH, BATCH))
LIVE_OD_REJECTS = Table("silver", "live_od_rejects", OD_REJECTS.schema, (BATCH,))
NET_FLOW_LEDGER = Table("silver", "net_flow_ledger", _FLOW_SUMS, (DAY, BATCH))
RUSH_LEDGER = Table("silver", "rush_ledger", _FLOW_SUMS, (DAY, BATCH))
OUTFLOW_LEDGER = Table("silver", "outflow_ledger", _OUTFLOW, (DAY, BATCH))
LIVE_NET_FLOW = Table("gold", "live_net_flow", _NET_FLOW, (DAY,))
LIVE_RUSH_PRIORITY = Table(
    "gold", "live_rush_priority", f"priority int, {_RUSH}", (DAY,)
)
DEMAND_ALERTS = Table(
    "gold", "demand_alerts", f"{_OUTFLOW}, usual_outflow double", (DAY,)
)


def all_tables() -> list[Table]:
    """Return all tables in this module, in definition order."""
    return [value for value in globals().values() if isinstance(value, Table)]
