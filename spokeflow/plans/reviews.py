"""Audits and model diagnostics that depend only on existing warehouse tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.forecasting.demand_model import BoostingParams
from spokeflow.forecasting.errors import (
    rmse,
    round_to_trip_count,
    get_worst_rush_errors,
)
from spokeflow.forecasting.outliers import MULTIPLIER, flag_outliers
from spokeflow.functions.clock import MORNING_RUSH
from spokeflow.operators import stations
from spokeflow.operators.audits import row_counts
from spokeflow.plans.training import log_run, train_without_outliers
from spokeflow.session import checkpoint
from spokeflow.sources import tables
from spokeflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Raw rows are stored in one of these tables, depending on the ingestion method.
_RAW_TABLES = (tables.OD_LANDED, tables.OD_PERIODS, tables.OD_HISTORY)


def stored_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return (layer, table_name, row_count) per table, or raise ``LookupError`` if none exist."""
    tables_by_layer: dict[str, dict[str, DataFrame]] = {}
    for table in filter(warehouse.holds, tables.all_tables()):
        tables_by_layer.setdefault(table.layer, {})[table.name] = warehouse.read(table)
    if not tables_by_layer:
        raise LookupError(f"there are no tables at {warehouse.location}")
    return row_counts(tables_by_layer)


def _read_first_non_empty(warehouse: Warehouse, *candidates: tables.Table) -> DataFrame:
    non_empty = (
        t for t in candidates if warehouse.holds(t) and warehouse.partitions(t)
    )
    return warehouse.read(next(non_empty, candidates[0]))


def audit_stations(warehouse: Warehouse) -> DataFrame:
    """Report each station ID's presence and row counts in the master, info and raw OD tables.

    Logs the match rate between master and station info, and their coverage of origin stations.
    Station info comes from the CSV exports, falling back to the workbooks if there are none.
    """
    raw = _read_first_non_empty(warehouse, *_RAW_TABLES)
    master = warehouse.read(tables.STATION_MASTER)
    info = _read_first_non_empty(warehouse, tables.STATION_INFO, tables.WORKBOOK_INFO)
    ids = checkpoint(stations.id_usage(raw, master, info))
    origins = ids.filter(F.col("od_rows") > 0).select(
        F.col("station_id").alias("origin_id")
    )
    log.info("master against info list: %s", stations.match_rate(master, info).first())
    log.info(
        "origins covered: %s", stations.origin_coverage(origins, master, info).first()
    )
    return ids


def _log_largest_errors(forecast: DataFrame, means: DataFrame) -> None:
    errors = get_worst_rush_errors(forecast).collect()
    for error in errors:
        log.info("worst morning miss: %s", error)
    overall = forecast.agg(F.avg("outflow")).first()[0]
    for row in means.filter(
        F.col("station_id").isin([e.station_id for e in errors])
    ).collect():
        log.info(
            "mean outflow: %.1f at %s, %.1f in all",
            row.mean_outflow,
            row.station_id,
            overall,
        )


def review_outliers(
    warehouse: Warehouse,
    multiplier: float = MULTIPLIER,
    boosting: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Retrain without the outlier stations, and compare each station's errors before and after.

    The new model uses the same test set and prediction rounding as the stored forecast. It is
    saved and logged as a run; the feature and forecast tables are not modified. Also logs the
    forecast's largest morning rush-hour errors and the mean outflow of those stations.
    """
    features, forecast = map(
        warehouse.read, (tables.ML_FEATURES, tables.DEMAND_FORECAST)
    )
    means = flag_outliers(features, multiplier)
    _log_largest_errors(forecast, means)
    run = train_without_outliers(
        forecast.drop("predicted_outflow"), multiplier, boosting
    )
    log_run(warehouse, run)

    predicted = F.col("predicted_outflow")
    is_test = F.col("is_test")
    rush_error = F.when(
        F.col("day_part") == MORNING_RUSH, F.abs(predicted - F.col("outflow"))
    )
    before = forecast.groupBy("station_id").agg(
        F.max(rush_error).alias("worst_rush_error"),
        F.count_if(is_test).alias("test_rows"),
        rmse(F.when(is_test, predicted)).alias("rmse_before"),
    )
    scored = run.forecast().filter(is_test & predicted.isNotNull())
    after = scored.groupBy("station_id").agg(
        rmse(round_to_trip_count(predicted)).alias("rmse_after")
    )
    station_attrs = [
        F.min(column).alias(column) for column in ("station_name", "lat", "lon")
    ]
    return (
        features.groupBy("station_id")
        .agg(*station_attrs)
        .join(means, "station_id")
        .join(before, "station_id", "left")
        .join(after, "station_id", "left")
        .fillna(0, "test_rows")
    )
