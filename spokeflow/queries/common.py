"""Shared defaults and input readers for the query modules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokeflow.forecasting.features import build_demand_features
from spokeflow.operators.rides import parse_valid_rides
from spokeflow.operators.stations import info_from_sheets, station_positions
from spokeflow.plans.layers import compute_net_flow
from spokeflow.sources.inputs import read_input
from spokeflow.sources.landing import LandingArchive

RUN_DATE = date(2026, 6, 11)


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw OD history."""
    return read_input(spark, data_dir, "od_raw")


def read_rides(spark: SparkSession, data_dir: str, table: str = "od_raw") -> DataFrame:
    """Read an OD input table and return its valid, typed rows."""
    return parse_valid_rides(read_input(spark, data_dir, table))


def read_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw station master."""
    return read_input(spark, data_dir, "station_master")


def read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one coordinate pair per station from the station master."""
    return station_positions(read_master(spark, data_dir))


def read_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read station info from the worksheet rows."""
    return info_from_sheets(read_input(spark, data_dir, "station_sheet"))


def read_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net flow per station, date and hour from the OD history."""
    return compute_net_flow(read_rides(spark, data_dir), read_master(spark, data_dir))


def read_demand(spark: SparkSession, data_dir: str, table: str = "od_raw") -> DataFrame:
    """Build the demand model features from an OD input table."""
    return build_demand_features(read_rides(spark, data_dir, table))


def read_archive(spark: SparkSession, data_dir: str) -> LandingArchive:
    """Read the archived landing directories."""
    return LandingArchive(read_input(spark, data_dir, "landing_files"))
