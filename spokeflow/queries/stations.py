"""Consistency checks between the station master, the station info list and the ride data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators import station_history, stations
from spokeflow.queries.common import read_info, read_master, read_raw, read_rides

LAST_HISTORY_DAY = date(2026, 5, 31)


def station_info_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spreadsheet stations with IDs normalized to the OD format.

    Title rows and rows without a number are dropped; ``102`` and ``102.0`` both become ``ST-102``.
    """
    return read_info(spark, data_dir)


def station_list_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the master to the info list to add station names and dock counts.

    Join keys are not deduplicated, so a duplicate ID in either list produces multiple rows.
    """
    return stations.join_master_with_info(
        read_master(spark, data_dir), read_info(spark, data_dir)
    )


def station_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many master rows have a match in the info list.

    A large unmatched share means the lists date from different times and should not be combined.
    """
    return stations.match_rate(read_master(spark, data_dir), read_info(spark, data_dir))


def info_only_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return info rows with no matching station in the master.

    These stations were retired after the spreadsheets were created, or have mistyped numbers.
    """
    info = read_info(spark, data_dir).select("station_id", "station_name", "district")
    return stations.find_unmatched_rows(info, read_master(spark, data_dir))


def master_only_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return master rows with no matching station in the info list.

    These stations have no district and no dock count in any report.
    """
    master = read_master(spark, data_dir).select("station_id")
    return stations.find_unmatched_rows(master, read_info(spark, data_dir))


def od_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the OD origins covered by each station list, to choose an enrichment source."""
    station_tables = read_master(spark, data_dir), read_info(spark, data_dir)
    return stations.origin_coverage(read_raw(spark, data_dir), *station_tables)


def unlisted_od_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations that have rides but no coordinates because they are not in the master."""
    station_tables = read_master(spark, data_dir), read_info(spark, data_dir)
    return stations.find_unlisted_stations(read_rides(spark, data_dir), *station_tables)


def repeated_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate IDs within each station list, which would cause join fan-out."""
    master = read_master(spark, data_dir)
    info = read_info(spark, data_dir)
    return stations.find_duplicate_ids(master=master, info=info)


def station_position_check(
    spark: SparkSession, data_dir: str, tolerance_m: int = stations.POSITION_TOLERANCE_M
) -> DataFrame:
    """Compare coordinates across both lists to check that matching IDs are the same station."""
    master = read_master(spark, data_dir)
    info = read_info(spark, data_dir)
    return stations.compare_positions(master, info, tolerance_m)


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each station's names and flag the most used one, to resolve name conflicts."""
    return station_history.build_name_history(read_rides(spark, data_dir))


def station_activity(
    spark: SparkSession, data_dir: str, as_of: date = LAST_HISTORY_DAY
) -> DataFrame:
    """Classify master stations as active, dormant or unused, to show which need no rebalancing."""
    rides = read_rides(spark, data_dir)
    master = read_master(spark, data_dir)
    return station_history.classify_activity(rides, master, as_of)
