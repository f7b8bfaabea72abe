"""Queries for the feature table, feature encoding, train/test split and outlier stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeflow.forecasting import outliers
from spokeflow.forecasting.features import encode, station_codes, with_holdout
from spokeflow.functions.lookup import broadcast_if_small
from spokeflow.plans import layers
from spokeflow.queries.common import read_demand, read_net_flow, read_positions
from spokeflow.session import checkpoint
from spokeflow.sources import tables
from spokeflow.sources.warehouse import ScratchWarehouse

SUSPECT_STATION = "ST-1718"


def ml_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the demand models' feature table, sorted by station, date and hour."""
    warehouse = ScratchWarehouse(spark)
    layers.build_features(warehouse, read_net_flow(spark, data_dir))
    return warehouse.read(tables.ML_FEATURES)


def ml_encoded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the station and day part features for the model.

    Station codes are assigned in lexicographic id order, so they don't depend on row order.
    """
    features = checkpoint(read_demand(spark, data_dir))
    return encode(features, broadcast_if_small(station_codes(features)))


def ml_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the feature rows to a deterministic 80/20 train/test split.

    The split uses a hash of each row's key, so all runs can be compared on the same rows.
    """
    return with_holdout(read_demand(spark, data_dir))


def outlier_stations(
    spark: SparkSession, data_dir: str, multiplier: float = outliers.MULTIPLIER
) -> DataFrame:
    """Flag stations whose mean hourly outflow exceeds ``multiplier`` times the overall mean.

    A few of these high-volume stations cause the model's largest errors.
    """
    return outliers.flag_outliers(read_demand(spark, data_dir), multiplier)


def features_without_outliers(
    spark: SparkSession, data_dir: str, multiplier: float = outliers.MULTIPLIER
) -> DataFrame:
    """Return the training features with outlier stations removed.

    Filtering is per station, not per row. The threshold and counts are logged.
    """
    return outliers.remove_outliers(
        checkpoint(read_demand(spark, data_dir)), multiplier
    ).features


def outlier_stations_iterated(
    spark: SparkSession, data_dir: str, multiplier: float = outliers.MULTIPLIER
) -> DataFrame:
    """Repeat outlier removal until convergence to detect outliers masked by larger ones."""
    return outliers.remove_outliers_iteratively(
        read_demand(spark, data_dir), multiplier
    )


def station_mean_compare(
    spark: SparkSession, data_dir: str, station_id: str = SUSPECT_STATION
) -> DataFrame:
    """Compare a station's mean outflow with the overall mean.

    Check this first when a station has consistently large forecast errors.
    """
    return outliers.compare_station_mean(read_demand(spark, data_dir), station_id)


def station_lookup(
    spark: SparkSession, data_dir: str, station_id: str = SUSPECT_STATION
) -> DataFrame:
    """Look up a station's name and coordinates in the feature table.

    If the station has multiple names, the first in lexicographic order is returned.
    """
    positions = read_positions(spark, data_dir)
    features = read_demand(spark, data_dir).join(positions, "station_id", "left")
    return outliers.look_up_station(features, station_id)
