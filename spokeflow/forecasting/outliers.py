"""Detect, remove and inspect stations with unusually high demand.

A station is an outlier if its mean hourly outflow is strictly above ``multiplier`` times the mean
of all feature rows. Rows with a null station id count toward that mean but not as a station.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.lookup import broadcast_if_small
from spokeflow.functions.ranking import ascending
from spokeflow.operators.flows import STATION_COLUMNS
from spokeflow.session import checkpoint_with_metrics

log = logging.getLogger(__name__)

MULTIPLIER = 3
# The label of the overall mean in a comparison.
OVERALL_LABEL = "전체 평균"


@dataclass(frozen=True)
class OutlierRemovalResult:
    """Feature rows of non-outlier stations, with summary statistics for the removal."""

    features: DataFrame
    threshold: float | None
    removed_stations: int
    remaining_rows: int


def _outlier_threshold(multiplier: float) -> Column:
    """Return the threshold, dividing last so rounding cannot flag a mean exactly equal to it."""
    return F.sum("total_outflow") * multiplier / F.sum("feature_rows")


def _compute_station_means(
    features: DataFrame, multiplier: float
) -> tuple[DataFrame, float | None]:
    """Compute per-station row count, total and mean outflow, plus the threshold, in one pass."""
    totals = features.groupBy("station_id").agg(
        F.count("*").alias("feature_rows"), F.sum("outflow").alias("total_outflow")
    )
    means = totals.withColumn(
        "mean_outflow", F.col("total_outflow") / F.col("feature_rows")
    )
    means, metrics = checkpoint_with_metrics(
        means, threshold=_outlier_threshold(multiplier)
    )
    return means, metrics["threshold"]


def flag_outliers(features: DataFrame, multiplier: float = MULTIPLIER) -> DataFrame:
    """Return each station's row count and mean outflow, with the threshold and ``is_outlier``."""
    means, threshold = _compute_station_means(features, multiplier)
    threshold = F.lit(threshold).cast("double")
    return means.dropna(subset="station_id").select(
        "station_id",
        "feature_rows",
        "mean_outflow",
        threshold.alias("threshold"),
        (F.col("mean_outflow") > threshold).alias("is_outlier"),
    )


def remove_outliers(
    features: DataFrame, multiplier: float = MULTIPLIER
) -> OutlierRemovalResult:
    """Remove all rows of outlier stations, applying the threshold once."""
    stations = flag_outliers(features, multiplier)
    is_inlier = ~F.col("is_outlier")
    summary = stations.agg(
        F.max("threshold"),
        F.count_if(~is_inlier),
        F.zeroifnull(F.sum(F.when(is_inlier, F.col("feature_rows")))),
    ).first()
    log.info("outlier threshold %s removes %d stations and leaves %d rows", *summary)
    outlier_ids = broadcast_if_small(stations.filter(~is_inlier).select("station_id"))
    inliers = features.dropna(subset="station_id").join(
        outlier_ids, "station_id", "left_anti"
    )
    return OutlierRemovalResult(inliers, *summary)


def remove_outliers_iteratively(
    features: DataFrame, multiplier: float = MULTIPLIER
) -> DataFrame:
    """Repeat outlier removal until convergence and report the round that removed each station.

    Each removal lowers the threshold, so the remaining stations are those at or below the latest
    threshold. Each iteration therefore needs only one aggregation over the station totals.
    """
    means, initial_threshold = _compute_station_means(features, multiplier)
    mean = F.col("mean_outflow")
    thresholds = [initial_threshold]
    while thresholds[-1] is not None:
        remaining = means.filter(
            F.col("station_id").isNull() | (mean <= min(thresholds))
        )
        next_threshold = remaining.agg(_outlier_threshold(multiplier)).first()[0]
        if next_threshold == thresholds[-1]:
            break
        thresholds.append(next_threshold)
    threshold_array = F.lit(thresholds).cast("array<double>")
    removal_round = F.nullifzero(
        F.array_position(
            F.transform(threshold_array, lambda threshold: mean > threshold), True
        )
    )
    stations = means.dropna(subset="station_id").select(
        "station_id", mean, removal_round.cast("int").alias("removed_in_round")
    )
    threshold_index = F.coalesce("removed_in_round", F.lit(len(thresholds)))
    return stations.withColumn(
        "threshold", F.element_at(threshold_array, threshold_index)
    )


def compare_station_mean(features: DataFrame, station_id: str) -> DataFrame:
    """Return the overall and the station's mean outflow as two rows, rounded to one decimal."""
    station_outflow = F.when(F.col("station_id") == station_id, F.col("outflow"))
    means = [
        F.struct(
            F.lit(label).alias("label"), F.round(F.avg(values), 1).alias("mean_outflow")
        )
        for label, values in (
            (OVERALL_LABEL, F.col("outflow")),
            (station_id, station_outflow),
        )
    ]
    return features.agg(F.array(*means).alias("means")).select(F.inline("means"))


def look_up_station(features: DataFrame, station_id: str) -> DataFrame:
    """Return a station's coordinates and the name that sorts first, or no rows if not found."""
    station_df = features.filter(F.col("station_id") == station_id).select(
        *STATION_COLUMNS
    )
    return station_df.orderBy(*ascending("station_name")).limit(1)
