"""Tests for the train/test split, outlier removal, seasonal forecast and profile clustering."""

import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokeflow.forecasting import outliers
from spokeflow.forecasting.errors import round_to_trip_count
from spokeflow.forecasting.features import (
    FEATURE_KEY,
    build_demand_features,
    with_holdout,
)
from spokeflow.forecasting.profiles import cluster_profiles, build_daily_profiles
from spokeflow.forecasting.seasonal import forecast_rush_balances
from spokeflow.queries.common import read_demand
from spokeflow.queries.common_sql import LAYER_CTES
from spokeflow.queries.features import ml_holdout_split
from spokeflow.queries.flows_sql import NET_FLOW_ALL_CELLS
from spokeflow.queries.forecasts import (
    FIRST_FORECAST_DAY,
    forecast_rush_shortage,
    station_profile_clusters,
)
from tests.helpers import (
    assert_same_rows,
    bag,
    make_df,
    od_row,
    records,
    make_rides_df,
    root_mean_square,
    run_sql,
)

ALL_DATASETS = pytest.mark.parametrize(
    "data", ["sample_dir", "awkward_dir", "empty_dir"]
)


def test_holdout_is_about_twenty_percent_of_each_group(spark, sample_dir):
    split = ml_holdout_split(spark, sample_dir).toArrow()
    assert_same_rows(
        split.drop("is_test"), run_sql(sample_dir, f"{LAYER_CTES} FROM departures")
    )
    groups = defaultdict(list)
    for row in split.to_pylist():
        row |= {"month": row["base_date"].month, "all": None}
        for column in ("all", "dow", "day_part", "month", "station_id"):
            groups[column, row[column]].append(row["is_test"])
    for flags in groups.values():
        assert abs(np.mean(flags) - 0.2) <= 2 / math.sqrt(len(flags))


def test_holdout_depends_only_on_key_and_seed(spark, awkward_dir):
    features = read_demand(spark, awkward_dir)
    shuffled = features.repartition(5, "outflow").withColumn("outflow", F.lit(1))
    splits = (
        with_holdout(features),
        with_holdout(shuffled),
        with_holdout(features, seed=1),
    )
    baseline, same_seed, other_seed = (
        bag(split, *FEATURE_KEY, "is_test") for split in splits
    )
    assert baseline == same_seed != other_seed


def test_predictions_are_clipped_and_rounded_half_to_even(spark):
    df = make_df(spark, [(x,) for x in (-0.7, -0.4, 0.5, 1.5, 2.5, 2.51)], "x double")
    assert [row[0] for row in df.select(round_to_trip_count("x")).collect()] == [
        0,
        0,
        0,
        2,
        2,
        3,
    ]


def make_hourly_demand(spark, outflows):
    rows = [od_row(station, trips=trips) for station, trips in outflows.items()]
    return build_demand_features(make_rides_df(spark, rows))


def test_mean_equal_to_threshold_is_not_an_outlier(spark):
    features = make_hourly_demand(spark, {"A": 9, "B": 1, "C": 1, None: 1})
    assert bag(outliers.flag_outliers(features), "threshold", "is_outlier") == {
        (9.0, False): 3
    }
    result = outliers.remove_outliers(features, multiplier=2.5)
    assert (result.threshold, result.removed_stations, result.remaining_rows) == (
        7.5,
        1,
        2,
    )


def test_iterative_removal_detects_masked_outliers(spark):
    features = make_hourly_demand(
        spark, {"huge": 1000, "big": 100, "busy": 10} | dict.fromkeys("ABCDEFG", 1)
    )
    by_station = {
        row["station_id"]: row
        for row in records(outliers.remove_outliers_iteratively(features))
    }
    removal_rounds = [
        by_station[name]["removed_in_round"] for name in ("huge", "big", "busy", "A")
    ]
    assert removal_rounds == [1, 2, 3, None]
    assert (by_station["busy"]["threshold"], by_station["A"]["threshold"]) == (
        3 * 17 / 8,
        3.0,
    )


@ALL_DATASETS
def test_rush_forecast_ranks_all_known_stations_and_beats_zero_baseline(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    balances = run_sql(data_dir, f"{LAYER_CTES} FROM balances").to_pylist()
    observed = {
        (row["station_id"], row["base_date"]): row["balance"] for row in balances
    }
    known_stations = {station for station, day in observed if day < FIRST_FORECAST_DAY}
    rows = records(forecast_rush_shortage(spark, data_dir))
    assert len(rows) == 14 * len(known_stations)
    for day in (FIRST_FORECAST_DAY + timedelta(offset) for offset in range(14)):
        day_rows = [row for row in rows if row["base_date"] == day]
        day_rows.sort(key=lambda row: (row["predicted_balance"], row["station_id"]))
        assert [row["priority"] for row in day_rows] == list(
            range(1, len(known_stations) + 1)
        )
        actual = {row["station_id"]: row["actual_balance"] for row in day_rows}
        assert actual == {
            station: observed.get((station, day), 0) for station in known_stations
        }
    if data == "sample_dir":
        rmse = root_mean_square(
            row["predicted_balance"] - row["actual_balance"] for row in rows
        )
        assert rmse <= 0.8 * root_mean_square(row["actual_balance"] for row in rows)


def test_rush_forecast_learns_weekly_seasonality_without_leakage(spark):
    wednesday = date(2026, 3, 18)
    days = [wednesday + timedelta(offset) for offset in range(-14, 5)]
    rows = [
        ("A", day, -6 if day < wednesday else 99) for day in days if day.weekday() < 5
    ]
    balances = make_df(spark, rows, "station_id string, base_date date, balance bigint")
    forecast = forecast_rush_balances(balances, wednesday, days=6).orderBy("base_date")
    assert [row["predicted_balance"] for row in records(forecast)] == [
        -6,
        -6,
        -6,
        0,
        0,
        -6,
    ]


@ALL_DATASETS
def test_clustering_groups_similar_profiles(spark, request, data):
    data_dir = request.getfixturevalue(data)
    traffic = defaultdict(int)
    hourly_net_flow = defaultdict(lambda: np.zeros(24))
    for cell in run_sql(data_dir, NET_FLOW_ALL_CELLS).to_pylist():
        if cell["base_date"].weekday() < 5 and 0 <= cell["hour"] <= 23:
            traffic[cell["station_id"]] += cell["outflow"] + cell["inflow"]
            hourly_net_flow[cell["station_id"]][cell["hour"]] += cell["net_flow"]
    rows = records(station_profile_clusters(spark, data_dir))
    busy_stations = [
        (station, trips) for station, trips in traffic.items() if trips >= 100
    ]
    assert sorted((row["station_id"], row["traffic"]) for row in rows) == sorted(
        busy_stations
    )

    profiles = np.array(
        [hourly_net_flow[row["station_id"]] / row["traffic"] for row in rows]
    )
    cluster_ids = np.array([row["cluster_id"] for row in rows])
    assert set(cluster_ids) <= {0, 1, 2, 3}
    for row, profile in zip(rows, profiles):
        centroid = profiles[cluster_ids == row["cluster_id"]].mean(axis=0)
        assert row["centre_distance"] == pytest.approx(
            np.linalg.norm(profile - centroid)
        )
    if data == "sample_dir":
        inertia = sum(row["centre_distance"] ** 2 for row in rows)
        assert inertia <= ((profiles - profiles.mean(axis=0)) ** 2).sum() / 2


@pytest.mark.parametrize("stations", ["A", "ABC"])
def test_identical_profiles_share_a_cluster(spark, stations):
    rides = make_rides_df(spark, [od_row(station, None, 100) for station in stations])
    clustered = cluster_profiles(build_daily_profiles(rides))
    assert bag(clustered, "cluster_id", "centre_distance") == {(0, 0.0): len(stations)}
