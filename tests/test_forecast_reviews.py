"""Tests for forecast evaluation: bias, skill score and day-ahead accuracy against a baseline."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from spokeflow.forecasting.day_ahead import (
    _build_dense_hourly_outflow,
    forecast_day_ahead,
)
from spokeflow.forecasting.errors import compute_model_skill, compute_station_bias
from spokeflow.queries import forecasts
from tests.helpers import bag, make_df, od_row, records, make_rides_df, root_mean_square

FORECAST_SCHEMA = (
    "station_id string, is_test boolean, outflow bigint, predicted_outflow bigint, "
    "day_part string, hour bigint, dow int"
)


def index_by_first_column(df):
    return {key: values for key, *values in bag(df)}


def test_bias_is_flagged_beyond_two_standard_errors_given_enough_rows(spark):
    rows = [("over", True, 5, 6), ("over", True, 5, 8)] * 5 + [("over", False, 5, 99)]
    rows += [("noisy", True, 5, 0), ("noisy", True, 5, 12)] * 5 + [
        ("under", True, 3, 2)
    ] * 10
    rows += [("few", True, 1, 9), ("untested", False, 1, 1), (None, True, 1, 1)]
    actual = index_by_first_column(
        compute_station_bias(make_df(spark, rows, FORECAST_SCHEMA))
    )
    assert actual == {
        "over": [11, 10, 5, 7, 2, 2, pytest.approx(1 / 3), "over"],
        "noisy": [10, 10, 5, 6, 1, 6, pytest.approx(2), "neither"],
        "under": [10, 10, 3, 2, -1, 1, 0, "under"],
        "few": [1, 1, 1, 9, 8, 8, None, "too_few"],
        "untested": [1, 0, None, None, None, None, None, "too_few"],
    }


def test_model_skill_uses_training_means_as_baseline(spark):
    rows = [(None, False, outflow, 0, "rush", 8, 1) for outflow in (2, 4)]
    rows += [("A", False, 9, 0, "night", 1, 1), (None, True, 7, 6, "rush", 8, 1)]
    rows += [("A", True, 5, 8, "other", 12, 1)]
    assert index_by_first_column(
        compute_model_skill(make_df(spark, rows, FORECAST_SCHEMA))
    ) == {
        "rush": [3, 1, 1, 1, 4, 4, 0.75],
        "night": [1, 0, None, None, None, None, None],
        "other": [1, 1, 3, 3, 0, 0, None],
        "all": pytest.approx(
            [5, 2, 2, math.sqrt(5), 2, math.sqrt(8), 1 - math.sqrt(5 / 8)]
        ),
    }
    assert bag(compute_model_skill(make_df(spark, [], FORECAST_SCHEMA))) == {
        ("all", 0, 0, *[None] * 5): 1
    }


def test_day_ahead_forecast_has_no_leakage_from_target_day_or_later(spark):
    history = [
        od_row("A", trips=day % 5 + 1, day=f"202603{day:02}") for day in range(1, 23)
    ]
    history += [od_row("B", day="20250101"), od_row("C", time=2400), od_row(None)]

    def run_forecast(future_rows):
        days = date(2026, 3, 1), date(2026, 3, 23), date(2026, 3, 24)
        rows = bag(
            forecast_day_ahead(make_rides_df(spark, history + future_rows), *days)
        )
        return {
            (station, day.day, hour): values for station, day, hour, *values in rows
        }

    control = run_forecast([])
    spiked = run_forecast([od_row(name, trips=90, day="20260323") for name in "AD"])
    assert set(spiked) == {
        (name, day, n) for name in "AB" for day in (23, 24) for n in range(24)
    }
    # The earlier Mondays, 2, 9 and 16 March, had 3, 5 and 2 trips.
    assert spiked["A", 23, 8][:2] == [90, 10 / 3] and spiked["B", 23, 8] == [0, 0, 0]
    assert control["A", 23, 8][1:] == pytest.approx(spiked["A", 23, 8][1:])
    assert control["A", 24, 8][2] != spiked["A", 24, 8][2]


@pytest.mark.parametrize(
    "days", [[], [2], range(1, 23)], ids=["no rides", "one ride", "constant"]
)
def test_day_ahead_forecast_handles_degenerate_history(spark, days):
    rides = make_rides_df(spark, [od_row(day=f"202603{day:02}") for day in days])
    monday = date(2026, 3, 23)
    rows = records(forecast_day_ahead(rides, date(2026, 3, 1), monday, monday))
    assert len(rows) == 24 * bool(days)
    assert all(0 <= row["predicted_outflow"] < 1.5 for row in rows)


def test_dense_hourly_outflow_scales_partitions_with_station_count(spark, monkeypatch):
    monkeypatch.setattr("spokeflow.session.MAX_TASK_ROWS", 480, raising=False)
    rides = make_rides_df(spark, [od_row(f"ST-{number}") for number in range(300)])
    hourly_df = _build_dense_hourly_outflow(
        rides, date(2026, 3, 2), date(2026, 3, 3), date(2026, 3, 3)
    )
    partition_sizes = bag(hourly_df, F.spark_partition_id())
    assert (
        partition_sizes.total() == 300 * 48
        and max(partition_sizes.values()) <= 2.5 * 480
    )


def test_day_ahead_forecast_beats_weekday_mean_baseline(spark, sample_dir):
    table = forecasts.forecast_day_ahead(spark, sample_dir).toArrow()
    actual, baseline, predicted = (column.to_numpy() for column in table.columns[-3:])
    assert predicted.min() >= 0
    assert root_mean_square(predicted - actual) < 0.99 * root_mean_square(
        baseline - actual
    )
