"""Queries for demand forecasts, error metrics and the training run log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.forecasting import day_ahead, errors, profiles, seasonal
from spokeflow.operators import transfers
from spokeflow.operators.flows import filter_sides_by_basis
from spokeflow.operators.shortages import rush_balances
from spokeflow.plans import training
from spokeflow.queries.common import read_demand, read_positions, read_rides
from spokeflow.session import checkpoint
from spokeflow.sources import tables
from spokeflow.sources.warehouse import ScratchWarehouse

FIRST_HISTORY_DAY = date(2026, 3, 1)
FIRST_FORECAST_DAY = date(2026, 5, 18)
LAST_FORECAST_DAY = date(2026, 5, 31)
FIRST_NEW_DAY = date(2026, 6, 1)
PLANNED_DAYS = 14
BACKTEST_MONTHS = ("202604", "202605")
TRIAL_STATION = "ST-1645"


def baseline_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Build a baseline forecast from historical mean outflow per station, day of week and hour.

    Rows before ``first_day`` are used for training, and all remaining rows are scored.
    """
    return seasonal.forecast_weekly_mean(read_demand(spark, data_dir), first_day)


def baseline_error_metrics(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Compute the baseline's MAE and RMSE, overall and by day part.

    A trained model must outperform the baseline to justify its cost.
    """
    forecast = baseline_forecast(spark, data_dir, first_day)
    return errors.compute_errors_by_day_part(forecast, "expected_outflow")


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all stations, log the run, and write an integer forecast for every row.

    Gradient-boosted trees predict hourly outflow from station, day of week, hour and day part. Rows
    flagged ``is_test`` are held out of training and used for the logged error metrics.
    """
    warehouse = ScratchWarehouse(spark)
    training.publish_forecast(warehouse, read_demand(spark, data_dir))
    return warehouse.read(tables.DEMAND_FORECAST)


def forecast_worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-stations model's ten largest hourly errors in the morning rush.

    Use this to identify stations that need investigation.
    """
    return errors.get_worst_rush_errors(demand_forecast(spark, data_dir), 10)


def forecast_station_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify stations that the all-stations model systematically over- or underpredicts.

    Bias is significant if it exceeds two standard errors on at least ten holdout rows.
    """
    return errors.compute_station_bias(demand_forecast(spark, data_dir))


def forecast_model_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the all-stations model with the baseline mean per station, day of week and hour.

    Both use the same train/test split and are evaluated overall and by day part.
    """
    return errors.compute_model_skill(demand_forecast(spark, data_dir))


def forecast_day_ahead(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_FORECAST_DAY,
    last_day: date = LAST_FORECAST_DAY,
    history_from: date = FIRST_HISTORY_DAY,
) -> DataFrame:
    """Forecast each station's hourly outflow one day ahead.

    Hours with no rides are included. To avoid data leakage, each day's forecast uses only rides
    from earlier days.
    """
    rides = read_rides(spark, data_dir)
    return day_ahead.forecast_day_ahead(rides, history_from, first_day, last_day)


def forecast_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all stations and return the run's logged parameters and metrics.

    ``mean_rmse`` is the baseline error from always predicting the mean; ``rmse`` should be lower.
    """
    warehouse = ScratchWarehouse(spark)
    run = training.train_all_stations(
        training.split_features(read_demand(spark, data_dir))
    )
    run_log = training.read_runs(warehouse, [training.log_run(warehouse, run)])
    params = ("n_estimators", "max_depth", "learning_rate")
    return run_log.select(
        "run_name", *params, "total_rows", "test_rows", "mae", "rmse", "mean_rmse"
    )


def forecast_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train without outlier stations, log the run, and return its unrounded forecast.

    Excluding outliers focuses the tree splits on typical stations. The stored forecast is not
    modified.
    """
    run = training.train_without_outliers(
        training.split_features(read_demand(spark, data_dir))
    )
    training.log_run(ScratchWarehouse(spark), run)
    return run.forecast().fillna(0.0, "predicted_outflow")


def forecast_single_station(
    spark: SparkSession, data_dir: str, station_id: str = TRIAL_STATION
) -> DataFrame:
    """Train on a single station, log the run, and return its unrounded forecast.

    This gives an upper bound on how much of the station's demand day of week and hour can explain.
    """
    station_demand = read_demand(spark, data_dir).filter(
        F.col("station_id") == station_id
    )
    run = training.train_single_station(
        training.split_features(station_demand), station_id
    )
    training.log_run(ScratchWarehouse(spark), run)
    return run.forecast()


def forecast_run_comparison(
    spark: SparkSession, data_dir: str, station_id: str = TRIAL_STATION
) -> DataFrame:
    """Compare the single-station, all-stations and outlier-free training runs.

    Each run has its own test set; ``common_rmse`` evaluates the two multi-station runs on the same
    rows.
    """
    return training.compare_runs(
        ScratchWarehouse(spark), read_demand(spark, data_dir), station_id
    )


def forecast_new_days(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_NEW_DAY
) -> DataFrame:
    """Train and save a model on historical data, then use it to score newly delivered days.

    The model is not retrained on the new data, so stations unseen during training get no
    forecast.
    """
    warehouse = ScratchWarehouse(spark)
    run = training.train_all_stations(
        training.split_features(read_demand(spark, data_dir))
    )
    training.log_run(warehouse, run)
    training.score_new_days(
        warehouse, read_demand(spark, data_dir, "od_snapshot"), first_day
    )
    return warehouse.read(tables.NEW_DAYS_FORECAST)


def forecast_monthly_backtest(
    spark: SparkSession, data_dir: str, months: Sequence[str] = BACKTEST_MONTHS
) -> DataFrame:
    """Backtest monthly retraining by evaluating each month with a model trained on prior months.

    Unlike a random split, this never leaks future data into training.
    """
    return training.backtest_months(read_demand(spark, data_dir), months)


def forecast_rush_shortage(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Rank stations by predicted morning-rush shortage for each of the next 14 days.

    This supports scheduling trucks in advance. Predictions use only data before ``first_day``.
    """
    balances = rush_balances(read_rides(spark, data_dir))
    return seasonal.forecast_rush_balances(balances, first_day, PLANNED_DAYS)


def _forecast_and_actual_balances(
    spark: SparkSession, data_dir: str, first_day: date
) -> tuple[DataFrame, DataFrame]:
    """Return 14 days of predicted and actual integer rush balances, without double-counting."""
    balances = rush_balances(filter_sides_by_basis(read_rides(spark, data_dir)))
    balances = checkpoint(
        balances.filter(F.col("base_date") < first_day + timedelta(PLANNED_DAYS))
    )
    forecast = seasonal.predict_balances(balances, first_day, PLANNED_DAYS)
    rounded_balance = F.rint("predicted_balance").cast("bigint").alias("balance")
    actual = balances.filter(F.col("base_date") >= first_day)
    return forecast.select("station_id", "base_date", rounded_balance), actual


def forecast_transfer_plan(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Plan bike transfers ahead of the morning rush for each of the next 14 days.

    Transfers offset the predicted balances, shortest distance first and within 1 km. The plan uses
    only data before ``first_day``, and each ride is counted once per direction.
    """
    predicted, _ = _forecast_and_actual_balances(spark, data_dir, first_day)
    return transfers.plan_transfers(predicted, read_positions(spark, data_dir))


def forecast_transfer_outcomes(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Measure how much actual shortage the planned transfers relieve or cause each morning.

    This shows whether the forecast is accurate enough for dispatching trucks.
    """
    predicted, actual = _forecast_and_actual_balances(spark, data_dir, first_day)
    transfer_plan = transfers.plan_transfers(predicted, read_positions(spark, data_dir))
    return transfers.evaluate_transfer_plan(transfer_plan, actual)


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their working-day net flow profiles.

    The clusters separate residential and workplace stations, which need bikes at opposite times.
    """
    return profiles.cluster_profiles(
        profiles.build_daily_profiles(read_rides(spark, data_dir))
    )
