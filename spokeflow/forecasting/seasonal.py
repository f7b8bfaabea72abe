"""Forecasts from each station's weekly seasonality, using aggregations only and no training."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.forecasting.features import join_null_safe
from spokeflow.functions.ranking import ascending, add_row_index
from spokeflow.session import checkpoint, checkpoint_with_metrics

# Weeks of history at which the weekday mean and its day-type prior have equal weight.
PRIOR_WEEKS = 12


def forecast_slot_mean(features: DataFrame, is_train: Column) -> DataFrame:
    """Return test rows with ``expected_outflow``, the training mean per station, dow and hour.

    Slots without training data fall back to the overall training mean and set ``used_fallback``.
    """
    features, metrics = checkpoint_with_metrics(
        features, mean=F.avg(F.when(is_train, F.col("outflow")))
    )
    slot_keys = ("station_id", "dow", "hour")
    slot_means = (
        features.filter(is_train)
        .groupBy(*slot_keys)
        .agg(F.avg("outflow").alias("own_mean"))
    )
    return join_null_safe(features.filter(~is_train), slot_means, *slot_keys).select(
        *features.columns,
        F.coalesce("own_mean", F.lit(metrics["mean"])).alias("expected_outflow"),
        F.isnull("own_mean").alias("used_fallback"),
    )


def forecast_weekly_mean(features: DataFrame, first_day: date) -> DataFrame:
    """Apply :func:`forecast_slot_mean` from ``first_day`` onward and add a rounded prediction."""
    forecast = forecast_slot_mean(features, F.col("base_date") < first_day)
    rounded_prediction = (
        F.rint("expected_outflow").cast("bigint").alias("predicted_outflow")
    )
    return forecast.select(
        *features.columns, "expected_outflow", rounded_prediction, "used_fallback"
    )


def _predict_weekday_balances(
    history: DataFrame, first_day: date, prior_weeks: float
) -> DataFrame:
    """Return (station_id, ahead, predicted_balance) for 0 to 6 days after ``first_day``."""
    age_days = F.datediff(F.lit(first_day), "base_date")
    weekday_sums = [
        F.sum(F.when((age_days + offset) % 7 == 0, F.col("balance")))
        for offset in range(7)
    ]
    weekday_stats = (
        history.groupBy("station_id")
        .agg(
            F.max(age_days).alias("age"),
            F.array(*map(F.zeroifnull, weekday_sums)).alias("sums"),
        )
        .select("station_id", "age", F.posexplode("sums").alias("ahead", "total"))
        .withColumn("days", F.floor((F.col("age") + F.col("ahead")) / 7))
    )
    day_type_window = Window.partitionBy(
        "station_id", (F.col("ahead") + first_day.weekday()) % 7 < 5
    )
    prior = F.zeroifnull(
        F.try_divide(
            F.sum("total").over(day_type_window), F.sum("days").over(day_type_window)
        )
    )
    smoothed_mean = F.try_divide(
        F.col("total") + prior * prior_weeks, F.col("days") + prior_weeks
    )
    return weekday_stats.select(
        "station_id", "ahead", F.zeroifnull(smoothed_mean).alias("predicted_balance")
    )


def predict_balances(
    balances: DataFrame,
    first_day: date,
    days: int = 14,
    prior_weeks: float = PRIOR_WEEKS,
) -> DataFrame:
    """Return each known station's ``predicted_balance`` for ``days`` mornings from ``first_day``.

    The prediction is the station's mean balance on that weekday since it was first used, counting
    mornings without rides as 0. With little history, it shrinks toward the station's mean for
    working days or weekends. Only balances before ``first_day`` are used.
    """
    week_offsets = F.explode(F.lit(list(range(0, days, 7)))).alias("start")
    return (
        _predict_weekday_balances(
            balances.filter(F.col("base_date") < first_day), first_day, prior_weeks
        )
        .select("*", week_offsets)
        .withColumn(
            "base_date", F.date_add(F.lit(first_day), F.col("start") + F.col("ahead"))
        )
        .filter(F.col("base_date") < first_day + timedelta(days))
        .select("station_id", "base_date", "predicted_balance")
    )


def forecast_rush_balances(
    balances: DataFrame,
    first_day: date,
    days: int = 14,
    prior_weeks: float = PRIOR_WEEKS,
) -> DataFrame:
    """Rank the output of :func:`predict_balances` within each day and add ``actual_balance``."""
    balances = checkpoint(balances)
    forecast = predict_balances(balances, first_day, days, prior_weeks).join(
        balances.filter(F.col("base_date") >= first_day),
        ["station_id", "base_date"],
        "left",
    )
    ranked = add_row_index(
        forecast, ascending("base_date", "predicted_balance", "station_id"), "no"
    )
    rank_offsets = ranked.groupBy("base_date").agg(F.min("no").alias("first_no"))
    # Safe to broadcast: there is only one row per forecast day.
    return ranked.join(F.broadcast(rank_offsets), "base_date").select(
        "station_id",
        "base_date",
        F.zeroifnull("balance").alias("actual_balance"),
        "predicted_balance",
        (F.col("no") - F.col("first_no") + 1).cast("int").alias("priority"),
    )
