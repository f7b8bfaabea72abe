"""Day-ahead forecast of hourly outflow per station, using data through the previous day.

A linear regression combines running means per station and hour: by weekday, by day type, by day
type over the last two weeks, and two scaled to the station's recent demand level. The weights are
fitted on the weeks before the first forecast day, while the means are updated daily.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.clock import is_working_day
from spokeflow.operators.alerts import hourly_outflow
from spokeflow.session import (
    checkpoint,
    checkpoint_with_metrics,
    checkpoint_to_parquet,
    estimate_task_count,
)

TRAINING_DAYS = 42
FEATURES = (
    "weekday_mean",
    "kind_mean",
    "recent_mean",
    "at_weeks_level",
    "at_days_level",
)

# Additive smoothing for the level ratio, so a few rides at a low-volume station barely affect it.
_SMOOTHING_TRIPS = 20


def _build_dense_hourly_outflow(
    rides: DataFrame, history_from: date, first_day: date, last_day: date
) -> DataFrame:
    """Return zero-filled hourly outflow for stations with departures before ``first_day``."""
    valid_rides = rides.filter(
        F.col("hour").between(0, 23) & (F.col("base_date") <= last_day)
    )
    sparse_outflow = checkpoint(hourly_outflow(valid_rides))
    stations = (
        sparse_outflow.filter(F.col("base_date") < first_day)
        .select("station_id")
        .distinct()
    )
    stations, metrics = checkpoint_with_metrics(stations, stations=F.count("*"))
    num_rows = metrics["stations"] * ((last_day - history_from).days + 1) * 24
    num_partitions = estimate_task_count(rides.sparkSession, num_rows)

    def explode_range_if_null(col_name: str, start: Column, stop: Column) -> Column:
        return F.explode(
            F.when(F.isnull(col_name), F.sequence(start, stop)).otherwise(
                F.array(col_name)
            )
        )

    # The date range bounds the rows per station, and the aggregation and windows share one shuffle.
    # Each station's zero-fill rows are shuffled as one placeholder row with a null date and hour.
    grouped = (
        sparse_outflow.unionByName(
            stations.withColumn("outflow", F.lit(0)), allowMissingColumns=True
        )
        .repartition(num_partitions, "station_id")
        .withColumn(
            "base_date",
            explode_range_if_null("base_date", F.lit(history_from), F.lit(last_day)),
        )
        .withColumn(
            "hour", explode_range_if_null("hour", F.lit(0), F.lit(23).cast("bigint"))
        )
        .groupBy("station_id", "base_date", "hour")
    )
    hourly_totals = grouped.agg(
        F.sum("outflow").alias("outflow"), F.min("outflow").alias("least")
    )
    return hourly_totals.filter(F.col("least") == 0).drop("least")


def _with_features(hourly_df: DataFrame) -> DataFrame:
    """Add the ``FEATURES`` columns, each computed from earlier days only."""

    def lookback_window(
        *partition_cols: Column | str, days: int | None = None
    ) -> Window:
        window = Window.partitionBy("station_id", *partition_cols).orderBy("day")
        return window.rangeBetween(-days if days else Window.unboundedPreceding, -1)

    def running_mean(*partition_cols: str, days: int | None = None) -> Column:
        return F.zeroifnull(
            F.avg("outflow").over(lookback_window("hour", *partition_cols, days=days))
        )

    def level_adjusted_mean(days: int) -> Column:
        actual, expected = (
            F.sum(name).over(lookback_window(days=days))
            for name in ("outflow", "kind_mean")
        )
        level_ratio = (actual + _SMOOTHING_TRIPS) / (expected + _SMOOTHING_TRIPS)
        return F.zeroifnull(F.col("kind_mean") * level_ratio)

    calendar_cols = {
        "day": F.unix_date("base_date"),
        "weekday": F.weekday("base_date"),
        "kind": is_working_day(),
    }
    means = [
        running_mean("weekday"),
        running_mean("kind"),
        running_mean("kind", days=14),
    ]
    means_df = hourly_df.withColumns(calendar_cols).withColumns(
        dict(zip(FEATURES, means))
    )
    return means_df.withColumns(
        dict(zip(FEATURES[3:], [level_adjusted_mean(7), level_adjusted_mean(1)]))
    ).drop(*calendar_cols)


def forecast_day_ahead(
    rides: DataFrame, history_from: date, first_day: date, last_day: date
) -> DataFrame:
    """Return hourly ``outflow``, ``baseline_outflow`` and ``predicted_outflow`` for the date range.

    The baseline is the mean for the same hour and weekday on earlier days since ``history_from``.
    The prediction falls back to the baseline if the training data has no departures.
    """
    base_date = F.col("base_date")
    features = _with_features(
        _build_dense_hourly_outflow(rides, history_from, first_day, last_day)
    )
    features = checkpoint_to_parquet(
        features.filter(base_date >= first_day - timedelta(TRAINING_DAYS))
    )
    train_df = features.filter((base_date < first_day) & (F.col("kind_mean") > 0))
    predicted = F.col("weekday_mean")
    if not train_df.filter(F.col("outflow") > 0).isEmpty():
        regressor = LinearRegression(
            labelCol="outflow", fitIntercept=False, solver="normal"
        )
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
            train_df
        )
        # Round away floating-point noise caused by nondeterministic summation order.
        weights = regressor.fit(vectors).coefficients.toArray().round(6).tolist()
        predicted = sum(F.col(name) * weight for name, weight in zip(FEATURES, weights))
    return features.filter(base_date >= first_day).select(
        "station_id",
        "base_date",
        "hour",
        "outflow",
        F.col("weekday_mean").alias("baseline_outflow"),
        F.greatest(predicted, F.lit(0.0)).alias("predicted_outflow"),
    )
