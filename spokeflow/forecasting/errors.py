"""Forecast error metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.forecasting.seasonal import forecast_slot_mean
from spokeflow.functions.clock import MORNING_RUSH
from spokeflow.functions.ranking import ascending, top_rows
from spokeflow.session import checkpoint

MIN_TEST_ROWS = 10
BIAS_Z_THRESHOLD = 2


def round_to_trip_count(prediction: Column | str) -> Column:
    """Convert a prediction to a count, rounding half to even. Negative and null values become 0."""
    return F.rint(F.greatest(prediction, F.lit(0.0))).cast("bigint")


def mae(prediction: Column) -> Column:
    """Return an aggregate expression for the mean absolute error against ``outflow``."""
    return F.avg(F.abs(prediction - F.col("outflow")))


def rmse(prediction: Column) -> Column:
    """Return an aggregate expression for the root mean squared error against ``outflow``."""
    return F.sqrt(F.avg((prediction - F.col("outflow")) ** 2))


def compute_errors_by_day_part(forecast: DataFrame, prediction_col: str) -> DataFrame:
    """Compute MAE and RMSE per day part and overall (``all``), ignoring null predictions."""
    error = F.col(prediction_col) - F.col("outflow")
    agg_exprs = {
        "test_rows": F.count("*"),
        "absolute": F.sum(F.abs(error)),
        "squared": F.sum(error**2),
    }
    day_part_totals = (
        forecast.filter(error.isNotNull())
        .groupBy(F.col("day_part").alias("segment"))
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    overall_totals = day_part_totals.agg(
        F.lit("all").alias("segment"),
        *[F.zeroifnull(F.sum(name)).alias(name) for name in agg_exprs],
    )
    return day_part_totals.unionByName(overall_totals).select(
        "segment",
        "test_rows",
        F.try_divide("absolute", "test_rows").alias("mae"),
        F.sqrt(F.try_divide("squared", "test_rows")).alias("rmse"),
    )


def get_worst_rush_errors(forecast: DataFrame, count: int = 10) -> DataFrame:
    """Return the morning-rush rows with the largest absolute error, ranked in ``error_rank``."""
    rush_errors = forecast.filter(F.col("day_part") == MORNING_RUSH).withColumn(
        "abs_error", F.abs(F.col("outflow") - F.col("predicted_outflow"))
    )
    sort_keys = [
        F.desc("abs_error"),
        *ascending("station_id", "base_date", "hour", "station_name"),
    ]
    return top_rows(rush_errors.drop("is_test"), sort_keys, count, "error_rank")


def compute_station_bias(forecast: DataFrame) -> DataFrame:
    """Compute each station's mean error on the test set and whether it is significant.

    The ``verdict`` is ``over`` or ``under`` beyond two standard errors, ``neither`` within them,
    and ``too_few`` with fewer than ten test rows.
    """
    outflow, predicted = (
        F.when(F.col("is_test"), F.col(name))
        for name in ("outflow", "predicted_outflow")
    )
    error = predicted - outflow
    test_count = F.count_if("is_test")
    by_station = forecast.dropna(subset="station_id").groupBy("station_id")
    station_metrics = by_station.agg(
        F.count("*").alias("feature_rows"),
        test_count.alias("test_rows"),
        F.avg(outflow).alias("mean_outflow"),
        F.avg(predicted).alias("mean_predicted"),
        F.avg(error).alias("bias"),
        mae(predicted).alias("mae"),
        F.try_divide(F.stddev_samp(error), F.sqrt(test_count)).alias("standard_error"),
    )
    bias = F.col("bias")
    margin_of_error = BIAS_Z_THRESHOLD * F.col("standard_error")
    verdict = (
        F.when(F.col("test_rows") < MIN_TEST_ROWS, "too_few")
        .when(bias > margin_of_error, "over")
        .when(bias < -margin_of_error, "under")
        .otherwise("neither")
    )
    return station_metrics.withColumn("verdict", verdict)


def compute_model_skill(forecast: DataFrame) -> DataFrame:
    """Compare test errors against a baseline: the training mean per station, weekday and hour.

    Returns one row per day part and one for ``all``. ``skill`` is the relative reduction in RMSE
    from the baseline; a negative value means the baseline outperforms the model.
    """
    day_part_counts = forecast.groupBy(F.col("day_part").alias("segment")).count()
    overall_count = forecast.agg(F.lit("all").alias("segment"), F.count("*"))
    segment_counts = day_part_counts.union(overall_count).toDF(
        "segment", "feature_rows"
    )
    test_df = checkpoint(forecast_slot_mean(forecast, ~F.col("is_test")))

    def compute_metrics(prediction_col: str, prefix: str) -> DataFrame:
        metrics = compute_errors_by_day_part(
            test_df.dropna(subset="expected_outflow"), prediction_col
        )
        return metrics.drop("test_rows").toDF(
            "segment", f"{prefix}_mae", f"{prefix}_rmse"
        )

    test_counts = compute_errors_by_day_part(test_df, "outflow").select(
        "segment", "test_rows"
    )
    return (
        segment_counts.join(test_counts, "segment", "left")
        .fillna(0, "test_rows")
        .join(compute_metrics("predicted_outflow", "model"), "segment", "left")
        .join(compute_metrics("expected_outflow", "baseline"), "segment", "left")
        .withColumn("skill", 1 - F.try_divide("model_rmse", "baseline_rmse"))
    )
