"""Demand model training, run tracking and forecast publishing."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.forecasting.demand_model import BoostingParams, DemandModel
from spokeflow.forecasting.errors import mae, rmse, round_to_trip_count
from spokeflow.forecasting.features import DEMAND_COLUMNS, with_holdout
from spokeflow.forecasting.outliers import MULTIPLIER, remove_outliers
from spokeflow.functions.clock import month_of
from spokeflow.session import checkpoint, run_concurrently, unique_name
from spokeflow.sources import tables
from spokeflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ALL_STATIONS = "all_stations"
SINGLE_STATION = "single_station"
OUTLIER_REMOVED = "outlier_removed"


@dataclass(frozen=True)
class TrainingRun:
    """A trained model with its train/test data, parameters and evaluation results.

    The metrics are computed on the test set: ``mae``, ``rmse`` and ``mean_rmse``, the RMSE of a
    baseline that always predicts the training mean.
    """

    name: str
    features: DataFrame
    model: DemandModel
    params: dict[str, object]
    counts: dict[str, int]
    metrics: dict[str, float | None]

    def forecast(self) -> DataFrame:
        """Score all of the run's rows, adding the unrounded prediction as ``predicted_outflow``."""
        scored = self.model.predict(self.features).drop("known_station")
        return scored.withColumnRenamed("prediction", "predicted_outflow")


def split_features(features: DataFrame) -> DataFrame:
    """Select the model columns, add the ``is_test`` flag and checkpoint the result for reuse."""
    return checkpoint(with_holdout(features.select(*DEMAND_COLUMNS)))


def _evaluate_model(
    model: DemandModel, test_df: DataFrame, train_mean: float | None
) -> DataFrame:
    """Return one row of (test_rows, mae, rmse, mean_rmse) for stations known to the model."""
    prediction = F.col("prediction")
    return (
        model.predict(test_df)
        .filter("known_station")
        .agg(
            F.count("*").alias("test_rows"),
            mae(prediction).alias("mae"),
            rmse(prediction).alias("rmse"),
            rmse(F.lit(train_mean).cast("double")).alias("mean_rmse"),
        )
    )


def _train_model(
    name: str, split: DataFrame, boosting: BoostingParams, **params: object
) -> TrainingRun:
    summary = split.agg(
        F.count("*"),
        F.count_distinct("station_id"),
        F.avg(F.when(~F.col("is_test"), F.col("outflow"))),
    )
    model, (total_rows, stations, train_mean) = run_concurrently(
        split.sparkSession, partial(DemandModel.train, split, boosting), summary.first
    )
    metrics = (
        _evaluate_model(model, split.filter("is_test"), train_mean).first().asDict()
    )
    counts = {
        "total_rows": total_rows,
        "stations": stations,
        "test_rows": metrics.pop("test_rows"),
    }
    log.info("run %s: %s, %s", name, counts, metrics)
    return TrainingRun(name, split, model, asdict(boosting) | params, counts, metrics)


def train_all_stations(
    split: DataFrame, boosting: BoostingParams = BoostingParams()
) -> TrainingRun:
    """Train and evaluate a model on the full output of :func:`split_features`."""
    return _train_model(ALL_STATIONS, split, boosting)


def train_single_station(
    split: DataFrame, station_id: str, boosting: BoostingParams = BoostingParams()
) -> TrainingRun:
    """Train and evaluate a model on a single station."""
    station_df = split.filter(F.col("station_id") == station_id)
    return _train_model(SINGLE_STATION, station_df, boosting, station_id=station_id)


def train_without_outliers(
    split: DataFrame,
    multiplier: float = MULTIPLIER,
    boosting: BoostingParams = BoostingParams(),
) -> TrainingRun:
    """Train and evaluate a model with outlier stations removed.

    Outliers are detected across both train and test rows, and the remaining stations are re-encoded.
    """
    filtered = remove_outliers(split, multiplier)
    return _train_model(
        OUTLIER_REMOVED,
        checkpoint(filtered.features),
        boosting,
        outlier_multiplier=multiplier,
        outlier_threshold=filtered.threshold,
        removed_stations=filtered.removed_stations,
    )


def _as_map(values: Mapping[str, object]) -> Column:
    return F.create_map(*[F.lit(part) for entry in values.items() for part in entry])


def log_run(warehouse: Warehouse, run: TrainingRun, run_id: str | None = None) -> str:
    """Save the model, append a record to the run log and return its ``run_id``.

    The record is written last, so every logged run has a fully saved model. Pass a stable
    ``run_id`` to make retries idempotent: logging the same ID again leaves a single record.
    """
    run_id = run_id or unique_name(run.name)
    model_path = str(warehouse.location / "models" / unique_name(run.name))
    run.model.save(model_path)
    record = {
        "run_id": F.lit(run_id),
        "run_name": F.lit(run.name),
        "logged_at": F.current_timestamp(),
        "params": _as_map({name: str(value) for name, value in run.params.items()}),
        **{name: F.lit(count) for name, count in run.counts.items()},
        "metrics": _as_map(run.metrics),
        "model_path": F.lit(model_path),
    }
    run_df = warehouse.spark.range(1, numPartitions=1).withColumns(record).drop("id")
    warehouse.append(tables.MODEL_RUNS, run_df, run_id=run_id)
    return run_id


def read_runs(warehouse: Warehouse, run_ids: Sequence[str] | None = None) -> DataFrame:
    """Read logged runs, optionally by ID, with common parameters and metrics as columns."""
    predicate = None if run_ids is None else F.col("run_id").isin(*run_ids)
    param_types = {"n_estimators": "int", "max_depth": "int", "learning_rate": "double"}
    metrics = ("mae", "rmse", "mean_rmse", "common_rmse")
    return warehouse.read(tables.MODEL_RUNS, predicate).select(
        "*",
        *[
            F.col("params")[name].cast(dtype).alias(name)
            for name, dtype in param_types.items()
        ],
        *[F.col("metrics")[name].alias(name) for name in metrics],
    )


def load_latest_model(
    warehouse: Warehouse, run_name: str = ALL_STATIONS
) -> DemandModel:
    """Load the model from the most recently logged run named ``run_name``."""
    runs = warehouse.read(tables.MODEL_RUNS, F.col("run_name") == run_name)
    path = runs.agg(F.max_by("model_path", "logged_at")).first()[0]
    if path is None:
        raise LookupError(f"no run called {run_name!r} has been logged")
    return DemandModel.load(warehouse.spark, path)


def publish_forecast(
    warehouse: Warehouse,
    features: DataFrame,
    boosting: BoostingParams = BoostingParams(),
    run_id: str | None = None,
) -> int:
    """Retrain on all stations, overwrite the forecast, log the run and return the row count."""
    run = train_all_stations(split_features(features), boosting)
    forecast = run.forecast().withColumn(
        "predicted_outflow", round_to_trip_count("predicted_outflow")
    )
    result = warehouse.replace(tables.DEMAND_FORECAST, forecast)
    log_run(warehouse, run, run_id)
    return result.rows


def score_new_days(warehouse: Warehouse, features: DataFrame, start_date: date) -> int:
    """Score rows on or after ``start_date`` with the latest saved model and write the forecast."""
    new_rows = features.filter(F.col("base_date") >= start_date).select(*DEMAND_COLUMNS)
    predicted = F.when(F.col("known_station"), round_to_trip_count("prediction"))
    scored = load_latest_model(warehouse).predict(new_rows)
    forecast = scored.withColumn("predicted_outflow", predicted).drop("prediction")
    return warehouse.replace(tables.NEW_DAYS_FORECAST, forecast).rows


def compare_runs(
    warehouse: Warehouse,
    features: DataFrame,
    station_id: str,
    boosting: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Train and log the three model variants on the same split, and return their logged results.

    Removing outliers makes the test set easier, so ``common_rmse`` evaluates both multi-station
    models on the same data: the test rows of the non-outlier stations.
    """
    split = split_features(features)
    single_station, all_stations, no_outliers = run_concurrently(
        warehouse.spark,
        partial(train_single_station, split, station_id, boosting),
        partial(train_all_stations, split, boosting),
        partial(train_without_outliers, split, boosting=boosting),
    )

    def with_common_rmse(run: TrainingRun) -> TrainingRun:
        metrics = _evaluate_model(
            run.model, no_outliers.features.filter("is_test"), None
        ).first()
        return replace(run, metrics=run.metrics | {"common_rmse": metrics["rmse"]})

    runs = (
        single_station,
        with_common_rmse(all_stations),
        with_common_rmse(no_outliers),
    )
    logged_runs = read_runs(warehouse, [log_run(warehouse, run) for run in runs])
    return logged_runs.select(
        "run_name", "total_rows", "stations", "test_rows", "mae", "rmse", "common_rmse"
    )


def backtest_months(
    features: DataFrame,
    months: Sequence[str],
    boosting: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Backtest each month (yyyyMM), training on all earlier rows and scoring known stations."""
    features = checkpoint(features.select(*DEMAND_COLUMNS))

    def backtest(month: str) -> DataFrame:
        train_df = features.filter(month_of() < int(month))
        model = DemandModel.train(
            train_df.withColumn("is_test", F.lit(False)), boosting
        )
        train_rows, train_mean = train_df.agg(F.count("*"), F.avg("outflow")).first()
        return _evaluate_model(
            model, features.filter(month_of() == int(month)), train_mean
        ).select(
            F.lit(month).alias("test_month"),
            F.lit(train_rows).cast("bigint").alias("train_rows"),
            "*",
        )

    results = run_concurrently(
        features.sparkSession, *[partial(backtest, month) for month in months]
    )
    return reduce(DataFrame.unionByName, results)
