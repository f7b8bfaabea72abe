"""Test demand model training, persistence and run logging using a few shallow trees."""

import random

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from spokeflow.forecasting.demand_model import MODEL_INPUTS, BoostingParams, DemandModel
from spokeflow.forecasting.features import FEATURE_KEY, build_demand_features, encode
from spokeflow.plans import training
from spokeflow.queries.common import read_demand
from spokeflow.sources import tables
from tests.helpers import assert_same_rows, bag, od_row, records, make_rides_df

SMALL_MODEL_PARAMS = BoostingParams(n_estimators=3, max_depth=3)


@pytest.fixture(scope="module")
def split(spark, awkward_dir):
    return training.split_features(read_demand(spark, awkward_dir))


@pytest.fixture(scope="module")
def run(split):
    return training.train_all_stations(split, SMALL_MODEL_PARAMS)


def collect_predictions(scored_df):
    return scored_df.select(*FEATURE_KEY, "prediction").toArrow()


def test_training_on_weighted_aggregates_matches_row_level_training(split, run):
    train_df = split.filter("NOT is_test")
    assembler = VectorAssembler(inputCols=MODEL_INPUTS, outputCol="features")
    assembled_df = assembler.transform(encode(train_df, run.model.codes))
    estimator = GBTRegressor(
        labelCol="outflow", maxIter=3, maxDepth=3, stepSize=0.1, maxBins=1024
    )
    expected_df = estimator.fit(assembled_df).transform(assembled_df)
    assert_same_rows(
        collect_predictions(run.model.predict(train_df)),
        collect_predictions(expected_df),
    )


@pytest.mark.parametrize(
    "stations, hours, examples", [(60, 3, 48), (300, 3, 48), (60, 24, 352)]
)
def test_example_count_is_independent_of_station_count_and_matches_row_level_predictions(
    spark, monkeypatch, stations, hours, examples
):
    randint = random.Random(stations).randint
    rows = [
        od_row(f"ST-{station:03d}", trips=randint(1, 9999), time=100 * hour, day=day)
        for station in range(stations)
        for hour in range(hours)
        for day in ("20260302", "20260309", "20260316")[: randint(1, 3)]
    ]
    features_df = build_demand_features(make_rides_df(spark, rows)).withColumn(
        "is_test", F.lit(False)
    )
    original_fit = GBTRegressor.fit
    example_counts = []

    def fit_spy(estimator, train_df):
        example_counts.append(train_df.count())
        return original_fit(estimator, train_df)

    monkeypatch.setattr(GBTRegressor, "fit", fit_spy)
    model = DemandModel.train(
        features_df, BoostingParams(n_estimators=3, max_depth=3, max_bins=8)
    )
    # Each bin contributes two endpoints. With 24 hours, day parts split the 8 bins into 11 intervals.
    assert example_counts == [examples]

    assembler = VectorAssembler(inputCols=MODEL_INPUTS, outputCol="features")
    assembled_df = assembler.transform(encode(features_df, model.codes))
    estimator = GBTRegressor(
        labelCol="outflow", maxIter=3, maxDepth=3, stepSize=0.1, maxBins=8
    )
    expected_df = original_fit(estimator, assembled_df).transform(assembled_df)
    assert_same_rows(
        collect_predictions(model.predict(features_df)),
        collect_predictions(expected_df),
    )


def test_held_out_labels_do_not_leak_into_training(split, run):
    corrupted_outflow = F.when(F.col("is_test"), 10**6).otherwise(F.col("outflow"))
    corrupted_df = split.withColumn("outflow", corrupted_outflow)
    retrained_model = DemandModel.train(corrupted_df, SMALL_MODEL_PARAMS)
    assert_same_rows(
        collect_predictions(retrained_model.predict(split)),
        collect_predictions(run.model.predict(split)),
    )


def test_model_uses_distinct_code_for_each_station(spark):
    outflows = dict.fromkeys(range(700), 1) | {477: 500}
    rows = [
        od_row(f"ST-{station:03d}", trips=trips) for station, trips in outflows.items()
    ]
    features_df = build_demand_features(make_rides_df(spark, rows)).withColumn(
        "is_test", F.lit(False)
    )
    model = DemandModel.train(features_df, BoostingParams(n_estimators=1, max_depth=2))
    assert MODEL_INPUTS == ("station_code", "dow", "hour", "day_part_code")
    assert bag(model.codes) == {
        (f"ST-{station:03d}", station): 1 for station in outflows
    }
    assert "feature 0 <= 476.5" in model.trees.toDebugString
    assert bag(model.predict(features_df), "outflow", "prediction") == {
        (1, 1.0): 699,
        (500, 500.0): 1,
    }


def test_run_log_preserves_earlier_runs_and_loads_latest_model(split, run, warehouse):
    with pytest.raises(LookupError):
        training.load_latest_model(warehouse)
    first_run_id = training.log_run(warehouse, run)
    first_run_records = records(training.read_runs(warehouse))
    for _ in range(2):
        training.log_run(warehouse, run, "restarted")
    assert records(training.read_runs(warehouse, [first_run_id])) == first_run_records
    assert bag(warehouse.read(tables.MODEL_RUNS), "run_id") == {
        (first_run_id,): 1,
        ("restarted",): 1,
    }

    loaded_model = training.load_latest_model(warehouse)
    assert_same_rows(
        collect_predictions(loaded_model.predict(split)),
        collect_predictions(run.model.predict(split)),
    )
    unseen_station_df = loaded_model.predict(
        split.withColumn("station_id", F.lit("ST-new"))
    )
    assert set(bag(unseen_station_df, "known_station", "prediction")) == {(False, None)}


def test_outlier_removal_run_logs_threshold_and_reencodes_stations(split, warehouse):
    run = training.train_without_outliers(split, boosting=SMALL_MODEL_PARAMS)
    (record,) = training.read_runs(
        warehouse, [training.log_run(warehouse, run)]
    ).collect()
    mean_outflow = split.agg(F.avg("outflow")).first()[0]
    assert float(record.params["outlier_threshold"]) == pytest.approx(3 * mean_outflow)
    assert record.params["removed_stations"] == "1"
    assert set(bag(run.model.codes, "station_code")) == {
        (n,) for n in range(record.stations)
    }
    assert warehouse.read(tables.DEMAND_FORECAST).isEmpty()


def test_empty_training_set_yields_null_predictions(split):
    run = training.train_single_station(
        split.filter("is_test"), "ST-1645", SMALL_MODEL_PARAMS
    )
    assert set(run.metrics.values()) == {None}
    assert set(bag(run.forecast(), "predicted_outflow")) == {(None,)}
