"""The queries that train the full model: their rows, their consistency and their accuracy."""

from datetime import date
from functools import partial
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from spokeflow.forecasting.features import FEATURE_KEY
from spokeflow.queries import forecasts, monthly, warehouse
from spokeflow.queries.common_sql import LAYER_CTES, build_layer_ctes
from spokeflow.queries.features_sql import FEATURES_WITHOUT_OUTLIERS, OUTLIER_STATIONS
from spokeflow.queries.landing_sql import COLLECT_PREVIOUS_MONTH, LANDING_CLEAN_UP
from spokeflow.queries.silver_sql import LAYER_ROW_COUNTS
from spokeflow.schemas import MASTER_COLUMNS, OD_COLUMNS
from spokeflow.session import run_concurrently
from tests import brute_force
from tests.helpers import (
    read_archived_files,
    assert_same_rows,
    root_mean_square,
    run_sql,
    text_table,
)

TRAINED_QUERIES = [
    monthly.monthly_batch,
    monthly.monthly_batch_restart,
    forecasts.demand_forecast,
    forecasts.forecast_worst_errors,
    forecasts.forecast_run_log,
    forecasts.forecast_without_outliers,
    forecasts.forecast_single_station,
    forecasts.forecast_run_comparison,
    forecasts.forecast_new_days,
    forecasts.forecast_monthly_backtest,
    warehouse.warehouse_outlier_review,
]
FEATURES_SQL = f"{LAYER_CTES} FROM departures"


def run_all(spark, data_dir):
    """Training mostly waits on small Spark jobs, so the queries are run side by side."""

    def result(query):
        return query.__name__, query(spark, data_dir).toArrow()

    return dict(
        run_concurrently(spark, *[partial(result, query) for query in TRAINED_QUERIES])
    )


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return run_all(spark, sample_dir)


@pytest.fixture(scope="module")
def landed_dir(sample_dir, tmp_path_factory):
    """The sample's landing files, read in plain Python, as the input tables of the SQL."""
    folder = tmp_path_factory.mktemp("landed")
    files = read_archived_files(sample_dir)
    for name, rows, columns in (
        ("od_raw", brute_force.bronze_od_rows(files), ("source_file", *OD_COLUMNS)),
        (
            "station_master",
            brute_force.station_master_rows(files),
            ("file_path", *MASTER_COLUMNS),
        ),
    ):
        table = text_table(
            [dict(zip(columns, row)) for row in rows.elements()], columns
        )
        pq.write_table(table, folder / f"{name}.parquet")
    sheets = pq.read_table(f"{sample_dir}/station_sheet.parquet")
    pq.write_table(sheets, folder / "station_sheet.parquet")
    return str(folder)


def held_out_errors(forecast):
    """The errors on the held-out rows of the model, and of the training rows' mean."""
    rows = forecast.to_pylist()
    mean = fmean(row["outflow"] for row in rows if not row["is_test"])
    tests = [row for row in rows if row["is_test"]]
    model_errors = [row["predicted_outflow"] - row["outflow"] for row in tests]
    return model_errors, [mean - row["outflow"] for row in tests]


def predictions_by_slot(forecast):
    """The one prediction of each station, weekday and hour."""
    slots = {}
    for row in forecast.to_pylist():
        slot = row["station_id"], row["dow"], row["hour"]
        assert (
            slots.setdefault(slot, row["predicted_outflow"]) == row["predicted_outflow"]
        )
    return slots


@pytest.mark.parametrize(
    "name, sql",
    [
        ("demand_forecast", FEATURES_SQL),
        ("forecast_without_outliers", FEATURES_WITHOUT_OUTLIERS),
        ("forecast_single_station", f"{FEATURES_SQL} WHERE station_id = 'ST-1645'"),
    ],
    ids=["all stations", "without outliers", "single station"],
)
def test_a_forecast_covers_its_rows_and_beats_the_mean(results, sample_dir, name, sql):
    forecast = results[name]
    assert_same_rows(
        forecast.drop(["is_test", "predicted_outflow"]), run_sql(sample_dir, sql)
    )
    assert None not in predictions_by_slot(forecast).values()
    errors, mean_errors = held_out_errors(forecast)
    assert len(errors) / forecast.num_rows == pytest.approx(
        0.2, abs=2 / forecast.num_rows**0.5
    )
    assert root_mean_square(errors) < root_mean_square(mean_errors)


def test_the_log_records_the_run(results):
    (record,) = results["forecast_run_log"].to_pylist()
    rounded_errors, mean_errors = held_out_errors(results["demand_forecast"])
    assert record == {
        "run_name": "all_stations",
        "n_estimators": 100,
        "max_depth": 6,
        "learning_rate": 0.1,
        "total_rows": results["demand_forecast"].num_rows,
        "test_rows": len(mean_errors),
        "mae": pytest.approx(fmean(map(abs, rounded_errors)), abs=0.5),
        "rmse": pytest.approx(root_mean_square(rounded_errors), abs=0.5),
        "mean_rmse": pytest.approx(root_mean_square(mean_errors)),
    }


def test_the_comparison_shows_the_same_runs(results):
    runs = {
        row["run_name"]: row for row in results["forecast_run_comparison"].to_pylist()
    }
    for run_name, query in (
        ("single_station", "forecast_single_station"),
        ("outlier_removed", "forecast_without_outliers"),
    ):
        errors, _ = held_out_errors(results[query])
        rmse = pytest.approx(root_mean_square(errors))
        assert runs[run_name] == {
            "run_name": run_name,
            "total_rows": results[query].num_rows,
            "stations": len(results[query]["station_id"].unique()),
            "test_rows": len(errors),
            "mae": pytest.approx(fmean(map(abs, errors))),
            "rmse": rmse,
            "common_rmse": rmse if run_name == "outlier_removed" else None,
        }
    everything = runs["all_stations"]
    assert everything["rmse"] == pytest.approx(
        results["forecast_run_log"]["rmse"][0].as_py()
    )
    assert 0 < everything["common_rmse"] < everything["rmse"]


def test_the_worst_errors_are_those_of_the_forecast(results):
    rush = [
        row for row in results["demand_forecast"].to_pylist() if 7 <= row["hour"] <= 9
    ]
    errors = {
        tuple(row[key] for key in FEATURE_KEY): abs(
            row["outflow"] - row["predicted_outflow"]
        )
        for row in rush
    }
    worst = results["forecast_worst_errors"].to_pylist()
    largest = sorted(errors.values(), reverse=True)[:10]
    assert [(row["error_rank"], row["abs_error"]) for row in worst] == list(
        enumerate(largest, 1)
    )
    assert [errors[tuple(row[key] for key in FEATURE_KEY)] for row in worst] == largest


def test_new_days_are_scored_by_the_model_of_the_history(results, sample_dir):
    scored = results["forecast_new_days"]
    history = results["demand_forecast"]
    expected = f"{build_layer_ctes('od_snapshot')} FROM departures WHERE base_date >= '2026-06-01'"
    features = scored.drop(["known_station", "predicted_outflow"])
    assert_same_rows(features, run_sql(sample_dir, expected))
    earlier = predictions_by_slot(history)
    assert all(
        earlier.get(slot, value) == value
        for slot, value in predictions_by_slot(scored).items()
    )

    stations = set(history["station_id"].to_pylist())
    rows = scored.to_pylist()
    for row in rows:
        assert row["known_station"] == (row["station_id"] in stations)
        assert row["known_station"] == (row["predicted_outflow"] is not None)
    known = [row for row in rows if row["known_station"]]
    mean = fmean(history["outflow"].to_pylist())
    error = root_mean_square(row["predicted_outflow"] - row["outflow"] for row in known)
    assert error < root_mean_square(mean - row["outflow"] for row in known)


def test_the_backtest_trains_on_earlier_months_only(results):
    features = results["demand_forecast"].to_pylist()
    months = results["forecast_monthly_backtest"].sort_by("test_month").to_pylist()
    assert [row["test_month"] for row in months] == ["202604", "202605"]
    for month, row in zip((4, 5), months):
        start, end = date(2026, month, 1), date(2026, month + 1, 1)
        training = [f for f in features if f["base_date"] < start]
        stations = {f["station_id"] for f in training}
        in_month = [f for f in features if start <= f["base_date"] < end]
        tests = [f for f in in_month if f["station_id"] in stations]
        mean = fmean(f["outflow"] for f in training)
        assert (row["train_rows"], row["test_rows"]) == (len(training), len(tests))
        mean_errors = [f["outflow"] - mean for f in tests]
        assert row["mean_rmse"] == pytest.approx(root_mean_square(mean_errors))
        assert 0 <= row["mae"] <= row["rmse"] < row["mean_rmse"]


def test_the_monthly_batch_stores_the_flows_of_the_landing_files(results, landed_dir):
    stored = results["monthly_batch"]
    assert_same_rows(
        stored.drop("predicted_outflow"), run_sql(landed_dir, f"{LAYER_CTES} FROM net")
    )
    assert min(predictions_by_slot(stored).values()) >= 0
    actual, predicted = (
        stored[name].to_numpy() for name in ("outflow", "predicted_outflow")
    )
    assert root_mean_square(predicted - actual) < actual.std()


def test_the_review_judges_the_batchs_stored_forecast(results, landed_dir):
    review = results["warehouse_outlier_review"]
    expected = run_sql(landed_dir, OUTLIER_STATIONS)
    assert_same_rows(review.select(expected.column_names), expected)
    rush = [
        row for row in results["monthly_batch"].to_pylist() if 7 <= row["hour"] <= 9
    ]
    for station in review.to_pylist():
        own = [row for row in rush if row["station_id"] == station["station_id"]]
        misses = [abs(row["outflow"] - row["predicted_outflow"]) for row in own]
        assert station["worst_rush_error"] == max(misses, default=None)
        assert (station["rmse_before"] is None) == (station["test_rows"] == 0)
        is_untested = station["is_outlier"] or station["test_rows"] == 0
        assert (station["rmse_after"] is None) == is_untested


def test_a_twice_stopped_batch_stores_what_an_unbroken_one_does(
    results, landed_dir, sample_dir
):
    layer_counts = run_sql(landed_dir, LAYER_ROW_COUNTS).to_pydict()
    counts = dict(zip(layer_counts["table_name"], layer_counts["row_count"]))
    files_left = f"""SELECT file_path FROM ({LANDING_CLEAN_UP}) WHERE NOT deleted
        UNION SELECT target_path FROM ({COLLECT_PREVIOUS_MONTH}) WHERE target_path IS NOT NULL"""
    del counts["station_info"]
    expected = {
        "bronze_od": counts.pop("od_raw"),
        "bronze_master": counts.pop("station_master"),
        "bronze_info": brute_force.station_info_rows(
            read_archived_files(sample_dir)
        ).total(),
        "demand_forecast": counts["ml_features"],
        "model_runs": 1,
        "landing_files": run_sql(sample_dir, files_left).num_rows,
    }
    found = results["monthly_batch_restart"].to_pydict()
    assert dict(zip(found["item"], found["item_count"])) == expected | counts


def test_empty_tables_give_empty_forecasts_and_null_metrics(spark, empty_dir):
    results = run_all(spark, empty_dir)
    sizes = {
        "forecast_run_log": 1,
        "forecast_run_comparison": 3,
        "forecast_monthly_backtest": 2,
    }
    for name, rows in sizes.items():
        summary = results.pop(name)
        assert summary["test_rows"].to_pylist() == [0] * rows
        assert summary["rmse"].to_pylist() == [None] * rows
    assert sorted(results.pop("monthly_batch_restart")["item_count"].to_pylist()) == [
        0
    ] * 10 + [1]
    assert not any(table.num_rows for table in results.values())
