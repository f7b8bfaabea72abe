"""Tests for silver and gold transformations, using inputs small enough to verify by hand."""

from datetime import date

import pytest

from spokeflow.operators import audits, flows, shortages, stock
from spokeflow.operators.alerts import demand_alerts, hourly_outflow, usual_outflow
from spokeflow.operators.rides import enrich, rejected_rows, parse_valid_rides
from spokeflow.operators.stations import station_positions
from spokeflow.plans.layers import compute_net_flow, build_position_lookup
from spokeflow.schemas import SchemaError
from tests.helpers import (
    bag,
    final_plan,
    make_master_df,
    od_row,
    make_raw_df,
    records,
    make_rides_df,
)


@pytest.fixture
def master(spark):
    return make_master_df(
        spark, [("A", "37.5", "127"), ("A", "37.6", "126"), ("A", None, "1")]
    )


def test_enrich_produces_expected_silver_row(spark, master):
    rides = make_rides_df(
        spark, [od_row(trips=" 2", time="0740", meters="1005", ride_minutes="7.5")]
    )
    (row,) = records(enrich(rides, build_position_lookup(master)))
    assert row == {
        "base_date": date(2026, 3, 2),
        "base_time": 740,
        "hour": 7,
        "agg_basis": "출발시간",
        "origin_id": "A",
        "origin_name": "A",
        "origin_lat": 37.5,
        "origin_lon": 127.0,
        "dest_id": "B",
        "dest_name": "B",
        "dest_lat": None,
        "dest_lon": None,
        "trips": 2,
        "ride_minutes": 7.5,
        "meters": 1005.0,
        "dow": 1,
        "day_part": "출근",
        "km": 1.01,
        "avg_kmh": 8.04,
    }


def test_enrich_handles_extreme_values(spark, master):
    rows = [
        od_row(meters="1.7e308", ride_minutes=minutes)
        for minutes in ("5e-324", "1e-300", "1e308")
    ]
    assert (
        len(records(enrich(make_rides_df(spark, rows), build_position_lookup(master))))
        == 3
    )


def test_reject_reason_is_first_failed_validation_rule(spark):
    invalid_rows = {
        "bad_date": od_row(day="20260230", time="7:40"),
        "bad_time": od_row(time=None, trips=0),
        "bad_trips": od_row(trips="1.0", meters=-1),
        "no_trips": od_row(trips=0, meters="NaN"),
        "bad_meters": od_row(meters="NaN"),
        "negative_meters": od_row(meters=-1),
    }
    raw_df = make_raw_df(
        spark,
        [*invalid_rows.values(), od_row(None, None, ride_minutes="x", agg_basis=None)],
    )
    assert {
        row.pop("reason"): row for row in records(rejected_rows(raw_df))
    } == invalid_rows
    assert parse_valid_rides(raw_df).count() == 1


def test_schema_error_names_missing_columns(spark):
    with pytest.raises(SchemaError, match="meters"):
        parse_valid_rides(make_raw_df(spark, [od_row()]).drop("meters"))


def test_duplicate_station_ids_keep_numerically_smallest_position(spark):
    rows = [("A", "10", "1"), ("A", "9", None), ("A", "9", "5"), ("A", "x", "0")]
    master = make_master_df(spark, rows)
    assert bag(station_positions(master)) == {("A", 9.0, 5.0): 1}


def test_net_flow_is_keyed_on_departures_and_repeats_inflow_per_station_name(
    spark, master
):
    rows = [
        od_row("A", "B", 2),
        od_row("A", None, 3, origin_name="other"),
        od_row(None, "A", 7),
    ]
    rides = make_rides_df(spark, rows)
    net_flow = compute_net_flow(rides, master)
    assert bag(net_flow, "station_id", "station_name", *flows.FLOWS) == {
        ("A", "A", 2, 7, 5): 1,
        ("A", "other", 3, 7, 4): 1,
        (None, None, 7, 0, -7): 1,
    }
    assert bag(flows.balance(rides), "station_id", *flows.FLOWS) == {
        ("A", 5, 7, 2): 1,
        ("B", 0, 2, 2): 1,
    }
    audit = audits.audit_flow_conservation(rides, net_flow)
    assert bag(audit) == {(date(2026, 3, 2), 12, 12, 14, 5, 7): 1}


def test_sums_do_not_overflow_int32(spark, master):
    rides = make_rides_df(spark, [od_row(trips=2**31 - 1)] * 3)
    assert bag(compute_net_flow(rides, master), "net_flow") == {(-3 * (2**31 - 1),): 1}


def test_rush_window_includes_0700_and_excludes_1000(spark, master):
    trips_by_time = {659: 1, 700: 10, 959: 100, 1000: 1000}
    rides = make_rides_df(
        spark, [od_row(time=time, trips=trips) for time, trips in trips_by_time.items()]
    )
    assert bag(
        shortages.rush_flows(compute_net_flow(rides, master)), "rush_outflow"
    ) == {(110,): 1}


def test_priority_ties_break_by_station_id_with_nulls_last(spark, master):
    rides = make_rides_df(
        spark, [od_row(origin, "Z") for origin in (None, "ST-2", "ST-10")]
    )
    ranked = shortages.top_rush_shortages(
        shortages.rush_flows(compute_net_flow(rides, master))
    )
    assert list(bag(ranked, "priority", "station_id")) == [
        (1, "ST-10"),
        (2, "ST-2"),
        (3, None),
    ]


def test_shortage_streak_spans_weekends_but_ends_on_weekday_without_rides(spark):
    days = [4, 5, 6, 9, 10, 12, 13, 14, 15, 16, 17]
    rows = [od_row(day=f"202603{day:02d}") for day in days] + [
        od_row("B", "A", 9, "20260307")
    ]
    streaks = shortages.find_shortage_streaks(
        shortages.rush_balances(make_rides_df(spark, rows))
    )
    assert bag(streaks) == {("A", date(2026, 3, 4), date(2026, 3, 10), 5, 5): 1}


def test_drawdown_uses_net_stock_change_per_time_slot(spark):
    rows = [
        od_row("A", "B", 5, time=800),
        od_row("B", "A", 2, time="0800"),
        od_row("B", "A", 7, time=900),
        od_row("A", "B", 7, time=1000),
        od_row("C", "C", 4),
    ]
    drawdown = stock.daily_drawdown(make_rides_df(spark, rows)).drop("base_date")
    assert set(bag(drawdown)) == {
        ("A", 3, 4, 800, -3),
        ("B", 4, 3, 900, 3),
        ("C", 0, 0, None, 0),
    }


def test_outflow_of_exactly_three_times_baseline_does_not_alert(spark):
    monday_trips = {"20260302": 1, "20260309": 1, "20260316": 2}
    history = [
        od_row(origin, day=day, trips=n)
        for origin in "AB"
        for day, n in monday_trips.items()
    ]
    new_rows = [
        od_row(origin, day="20260323", trips=n)
        for origin, n in (("A", 4), ("B", 5), ("C", 99))
    ]
    baseline = usual_outflow(make_rides_df(spark, history))
    alerts = demand_alerts(hourly_outflow(make_rides_df(spark, new_rows)), baseline)
    assert bag(alerts, "station_id", "usual_outflow") == {("B", 4 / 3): 1}


def test_drawdown_shuffles_once_and_scales_partitions_with_row_count(
    spark, monkeypatch
):
    monkeypatch.setattr("spokeflow.session.MAX_TASK_ROWS", 10, raising=False)
    drawdown = stock.daily_drawdown(
        make_rides_df(spark, [od_row(f"ST-{n}") for n in range(100)])
    )
    assert final_plan(drawdown).count("Exchange") == 1
    assert drawdown.rdd.getNumPartitions() == 20
    assert bag(drawdown, "bikes_needed", "docks_needed") == {(1, 0): 100, (0, 100): 1}
