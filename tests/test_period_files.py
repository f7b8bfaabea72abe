"""Tests for loading monthly files to gold, merging recent months and purging expired periods."""

import hashlib
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spokeflow.plans.landing_upkeep import merge_recent_months
from spokeflow.plans.periods import load_periods_to_gold, purge_periods
from spokeflow.queries import warehouse as queries
from spokeflow.queries.common_sql import LAYER_CTES
from spokeflow.queries.landing import merge_monthly_files
from spokeflow.schemas import MASTER_COLUMNS, OD_COLUMNS
from spokeflow.session import run_concurrently
from spokeflow.sources import tables
from spokeflow.sources.landing import LandingArchive, LandingZone, WorkingCopy
from tests import brute_force
from tests.awkward_data import (
    MASTER_HEADER_LINE,
    OD_HEADER_LINE,
    csv_bytes,
    landing_table,
)
from tests.helpers import (
    SimulatedCrash,
    read_archived_files,
    assert_same_rows,
    bag,
    data_files,
    read_files,
    run_sql,
    crash_on_write,
    text_table,
    write_files,
)

RUN_DATE = date(2026, 6, 11)


def upload(*rides):
    lines = [f"{day},800,출발시간,A,역,B,역,{trips},5,900" for day, trips in rides]
    return csv_bytes([OD_HEADER_LINE, *lines])


def master(lat):
    return {"a/station_master.csv": csv_bytes([MASTER_HEADER_LINE, f"A,{lat},127"])}


def test_gold_is_consistent_after_crash_rerun_master_update_and_purge(
    spark, warehouse, monkeypatch
):
    def make_archive(files):
        return LandingArchive(spark.createDataFrame(landing_table(files)))

    old_csv = upload((20251103, 2), (20251103, 0))
    new_csv = upload((20260302, 3), (20251103, 10))
    landing = WorkingCopy(
        make_archive({"a/od_202511.csv": old_csv, "b/od_202511.csv": b""} | master(1))
    )
    assert load_periods_to_gold(landing, warehouse) == {202511}
    landing.add(make_archive({"a/od_202603.csv": new_csv} | master(2)))
    crash_on_write(monkeypatch, warehouse, tables.FILE_FLOW_LEDGER, after=True)
    with pytest.raises(SimulatedCrash):
        load_periods_to_gold(landing, warehouse)

    retained = ("202603", False, 1, len(new_csv), 2, 1, len(new_csv), 2, 0)
    dry_run_report = purge_periods(landing, warehouse, RUN_DATE)
    assert set(bag(dry_run_report)) == {
        ("202511", True, 2, len(old_csv), 2, 2, len(old_csv), 2, 2),
        retained,
    }
    purge_report = purge_periods(landing, warehouse, RUN_DATE, apply=True)
    assert set(bag(purge_report)) == {
        ("202511", True, 2, len(old_csv), 2, 0, 0, 0, 2),
        retained,
    }
    assert set(read_files(Path(landing.root.path))) == {"a/od_202603.csv", *master(2)}
    assert all(
        "period=202603" in path for path in data_files(warehouse, tables.OD_PERIODS)
    )

    assert load_periods_to_gold(landing, warehouse) == {202511, 202603}
    assert not load_periods_to_gold(landing, warehouse)
    expected = {(date(2025, 11, 3), 2.0, -12): 1, (date(2026, 3, 2), 2.0, -3): 1}
    assert (
        bag(warehouse.read(tables.STATION_NET_FLOW), "base_date", "lat", "net_flow")
        == expected
    )
    rush_df = warehouse.read(tables.RUSH_HOUR_REBALANCING)
    assert bag(rush_df, "base_date", "lat", "rush_net_flow") == expected
    assert bag(warehouse.read(tables.PERIOD_OD_ENRICHED), "origin_lat") == {(2.0,): 3}
    assert bag(warehouse.read(tables.PERIOD_OD_REJECTS), "reason") == {("no_trips",): 1}


def test_incremental_net_flow_matches_full_recompute(spark, sample_dir, tmp_path):
    files = read_archived_files(sample_dir)
    for name, rows, columns in (
        (
            "od_raw",
            brute_force.expected_period_rows(files),
            ("source_file", "period", *OD_COLUMNS),
        ),
        (
            "station_master",
            brute_force.station_master_rows(files),
            ("file_path", *MASTER_COLUMNS),
        ),
    ):
        table = text_table(
            [dict(zip(columns, row)) for row in rows.elements()], columns
        )
        pq.write_table(table, tmp_path / f"{name}.parquet")
    (tmp_path / "station_sheet.parquet").symlink_to(
        f"{sample_dir}/station_sheet.parquet"
    )
    actual = queries.period_files_to_gold(spark, sample_dir).toArrow()
    assert_same_rows(actual, run_sql(tmp_path, f"{LAYER_CTES} FROM net"))


def test_station_audit_counts_each_id_per_table(spark, awkward_dir):
    files = read_archived_files(awkward_dir)
    master_counts, info_counts, ride_counts = (
        Counter(
            row[id_index]
            for row in read_rows(files).elements()
            if row[id_index] is not None
        )
        for read_rows, id_index in (
            (brute_force.station_master_rows, 1),
            (brute_force.station_info_rows, 1),
            (brute_force.bronze_od_rows, 4),
        )
    )
    labels = {(1, 1): "both", (1, 0): "master", (0, 1): "info", (0, 0): "neither"}
    assert set(bag(queries.warehouse_station_audit(spark, awkward_dir))) == {
        (
            key,
            master_counts[key],
            info_counts[key],
            ride_counts[key],
            labels[key in master_counts, key in info_counts],
        )
        for key in master_counts | info_counts | ride_counts
    }


def test_merges_valid_recent_months_in_order(spark, tmp_path):
    files = {
        "a/od_202605.csv": csv_bytes(
            [OD_HEADER_LINE, "", '"오월, ""뒤""",1'], end="\r\n"
        ),
        "a/od_202603.csv": csv_bytes([OD_HEADER_LINE, "삼월", " "]) + b"last",
        "a/od_202602.csv": upload((20260202, 1)),
        "a/od_merged_3months.csv": b"an older merge",
        "b/od_202604.csv": csv_bytes([OD_HEADER_LINE, "x"], "utf-8"),
        "b/od_202605.csv": upload(),
        "b/od_merged_3months.csv": b"stays",
    }
    merged = csv_bytes(
        [OD_HEADER_LINE, "삼월", " ", "last", '"오월, ""뒤""",1'], "utf-8"
    )
    report = merge_recent_months(
        LandingZone(spark, write_files(tmp_path, files)), RUN_DATE
    )
    assert sorted(map(tuple, report.collect())) == [
        ("a", 2, 4, len(merged), hashlib.sha256(merged).hexdigest(), ["202604"], []),
        ("b", 0, 0, None, None, ["202603"], ["202604", "202605"]),
    ]
    assert read_files(tmp_path) == files | {"a/od_merged_3months.csv": merged}


def test_empty_input_returns_no_rows(spark, empty_dir):
    jobs = (
        queries.warehouse_retention_purge,
        queries.warehouse_station_audit,
        merge_monthly_files,
    )
    assert not any(
        run_concurrently(
            spark, *[lambda j=job: bag(j(spark, empty_dir)) for job in jobs]
        )
    )
