"""Test that incremental loads rewrite only affected partitions and are safe to retry after a crash."""

from datetime import date

import pytest

from spokeflow.plans import history, layers, refresh
from spokeflow.plans.rewrites import with_labels
from spokeflow.sources import tables
from tests.helpers import (
    SimulatedCrash,
    bag,
    data_files,
    final_plan,
    make_master_df,
    od_row,
    make_raw_df,
    make_rides_df,
    crash_on_write,
)

APRIL, MAY = "od_202604.csv", "od_202605.csv"
HISTORY = [
    od_row(day="20260215", source_file=APRIL),
    od_row(day="20260302", source_file="od_202603.csv"),
    od_row(day="20260401", source_file=APRIL),
    od_row(day="20260401", trips=10, source_file=MAY),
    od_row(day="20260501", source_file=MAY),
]
REISSUE = [od_row(day=" 20260401", trips=5, source_file=APRIL)]


@pytest.fixture
def master(spark):
    return make_master_df(spark, [("A", "1", "2")])


@pytest.fixture
def loaded(spark, warehouse, master):
    refresh.ingest_reissue(warehouse, make_raw_df(spark, HISTORY), master)
    return warehouse


def partition_values(paths):
    return {path.split("/")[0].split("=")[1] for path in paths}


def outflow_by_month(warehouse):
    rows = bag(warehouse.read(tables.STATION_NET_FLOW), "base_date", "outflow")
    return sorted((base_date.month, outflow) for base_date, outflow in rows.elements())


def test_append_and_reissue_do_not_rewrite_unaffected_files(spark, loaded):
    files_before = data_files(loaded, tables.OD_HISTORY)
    history.append_delivery(
        loaded, make_raw_df(spark, [od_row(source_file=APRIL)]), "late"
    )
    assert files_before < data_files(loaded, tables.OD_HISTORY)
    for reissue_rows in (REISSUE, REISSUE, []):
        history.replace_files(loaded, make_raw_df(spark, reissue_rows))
    assert partition_values(files_before - data_files(loaded, tables.OD_HISTORY)) == {
        APRIL
    }
    expected = [row for row in HISTORY if row["source_file"] != APRIL] + REISSUE
    assert bag(loaded.read(tables.OD_HISTORY)) == bag(make_raw_df(spark, expected))


def test_append_is_idempotent_for_null_source_file(spark, warehouse):
    for _ in range(2):
        history.append_delivery(
            warehouse, make_raw_df(spark, [od_row(source_file=None)]), "manual"
        )
    assert bag(warehouse.read(tables.OD_HISTORY), "source_file") == {(None,): 1}


def test_ad_hoc_files_share_partitions_and_are_replaced_individually(
    spark, warehouse, master
):
    ad_hoc_rows = [od_row(source_file=f"upload {n}.csv") for n in range(200)] + [
        od_row(source_file=None)
    ]
    refresh.ingest_reissue(warehouse, make_raw_df(spark, ad_hoc_rows), master)
    for table in (tables.OD_HISTORY, tables.FILE_FLOW_LEDGER):
        assert len(warehouse.partitions(table)) == tables.SHARED_KEYS
    late_rows = [od_row(day="20260401", source_file=f"upload {n}.csv") for n in (7, 9)]
    refresh.ingest_delivery(warehouse, make_raw_df(spark, late_rows), master, "late")
    reissue_rows = [
        od_row(trips=1000, source_file="upload 7.csv"),
        od_row(day="unreadable", source_file="upload 8.csv"),
        od_row(trips=50, source_file=None),
    ]
    refresh.ingest_reissue(warehouse, make_raw_df(spark, reissue_rows), master)
    expected = ad_hoc_rows[:7] + ad_hoc_rows[9:200] + late_rows[1:] + reissue_rows
    assert bag(warehouse.read(tables.OD_HISTORY)) == bag(make_raw_df(spark, expected))
    assert outflow_by_month(warehouse) == [(3, 198 + 1000 + 50), (4, 1)]


def test_replace_files_recovers_from_crash_during_shared_partition_swap(
    spark, warehouse, monkeypatch
):
    ad_hoc_rows = [od_row(source_file=f"upload {n}.csv") for n in range(100)]
    history.overwrite_history(warehouse, make_raw_df(spark, ad_hoc_rows))
    reissue_df = make_raw_df(spark, [od_row(trips=5, source_file="upload 0.csv")])
    crash_on_write(monkeypatch, warehouse, with_labels(tables.OD_HISTORY))
    with pytest.raises(SimulatedCrash):
        history.replace_files(warehouse, reissue_df)
    (key,) = history.get_file_partition_keys(reissue_df)
    warehouse.drop_partitions(
        tables.OD_HISTORY, [{"file_key": key, "load": history.WHOLE_FILES}]
    )
    history.replace_files(warehouse, reissue_df)
    assert bag(warehouse.read(tables.OD_HISTORY), "trips") == {("1",): 99, ("5",): 1}


def test_retention_removes_only_expired_files(loaded):
    files_before = data_files(loaded, tables.OD_HISTORY)
    history.drop_expired_periods(loaded, date(2026, 10, 1))
    files_after = data_files(loaded, tables.OD_HISTORY)
    assert files_after < files_before and partition_values(files_after) == {APRIL, MAY}


def test_reissue_rewrites_or_clears_only_affected_months(spark, loaded, master):
    files_before = data_files(loaded, tables.STATION_NET_FLOW)
    assert refresh.ingest_reissue(loaded, make_raw_df(spark, REISSUE), master) == {
        202602,
        202604,
    }
    assert outflow_by_month(loaded) == [(3, 1), (4, 15), (5, 1)]
    unchanged_files = files_before & data_files(loaded, tables.STATION_NET_FLOW)
    assert partition_values(unchanged_files) == {"202603", "202605"}


def test_late_arriving_row_adds_to_month_with_expired_raw_data(spark, loaded, master):
    history.drop_expired_periods(loaded, date(2026, 10, 1))
    late_df = make_raw_df(
        spark, [od_row(day="20260302", trips=2, source_file="snapshot_20261001.csv")]
    )
    assert refresh.ingest_delivery(loaded, late_df, master, "late") == {202603}
    assert outflow_by_month(loaded) == [(2, 1), (3, 3), (4, 11), (5, 1)]


def test_incremental_refresh_rejects_net_flow_from_full_build(spark, warehouse, master):
    layers.build_net_flow(warehouse, make_rides_df(spark, HISTORY), master)
    with pytest.raises(ValueError, match="built whole"):
        refresh.ingest_reissue(warehouse, make_raw_df(spark, REISSUE), master)
    assert outflow_by_month(warehouse) == [(2, 1), (3, 1), (4, 11), (5, 1)]


@pytest.mark.parametrize(
    "table",
    [tables.OD_HISTORY, tables.FILE_FLOW_LEDGER, tables.STATION_NET_FLOW],
    ids=str,
)
def test_refresh_can_be_retried_after_crash(spark, loaded, master, monkeypatch, table):
    daily_df = make_raw_df(
        spark, [od_row(day="20260501", trips=2, source_file="snapshot_20260601.csv")]
    )
    for job in (
        lambda: refresh.ingest_reissue(loaded, make_raw_df(spark, REISSUE), master),
        lambda: refresh.ingest_delivery(loaded, daily_df, master, "daily"),
    ):
        crash_on_write(monkeypatch, loaded, table, after=True)
        with pytest.raises(SimulatedCrash):
            job()
        job()
    assert outflow_by_month(loaded) == [(3, 1), (4, 15), (5, 3)]
    assert loaded.read(tables.OD_HISTORY).count() == 5


def test_merge_recovers_from_crash_during_publish(spark, warehouse, monkeypatch):
    refresh.overwrite_keyed_history(
        warehouse, make_rides_df(spark, [od_row("A"), od_row(None), HISTORY[-1]])
    )
    delivery_df = make_rides_df(
        spark, [od_row(None, time="0800", trips=4, source_file="a"), od_row("C")]
    )
    crash_on_write(monkeypatch, warehouse, tables.OD_KEYED)
    with pytest.raises(SimulatedCrash):
        refresh.merge_delivery(warehouse, delivery_df)
    # Simulate the worst case: the partition's old files are deleted before the new ones are committed.
    warehouse.drop_partitions(tables.OD_KEYED, [{"month": "202603"}])
    refresh.merge_delivery(warehouse, delivery_df)
    assert bag(warehouse.read(tables.OD_KEYED), "origin_id", "trips") == {
        ("A", 1): 2,
        (None, 4): 1,
        ("C", 1): 1,
    }


def test_master_refresh_updates_silver_coordinates(spark, warehouse):
    old_master_df = make_master_df(
        spark, [("A", "1", "2"), ("B", "3", "4"), ("C", "5", "6")]
    )
    new_master_df = make_master_df(
        spark, [("A", "1.0", " 2"), ("B", "3", "9"), ("D", "7", "8")]
    )
    rows = [
        od_row("A", "A"),
        od_row("B", "C", day="20260401"),
        od_row("A", "D", day="20260501"),
    ]
    raw_df = make_raw_df(spark, rows)
    refresh.store_master(warehouse, old_master_df)
    layers.build_enriched(warehouse, raw_df, old_master_df)
    files_before = data_files(warehouse, tables.OD_ENRICHED)

    report_df = refresh.refresh_master(warehouse, new_master_df)

    assert set(bag(report_df, "station_id", "status", "silver_rows")) == {
        ("A", "same", 2),
        ("B", "moved", 1),
        ("C", "removed", 1),
        ("D", "added", 1),
    }
    assert partition_values(
        files_before & data_files(warehouse, tables.OD_ENRICHED)
    ) == {"202603"}
    assert bag(warehouse.read(tables.STATION_MASTER), *new_master_df.columns) == bag(
        new_master_df
    )
    refreshed_rows = bag(warehouse.read(tables.OD_ENRICHED))
    layers.build_enriched(warehouse, raw_df, new_master_df)
    assert refreshed_rows == bag(warehouse.read(tables.OD_ENRICHED))


def test_master_refresh_recovers_from_crash_during_swap(
    spark, warehouse, master, monkeypatch
):
    layers.build_enriched(
        warehouse, make_raw_df(spark, [od_row(), od_row(day="20260401")]), master
    )
    new_master_df = make_master_df(spark, [("A", "5", "6")])
    crash_on_write(monkeypatch, warehouse, tables.OD_ENRICHED)
    with pytest.raises(SimulatedCrash):
        refresh.refresh_master(warehouse, new_master_df)
    warehouse.drop_partitions(tables.OD_ENRICHED, [{"month": "202603"}])
    refresh.refresh_master(warehouse, new_master_df)
    assert bag(warehouse.read(tables.OD_ENRICHED), "origin_lat") == {(5.0,): 2}


def test_gold_matches_full_rebuild_after_master_refresh(spark, loaded):
    new_master_df = make_master_df(spark, [("A", "5", None)])
    refresh.refresh_master(loaded, new_master_df)
    rebuilt_df = layers.compute_net_flow(make_rides_df(spark, HISTORY), new_master_df)
    assert bag(loaded.read(tables.STATION_NET_FLOW)) == bag(rebuilt_df)


def test_refresh_shuffles_stored_aggregates_once(spark, warehouse, monkeypatch):
    original_replace_months = warehouse.replace_months
    plans = []

    def replace_months_spy(table, df, months):
        plans.append(final_plan(df))
        return original_replace_months(table, df, months)

    monkeypatch.setattr(warehouse, "replace_months", replace_months_spy)
    master = make_master_df(spark, [("A", "37.5", "127.0")])
    refresh.ingest_reissue(warehouse, make_raw_df(spark, HISTORY), master)
    assert [plan.count(" Exchange ") for plan in plans] == [1]
    stored_rows = bag(warehouse.read(tables.STATION_NET_FLOW), "lat", "outflow")
    assert stored_rows == {(37.5, 1): 3, (37.5, 11): 1}
