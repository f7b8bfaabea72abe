"""Test that streaming output is independent of arrival order, batch boundaries and restarts."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spokeflow.queries import streams_sql
from spokeflow.queries.common import read_master, read_rides
from spokeflow.queries.streams import stream_period_file_ingest
from spokeflow.schemas import DELIVERY_COLUMNS
from spokeflow.sources import tables
from spokeflow.sources.inputs import stream_deliveries
from spokeflow.sources.landing import LandingZone
from spokeflow.streaming import ingest, live_tables
from tests import brute_force
from tests.awkward_data import LANDING_FILES
from tests.helpers import (
    read_archived_files,
    assert_same_rows,
    bag,
    data_files,
    make_master_df,
    od_row,
    make_raw_df,
    run_sql,
    crash_on_write,
    text_table,
    write_files,
)


@pytest.fixture
def replay(spark, awkward_dir, tmp_path, warehouse, monkeypatch):
    """Feed randomly ordered input rows to a job in three batches, crashing during the second."""

    def run(table_names, job, crash_table):
        input_table = pq.read_table(
            [f"{awkward_dir}/{name}.parquet" for name in table_names]
        )
        row_order = random.Random(3).sample(
            range(input_table.num_rows), input_table.num_rows
        )
        for batch_index in range(3):
            pq.write_table(
                input_table.take(row_order[batch_index::3]),
                tmp_path / f"{batch_index}.parquet",
            )
            stream_df = stream_deliveries(spark, str(tmp_path), files_per_batch=1)
            if batch_index == 1:
                crash_on_write(monkeypatch, warehouse, crash_table, after=True)
                with pytest.raises(StreamingQueryException, match="stopped at"):
                    job(stream_df)
            else:
                job(stream_df)
        return input_table.num_rows

    return run


@pytest.fixture
def assert_stored(warehouse, awkward_dir):
    def assert_table_matches_sql(table, sql):
        assert_same_rows(warehouse.read(table).toArrow(), run_sql(awkward_dir, sql))

    return assert_table_matches_sql


@pytest.fixture
def master(spark, awkward_dir):
    return read_master(spark, awkward_dir)


def test_silver_and_quarantine_counts_reconcile_with_input(
    replay, assert_stored, warehouse, master
):
    input_count = replay(
        ["od_snapshot"],
        lambda df: ingest.enrich_deliveries(df, master, warehouse),
        crash_table=tables.LIVE_OD_ENRICHED,
    )
    assert_stored(tables.LIVE_OD_ENRICHED, streams_sql.STREAM_SILVER_ENRICH)
    output_tables = (tables.LIVE_OD_ENRICHED, tables.LIVE_OD_REJECTS)
    assert sum(warehouse.read(table).count() for table in output_tables) == input_count


def test_deduplicates_across_batches(replay, assert_stored, warehouse):
    replay(
        ["od_raw", "od_snapshot"],
        lambda df: ingest.deduplicate_deliveries(df, warehouse),
        crash_table=tables.OD_UNIQUE,
    )
    assert_stored(tables.OD_UNIQUE, streams_sql.STREAM_OD_DEDUPLICATE)


def test_net_flow_includes_late_rows(replay, assert_stored, warehouse, master):
    replay(
        ["od_raw"],
        lambda df: live_tables.keep_net_flow_current(df, master, warehouse),
        crash_table=tables.NET_FLOW_LEDGER,
    )
    assert_stored(tables.LIVE_NET_FLOW, streams_sql.STREAM_STATION_NET_FLOW)


def test_rush_priority_includes_late_rows(replay, assert_stored, warehouse, master):
    replay(
        ["od_snapshot"],
        lambda df: live_tables.keep_rush_priority_current(df, master, warehouse),
        crash_table=tables.LIVE_RUSH_PRIORITY,
    )
    assert_stored(tables.LIVE_RUSH_PRIORITY, streams_sql.STREAM_RUSH_PRIORITY)


def test_alerts_aggregate_hourly_outflow_across_batches(
    spark, awkward_dir, replay, assert_stored, warehouse
):
    history_df = read_rides(spark, awkward_dir)
    replay(
        ["od_snapshot"],
        lambda df: live_tables.maintain_demand_alerts(df, history_df, warehouse),
        crash_table=tables.OUTFLOW_LEDGER,
    )
    assert_stored(tables.DEMAND_ALERTS, streams_sql.STREAM_DEMAND_ALERTS)


def test_priority_list_drops_and_restores_station_as_net_flow_changes(
    spark, tmp_path, warehouse
):
    steps = [
        (od_row("A", None, 3), {("A", -3)}),
        (od_row(None, "A", 3), set()),
        (od_row("A"), {("A", -1)}),
    ]
    for batch_index, (row, expected) in enumerate(steps):
        pq.write_table(
            text_table([row], DELIVERY_COLUMNS), tmp_path / f"{batch_index}.parquet"
        )
        stream_df = stream_deliveries(spark, str(tmp_path))
        live_tables.keep_rush_priority_current(
            stream_df, make_master_df(spark, []), warehouse
        )
        stored_df = warehouse.read(tables.LIVE_RUSH_PRIORITY)
        assert set(bag(stored_df, "station_id", "rush_net_flow")) == expected


def test_batch_rewrites_only_affected_partitions_and_ledger_stays_bounded(
    spark, tmp_path, warehouse
):
    def process_batches(batches):
        for name, rows in batches.items():
            pq.write_table(
                text_table(rows, DELIVERY_COLUMNS), tmp_path / f"{name}.parquet"
            )
        stream_df = stream_deliveries(spark, str(tmp_path), files_per_batch=1)
        live_tables.keep_net_flow_current(
            stream_df, make_master_df(spark, []), warehouse
        )
        return data_files(warehouse, tables.LIVE_NET_FLOW)

    files_before = process_batches(
        {"first": [od_row(day="20260302"), od_row(day="20260303")]}
    )
    files_after = process_batches({i: [od_row(day="20260303")] for i in range(4)})
    assert {path.split("/")[0] for path in files_before & files_after} == {
        "day=20260302"
    }
    assert bag(warehouse.read(tables.LIVE_NET_FLOW), "outflow") == {(1,): 1, (5,): 1}
    assert len(warehouse.partitions(tables.NET_FLOW_LEDGER)) == 3


def test_period_files_are_ingested_exactly_once(
    spark, tmp_path, warehouse, monkeypatch
):
    watched_paths = [
        path for path in LANDING_FILES if ".." not in path and "/_" not in path
    ]
    files = {path: LANDING_FILES[path] for path in watched_paths}
    late_files = {"raw/e/od_200001.csv": files["raw/a/od_202511.csv"]}
    landing = LandingZone(spark, write_files(tmp_path, files))
    crash_on_write(monkeypatch, warehouse, tables.OD_PERIODS, after=True)
    with pytest.raises(StreamingQueryException, match="stopped at"):
        ingest.ingest_period_files(landing, warehouse, files_per_batch=4)
    ingest.ingest_period_files(landing, warehouse, files_per_batch=4)
    os.utime(Path(write_files(tmp_path, late_files), *late_files), (0, 0))
    ingest.ingest_period_files(landing, warehouse)

    written_files = data_files(warehouse, tables.OD_PERIODS)
    ingest.ingest_period_files(landing, warehouse)
    assert data_files(warehouse, tables.OD_PERIODS) == written_files
    assert bag(warehouse.read(tables.OD_PERIODS)) == brute_force.expected_period_rows(
        files | late_files
    )
    assert bag(warehouse.read(tables.REFUSED_PERIOD_FILES)) == {
        ("raw/a/od_202512.csv", "empty"): 1,
        ("raw/a/od_202602.csv", "bad_header"): 1,
        ("raw/a/od_202603.csv", "bad_header"): 1,
        ("raw/a/od_202605.csv", "bad_header"): 1,
    }


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_period_stream_matches_reference_implementation(spark, request, data):
    data_dir = request.getfixturevalue(data)
    files = read_archived_files(data_dir)
    assert bag(
        stream_period_file_ingest(spark, data_dir)
    ) == brute_force.expected_period_rows(files)


def test_only_rows_with_duplicate_hashes_are_fully_compared(spark, monkeypatch):
    original_split = ingest.split_by_keys
    compared_counts = []

    def split_spy(*args):
        splits = original_split(*args)
        compared_counts.append(splits[0].count())
        return splits

    monkeypatch.setattr(ingest, "split_by_keys", split_spy)
    # Spark's hash skips nulls, so these two distinct rows produce a hash collision.
    colliding_rows = [od_row() | {"ride_minutes": "7", "meters": None}]
    colliding_rows += [od_row() | {"ride_minutes": None, "meters": "7"}]
    new_rows = [od_row(f"ST-{n}") for n in range(50)] + colliding_rows
    incoming_df = make_raw_df(
        spark, [*new_rows, od_row("ST-0", source_file="again.csv"), od_row("old")]
    )
    result_df = ingest.filter_new_lines(
        incoming_df, make_raw_df(spark, [od_row("old"), od_row("older")])
    )
    assert bag(result_df) == bag(make_raw_df(spark, new_rows).drop("source_file"))
    assert compared_counts == [5]
