"""CLI tests. Each command opens the warehouse under fresh namespaces to simulate a new session."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from spokeflow.cli import main
from spokeflow.queries.catalog import all_queries
from spokeflow.schemas import DELIVERY_COLUMNS, MASTER_COLUMNS
from spokeflow.session import unique_name
from spokeflow.sources import tables
from spokeflow.sources.warehouse import Warehouse
from tests.awkward_data import LANDING_FILES
from tests.helpers import bag, read_files, od_row, text_table, write_files

FILES = {
    path: content
    for path, content in LANDING_FILES.items()
    if path.startswith("raw/a/")
}
MASTER = [{"station_id": "A", "lat": "37.5", "lon": "127"}]


@pytest.fixture
def run(spark, tmp_path):
    def run_command(*args):
        warehouse_args = (
            "--tables",
            tmp_path / "tables",
            "--prefix",
            f"{unique_name('test')}_",
        )
        main([str(arg) for arg in (*args, *warehouse_args)])

    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    def read_table_rows(table, *columns):
        warehouse = Warehouse(spark, tmp_path / "tables", f"{unique_name('test')}_")
        return bag(warehouse.read(table), *columns)

    return read_table_rows


@pytest.fixture
def source(tmp_path):
    def write_source(rows, columns=DELIVERY_COLUMNS):
        folder = tmp_path / unique_name("source")
        folder.mkdir()
        pq.write_table(text_table(rows, columns), folder / "rows.parquet")
        return folder

    return write_source


def test_builds_tables_from_landing_folder(run, stored, source, tmp_path):
    landing_dir = write_files(tmp_path / "landing", FILES)
    run(
        "monthly",
        "--landing",
        landing_dir,
        "--run-date",
        "2026-06-11",
        "--stop-after",
        "gold",
    )
    run("periods", "--landing", landing_dir)
    rush_net_flows = stored(tables.RUSH_HOUR_REBALANCING, "station_id", "rush_net_flow")
    assert set(rush_net_flows) == {("ST-1", -6), ("ST-2", 6), ("ST-3", -8)}
    assert stored(tables.OD_PERIODS, "period") == {
        ("000001",): 1,
        ("202511",): 10,
        ("202605",): 10,
    }
    with pytest.raises(ValueError, match="warehouse of their own"):
        run("deliver", "--source", source([od_row()]), "--load", "daily")


def test_reports_run_on_stored_tables_without_landing_files(
    run, stored, tmp_path, capsys
):
    run(
        "monthly", "--landing", write_files(tmp_path / "landing", FILES), "--trees", "1"
    )
    forecast = stored(tables.DEMAND_FORECAST)
    for report_args in (
        ["audit"],
        ["errors"],
        ["review", "--multiplier", "1.25", "--trees", "1"],
    ):
        run(*report_args)
    stdout = capsys.readouterr().out.replace(" ", "")
    assert (
        "|ST-3|0|0|2|neither|" in stdout
        and "|error_rank|" in stdout
        and "|all|4|" in stdout
    )
    assert (
        "|ST-1|역앞|37.5|127.0|2|7.0|7.5|false|" in stdout
        and "|1|8.0|7.5|true|" in stdout
    )
    assert set(stored(tables.MODEL_RUNS, "run_name")) == {
        ("all_stations",),
        ("outlier_removed",),
    }
    assert stored(tables.DEMAND_FORECAST) == forecast


def test_period_files_load_to_gold_and_are_retained_after_purge(run, stored, tmp_path):
    landing_dir = write_files(tmp_path / "landing", FILES)
    purge_args = ("purge", "--landing", landing_dir, "--run-date", "2026-06-11")
    run("periods-to-gold", "--landing", landing_dir)
    run(*purge_args)
    assert stored(tables.OD_PERIODS).total() == 11
    run(*purge_args, "--apply")
    assert not stored(tables.OD_PERIODS) and read_files(landing_dir) == FILES
    assert set(stored(tables.EXPIRED_FILES, "period")) == {("000001",), ("202511",)}
    rush_net_flows = stored(tables.RUSH_HOUR_REBALANCING, "station_id", "rush_net_flow")
    assert set(rush_net_flows) == {("ST-1", -5), ("ST-2", 5), ("ST-3", -4)}


def test_history_is_updated_incrementally(run, stored, source, capsys):
    april = {"day": "20260401", "source_file": "od_202604.csv"}
    run("stations", "--source", source(MASTER, MASTER_COLUMNS))
    run(
        "deliver",
        "--source",
        source([od_row(trips=2), od_row(trips=3, **april)]),
        "--load",
        "first",
    )
    run("reissue", "--source", source([od_row(trips=7, **april)]))
    run("expire", "--run-date", "2026-10-01")
    assert stored(tables.OD_HISTORY, "trips") == {("7",): 1}
    assert set(stored(tables.STATION_NET_FLOW, "base_date", "lat", "outflow")) == {
        (date(2026, 3, 2), 37.5, 2),
        (date(2026, 4, 1), 37.5, 7),
    }

    capsys.readouterr()
    for report_args in (["priorities", "--count", "1"], ["counts"], ["runs"]):
        run(*report_args)
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|2026-04-01|3|7|0|-7|" in stdout and "2026-03-02" not in stdout
    assert "|bronze|od_history|1|" in stdout and "|mae|rmse|" in stdout


def test_merge_and_stream_commands_ingest_source_folder(run, stored, source):
    source_dir = source([od_row(trips=2)] * 2)
    run("merge", "--source", source_dir)
    for job in ("net-flow", "net-flow", "unique", "alerts"):
        run("stream", job, "--source", source_dir)
    assert stored(tables.OD_KEYED, "trips", "outcome") == {(2, "inserted"): 1}
    assert stored(tables.LIVE_NET_FLOW, "outflow") == {(4,): 1}
    assert stored(tables.OD_UNIQUE, "trips") == {("2",): 1}
    assert not stored(tables.DEMAND_ALERTS)


def test_lists_queries_and_accepts_query_specific_options(
    spark, awkward_dir, tmp_path, capsys
):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    main(
        [
            "query",
            "rebalancing_top10",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 10
    main(["query", "station_lookup", "--data", awkward_dir, "--station-id", "ST-1645"])
    assert "ST-1645" in capsys.readouterr().out
