from datetime import date
from io import BytesIO
from pathlib import Path

import pytest

from spokeflow.operators.landing_reports import check_od_files
from spokeflow.plans import bronze
from spokeflow.plans.landing_upkeep import expire_period_files, stage_previous_month
from spokeflow.queries import landing as queries
from spokeflow.session import temporary_settings
from spokeflow.sources import tables
from spokeflow.sources.file_tasks import read_lines_in_range
from spokeflow.sources.landing import LandingArchive, LandingZone, WorkingCopy
from tests import brute_force
from tests.awkward_data import (
    LANDING_FILES,
    OD_HEADER_LINE,
    OD_LINES,
    csv_bytes,
    landing_table,
)
from tests.helpers import read_archived_files, bag, read_files, write_files

RUN_DATE = date(2026, 6, 11)
PLAIN_FILES = {path: data for path, data in LANDING_FILES.items() if ".." not in path}


def make_landing_archive(spark, files):
    return LandingArchive(spark.createDataFrame(landing_table(files)))


@pytest.fixture(params=["archive", "working copy", "folders"])
def land(request, spark, tmp_path):
    """Return a factory that builds the parametrized landing source from {path: bytes}."""
    return {
        "archive": lambda files: make_landing_archive(spark, files),
        "working copy": lambda files: WorkingCopy(make_landing_archive(spark, files)),
        "folders": lambda files: LandingZone(
            spark, write_files(tmp_path / "a b+[c]", files)
        ),
    }[request.param]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "query, expected",
    [
        (queries.bronze_od_ingest, brute_force.bronze_od_rows),
        (queries.bronze_master_ingest, brute_force.station_master_rows),
        (queries.bronze_info_ingest, brute_force.station_info_rows),
        (queries.landing_header_check, brute_force.header_report),
    ],
)
def test_queries_match_reference_implementation(spark, request, data, query, expected):
    data_dir = request.getfixturevalue(data)
    files = read_archived_files(data_dir)
    assert bag(query(spark, data_dir)) == expected(files)


def test_all_landing_sources_load_same_rows(land, warehouse):
    landing = land(PLAIN_FILES)
    expected_sizes = {(path, len(data)): 1 for path, data in PLAIN_FILES.items()}
    assert bag(landing.files(), "file_path", "size_bytes") == expected_sizes
    assert bag(check_od_files(landing)) == brute_force.header_report(PLAIN_FILES)

    row_counts = bronze.load_snapshots(warehouse, landing), bronze.append_merged(
        warehouse, landing
    )
    bronze.load_station_info(warehouse, landing)
    assert row_counts == (30, 10)
    assert bag(warehouse.read(tables.OD_LANDED)) == brute_force.bronze_od_rows(
        PLAIN_FILES
    )
    assert bag(warehouse.read(tables.STATION_INFO)) == brute_force.station_info_rows(
        PLAIN_FILES
    )
    assert set(bag(warehouse.read(tables.REFUSED_FILES))) == {
        ("raw/_c/snapshot_20260602.csv", "bad_header"),
        ("raw/_c/od_merged_3months.csv", "bad_header"),
    }


def test_malformed_line_does_not_corrupt_other_rows(land, warehouse):
    # Synthetic corruption: a truncated multibyte character, invalid bytes and unclosed quotes.
    malformed = [
        b"20260302,\xb0",
        b"\xff\xfe,\x80",
        b'1,"open,2',
        b'a"b,"c"d"',
        b"x" + b"," * 30_000,
    ]
    valid = csv_bytes(OD_LINES[:1])
    content = csv_bytes([OD_HEADER_LINE]) + b"".join(
        line + b"\n" + valid for line in malformed
    )
    assert (
        bronze.load_snapshots(warehouse, land({"snapshot_20260601.csv": content})) == 10
    )
    assert (
        bag(warehouse.read(tables.OD_LANDED), "origin_name", "meters")["역 앞", "1500"]
        == 5
    )


def test_unicode_noncharacter_does_not_corrupt_rows(land, warehouse):
    lines = [
        OD_HEADER_LINE,
        "1,a\uffffb,2",
        OD_LINES[0],
        '3,"c,\uffff",\uffff',
        OD_LINES[2],
    ]
    files = {"od_merged_3months.csv": csv_bytes(lines, "utf-8")}
    bronze.append_merged(warehouse, land(files))
    assert bag(warehouse.read(tables.OD_LANDED)) == brute_force.bronze_od_rows(files)


def test_multi_split_read_skips_only_header(spark, tmp_path, warehouse):
    files = {
        "od_merged_3months.csv": csv_bytes(
            [OD_HEADER_LINE, *OD_LINES * 100], "utf-8", "\r\n"
        )
    }
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        bronze.append_merged(
            warehouse, LandingZone(spark, write_files(tmp_path, files))
        )
    bronze_df = warehouse.read(tables.OD_LANDED)
    assert len(bronze_df.inputFiles()) > 8
    assert bag(bronze_df) == brute_force.bronze_od_rows(files)


@pytest.mark.parametrize("end", [b"", b"\n"])
def test_byte_ranges_of_any_size_yield_each_line_once(end):
    lines = [b"", b"a", b"", b"", b"a much longer line\r", b"bc"]
    content = b"\n".join(lines) + end
    for step in range(1, len(content) + 1):
        ranges = [
            (start, min(start + step, len(content)))
            for start in range(0, len(content), step)
        ]
        assert [
            line
            for bounds in ranges
            for line in read_lines_in_range(BytesIO(content), *bounds)
        ] == lines


def test_loads_are_idempotent_and_restore_session_conf(spark, warehouse):
    landing = make_landing_archive(spark, LANDING_FILES)
    for load in (bronze.load_snapshots, bronze.append_merged) * 2 + (
        bronze.append_merged,
    ):
        load(warehouse, landing)
    assert bag(warehouse.read(tables.OD_LANDED)) == brute_force.bronze_od_rows(
        LANDING_FILES
    )
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"


def test_staging_copies_only_latest_snapshots(spark, tmp_path):
    landing = LandingZone(spark, write_files(tmp_path, PLAIN_FILES))
    snapshots = sorted(
        brute_force.filter_files_by_name(PLAIN_FILES, r"snapshot_\d{8}\.csv").items()
    )
    staged = {
        path.split("snapshot_")[0] + "od_202605.csv": data for path, data in snapshots
    }
    for replaced_count in (1, len(staged)):
        assert (
            stage_previous_month(landing, RUN_DATE).filter("replaced").count()
            == replaced_count
        )
        assert read_files(tmp_path) == PLAIN_FILES | staged


def test_cleanup_deletes_expired_files_from_working_copy_once(spark):
    landing = WorkingCopy(make_landing_archive(spark, LANDING_FILES))
    assert len(read_files(Path(landing.root.path))) == len(LANDING_FILES)
    expired = {
        "raw/a/od_202511.csv",
        "raw/a/deep/er/od_000001.csv",
        "../out:side//od_202401.csv",
    }
    for expected_deleted in (expired, set()):
        report = expire_period_files(landing, RUN_DATE)
        assert {
            path for (path,) in bag(report.filter("deleted"), "file_path")
        } == expected_deleted
        assert {path for (path,) in bag(landing.files(), "file_path")} == set(
            LANDING_FILES
        ) - expired
    assert len(read_files(Path(landing.root.path))) == len(LANDING_FILES) - len(expired)


def test_cleanup_is_dry_run_for_caller_owned_directories(spark, tmp_path):
    report = expire_period_files(
        LandingZone(spark, write_files(tmp_path, PLAIN_FILES)), RUN_DATE
    )
    assert bag(report.filter("expired"), "period", "deleted") == {
        ("202511", False): 1,
        ("000001", False): 1,
    }
    assert read_files(tmp_path) == PLAIN_FILES
