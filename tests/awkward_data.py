"""A small synthetic dataset covering edge cases and data quality problems.

All of it, including the corrupted bytes and malformed values, is generated for the tests.
"""

import math
import random
import unicodedata
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from spokeflow.schemas import (
    DELIVERY_COLUMNS,
    MASTER_COLUMNS,
    MASTER_HEADER,
    OD_HEADER,
    SHEET_CELLS,
)
from tests.helpers import od_row, text_table

STATIONS = ["ST-1718", "ST-1645", *(f"ST-{number}" for number in range(1, 13))]
EDGE_CASE_IDS = [None, "", " ST-1", "st-1", "X", "ST-가", "ST-～", "ST-\U0001f6b2"]
EDGE_CASE_VALUES = {
    "base_date": [
        None,
        "",
        "20260230",
        "2026-03-02",
        " 20260302 ",
        "00000101",
        "00010101",
        "15821010",
        "99991231",
        "20260302\n",
        "２０２６０３０２",
        "20240229",
    ],
    "base_time": [
        None,
        "",
        "7:40",
        "0740",
        "+740",
        " 740",
        "-1",
        "2400",
        "9999",
        "740.0",
        "\t740",
        "2147483647",
        "2147483648",
    ],
    "agg_basis": [None, "", " 출발시간", "other"],
    "origin_id": EDGE_CASE_IDS,
    "dest_id": EDGE_CASE_IDS,
    "origin_name": [None, "", "역 앞", unicodedata.normalize("NFD", "역 앞"), 'a, "b"'],
    "trips": [None, "0", "-1", "1.0", " 2 ", "+3", "4294967295", "\\N", "000000000004"],
    "ride_minutes": [None, "0", "-5", "NaN", "1e400", ".5", "7.", "1e-3"],
    "meters": [
        None,
        "-10",
        "-0",
        "NaN",
        "Infinity",
        "1,250",
        "1.25e3",
        "1005",
        "2675",
        "5d",
        "1e999",
    ],
}
EDGE_CASE_FILE_NAMES = [
    "",
    "OD_202603.CSV",
    "od_202603.csv\n",
    "a/b=c%20.csv",
    "od_000000.csv",
    "3월.csv",
]

OD_HEADER_LINE = ",".join(OD_HEADER)
MASTER_HEADER_LINE = ",".join(MASTER_HEADER)
OD_LINES = [
    "20260302,0740,출발시간,ST-1,역 앞,ST-2,시장,2,10,1500",
    "20260302,0740,출발시간,ST-1,역 앞,ST-2,시장,2,10,1500",
    '20260302,745,도착시간,ST-2,"시장, ""뒤"" 편",ST-1,역 앞,1,\\N, 900 ',
    "",
    "   ",
    ",,,,,,,,,",
    '"",800,"","ST-1",\\,"a\\",x,1,2,"3"',
    "#20260303,800",
    "20260303,810,출발시간,ST-3,a\rb,ST-1,c,4,9,700,surplus,more",
    OD_HEADER_LINE,
    "20260304,1815,출발시간,ST-1,역 앞,ST-9,먼 곳,3,30,5200",
]


def csv_bytes(lines, charset="euc-kr", end="\n"):
    return "".join(line + end for line in lines).encode(charset)


OD_FILE = csv_bytes([OD_HEADER_LINE, *OD_LINES])
INFO_LINES = [
    "title",
    "",
    "1,looks like data",
    '"open',
    "",
    "102.0,이름,구, ,37.5,127.0,,,10",
    "",
    " 007 , padded ,,,x",
    "  ,blank",
    ",none",
    "합계",
    "5.0.0,a,b,c,d,e,f,g,h,i,j,k",
    ".0",
]
LANDING_FILES = {
    "raw/a/snapshot_20260608.csv": OD_FILE,
    "raw/a/snapshot_20260609.csv": csv_bytes([OD_HEADER_LINE, *OD_LINES], end="\r\n"),
    "raw/a/od_merged_3months.csv": csv_bytes([OD_HEADER_LINE, *OD_LINES], "utf-8-sig"),
    "raw/a/od_202511.csv": OD_FILE.rstrip(),
    "raw/a/od_202512.csv": b"",
    "raw/a/od_202601.csv": csv_bytes([OD_HEADER_LINE, ""], end="\r\n"),
    "raw/a/od_202602.csv": csv_bytes([OD_HEADER_LINE, *OD_LINES], "utf-8"),
    "raw/a/od_202603.csv": b"\n" + OD_FILE,
    "raw/a/od_202605.csv": csv_bytes([OD_HEADER_LINE + ",", *OD_LINES]),
    "raw/a/station_master.csv": csv_bytes(
        [MASTER_HEADER_LINE, "ST-1,37.5,127", ",,", "ST-2,모름"]
    ),
    "raw/a/station_info.csv": csv_bytes(INFO_LINES, "utf-8-sig", "\r\n"),
    "raw/a/od_202510.csv.bak": OD_FILE,
    "raw/a/OD_202509.CSV": OD_FILE,
    "raw/a/20250930.csv": OD_FILE,
    "raw/a/od_2025.csv": OD_FILE,
    "raw/a/.hidden": b"x",
    "raw/a/_SUCCESS": b"",
    "raw/a/deep/er/od_000001.csv": csv_bytes(
        [",".join(f'"{n}"' for n in OD_HEADER), OD_LINES[0]]
    ),
    "raw/b [1]+{x}*%20 구=1/od_202599.csv": csv_bytes(
        [" , ".join(OD_HEADER), *OD_LINES]
    ),
    "raw/b [1]+{x}*%20 구=1/snapshot_20260601.csv": OD_FILE,
    "raw/b [1]+{x}*%20 구=1/station_master.csv": csv_bytes(["id,lat,lon", "ST-3,1,2"]),
    "raw/_c/snapshot_20260601.csv": OD_FILE,
    "raw/_c/snapshot_20260602.csv": b"\xff\xfe\x00broken",
    "raw/_c/od_202604.csv": OD_FILE,
    "raw/_c/od_merged_3months.csv": OD_FILE,
    "raw/_c/station_info.csv": b"one\ntwo",
    "raw/d/notes.txt": b"nothing to load",
    "../out:side//od_202401.csv": OD_FILE,
    "snapshot_20260603.csv": OD_FILE,
}


def _make_od_rows(rng, count, start_date, num_days, source_files):
    rows = []
    for _ in range(count):
        origin = STATIONS[0] if rng.random() < 1 / 3 else rng.choice(STATIONS)
        row = od_row(
            origin,
            rng.choice(STATIONS[:5] if origin in STATIONS[:5] else STATIONS[5:]),
            rng.randint(1, 3) * {"ST-11": 40, "ST-12": 8}.get(origin, 1),
            f"{start_date + timedelta(rng.randrange(num_days)):%Y%m%d}",
            rng.choice([5, 559, 659, 700, 740, 745, 800, 959, 1000, 1800, 2100, 2300]),
            agg_basis=rng.choice(["출발시간", "도착시간"]),
            meters=rng.choice([0, 1235, 2000, 4321.5]),
            source_file=rng.choice(source_files),
        )
        for column, values in EDGE_CASE_VALUES.items():
            if rng.random() < 0.06:
                row[column] = rng.choice(values)
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _make_station_master(rng):
    rows = [
        (station, f"37.5{rng.randrange(100):03d}", "127.0") for station in STATIONS[:-1]
    ]
    rows += [
        (None, "1", "2"),
        (" ST-12", "1", "2"),
        ("", "0", "0"),
        ("ST-가", "91", "127"),
    ]
    rows += [
        ("ST-1", None, "1"),
        ("ST-2", "north", None),
        ("ST-3", " 37.5 ", "1.27e2"),
    ] * 2
    rows += [(f"ST-{rng.randrange(90, 99)}", None, None), ("X", "37.5", None)]
    return text_table([dict(zip(MASTER_COLUMNS, row)) for row in rows], MASTER_COLUMNS)


def _make_station_sheets(rng):
    numbers = [
        "1718",
        "1645.0",
        " 1 ",
        "2",
        "2",
        "03",
        "4.0.0",
        "5",
        "11",
        None,
        "",
        " ",
        "합계",
    ]
    rows = [
        {
            "workbook": workbook,
            "row_no": row_no,
            "c0": number,
            "c1": rng.choice([None, "이름", "other"]),
            "c2": rng.choice([None, " ", "동구", " 동구", "서구"]),
            "c4": rng.choice([None, "37.5", "37.50", "37.505", "x"]),
            "c5": "127",
            "c8": rng.choice([None, "-", "0", "2", "2.0", "10"]),
        }
        for workbook in ("b.xlsx", "a.xlsx")
        for row_no, number in enumerate(["6"] * 5 + numbers)
    ]
    cell_fields = [(cell, pa.string()) for cell in SHEET_CELLS]
    schema = pa.schema(
        [("workbook", pa.string()), ("row_no", pa.int64()), *cell_fields]
    )
    return pa.Table.from_pylist(rows, schema)


def _make_tpch_tables(rng):
    def make_random_column(values):
        return [rng.choice(values) for _ in range(300)]

    nation_keys = pa.array([1, 2, 2, None], pa.int32())
    ship_dates = [
        datetime(2026, 3, 1),
        datetime(2026, 3, 1, 23, 59),
        datetime(2026, 3, 2),
        None,
    ]
    quantities = [
        0.9,
        1.0,
        7.9,
        -3.0,
        2147483647.5,
        2147483648.0,
        math.nan,
        math.inf,
        None,
    ]
    lineitem = {
        "l_orderkey": make_random_column([1, 2, 3, 4, 5, 6, 7]),
        "l_suppkey": make_random_column([1, 2, 3, 4, 5, None]),
        "l_quantity": make_random_column(quantities),
        "l_shipdate": make_random_column(ship_dates),
    }
    return {
        "lineitem": pa.table(lineitem),
        "orders": pa.table(
            {"o_orderkey": [1, 2, 3, 4, 5, 6], "o_custkey": [1, 2, 3, 4, 9, None]}
        ),
        "customer": pa.table({"c_custkey": [1, 2, 3, 4], "c_nationkey": nation_keys}),
        "supplier": pa.table({"s_suppkey": [1, 2, 3, 4], "s_nationkey": nation_keys}),
    }


def landing_table(files):
    """Build the landing file archive table from a {path: bytes} mapping."""
    return pa.table(
        {
            "file_path": list(files),
            "modified_at": [datetime(2026, 6, 10, 1, 2, 3)] * len(files),
            "file_bytes": list(files.values()),
        }
    )


def write(folder, empty=False):
    """Write every input table to a folder as Parquet and return the folder's path."""
    rng = random.Random(7)
    period_files = ["od_202603.csv", "od_202604.csv", "od_202605.csv"]
    raw = _make_od_rows(
        rng, 1500, date(2026, 4, 27), 28, period_files * 4 + EDGE_CASE_FILE_NAMES
    )
    snapshot_files = ["snapshot_20260601.csv", "snapshot_20260602.csv", period_files[1]]
    snapshot = _make_od_rows(rng, 400, date(2026, 5, 20), 16, snapshot_files) + raw[:30]
    reissue = _make_od_rows(
        rng, 200, date(2026, 4, 20), 14, [period_files[1], "", "od_202606.csv"]
    )
    tables = {
        "od_raw": text_table(raw, DELIVERY_COLUMNS),
        "od_snapshot": text_table(snapshot, DELIVERY_COLUMNS),
        "od_reissue": text_table(reissue, DELIVERY_COLUMNS),
        "station_master": _make_station_master(rng),
        "station_master_next": _make_station_master(rng),
        "station_sheet": _make_station_sheets(rng),
        "landing_files": landing_table(LANDING_FILES),
        **_make_tpch_tables(rng),
    }
    for name, table in tables.items():
        pq.write_table(
            table.slice(0, 0) if empty else table, folder / f"{name}.parquet"
        )
    return str(folder)
