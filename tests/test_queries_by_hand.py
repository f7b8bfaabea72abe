"""Check query results on a small dataset against manually calculated expected values."""

import math
from datetime import date, datetime
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spokeflow.queries.catalog import all_queries
from spokeflow.schemas import DELIVERY_COLUMNS, MASTER_COLUMNS, SHEET_CELLS
from spokeflow.session import run_concurrently
from tests.awkward_data import landing_table
from tests.helpers import bag, od_row, text_table

A, B, C, D = "ST-1718", "ST-2", "ST-3", "ST-4"
MARCH, MAY = date(2026, 3, 2), date(2026, 5, 18)
MARCH_FILE = "od_202603.csv"
MAY_FILE = "od_202605.csv"
LEAVES, ARRIVES = "출발시간", "도착시간"

# Row defaults: 2 March at 08:00, aggregated by departure time, 2 km, ten minutes.
RAW = [
    od_row(A, B, 3),
    od_row(A, B, 3),
    od_row(A, B, 2, time="0800", source_file=MAY_FILE),
    od_row(A, C, 1, origin_name="Annex", agg_basis=ARRIVES),
    od_row(B, A, 4, agg_basis=ARRIVES),
    od_row(A, B, 6, "20260518", source_file=MAY_FILE),
    od_row(C, C, 2, "20260518", 1830, ride_minutes=0, source_file=MAY_FILE),
    od_row(D, A, 0),
]
SNAPSHOT = [
    od_row(A, B, 3),
    od_row(A, B, 5),
    od_row(B, A, 4),
    od_row(A, B, 1, "20260601"),
]
MASTER = [
    (A, "37.5", "127"),
    (B, "1", "2"),
    (B, "1.0", "2"),
    (D, None, None),
    (None, "0", "0"),
]
# Data rows below the header: station number, name, district, latitude and dock count.
SHEET = [
    ("1718", "hub", " east ", "1", "5"),
    ("1718.0", "hub again", "west", "2", "50"),
    ("3", "third", "west", "3", "9"),
]

EXPECTED = {
    "silver_preview": [
        *[
            (MARCH, 800, 8, "출근", A, 37.5, 127.0, B, 1.0, 2.0, n, 2000.0)
            for n in (2, 3, 3)
        ],
        (MARCH, 800, 8, "출근", A, 37.5, 127.0, C, None, None, 1, 2000.0),
        (MARCH, 800, 8, "출근", B, 1.0, 2.0, A, 37.5, 127.0, 4, 2000.0),
    ],
    "layer_row_counts": [
        ("bronze", "od_raw", 8),
        ("bronze", "station_master", 5),
        ("bronze", "station_info", 3),
        ("silver", "silver_od_enriched", 7),
        ("silver", "silver_rejects", 1),
        ("gold", "station_net_flow", 5),
        ("gold", "rush_hour_rebalancing", 4),
        ("gold", "ml_features", 5),
    ],
    "load_reconciliation": [
        (MARCH_FILE, 5, 4, 1, 11, 1, 0),
        (MAY_FILE, 3, 3, 0, 10, 0, 1),
    ],
    "load_overlap_audit": [(MARCH, 3, 2, 8, 1), (date(2026, 6, 1), 1, 0, 0, 0)],
    "station_name_conflicts": [(A, MARCH, 8, 2, 9, 4, 4)],
    "od_deduplicate": [
        (MARCH, 800, LEAVES, A, B, 2, 10.0, 2000.0, MAY_FILE, 3),
        (MARCH, 800, ARRIVES, A, C, 1, 10.0, 2000.0, MARCH_FILE, 1),
        (MARCH, 800, ARRIVES, B, A, 4, 10.0, 2000.0, MARCH_FILE, 1),
        (MAY, 800, LEAVES, A, B, 6, 10.0, 2000.0, MAY_FILE, 1),
        (MAY, 1830, LEAVES, C, C, 2, 0.0, 2000.0, MAY_FILE, 1),
    ],
    "net_flow_by_basis": [
        (A, MARCH, 8, 8, 4, -4),
        (C, MARCH, 8, 0, 1, 1),
        (A, MAY, 8, 6, 0, -6),
        (C, MAY, 18, 2, 0, -2),
    ],
    "net_flow_by_hour": [
        (A, A, 37.5, 127.0, 8, 14, 4, -10),
        (A, "Annex", 37.5, 127.0, 8, 1, 4, 3),
        (B, B, 1.0, 2.0, 8, 4, 14, 10),
        (C, C, None, None, 18, 2, 2, 0),
    ],
    "net_flow_worst5": [
        (1, A, A, 37.5, 127.0, MAY, 1, "출근", 8, 6, 0, -6),
        (2, A, A, 37.5, 127.0, MARCH, 1, "출근", 8, 8, 4, -4),
        (3, C, C, None, None, MAY, 1, "퇴근", 18, 2, 2, 0),
        (4, A, "Annex", 37.5, 127.0, MARCH, 1, "출근", 8, 1, 4, 3),
        (5, B, B, 1.0, 2.0, MARCH, 1, "출근", 8, 4, 8, 4),
    ],
    "trade_net_flow": [(1, MARCH, 9, 7, -2), (2, MARCH, 5, 7, 2)],
    "day_part_usage": [
        (1, "출근", 6, 19, 2, 12.0, 12.0),
        (1, "퇴근", 1, 2, 1, 2.0, None),
    ],
    "rush_top_destinations": [
        (A, 1, B, 14, 14 / 15),
        (A, 2, C, 1, 1 / 15),
        (B, 1, A, 4, 1.0),
    ],
    "district_rush_flows": [("east", None, 14, 1)],
    "district_rush_shortage": [("east", 1, -7, 2, 10, 1.0), (None, 1, 4, 0, 0, 0.0)],
    "rush_shortage_vs_docks": [(A, 5.0, 2, 1, 6, 1.2), (C, 9.0, 1, 0, 0, 0.0)],
    "rush_same_day_returns": [(A, 2, 10, 0, 0.0)],
    "station_target_stock": [
        (A, True, 2, 6, 0, 5.0, False),
        (C, True, 2, 2, 1, 9.0, True),
    ],
    "approx_busiest_origins": [
        ("출근", A, 15, 19),
        ("출근", B, 4, 19),
        ("퇴근", C, 2, 2),
    ],
    "station_list_join": [
        (A, A, "hub", "5"),
        (A, A, "hub again", "50"),
        *[(station, None, None, None) for station in (B, B, D, None)],
    ],
    "station_match_rate": [(6, 2, 4, 4 / 6, 5)],
    "info_only_stations": [(C, "third", "west")],
    "master_only_stations": [(B,), (B,), (D,), (None,)],
    "od_station_coverage": [(4, 3, 2)],
    "unlisted_od_stations": [(C, 2, 3, MARCH, MAY, True)],
    "repeated_station_ids": [("master", B, 2, 1), ("info", A, 2, 2)],
    "landing_missing_periods": [("a", "202512", "absent"), ("a", "202605", "empty")],
    "station_mean_compare": [("전체 평균", 4.2), (A, 5.0)],
    "station_lookup": [(A, "Annex", 37.5, 127.0)],
    "baseline_forecast": [
        (A, A, MAY, 1, 8, "출근", 6, 4.5, 4, False),
        (C, C, MAY, 1, 18, "퇴근", 2, 13 / 3, 4, True),
    ],
    "baseline_error_metrics": [
        ("출근", 1, 1.5, 1.5),
        ("퇴근", 1, 7 / 3, 7 / 3),
        ("all", 2, (1.5 + 7 / 3) / 2, math.sqrt((1.5**2 + (7 / 3) ** 2) / 2)),
    ],
}


def input_tables():
    sheet_rows = [
        dict(zip(("c0", "c1", "c2", "c4", "c8"), row)) for row in [SHEET[0]] * 5 + SHEET
    ]
    sheet = text_table(
        [row | {"workbook": "w"} for row in sheet_rows], ("workbook", *SHEET_CELLS)
    )
    uploads = {f"a/od_20260{month}.csv": b"rows" for month in range(1, 5)}
    nation_keys = pa.array([1, 2], pa.int32())
    # Order n and supplier n belong to nation n. Of the last two line items, one has a quantity
    # below 1 and the other has no matching order.
    line_items = {
        "l_suppkey": [1, 1, 2, 1, 1],
        "l_orderkey": [2, 1, 1, 2, 9],
        "l_quantity": [7.9, 2.0, 5.0, 0.9, 3.0],
        "l_shipdate": [datetime(2026, 3, 2, 23)] * 5,
    }
    return {
        "od_raw": text_table(RAW, DELIVERY_COLUMNS),
        "od_snapshot": text_table(SNAPSHOT, DELIVERY_COLUMNS),
        "station_master": pa.table(list(zip(*MASTER)), list(MASTER_COLUMNS)),
        "station_sheet": sheet.append_column(
            "row_no", pa.array(range(len(sheet_rows)))
        ),
        "landing_files": landing_table(
            uploads | {"a/od_202605.csv": b"", "a/OD_202512.CSV": b"x"}
        ),
        "lineitem": pa.table(line_items),
        "orders": pa.table({"o_orderkey": [1, 2], "o_custkey": [1, 2]}),
        "customer": pa.table({"c_custkey": [1, 2], "c_nationkey": nation_keys}),
        "supplier": pa.table({"s_suppkey": [1, 2], "s_nationkey": nation_keys}),
    }


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by_hand")
    for name, table in input_tables().items():
        pq.write_table(table, data_dir / f"{name}.parquet")

    def run_query(name):
        return name, list(bag(all_queries()[name](spark, str(data_dir))).elements())

    return dict(
        run_concurrently(spark, *[partial(run_query, name) for name in EXPECTED])
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    def normalize_rows(rows):
        rounded = [
            [round(v, 9) if isinstance(v, float) else v for v in row] for row in rows
        ]
        return sorted(rounded, key=repr)

    assert normalize_rows(results[name]) == normalize_rows(EXPECTED[name])
