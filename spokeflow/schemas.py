"""Raw input column definitions and schema validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Source CSV header names, in file order, mapped to the column names they are loaded as.
OD_HEADER = {
    "기준_날짜": "base_date",
    "기준_시간대": "base_time",
    "집계_기준": "agg_basis",
    "시작_대여소_ID": "origin_id",
    "시작_대여소명": "origin_name",
    "종료_대여소_ID": "dest_id",
    "종료_대여소명": "dest_name",
    "전체_건수": "trips",
    "전체_이용_분": "ride_minutes",
    "전체_이용_거리": "meters",
}
MASTER_HEADER = {"대여소_ID": "station_id", "위도": "lat", "경도": "lon"}

OD_COLUMNS = tuple(OD_HEADER.values())
DELIVERY_COLUMNS = (*OD_COLUMNS, "source_file")
MASTER_COLUMNS = tuple(MASTER_HEADER.values())
SHEET_CELLS = tuple(f"c{index}" for index in range(10))


class SchemaError(ValueError):
    """Raised when a DataFrame's columns do not match what a job expects."""


def build_string_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema that declares each of ``columns`` as a string."""
    return ", ".join(f"{column} string" for column in columns)


def require_columns(
    df: DataFrame, expected: Iterable[str], label: str, *, exact: bool = False
):
    """Raise :class:`SchemaError` on missing columns or, with ``exact``, unexpected columns."""
    expected = list(expected)
    missing = [column for column in expected if column not in df.columns]
    unexpected = (
        [column for column in df.columns if column not in expected] if exact else []
    )
    if missing or unexpected:
        raise SchemaError(
            f"{label}: missing columns {missing}, unexpected columns {unexpected}"
        )
