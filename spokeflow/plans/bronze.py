"""Load landing files into the string-typed bronze tables. Each load returns its row count."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.file_names import KIND_CHARSETS
from spokeflow.operators.landing_reports import (
    build_inventory,
    get_latest_snapshots,
    filter_by_kind,
)
from spokeflow.operators.stations import TITLE_ROWS, info_from_cells, info_from_sheets
from spokeflow.schemas import MASTER_HEADER, OD_HEADER, SHEET_CELLS
from spokeflow.session import checkpoint_with_metrics
from spokeflow.sources import tables
from spokeflow.sources.csv_files import check_headers, read_rows
from spokeflow.sources.landing import Landing
from spokeflow.sources.warehouse import Warehouse
from spokeflow.sources.workbooks import read_workbooks

log = logging.getLogger(__name__)


def read_with_header_check(
    landing: Landing, files: DataFrame, kind: str, header: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of files matching ``header``, and (file_path, status) for rejected files."""
    charset = KIND_CHARSETS[kind]
    is_valid = F.col("status") == "ok"
    checked_files, metrics = checkpoint_with_metrics(
        check_headers(landing, files, charset, header), refused=F.count_if(~is_valid)
    )
    if metrics["refused"]:
        log.warning(
            "refused %d %s files without the expected header", metrics["refused"], kind
        )
    rows = read_rows(
        landing, checked_files.filter(is_valid), charset, list(header.values())
    )
    return rows, checked_files.filter(~is_valid)


def load_snapshots(warehouse: Warehouse, landing: Landing) -> int:
    """Overwrite the OD table with the rows of each folder's latest snapshot."""
    files = get_latest_snapshots(build_inventory(landing))
    rows, rejected = read_with_header_check(landing, files, "snapshot", OD_HEADER)
    _record_rejected_files(warehouse, rejected, "snapshot")
    return warehouse.replace(tables.OD_LANDED, rows, load="snapshot").rows


def append_merged(warehouse: Warehouse, landing: Landing) -> int:
    """Append the merged files' rows to the OD table. Reruns are idempotent."""
    files = filter_by_kind(build_inventory(landing), "merged")
    rows, rejected = read_with_header_check(landing, files, "merged", OD_HEADER)
    _record_rejected_files(warehouse, rejected, "merged")
    return warehouse.append(tables.OD_LANDED, rows, load="merged").rows


def read_station_master(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Read all master files, recording those with an unexpected header as rejected."""
    files = filter_by_kind(build_inventory(landing), "master")
    rows, rejected = read_with_header_check(landing, files, "master", MASTER_HEADER)
    _record_rejected_files(warehouse, rejected, "master")
    return rows


def load_station_master(warehouse: Warehouse, landing: Landing) -> int:
    """Overwrite the master table with the rows of all master files."""
    return warehouse.replace(
        tables.STATION_MASTER, read_station_master(warehouse, landing)
    ).rows


def load_station_info(warehouse: Warehouse, landing: Landing) -> int:
    """Overwrite the station-info table with the rows of all spreadsheet exports."""
    files = filter_by_kind(build_inventory(landing), "info")
    cells = read_rows(
        landing, files, KIND_CHARSETS["info"], SHEET_CELLS, skip=TITLE_ROWS
    )
    return warehouse.replace(tables.STATION_INFO, info_from_cells(cells)).rows


def load_station_workbooks(warehouse: Warehouse, files: DataFrame) -> int:
    """Overwrite the separate workbook station-info table with the rows of the given XLSX files."""
    is_unreadable = F.col("row_no").isNull()
    sheets, metrics = checkpoint_with_metrics(
        read_workbooks(files).withColumnRenamed("workbook", "file_path"),
        refused=F.count_if(is_unreadable),
    )
    if metrics["refused"]:
        log.warning(
            "refused %d files that are no readable workbooks", metrics["refused"]
        )
    rejected = sheets.filter(is_unreadable).select(
        "file_path", F.lit("unreadable").alias("status")
    )
    _record_rejected_files(warehouse, rejected, "workbook")
    return warehouse.replace(tables.WORKBOOK_INFO, info_from_sheets(sheets)).rows


def _record_rejected_files(
    warehouse: Warehouse, rejected: DataFrame, load_name: str
) -> None:
    warehouse.append(tables.REFUSED_FILES, rejected, load=load_name)
