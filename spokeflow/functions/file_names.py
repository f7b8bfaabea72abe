"""Helpers for parsing and classifying landing file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex for the full file name of each kind of landing file. Unmatched files are of kind "other".
KIND_PATTERNS = {
    "period": r"od_([0-9]{6})\.csv",
    "snapshot": r"snapshot_[0-9]{8}\.csv",
    "merged": r"od_merged_3months\.csv",
    "master": r"station_master\.csv",
    "info": r"station_info\.csv",
}
KIND_CHARSETS = {
    "period": "EUC-KR",
    "snapshot": "EUC-KR",
    "merged": "UTF-8",
    "master": "EUC-KR",
    "info": "UTF-8",
}
OD_KINDS = ("period", "snapshot", "merged")
MERGED_MONTHS = 3
MERGED_FILE_NAME = "od_merged_3months.csv"
WORKBOOK_NAME = "station_info.xlsx"


def _anchored_pattern(kind: str) -> str:
    return rf"\A{KIND_PATTERNS[kind]}\z"


def period_file_name(period: str) -> str:
    """Return the OD file name for a period."""
    return f"od_{period}.csv"


def extract_file_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def extract_folder(path: Column | str) -> Column:
    """Return the part of the path before the last slash, or an empty string if it has none."""
    return F.left(path, F.length(path) - F.length(extract_file_name(path)) - 1)


def build_sibling_path(path: Column | str, name: str) -> Column:
    """Build the path to the file ``name`` in the same directory as ``path``."""
    return F.concat(
        F.left(path, F.length(path) - F.length(extract_file_name(path))), F.lit(name)
    )


def is_file_kind(name: Column, *kinds: str) -> Column:
    """Return whether the file name matches any of the given kinds."""
    return name.rlike("|".join(map(_anchored_pattern, kinds)))


def classify_file_name(name: Column) -> Column:
    """Return the kind that matches the file name, or "other" if none does."""
    kinds = [F.when(is_file_kind(name, kind), kind) for kind in KIND_PATTERNS]
    return F.coalesce(*kinds, F.lit("other"))


def extract_period(name: Column | str) -> Column:
    """Extract the six digits from a period file name, or null for any other file.

    The digits are not validated as a month.
    """
    return F.nullif(F.regexp_extract(name, _anchored_pattern("period"), 1), F.lit(""))
