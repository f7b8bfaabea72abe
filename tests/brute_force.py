"""Brute-force Python reference implementations of jobs that cannot be expressed in SQL."""

import math
import re
from collections import Counter

from spokeflow.schemas import MASTER_HEADER, OD_HEADER

FIELD = re.compile(r'(?:\A|,)(?:"((?:[^"]|"")*)"|([^,]*))')


def great_circle_metres(a, b):
    """Compute the great-circle distance between two (lat, lon) points from their chord length."""

    def to_unit_vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return round(
        2 * 6_371_000 * math.asin(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2)
    )


def greedy_transfers(pairs):
    """Allocate bike transfers greedily, nearest station pair first.

    Each pair is (base_date, from_id, to_id, surplus, shortage, distance_m).
    """
    allocated, plan = Counter(), Counter()
    for day, from_id, to_id, surplus, shortage, metres in sorted(
        pairs, key=lambda p: (p[5], p)
    ):
        if bikes := min(
            surplus - allocated[day, from_id], shortage - allocated[day, to_id]
        ):
            allocated.update({(day, from_id): bikes, (day, to_id): bikes})
            plan[day, from_id, to_id, bikes, metres] += 1
    return plan


def decode_lines(content, charset):
    lines = content.removeprefix(b"\xef\xbb\xbf").split(b"\n")
    return [line.removesuffix(b"\r").decode(charset, "replace") for line in lines]


def parse_fields(line):
    if line.startswith(","):
        return [None, *parse_fields(line[1:])]
    return [
        quoted.replace('""', '"') or plain or None
        for quoted, plain in FIELD.findall(line)
    ]


def pad_fields(fields, width):
    return (fields + [None] * width)[:width]


def filter_files_by_name(files, pattern):
    return {
        path: files[path]
        for path in files
        if re.fullmatch(pattern, path.split("/")[-1])
    }


def has_header(lines, header):
    return [(name or "").strip(" ") for name in parse_fields(lines[0])] == list(header)


def expected_loaded_rows(files, charset, header):
    """Return the multiset of (file_path, *fields) rows from files with a valid header."""
    rows = Counter()
    for path, content in files.items():
        lines = decode_lines(content, charset)
        if has_header(lines, header):
            rows.update(
                (path, *pad_fields(parse_fields(line), len(header)))
                for line in lines[1:]
                if line
            )
    return rows


def bronze_od_rows(files):
    snapshots = filter_files_by_name(files, r"snapshot_[0-9]{8}\.csv")
    latest_paths = {
        path.rpartition("/")[0]: path for path in sorted(snapshots)
    }.values()
    rows = expected_loaded_rows(
        {path: files[path] for path in latest_paths}, "euc-kr", OD_HEADER
    )
    return rows + expected_loaded_rows(
        filter_files_by_name(files, r"od_merged_3months\.csv"), "utf-8", OD_HEADER
    )


def expected_period_rows(files):
    rows = expected_loaded_rows(
        filter_files_by_name(files, r"od_[0-9]{6}\.csv"), "euc-kr", OD_HEADER
    )
    return Counter((path, path[-10:-4], *fields) for path, *fields in rows.elements())


def station_master_rows(files):
    return expected_loaded_rows(
        filter_files_by_name(files, r"station_master\.csv"), "euc-kr", MASTER_HEADER
    )


def station_info_rows(files):
    rows = Counter()
    for path, content in filter_files_by_name(files, r"station_info\.csv").items():
        for line in decode_lines(content, "utf-8")[5:]:
            cells = pad_fields(parse_fields(line), 9)
            if number := (cells[0] or "").strip(" "):
                number = number.removesuffix(".0")
                rows[
                    path, f"ST-{number}", number, *(cells[i] for i in (1, 2, 4, 5, 8))
                ] += 1
    return rows


def header_report(files):
    report = Counter()
    for path, content in filter_files_by_name(
        files, r"(od_\d{6}|snapshot_\d{8}|od_merged_3months)\.csv"
    ).items():
        lines = decode_lines(content, "utf-8" if "merged" in path else "euc-kr")
        field_counts = [len(parse_fields(line)) for line in lines[1:] if line]
        if not has_header(lines, OD_HEADER):
            report[path, "bad_header" if content else "empty", 0, 0] += 1
        else:
            ragged_count = len(field_counts) - field_counts.count(10)
            report[
                path,
                "ok" if field_counts else "no_rows",
                len(field_counts),
                ragged_count,
            ] += 1
    return report
