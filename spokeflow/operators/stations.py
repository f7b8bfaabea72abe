"""Parse the two station lists and reconcile them with each other and with the rides.

The *master* has ids and coordinates. The *info* list comes from spreadsheets and adds names,
districts and docks. Both may have duplicate ids. Ids are compared exactly, and nulls never match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.geo import distance_m, has_valid_coordinates
from spokeflow.functions.readings import read_number
from spokeflow.operators.flows import balance
from spokeflow.schemas import MASTER_COLUMNS, SHEET_CELLS, require_columns

# Station-info sheet layout: the header row count, the station number cell, the other cells to
# extract, and the prefix that turns a station number into an id.
TITLE_ROWS = 5
NUMBER_CELL = "c0"
INFO_CELLS = {
    "station_name": "c1",
    "district": "c2",
    "lat": "c4",
    "lon": "c5",
    "docks": "c8",
}
ID_PREFIX = "ST-"

POSITION_TOLERANCE_M = 50


def station_ids(stations: DataFrame) -> DataFrame:
    """Return the distinct non-null station ids."""
    return stations.select("station_id").dropna().distinct()


def _parse_positions(stations: DataFrame) -> DataFrame:
    require_columns(stations, MASTER_COLUMNS, "station list")
    return stations.filter(F.col("station_id").isNotNull()).select(
        "station_id", read_number("lat").alias("lat"), read_number("lon").alias("lon")
    )


def station_positions(stations: DataFrame) -> DataFrame:
    """Return one (station_id, lat, lon) per id, keeping the smallest position with nulls last."""
    sort_key = F.struct(F.isnull("lat"), "lat", F.isnull("lon"), "lon")
    deduped = (
        _parse_positions(stations)
        .groupBy("station_id")
        .agg(F.min(sort_key).alias("chosen"))
    )
    return deduped.select("station_id", "chosen.lat", "chosen.lon")


def info_from_cells(cells: DataFrame) -> DataFrame:
    """Map sheet cells to named columns and build the id: ``102`` and ``102.0`` become ``ST-102``.

    Rows without a station number are dropped. Non-cell columns are passed through.
    """
    passthrough_cols = [column for column in cells.columns if column not in SHEET_CELLS]
    station_number = F.regexp_replace(F.trim(NUMBER_CELL), r"\.0\z", "")
    return cells.filter(F.trim(NUMBER_CELL) != "").select(
        *passthrough_cols,
        F.concat(F.lit(ID_PREFIX), station_number).alias("station_id"),
        station_number.alias("station_no"),
        *[F.col(cell).alias(name) for name, cell in INFO_CELLS.items()],
    )


def info_from_sheets(sheets: DataFrame) -> DataFrame:
    """Build the info list from full sheets (workbook, row_no and cells), skipping header rows."""
    return info_from_cells(sheets.filter(F.col("row_no") >= TITLE_ROWS))


def _get_first_listing(info: DataFrame, column: str) -> DataFrame:
    """Return (station_id, ``column``) from each id's first row by workbook and row number."""
    first_value = F.min_by(column, F.struct("workbook", "row_no"))
    return info.groupBy("station_id").agg(first_value.alias(column))


def station_districts(info: DataFrame) -> DataFrame:
    """Return each station's trimmed ``district``, or null if it is blank."""
    district = F.nullif(F.trim("district"), F.lit(""))
    return _get_first_listing(info, "district").withColumn("district", district)


def station_docks(info: DataFrame) -> DataFrame:
    """Return the number of ``docks`` per station, keeping only positive counts."""
    docks = _get_first_listing(info, "docks").withColumn("docks", read_number("docks"))
    return docks.filter(F.col("docks") > 0)


def _count_id_occurrences(**sources: DataFrame) -> DataFrame:
    """Count rows per ``station_id`` in each source, including null ids."""
    tagged = [
        df.select("station_id", F.lit(name).alias("list"))
        for name, df in sources.items()
    ]
    counts = [F.count_if(F.col("list") == name).alias(name) for name in sources]
    return reduce(DataFrame.unionByName, tagged).groupBy("station_id").agg(*counts)


def join_master_with_info(master: DataFrame, info: DataFrame) -> DataFrame:
    """Left join master station ids to the names and dock counts in the info list."""
    details = info.select(F.col("station_id").alias("info_id"), "station_name", "docks")
    join_condition = F.col("station_id") == F.col("info_id")
    return master.select("station_id").join(details, join_condition, "left")


def match_rate(master: DataFrame, info: DataFrame) -> DataFrame:
    """Count the matched and unmatched rows that :func:`join_master_with_info` would produce.

    Per-id counts are multiplied instead of joining, so duplicate ids cannot cause a join explosion.
    """
    has_match = F.col("station_id").isNotNull() & (F.col("info") > 0)
    measures = {
        "matched": F.when(has_match, F.col("master") * F.col("info")),
        "unmatched": F.when(~has_match, F.col("master")),
        "master_rows": F.col("master"),
    }
    counts = _count_id_occurrences(master=master, info=info).agg(
        *[
            F.zeroifnull(F.sum(measure)).alias(name)
            for name, measure in measures.items()
        ]
    )
    total = F.col("matched") + F.col("unmatched")
    share = F.try_divide("unmatched", total)
    return counts.select(
        total.alias("total"),
        "matched",
        "unmatched",
        share.alias("unmatched_share"),
        "master_rows",
    )


def find_unmatched_rows(df: DataFrame, reference: DataFrame) -> DataFrame:
    """Return the rows whose ``station_id`` has no match in ``reference``."""
    return df.join(station_ids(reference), "station_id", "left_anti")


def origin_coverage(raw: DataFrame, master: DataFrame, info: DataFrame) -> DataFrame:
    """Count the distinct origins and how many of them appear in each station list."""
    origins = raw.select(F.col("origin_id").alias("station_id")).dropna()
    return (
        _count_id_occurrences(rides=origins, master=master, info=info)
        .filter(F.col("rides") > 0)
        .agg(
            F.count("*").alias("origins"),
            F.count_if(F.col("master") > 0).alias("in_master"),
            F.count_if(F.col("info") > 0).alias("in_info"),
        )
    )


def id_usage(raw: DataFrame, master: DataFrame, info: DataFrame) -> DataFrame:
    """Count master, info and origin rows per non-null id, and report which lists contain it."""
    origins = raw.select(F.col("origin_id").alias("station_id"))
    in_master = F.col("master_rows") > 0
    in_info = F.col("info_rows") > 0
    source = (
        F.when(in_master & in_info, "both")
        .when(in_master, "master")
        .when(in_info, "info")
    )
    counts = _count_id_occurrences(master_rows=master, info_rows=info, od_rows=origins)
    return counts.dropna(subset="station_id").withColumn(
        "listed_in", source.otherwise("neither")
    )


def find_unlisted_stations(
    rides: DataFrame, master: DataFrame, info: DataFrame
) -> DataFrame:
    """Find ids that appear in rides but not in the master, with trip totals and date ranges."""
    usage = (
        balance(rides, ["base_date"])
        .groupBy("station_id")
        .agg(
            F.sum("outflow").alias("departures"),
            F.sum("inflow").alias("arrivals"),
            F.min("base_date").alias("first_date"),
            F.max("base_date").alias("last_date"),
        )
    )
    joined = usage.join(
        _count_id_occurrences(master=master, info=info), "station_id", "left"
    )
    in_info = F.zeroifnull("info") > 0
    return joined.filter(F.zeroifnull("master") == 0).select(
        *usage.columns, in_info.alias("in_info")
    )


def find_duplicate_ids(**sources: DataFrame) -> DataFrame:
    """Find duplicate ids in each station list, with their row and distinct position counts."""
    tagged = [
        _parse_positions(df).withColumn("list_name", F.lit(name))
        for name, df in sources.items()
    ]
    return (
        reduce(DataFrame.unionByName, tagged)
        .groupBy("list_name", "station_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct("lat", "lon")).alias("positions"),
        )
        .filter(F.col("row_count") > 1)
    )


def compare_positions(
    master: DataFrame, info: DataFrame, tolerance_m: int = POSITION_TOLERANCE_M
) -> DataFrame:
    """Compute the distance between each id's master and info coordinates, where both are valid.

    A distance above ``tolerance_m`` is a conflict: either one list is stale, or the lists use the
    same id for different stations.
    """

    def get_valid_positions(stations: DataFrame, prefix: str) -> DataFrame:
        positions = station_positions(stations).filter(has_valid_coordinates())
        return positions.withColumnsRenamed(
            {"lat": f"{prefix}_lat", "lon": f"{prefix}_lon"}
        )

    return (
        get_valid_positions(master, "master")
        .join(get_valid_positions(info, "info"), "station_id")
        .withColumn(
            "distance_m", distance_m("master_lat", "master_lon", "info_lat", "info_lon")
        )
        .withColumn("is_conflict", F.col("distance_m") > tolerance_m)
    )


def diff_master_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two versions of the master, classifying each id as added, removed, moved or same."""

    def get_positions(master: DataFrame, version: str) -> DataFrame:
        position = F.struct("lat", "lon").alias(version)
        return station_positions(master).select("station_id", position)

    status = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(F.col("old") == F.col("new"), "same")
        .otherwise("moved")
    )
    coordinates = [
        F.col(version)[axis].alias(f"{version}_{axis}")
        for version in ("old", "new")
        for axis in ("lat", "lon")
    ]
    joined = get_positions(old, "old").join(
        get_positions(new, "new"), "station_id", "full"
    )
    return joined.select("station_id", *coordinates, status.alias("status"))


def rows_per_station(rides: DataFrame, *by: str) -> DataFrame:
    """Count the OD rows that start or end at each station. A round trip counts once."""
    station_id = F.explode(F.array("origin_id", F.nullif("dest_id", "origin_id")))
    endpoints = rides.select(*by, station_id.alias("station_id")).dropna(
        subset="station_id"
    )
    return endpoints.groupBy("station_id", *by).agg(F.count("*").alias("od_rows"))
