"""DuckDB reference SQL for each layer, written for clarity and independently of the Spark plans."""


def parse_int(expr: str) -> str:
    """Return SQL that parses a string as a 32-bit integer."""
    return f"""CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *')
        THEN TRY_CAST(trim({expr}, ' ') AS INTEGER) END"""


def number(expr: str) -> str:
    """Return SQL that parses a string as a finite double."""
    value = f"TRY_CAST(trim({expr}, ' ') AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    is_valid = f"regexp_full_match({expr}, '{pattern}') AND isfinite({value})"
    return f"CASE WHEN {is_valid} THEN {value} END"


def day(expr: str) -> str:
    """Return SQL that parses a yyyyMMdd string as a date."""
    return f"""CASE WHEN regexp_full_match({expr}, ' *[0-9]{{8}} *') AND trim({expr}) >= '0001'
        THEN try_strptime(trim({expr}), '%Y%m%d')::DATE END"""


def period(name: str) -> str:
    """Return SQL that extracts the period (yyyyMM) from a period file name."""
    return f"CASE WHEN regexp_full_match({name}, 'od_[0-9]{{6}}\\.csv') THEN {name}[4:9] END"


def round_half_up(value: str, scale: int) -> str:
    """Return SQL that rounds a double half up, using its shortest decimal representation."""
    rounded = f"round(TRY_CAST(({value})::VARCHAR AS DECIMAL(38, 20)), {scale})::VARCHAR::DOUBLE"
    return f"coalesce({rounded}, {value})"


def great_circle_distance_m(a: str, b: str) -> str:
    """Return SQL for the great-circle distance in meters between two tables' ``lat``/``lon``."""
    return f"""round(2 * 6371000 * asin(sqrt(least(1, sin(radians({b}.lat - {a}.lat) / 2) ^ 2
        + cos(radians({a}.lat)) * cos(radians({b}.lat)) * sin(radians({b}.lon - {a}.lon) / 2) ^ 2
    ))))::INTEGER"""


def with_reject_reason(raw_table: str) -> str:
    """Return SQL that adds a rejection ``reason`` to raw rows (null for valid rows)."""
    return f"""
    SELECT *, CASE
        WHEN {day("base_date")} IS NULL THEN 'bad_date'
        WHEN {parse_int("base_time")} IS NULL THEN 'bad_time'
        WHEN {parse_int("trips")} IS NULL THEN 'bad_trips'
        WHEN {parse_int("trips")} <= 0 THEN 'no_trips'
        WHEN {number("meters")} IS NULL THEN 'bad_meters'
        WHEN {number("meters")} < 0 THEN 'negative_meters' END AS reason
    FROM {raw_table}"""


def rides(raw_table: str) -> str:
    """Return SQL that selects the valid, typed rows of a raw table."""
    return f"""
    SELECT *, dayofweek(base_date)::INTEGER AS dow,
        CASE WHEN hour BETWEEN 7 AND 9 THEN '출근'
             WHEN hour BETWEEN 18 AND 20 THEN '퇴근'
             WHEN hour BETWEEN 0 AND 5 OR hour IN (23, 24) THEN '심야'
             ELSE '기타' END AS day_part
    FROM (
        SELECT {day("r.base_date")} AS base_date, {parse_int("r.base_time")} AS base_time,
            floor(({parse_int("r.base_time")}) / 100)::BIGINT AS hour,
            agg_basis, origin_id, origin_name, dest_id, dest_name,
            {parse_int("r.trips")} AS trips, {number("r.ride_minutes")} AS ride_minutes,
            {number("r.meters")} AS meters, source_file
        FROM ({with_reject_reason(raw_table)}) r WHERE reason IS NULL)"""


def positions(master_table: str) -> str:
    """Return SQL that selects one coordinate pair per station ID."""
    return f"""
    SELECT * FROM (
        SELECT station_id, {number("m.lat")} AS lat, {number("m.lon")} AS lon
        FROM {master_table} m WHERE station_id IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY station_id ORDER BY lat NULLS LAST, lon NULLS LAST) = 1"""


def build_layer_ctes(raw_table: str = "od_raw") -> str:
    """Return a WITH clause of layer CTEs built from ``raw_table``. Callers may append more CTEs."""
    return f"""
WITH RECURSIVE
rides AS ({rides(raw_table)}),
positions AS ({positions("station_master")}),
info AS (
    SELECT workbook, row_no, 'ST-' || station_no AS station_id, station_no,
        c1 AS station_name, c2 AS district, c4 AS lat, c5 AS lon, c8 AS docks
    FROM (SELECT *, regexp_replace(trim(c0, ' '), '\\.0$', '') AS station_no FROM station_sheet)
    WHERE row_no >= 5 AND trim(c0, ' ') <> ''),
silver AS (
    SELECT base_date, base_time, hour, agg_basis,
        origin_id, origin_name, a.lat AS origin_lat, a.lon AS origin_lon,
        dest_id, dest_name, b.lat AS dest_lat, b.lon AS dest_lon,
        trips, ride_minutes, meters, dow, day_part, {round_half_up("meters / 1000", 2)} AS km,
        CASE WHEN ride_minutes > 0
             THEN {round_half_up("meters / 1000 / (ride_minutes / 60)", 2)} END AS avg_kmh
    FROM rides LEFT JOIN positions a ON origin_id = a.station_id
               LEFT JOIN positions b ON dest_id = b.station_id),
departures AS (
    SELECT origin_id AS station_id, origin_name AS station_name, base_date, dow, hour, day_part,
        sum(trips)::BIGINT AS outflow
    FROM rides GROUP BY ALL),
arrivals AS (
    SELECT dest_id AS station_id, base_date, hour, sum(trips)::BIGINT AS inflow
    FROM rides GROUP BY ALL),
net AS (
    SELECT station_id, station_name, lat, lon, base_date, dow, day_part, hour, outflow,
        coalesce(a.inflow, 0) AS inflow, coalesce(a.inflow, 0) - outflow AS net_flow
    FROM departures LEFT JOIN arrivals a USING (station_id, base_date, hour)
                    LEFT JOIN positions USING (station_id)),
rush AS (
    SELECT station_id, station_name, lat, lon, base_date, dow,
        sum(outflow)::BIGINT AS rush_outflow, sum(inflow)::BIGINT AS rush_inflow,
        sum(net_flow)::BIGINT AS rush_net_flow
    FROM net WHERE day_part = '출근' GROUP BY ALL),
legs AS (
    SELECT origin_id AS station_id, trips AS leaving, 0 AS arriving, *
    FROM rides WHERE origin_id IS NOT NULL
    UNION ALL
    SELECT dest_id, 0, trips, * FROM rides WHERE dest_id IS NOT NULL),
balances AS (
    SELECT station_id, base_date, sum(arriving - leaving)::BIGINT AS balance
    FROM legs WHERE hour BETWEEN 7 AND 9 GROUP BY ALL)"""


LAYER_CTES = build_layer_ctes()

FIRST_LISTING_CTE = """
first_listing AS (
    FROM info QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY workbook, row_no) = 1)"""
