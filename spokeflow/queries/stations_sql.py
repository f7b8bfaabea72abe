"""DuckDB SQL equivalents of the queries in :mod:`spokeflow.queries.stations`."""

from spokeflow.queries.common_sql import (
    LAYER_CTES,
    great_circle_distance_m,
    number,
    positions,
)

STATION_INFO_KEYS = f"{LAYER_CTES} SELECT * FROM info"

_MASTER_INFO_JOIN = """
SELECT m.station_id, i.station_id AS info_id, station_name, docks
FROM station_master m LEFT JOIN info i ON m.station_id = i.station_id"""

STATION_LIST_JOIN = f"{LAYER_CTES} {_MASTER_INFO_JOIN}"

STATION_MATCH_RATE = f"""{LAYER_CTES}
SELECT total, total - unmatched AS "matched", unmatched,
    unmatched / nullif(total, 0) AS unmatched_share,
    (SELECT count(*) FROM station_master) AS master_rows
FROM (SELECT count(*) AS total, count(*) FILTER (info_id IS NULL) AS unmatched FROM ({_MASTER_INFO_JOIN}))"""

INFO_ONLY_STATIONS = f"""{LAYER_CTES}
SELECT station_id, station_name, district FROM info ANTI JOIN station_master USING (station_id)"""

MASTER_ONLY_STATIONS = f"""{LAYER_CTES}
SELECT station_id FROM station_master ANTI JOIN info USING (station_id)"""

OD_STATION_COVERAGE = f"""{LAYER_CTES}
SELECT count(*) AS origins,
    count(*) FILTER (origin_id IN (SELECT station_id FROM station_master)) AS in_master,
    count(*) FILTER (origin_id IN (SELECT station_id FROM info)) AS in_info
FROM (SELECT DISTINCT origin_id FROM od_raw WHERE origin_id IS NOT NULL)"""

UNLISTED_OD_STATIONS = f"""{LAYER_CTES}
SELECT station_id, sum(leaving)::BIGINT AS departures, sum(arriving)::BIGINT AS arrivals,
    min(base_date) AS first_date, max(base_date) AS last_date,
    station_id IN (SELECT station_id FROM info) AS in_info
FROM legs ANTI JOIN station_master USING (station_id) GROUP BY station_id"""

REPEATED_STATION_IDS = f"""{LAYER_CTES},
listed AS (
    SELECT 'master' AS list_name, station_id, lat, lon FROM station_master
    UNION ALL SELECT 'info', station_id, lat, lon FROM info)
SELECT list_name, station_id, sum(n)::BIGINT AS row_count, count(*) AS positions
FROM (SELECT list_name, station_id, count(*) AS n FROM listed WHERE station_id IS NOT NULL
      GROUP BY list_name, station_id, {number("lat")}, {number("lon")})
GROUP BY list_name, station_id HAVING sum(n) > 1"""

_HAS_VALID_POSITION = "abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)"

STATION_POSITION_CHECK = f"""{LAYER_CTES}
SELECT station_id, a.lat AS master_lat, a.lon AS master_lon, b.lat AS info_lat, b.lon AS info_lon,
    {great_circle_distance_m("a", "b")} AS distance_m, distance_m > 50 AS is_conflict
FROM (FROM positions WHERE {_HAS_VALID_POSITION}) a
JOIN (FROM ({positions("info")}) WHERE {_HAS_VALID_POSITION}) b USING (station_id)"""

STATION_NAME_HISTORY = f"""{LAYER_CTES},
named AS (
    SELECT station_id, CASE WHEN leaving > 0 THEN origin_name ELSE dest_name END AS station_name,
        min(base_date) AS first_date, max(base_date) AS last_date, sum(trips)::BIGINT AS trips
    FROM legs WHERE station_name IS NOT NULL GROUP BY 1, 2)
SELECT *,
    row_number() OVER (PARTITION BY station_id ORDER BY trips DESC, station_name) = 1 AS is_usual
FROM named"""

STATION_ACTIVITY = f"""{LAYER_CTES}
SELECT station_id, min(base_date) AS first_date, max(base_date) AS last_date,
    count(DISTINCT base_date) AS active_days,
    CASE WHEN last_date IS NULL THEN 'unused'
         WHEN last_date <= DATE '2026-05-17' THEN 'dormant' ELSE 'active' END AS status
FROM positions LEFT JOIN (FROM legs WHERE base_date <= DATE '2026-05-31') USING (station_id)
GROUP BY station_id"""
