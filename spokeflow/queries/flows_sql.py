"""DuckDB SQL equivalents of the exact-result queries in :mod:`spokeflow.queries.flows`."""

from spokeflow.queries.common_sql import FIRST_LISTING_CTE, LAYER_CTES

STATION_NET_FLOW = f"{LAYER_CTES} SELECT * FROM net"

NET_FLOW_BY_HOUR = f"""{LAYER_CTES},
leaving AS (
    SELECT station_id, station_name, hour, sum(outflow)::BIGINT AS outflow
    FROM departures GROUP BY ALL),
arriving AS (SELECT station_id, hour, sum(inflow)::BIGINT AS n FROM arrivals GROUP BY ALL)
SELECT station_id, station_name, lat, lon, hour, outflow,
    coalesce(n, 0) AS inflow, coalesce(n, 0) - outflow AS net_flow
FROM leaving LEFT JOIN arriving USING (station_id, hour) LEFT JOIN positions USING (station_id)"""

_STATION_HOUR_FLOWS = """
SELECT station_id, base_date, hour, sum(leaving)::BIGINT AS outflow,
    sum(arriving)::BIGINT AS inflow, sum(arriving - leaving)::BIGINT AS net_flow
FROM legs"""

NET_FLOW_ALL_CELLS = f"{LAYER_CTES} {_STATION_HOUR_FLOWS} GROUP BY ALL"

NET_FLOW_BY_BASIS = f"""{LAYER_CTES} {_STATION_HOUR_FLOWS}
WHERE agg_basis = CASE WHEN leaving > 0 THEN '출발시간' ELSE '도착시간' END GROUP BY ALL"""

TRADE_NET_FLOW = """
WITH shipped AS (
    SELECT s_nationkey, c_nationkey, l_shipdate::DATE AS ship_date,
        TRY_CAST(trunc(l_quantity) AS INTEGER) AS units
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    JOIN customer ON o_custkey = c_custkey JOIN supplier ON l_suppkey = s_suppkey
    WHERE units >= 1 AND ship_date IS NOT NULL
        AND s_nationkey IS NOT NULL AND c_nationkey IS NOT NULL),
sent AS (SELECT s_nationkey AS nation_key, ship_date, sum(units)::BIGINT AS outflow
         FROM shipped GROUP BY ALL),
received AS (SELECT c_nationkey AS nation_key, ship_date, sum(units)::BIGINT AS n
             FROM shipped GROUP BY ALL)
SELECT nation_key, ship_date, outflow,
    coalesce(n, 0) AS inflow, coalesce(n, 0) - outflow AS net_flow
FROM sent LEFT JOIN received USING (nation_key, ship_date)"""

DAY_PART_USAGE = f"""{LAYER_CTES}
SELECT dow, day_part, count(*) AS od_rows, sum(trips)::BIGINT AS trips,
    count(DISTINCT origin_id) AS origins, sum(meters) / 1000 AS total_km,
    sum(meters) FILTER (ride_minutes > 0) / 1000
        / (sum(ride_minutes) FILTER (ride_minutes > 0) / 60) AS mean_kmh
FROM rides GROUP BY dow, day_part"""

RUSH_TOP_DESTINATIONS = f"""{LAYER_CTES}
SELECT origin_id,
    row_number() OVER (PARTITION BY origin_id ORDER BY trips DESC, dest_id)::INTEGER AS dest_rank,
    dest_id, trips, trips / sum(trips) OVER (PARTITION BY origin_id) AS trip_share
FROM (SELECT origin_id, dest_id, sum(trips)::BIGINT AS trips FROM rides
      WHERE hour BETWEEN 7 AND 9 AND origin_id <> dest_id GROUP BY ALL)
QUALIFY dest_rank <= 3"""

DISTRICT_RUSH_FLOWS = f"""{LAYER_CTES}, {FIRST_LISTING_CTE}
SELECT nullif(trim(a.district, ' '), '') AS origin_district,
    nullif(trim(b.district, ' '), '') AS dest_district,
    sum(trips)::BIGINT AS trips, count(DISTINCT (origin_id, dest_id)) AS routes
FROM rides LEFT JOIN first_listing a ON origin_id = a.station_id
           LEFT JOIN first_listing b ON dest_id = b.station_id
WHERE hour BETWEEN 7 AND 9 AND agg_basis = '출발시간' AND origin_id IS NOT NULL AND dest_id IS NOT NULL
GROUP BY 1, 2"""

_ROUTES_CTE = """
routes AS (
    SELECT origin_id, dest_id, sum(trips) AS trips FROM rides
    WHERE origin_id IN (SELECT station_id FROM positions)
        AND dest_id IN (SELECT station_id FROM positions)
    GROUP BY ALL)"""

STATION_SERVICE_AREAS = f"""{LAYER_CTES}, {_ROUTES_CTE},
links AS MATERIALIZED (
    SELECT origin_id, dest_id
    FROM (FROM routes UNION ALL SELECT dest_id, origin_id, trips FROM routes)
    WHERE origin_id <> dest_id GROUP BY ALL HAVING sum(trips) >= 20),
reach AS (
    SELECT station_id, station_id AS reached FROM positions
    UNION SELECT station_id, dest_id FROM reach JOIN links ON reached = origin_id)
SELECT station_id, min(reached) AS area_id, count(*) AS area_size FROM reach GROUP BY station_id"""

BIKE_DRIFT_SHARES = f"""{LAYER_CTES}, {_ROUTES_CTE},
chances AS MATERIALIZED (
    SELECT station_id AS origin_id, coalesce(dest_id, station_id) AS dest_id,
        coalesce(trips / sum(trips) OVER (PARTITION BY station_id), 1) AS chance
    FROM positions LEFT JOIN routes r ON station_id = r.origin_id),
fleet AS (
    SELECT 0 AS step, station_id, 1 / count(*) OVER () AS held FROM positions
    UNION ALL
    SELECT step + 1, dest_id, sum(held * chance) FROM fleet JOIN chances ON station_id = origin_id
    WHERE step < 20 GROUP BY step, dest_id)
SELECT station_id, coalesce(held, 0) AS fleet_share,
    coalesce(held, 0) * count(*) OVER () AS drift_ratio
FROM positions LEFT JOIN (FROM fleet WHERE step = 20) USING (station_id)"""

APPROX_BUSIEST_ORIGINS = f"""{LAYER_CTES}
SELECT day_part, origin_id AS station_id, sum(trips)::BIGINT AS estimated_trips,
    sum(sum(trips)) OVER (PARTITION BY day_part)::BIGINT AS total_trips
FROM rides WHERE origin_id IS NOT NULL GROUP BY day_part, origin_id
QUALIFY estimated_trips * 100 >= total_trips"""
