"""DuckDB SQL equivalents of :mod:`spokeflow.queries.rebalancing`, excluding the transfer plan."""

from spokeflow.queries.common_sql import (
    FIRST_LISTING_CTE,
    LAYER_CTES,
    great_circle_distance_m,
    number,
)
from spokeflow.queries.flows_sql import NET_FLOW_BY_HOUR

RUSH_HOUR_REBALANCING = f"{LAYER_CTES} SELECT * FROM rush"

RUSH_BY_STATION = f"""
SELECT station_id, station_name, lat, lon, sum(outflow)::BIGINT AS rush_outflow,
    sum(inflow)::BIGINT AS rush_inflow, sum(net_flow)::BIGINT AS rush_net_flow
FROM ({NET_FLOW_BY_HOUR}) WHERE hour IN (7, 8, 9) GROUP BY ALL"""

REBALANCING_TOP10 = f"""{LAYER_CTES}
SELECT row_number() OVER (ORDER BY rush_net_flow, station_id, base_date, station_name)::INTEGER
    AS priority, *
FROM rush QUALIFY priority <= 10"""

DAILY_PRIORITIES = """
SELECT row_number() OVER (
    PARTITION BY base_date ORDER BY rush_net_flow, station_id, station_name)::INTEGER AS priority, *
FROM rush WHERE station_id IS NOT NULL AND rush_net_flow < 0 QUALIFY priority <= 10"""

REBALANCING_DAILY_TOP10 = f"{LAYER_CTES} {DAILY_PRIORITIES}"

NET_FLOW_WORST5 = f"""{LAYER_CTES}
SELECT row_number() OVER (ORDER BY net_flow, station_id, base_date, hour, station_name)::INTEGER
    AS priority, *
FROM net QUALIFY priority <= 5"""

DISTRICT_RUSH_SHORTAGE = f"""{LAYER_CTES}, {FIRST_LISTING_CTE}
SELECT *, shortage_bikes / nullif(sum(shortage_bikes) OVER (), 0) AS shortage_share
FROM (SELECT nullif(trim(f.district, ' '), '') AS district, count(DISTINCT station_id) AS stations,
        sum(r.rush_net_flow)::BIGINT AS rush_net_flow,
        count(*) FILTER (r.rush_net_flow < 0) AS shortage_rows,
        sum(greatest(-r.rush_net_flow, 0))::BIGINT AS shortage_bikes
      FROM rush r LEFT JOIN first_listing f USING (station_id) GROUP BY 1)"""

RUSH_SHORTAGE_VS_DOCKS = f"""{LAYER_CTES}, {FIRST_LISTING_CTE}
SELECT station_id, docks, count(*) AS rush_days,
    count(*) FILTER (-balance > docks) AS days_over_docks,
    greatest(max(-balance), 0) AS worst_shortage, greatest(max(-balance), 0) / docks AS worst_ratio
FROM balances JOIN (SELECT station_id, {number("f.docks")} AS docks FROM first_listing f)
    USING (station_id)
WHERE docks > 0 GROUP BY station_id, docks"""

CHRONIC_SHORTAGE_STATIONS = f"""{LAYER_CTES},
short AS (
    SELECT *, base_date - CASE WHEN isodow(base_date) = 1 THEN 3 ELSE 1 END
        IS DISTINCT FROM lag(base_date) OVER (PARTITION BY station_id ORDER BY base_date) AS opens
    FROM balances WHERE balance < 0 AND isodow(base_date) <= 5),
runs AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY station_id ORDER BY base_date) AS run
    FROM short)
SELECT station_id, min(base_date) AS first_date, max(base_date) AS last_date,
    count(*) AS run_days, -sum(balance)::BIGINT AS shortage_bikes
FROM runs GROUP BY station_id, run HAVING count(*) >= 5"""

_BASIS_MATCHES_SIDE = (
    "agg_basis = CASE WHEN leaving > 0 THEN '출발시간' ELSE '도착시간' END"
)

_DRAWDOWN = """
WITH stocks AS (
    SELECT station_id, base_date, base_time, sum(arriving - leaving)
        OVER (PARTITION BY station_id, base_date ORDER BY base_time)::BIGINT AS stock
    FROM legs WHERE {counted})
SELECT station_id, base_date, greatest(-min(stock), 0) AS bikes_needed,
    greatest(max(stock), 0) AS docks_needed,
    CASE WHEN min(stock) < 0 THEN first(base_time ORDER BY stock, base_time) END AS low_time,
    arg_max(stock, base_time) AS day_net_flow
FROM stocks GROUP BY station_id, base_date"""

STATION_DAILY_DRAWDOWN = f"{LAYER_CTES} FROM ({_DRAWDOWN.format(counted='true')})"

STATION_TARGET_STOCK = f"""{LAYER_CTES}, {FIRST_LISTING_CTE},
days AS (SELECT *, isodow(base_date) <= 5 AS working_day
         FROM ({_DRAWDOWN.format(counted=_BASIS_MATCHES_SIDE)})),
pairs AS (
    SELECT DISTINCT station_id, working_day,
        a.bikes_needed AS target_bikes, b.docks_needed AS target_free_docks
    FROM days a JOIN days b USING (station_id, working_day)),
targets AS (
    SELECT station_id, working_day, count(*) AS ride_days, target_bikes, target_free_docks
    FROM pairs JOIN days USING (station_id, working_day) GROUP BY 1, 2, 4, 5
    HAVING 10 * count_if(bikes_needed <= target_bikes AND docks_needed <= target_free_docks)
        >= 9 * count(*)
    QUALIFY row_number() OVER (PARTITION BY station_id, working_day
        ORDER BY target_bikes + target_free_docks, target_bikes) = 1),
capacity AS (SELECT station_id, {number("f.docks")} AS docks FROM first_listing f)
SELECT *, target_bikes + target_free_docks <= docks AS fits_docks
FROM targets LEFT JOIN (FROM capacity WHERE docks > 0) USING (station_id)"""

RUSH_SAME_DAY_RETURNS = f"""{LAYER_CTES},
days AS (
    SELECT station_id, base_date, sum(arriving - leaving) FILTER (hour BETWEEN 7 AND 9) AS balance,
        sum(arriving - leaving) FILTER (hour > 9) AS gain
    FROM legs WHERE {_BASIS_MATCHES_SIDE} GROUP BY ALL)
SELECT station_id, count(*) AS shortage_days, -sum(balance)::BIGINT AS shortage_bikes,
    sum(least(greatest(coalesce(gain, 0), 0), -balance))::BIGINT AS returned_bikes,
    returned_bikes / shortage_bikes AS returned_share
FROM days WHERE balance < 0 GROUP BY station_id"""

LOCATED_PAIRS = f"""{LAYER_CTES},
located AS (
    FROM balances JOIN positions USING (station_id)
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)),
pairs AS (
    SELECT * FROM (
        SELECT base_date, a.station_id AS from_id, b.station_id AS to_id,
            a.balance AS surplus, -b.balance AS shortage,
            {great_circle_distance_m("a", "b")} AS distance_m
        FROM located a JOIN located b USING (base_date) WHERE a.balance > 0 AND b.balance < 0)
    WHERE distance_m <= 1000)"""

NEAREST_SURPLUS_STATION = f"""{LOCATED_PAIRS}
SELECT station_id, s.base_date, -balance AS shortage,
    from_id AS donor_id, surplus AS donor_surplus, distance_m
FROM located s LEFT JOIN pairs p ON station_id = to_id AND s.base_date = p.base_date
WHERE balance < 0
QUALIFY row_number() OVER (PARTITION BY station_id, s.base_date ORDER BY distance_m, from_id) = 1"""
