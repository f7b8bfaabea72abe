"""DuckDB SQL equivalents of the queries in :mod:`spokeflow.queries.silver`."""

from spokeflow.queries.common_sql import LAYER_CTES, with_reject_reason, period, rides

SILVER_OD_ENRICHED = f"{LAYER_CTES} SELECT * FROM silver"

SILVER_REJECTS = (
    f"SELECT * FROM ({with_reject_reason('od_raw')}) WHERE reason IS NOT NULL"
)

SILVER_PREVIEW = f"""{LAYER_CTES}
SELECT base_date, base_time, hour, day_part, origin_id, origin_lat, origin_lon,
    dest_id, dest_lat, dest_lon, trips, meters
FROM silver ORDER BY base_date, base_time, origin_id, dest_id, trips, meters LIMIT 5"""

LAYER_ROW_COUNTS = f"""{LAYER_CTES}
SELECT 'bronze' AS layer, 'od_raw' AS table_name, count(*) AS row_count FROM od_raw
UNION ALL SELECT 'bronze', 'station_master', count(*) FROM station_master
UNION ALL SELECT 'bronze', 'station_info', count(*) FROM info
UNION ALL SELECT 'silver', 'silver_od_enriched', count(*) FROM silver
UNION ALL SELECT 'silver', 'silver_rejects', count(*) FROM ({SILVER_REJECTS})
UNION ALL SELECT 'gold', 'station_net_flow', count(*) FROM net
UNION ALL SELECT 'gold', 'rush_hour_rebalancing', count(*) FROM rush
UNION ALL SELECT 'gold', 'ml_features', count(*) FROM departures"""

LOAD_RECONCILIATION = f"""{LAYER_CTES},
delivered AS (SELECT source_file, count(*) AS raw_rows FROM od_raw GROUP BY ALL),
different AS (SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM od_raw) GROUP BY ALL),
loaded AS (
    SELECT source_file, count(*) AS n, sum(trips) AS trips,
        count(*) FILTER (strftime(base_date, '%Y%m') < {period("source_file")}) AS late
    FROM rides GROUP BY source_file)
SELECT source_file, raw_rows, coalesce(l.n, 0) AS valid_rows,
    raw_rows - valid_rows AS rejected_rows,
    coalesce(l.trips, 0)::BIGINT AS valid_trips, raw_rows - d.n AS repeated_rows,
    coalesce(l.late, 0) AS late_rows
FROM delivered JOIN different d USING (source_file) LEFT JOIN loaded l USING (source_file)"""

_OD_KEY_JOIN_CONDITION = """r.base_date = s.base_date AND r.base_time = s.base_time
    AND r.agg_basis IS NOT DISTINCT FROM s.agg_basis
    AND r.origin_id IS NOT DISTINCT FROM s.origin_id AND r.dest_id IS NOT DISTINCT FROM s.dest_id"""

LOAD_OVERLAP_AUDIT = f"""{LAYER_CTES},
compared AS (
    SELECT *, EXISTS (FROM rides r WHERE {_OD_KEY_JOIN_CONDITION}) AS known,
        EXISTS (FROM rides r WHERE {_OD_KEY_JOIN_CONDITION} AND r.trips = s.trips AND r.meters = s.meters
                AND r.ride_minutes IS NOT DISTINCT FROM s.ride_minutes) AS unchanged
    FROM ({rides("od_snapshot")}) s)
SELECT base_date, count(*) AS snapshot_rows, count(*) FILTER (known) AS overlap_rows,
    coalesce(sum(trips) FILTER (known), 0)::BIGINT AS overlap_trips,
    count(*) FILTER (known AND NOT unchanged) AS recounted_rows
FROM compared GROUP BY base_date"""

_CONFLICTS = """
SELECT station_id, base_date, hour, count(*) AS name_count, sum(outflow)::BIGINT AS outflow,
    min(n.inflow) AS inflow, min(n.inflow) * (count(*) - 1) AS doubled_inflow
FROM net n WHERE station_id IS NOT NULL GROUP BY station_id, base_date, hour HAVING count(*) > 1"""

STATION_NAME_CONFLICTS = f"{LAYER_CTES} {_CONFLICTS}"

FLOW_CONSERVATION_AUDIT = f"""{LAYER_CTES},
ridden AS (SELECT base_date, sum(trips)::BIGINT AS trips FROM rides GROUP BY ALL),
flows AS (
    SELECT base_date, sum(outflow)::BIGINT AS outflow, sum(inflow)::BIGINT AS inflow
    FROM net GROUP BY ALL),
lost AS (
    SELECT base_date, sum(inflow)::BIGINT AS n
    FROM arrivals ANTI JOIN net USING (station_id, base_date, hour) GROUP BY ALL),
doubled AS (SELECT base_date, sum(doubled_inflow)::BIGINT AS n FROM ({_CONFLICTS}) GROUP BY ALL)
SELECT base_date, trips, outflow, inflow,
    coalesce(lost.n, 0) AS lost_inflow, coalesce(doubled.n, 0) AS doubled_inflow
FROM ridden JOIN flows USING (base_date)
LEFT JOIN lost USING (base_date) LEFT JOIN doubled USING (base_date)"""

BASIS_DOUBLE_COUNT_AUDIT = f"""{LAYER_CTES}
SELECT base_date,
    coalesce(sum(trips) FILTER (agg_basis = '출발시간'), 0)::BIGINT AS departure_trips,
    coalesce(sum(trips) FILTER (agg_basis = '도착시간'), 0)::BIGINT AS arrival_trips,
    coalesce(sum(trips) FILTER (coalesce(agg_basis, '') NOT IN ('출발시간', '도착시간')), 0)::BIGINT
        AS other_trips,
    sum(trips) / nullif(departure_trips, 0) AS inflation
FROM rides GROUP BY base_date"""
