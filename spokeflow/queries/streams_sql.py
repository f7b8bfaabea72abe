"""DuckDB SQL batch equivalents of the output tables of :mod:`spokeflow.queries.streams`."""

from spokeflow.queries.common_sql import LAYER_CTES, build_layer_ctes, rides
from spokeflow.queries.rebalancing_sql import DAILY_PRIORITIES

STREAM_OD_DEDUPLICATE = """
SELECT DISTINCT * EXCLUDE (source_file) FROM (FROM od_raw UNION ALL BY NAME FROM od_snapshot)"""

STREAM_SILVER_ENRICH = f"{build_layer_ctes('od_snapshot')} SELECT * FROM silver"

STREAM_STATION_NET_FLOW = f"{LAYER_CTES} SELECT * FROM net"

STREAM_RUSH_PRIORITY = f"{build_layer_ctes('od_snapshot')} {DAILY_PRIORITIES}"

STREAM_DEMAND_ALERTS = f"""{LAYER_CTES},
usual AS (
    SELECT origin_id, dow, hour, sum(trips) AS total, count(DISTINCT base_date) AS n
    FROM rides GROUP BY ALL),
arriving AS (
    SELECT origin_id, base_date, dow, hour, sum(trips)::BIGINT AS outflow
    FROM ({rides("od_snapshot")}) GROUP BY ALL)
SELECT origin_id AS station_id, base_date, hour, outflow, total / n AS usual_outflow
FROM arriving JOIN usual USING (origin_id, dow, hour) WHERE outflow * n > 3 * total"""
