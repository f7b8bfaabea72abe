"""DuckDB reference queries for :mod:`spokeflow.queries.deliveries`."""

from spokeflow.queries.common_sql import (
    LAYER_CTES,
    build_layer_ctes,
    period,
    positions,
    rides,
)

_OD_KEY = "base_date, base_time, agg_basis, origin_id, dest_id"


def _deduplicate_by_key(raw_table: str) -> str:
    return f"""
    SELECT {_OD_KEY}, trips, ride_minutes, meters, source_file,
        count(*) OVER (PARTITION BY {_OD_KEY}) AS copies
    FROM ({rides(raw_table)})
    QUALIFY row_number() OVER (PARTITION BY {_OD_KEY}
        ORDER BY source_file DESC, trips DESC, meters DESC, ride_minutes DESC NULLS LAST) = 1"""


BRONZE_APPEND_SNAPSHOT = (
    "SELECT * FROM od_raw UNION ALL BY NAME SELECT * FROM od_snapshot"
)

BRONZE_MONTH_REPLACE = """
SELECT * FROM od_raw WHERE source_file NOT IN (SELECT source_file FROM od_reissue)
UNION ALL BY NAME SELECT * FROM od_reissue"""

BRONZE_RETENTION = f"""
SELECT source_file, {period("source_file")} AS period, count(*) AS rows_before,
    CASE WHEN {period("source_file")} < '202604' THEN 0 ELSE count(*) END AS rows_after
FROM od_raw GROUP BY source_file"""

OD_DEDUPLICATE = _deduplicate_by_key("od_raw")

OD_SNAPSHOT_UPSERT = f"""
SELECT {_OD_KEY}, trips, ride_minutes, meters, source_file,
    CASE WHEN count(*) OVER (PARTITION BY {_OD_KEY}) = 2 THEN 'updated'
         WHEN is_new THEN 'inserted' ELSE 'kept' END AS outcome
FROM (SELECT *, false AS is_new FROM ({_deduplicate_by_key("od_raw")})
      UNION ALL SELECT *, true FROM ({_deduplicate_by_key("od_snapshot")}))
QUALIFY row_number() OVER (PARTITION BY {_OD_KEY} ORDER BY is_new DESC) = 1"""

NET_FLOW_INCREMENTAL_REFRESH = f"""
{build_layer_ctes(f"({BRONZE_MONTH_REPLACE} UNION ALL BY NAME SELECT * FROM od_snapshot)")}
SELECT * FROM net"""

STATION_MASTER_REFRESH = f"""{LAYER_CTES},
touching AS (
    SELECT station_id, count(*) AS n FROM legs
    WHERE leaving > 0 OR origin_id IS DISTINCT FROM dest_id GROUP BY ALL)
SELECT coalesce(a.station_id, b.station_id) AS station_id,
    a.lat AS old_lat, a.lon AS old_lon, b.lat AS new_lat, b.lon AS new_lon,
    CASE WHEN a.station_id IS NULL THEN 'added' WHEN b.station_id IS NULL THEN 'removed'
         WHEN a.lat IS DISTINCT FROM b.lat OR a.lon IS DISTINCT FROM b.lon THEN 'moved'
         ELSE 'same' END AS status,
    coalesce(t.n, 0) AS silver_rows
FROM positions a FULL JOIN ({positions("station_master_next")}) b ON a.station_id = b.station_id
LEFT JOIN touching t ON t.station_id = coalesce(a.station_id, b.station_id)"""
