"""DuckDB SQL equivalents of the exact-result queries in :mod:`spokeflow.queries.features`."""

from spokeflow.queries.common_sql import LAYER_CTES, round_half_up

ML_FEATURES = f"{LAYER_CTES} SELECT * FROM net"

ML_ENCODED_FEATURES = f"""{LAYER_CTES}
SELECT *, dense_rank() OVER (ORDER BY station_id NULLS LAST) - 1 AS station_code,
    (list_position(['출근', '퇴근', '심야', '기타'], day_part) - 1)::INTEGER AS day_part_code
FROM departures"""

_MEANS_CTE = """
means AS MATERIALIZED (
    SELECT station_id, count(*) AS feature_rows, sum(outflow) AS total,
        sum(outflow) / count(*) AS mean_outflow,
        (SELECT 3 * sum(outflow) / count(*) FROM net) AS threshold
    FROM net GROUP BY station_id)"""

OUTLIER_STATIONS = f"""{LAYER_CTES}, {_MEANS_CTE}
SELECT station_id, feature_rows, mean_outflow, threshold, mean_outflow > threshold AS is_outlier
FROM means WHERE station_id IS NOT NULL"""

FEATURES_WITHOUT_OUTLIERS = f"""{LAYER_CTES}, {_MEANS_CTE}
SELECT * FROM departures
WHERE station_id IN (SELECT station_id FROM means WHERE mean_outflow <= threshold)"""

OUTLIER_STATIONS_ITERATED = f"""{LAYER_CTES}, {_MEANS_CTE},
present AS (
    SELECT 1 AS step, station_id, feature_rows, total, mean_outflow, threshold FROM means
    UNION ALL
    SELECT step + 1, station_id, feature_rows, total, mean_outflow,
        3 * sum(total) OVER () / sum(feature_rows) OVER ()
    FROM (SELECT *, station_id IS NOT NULL AND mean_outflow > threshold AS goes FROM present
          QUALIFY bool_or(goes) OVER ())
    WHERE NOT goes)
SELECT station_id, mean_outflow,
    CASE WHEN mean_outflow > threshold THEN step END AS removed_in_round, threshold
FROM present WHERE station_id IS NOT NULL
QUALIFY step = max(step) OVER (PARTITION BY station_id)"""

STATION_MEAN_COMPARE = f"""{LAYER_CTES}
SELECT unnest(['전체 평균', 'ST-1718']) AS label,
    unnest([{round_half_up("overall", 1)}, {round_half_up("own", 1)}]) AS mean_outflow
FROM (SELECT avg(outflow) AS overall, avg(outflow) FILTER (station_id = 'ST-1718') AS own
      FROM net)"""

STATION_LOOKUP = f"""{LAYER_CTES}
SELECT station_id, min(station_name) AS station_name, lat, lon
FROM net WHERE station_id = 'ST-1718' GROUP BY station_id, lat, lon"""
