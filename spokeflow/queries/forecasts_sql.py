"""DuckDB SQL equivalents of the baseline queries in :mod:`spokeflow.queries.forecasts`."""

from spokeflow.queries.common_sql import LAYER_CTES

BASELINE_FORECAST = f"""{LAYER_CTES},
training AS (FROM departures WHERE base_date < DATE '2026-05-18'),
means AS (SELECT station_id, dow, hour, avg(outflow) AS mean FROM training GROUP BY ALL)
SELECT * EXCLUDE (mean), round_even(expected_outflow, 0)::BIGINT AS predicted_outflow,
    mean IS NULL AS used_fallback
FROM (SELECT d.*, mean, coalesce(mean, (SELECT avg(outflow) FROM training)) AS expected_outflow
      FROM departures d LEFT JOIN means m
          ON d.station_id IS NOT DISTINCT FROM m.station_id AND d.dow = m.dow AND d.hour = m.hour
      WHERE base_date >= DATE '2026-05-18')"""

BASELINE_ERROR_METRICS = f"""
SELECT coalesce(day_part, 'all') AS segment, count(*) AS test_rows,
    avg(abs(expected_outflow - outflow)) AS mae, sqrt(avg((expected_outflow - outflow) ^ 2)) AS rmse
FROM ({BASELINE_FORECAST}) WHERE expected_outflow IS NOT NULL GROUP BY ROLLUP (day_part)"""
