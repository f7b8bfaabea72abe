"""DuckDB SQL equivalents of :mod:`spokeflow.queries.landing` queries that need no CSV parsing."""

from spokeflow.queries.common_sql import period

_FILES_CTE = rf"""
WITH named AS (
    SELECT *, regexp_extract(file_path, '(?s)^(.*)/', 1) AS folder,
        regexp_extract(file_path, '[^/]*$') AS file_name
    FROM landing_files),
files AS (
    SELECT *, {period("file_name")} AS period, octet_length(file_bytes) AS size_bytes,
        CASE WHEN period IS NOT NULL THEN 'period'
             WHEN regexp_full_match(file_name, 'snapshot_[0-9]{{8}}\.csv') THEN 'snapshot'
             WHEN file_name = 'od_merged_3months.csv' THEN 'merged'
             WHEN file_name = 'station_master.csv' THEN 'master'
             WHEN file_name = 'station_info.csv' THEN 'info'
             ELSE 'other' END AS kind
    FROM named)"""

LANDING_INVENTORY = f"""{_FILES_CTE}
SELECT file_path, folder, file_name, kind, period, size_bytes, modified_at FROM files"""

LANDING_MISSING_PERIODS = f"""{_FILES_CTE},
expected AS (
    SELECT folder, unnest(['202512', '202601', '202602', '202603', '202604', '202605']) AS period
    FROM (SELECT DISTINCT folder FROM files))
SELECT folder, period, CASE WHEN size_bytes IS NULL THEN 'absent' ELSE 'empty' END AS problem
FROM expected LEFT JOIN files USING (folder, period) WHERE coalesce(size_bytes, 0) = 0"""

COLLECT_PREVIOUS_MONTH = f"""{_FILES_CTE},
newest AS (
    SELECT * FROM files WHERE kind = 'snapshot'
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY file_name DESC) = 1)
SELECT folder, file_path AS source_path,
    regexp_replace(file_path, '[^/]+$', 'od_202605.csv') AS target_path,
    size_bytes, sha256(file_bytes) AS sha256,
    file_path IS NOT NULL AND folder IN (SELECT folder FROM files WHERE period = '202605')
        AS replaced
FROM (SELECT DISTINCT folder FROM files) LEFT JOIN newest USING (folder)"""

LANDING_CLEAN_UP = f"""{_FILES_CTE}
SELECT file_path, period, coalesce(period < '202512', false) AS deleted FROM files"""
