-- uses: parsed_records
SELECT date_trunc('hour', arrived_at) AS hour_start, snapshot_date, grupo, count(*) AS records, count(fields) AS parsed,
       count(fields) FILTER (coalesce(trimmed[1], '') = '') AS blank_keys, count(DISTINCT file_name) AS files
FROM parsed_records GROUP BY ALL
