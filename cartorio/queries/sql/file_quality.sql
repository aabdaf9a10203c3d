-- uses: parsed_records
SELECT snapshot_date, file_name, grupo, count(*) AS records,
       count(*) FILTER (outcome = 'blank') AS rows_blank,
       count(*) FILTER (outcome IN ('bad_quoting', 'too_long')) AS rows_malformed,
       count(*) FILTER (outcome = 'short') AS rows_short,
       count(fields) FILTER (len(widths) > 2 AND coalesce(trimmed[1], '') = '') AS rows_invalid,
       count(fields) - rows_invalid AS rows_written
FROM parsed_records WHERE outcome <> 'unknown_group' GROUP BY snapshot_date, file_name, grupo
