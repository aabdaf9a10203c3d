-- uses: staged_keys
SELECT snapshot_date, grupo, key_value, count(*) AS records, count(DISTINCT file_name) AS files,
       count(DISTINCT staged_values) AS variants, last(record_id ORDER BY file_name, line_no) AS kept_record_id
FROM staged_keys GROUP BY ALL HAVING count(*) > 1
