-- uses: parsed_records
SELECT record_id, snapshot_date, file_name, line_no, grupo, trimmed AS texts, coalesce(trimmed[1], '') <> '' AS has_key,
       list_transform(trimmed, lambda value: if(value <> '0' AND regexp_full_match(value, '\d{1,8}'),
           regexp_replace(lpad(value, 8, '0'), '(....)(..)(..)', '\1-\2-\3'), '')) AS dates
FROM parsed_records WHERE fields IS NOT NULL
