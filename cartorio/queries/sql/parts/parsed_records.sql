-- uses: group_layouts
WITH grouped AS (
    SELECT *,
           regexp_replace(regexp_replace(file_name, '\.zip$', ''), '^(Empresas|Estabelecimentos|Socios)\d+$', '\1')
               AS grupo,
           regexp_extract_all(record_text || ';', '("(?:[^"]|"")*"|[^;]*);', 1) AS tokens
    FROM raw_records
), judged AS (
    SELECT *, CASE
        WHEN widths IS NULL THEN 'unknown_group'
        WHEN regexp_full_match(coalesce(record_text, ''), '[\t-\r\x{85}\p{Z}]*') THEN 'blank'
        WHEN NOT regexp_full_match(record_text || ';', '(?:(?:"(?:[^"]|"")*"|[^";][^;]*)?;)+') THEN 'bad_quoting'
        WHEN len(tokens) > len(widths) THEN 'too_long'
        WHEN len(tokens) < len(widths) THEN 'short'
        ELSE 'ok' END AS outcome
    FROM grouped LEFT JOIN group_layouts USING (grupo)
), split AS (
    SELECT * EXCLUDE (tokens), CASE WHEN outcome IN ('ok', 'short') THEN list_transform(
        list_resize(tokens, len(widths)),
        lambda token: nullif(if(starts_with(token, '"'), replace(token[2:-2], '""', '"'), token), '')
    ) END AS fields
    FROM judged
)
SELECT *, list_transform(fields, lambda value: regexp_replace(value, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '',
       'g')) AS trimmed
FROM split
