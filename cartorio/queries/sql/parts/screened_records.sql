-- uses: parsed_records
WITH padded AS (
    SELECT *, string_split('nan NaN NAN None NONE none NULL null Null <NA> na NA N/A n/a', ' ') AS null_words,
           if(grupo IN ('Empresas', 'Socios', 'Simples') AND length(trimmed[1]) < 8,
              [lpad(trimmed[1], 8, '0')] || trimmed[2:], trimmed) AS padded
    FROM parsed_records
), cut AS (
    SELECT *, list_transform(padded, lambda value, place: CASE
        WHEN grupo = 'Empresas' THEN left(value, widths[place])
        WHEN list_contains(null_words, value) THEN NULL
        WHEN grupo IN ('Estabelecimentos', 'Socios') THEN left(value, widths[place])
        ELSE value END) AS cut
    FROM padded
), cleaned AS (
    SELECT *,
           list_transform(cut, lambda value: if(list_contains(null_words, value), NULL,
               nullif(regexp_replace(replace(value, chr(0), ''), '[\t\n\r]', ' ', 'g'), ''))) AS texts,
           list_transform(trimmed, lambda value: if(regexp_full_match(value, '\d{1,8}')
               AND lpad(value, 8, '0') >= '0001',
               try_strptime(lpad(value, 8, '0'), '%Y%m%d')::DATE, NULL)) AS dates
    FROM cut
)
SELECT record_id, snapshot_date, file_name, line_no, record_text, grupo, trimmed, texts, dates, CASE
    WHEN outcome NOT IN ('ok', 'short') THEN outcome
    WHEN coalesce(trimmed[1], '') = '' THEN 'blank_key'
    WHEN CASE grupo
        WHEN 'Empresas' THEN false
        WHEN 'Socios' THEN false
        WHEN 'Estabelecimentos' THEN length(trimmed[1]) > 8 OR length(trimmed[2]) > 4 OR length(trimmed[3]) > 2
        WHEN 'Simples' THEN length(texts[1]) > 8 OR length(texts[2]) > 1 OR length(texts[5]) > 1
        ELSE length(texts[1]) > widths[1] OR length(texts[2]) > 255 END THEN 'over_width'
    WHEN texts[1] IS NULL OR CASE grupo
        WHEN 'Empresas' THEN texts[2] IS NULL OR texts[3] IS NULL OR texts[4] IS NULL
        WHEN 'Estabelecimentos' THEN texts[2] IS NULL OR texts[3] IS NULL
        WHEN 'Socios' THEN texts[2] IS NULL OR texts[5] IS NULL END THEN 'missing_required'
    WHEN grupo = 'Estabelecimentos' AND contains(trimmed[1] || trimmed[2] || trimmed[3], chr(0)) THEN 'short_key'
    END AS reason
FROM cleaned
