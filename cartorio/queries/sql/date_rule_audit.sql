-- uses: normalized_records
WITH delivered AS (
    SELECT texts, dates,
           unnest(CASE grupo WHEN 'Estabelecimentos' THEN [7, 11, 30] WHEN 'Socios' THEN [6]
               WHEN 'Simples' THEN [3, 4, 6, 7] END) AS place
    FROM normalized_records
), counted AS (
    SELECT coalesce(texts[place], '') AS raw_value, count(*) AS occurrences, dates[place] AS formatted
    FROM delivered GROUP BY ALL
)
SELECT *, if(formatted >= '0001', try_cast(formatted AS DATE), NULL) AS loaded_date,
       if(regexp_full_match(raw_value, '\d{4}-\d\d-\d\d') AND raw_value >= '0001', try_cast(raw_value AS DATE),
           loaded_date) AS strict_date
FROM counted
