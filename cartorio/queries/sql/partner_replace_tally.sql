-- uses: staged_partners
WITH effects AS (
    SELECT snapshot_date, cnpj_basico, 'inserted' AS effect FROM staged_partners
    UNION ALL SELECT snapshot_date, cnpj_basico, 'deleted' FROM socios SEMI JOIN staged_partners
        USING (snapshot_date, cnpj_basico)
    UNION ALL SELECT snapshot_date, cnpj_basico, 'kept' FROM socios ANTI JOIN staged_partners
        USING (snapshot_date, cnpj_basico)
)
SELECT snapshot_date, count(DISTINCT cnpj_basico) FILTER (effect = 'inserted') AS companies,
       count(*) FILTER (effect = 'deleted') AS deleted, count(*) FILTER (effect = 'kept') AS kept,
       count(*) FILTER (effect = 'inserted') AS inserted, count(*) FILTER (effect <> 'deleted') AS rows_after
FROM effects GROUP BY ALL
