-- uses: last_companies
WITH decided AS (
    SELECT cnpj_basico, CASE
        WHEN incoming.snapshot_date IS NULL THEN 'untouched'
        WHEN empresas.snapshot_date IS NULL THEN 'inserted'
        WHEN empresas.snapshot_date > incoming.snapshot_date THEN 'protected'
        ELSE 'updated' END AS action
    FROM empresas FULL JOIN last_companies AS incoming USING (cnpj_basico)
)
SELECT * FROM last_companies JOIN decided USING (cnpj_basico) WHERE action IN ('inserted', 'updated')
UNION ALL SELECT * EXCLUDE (data_carga) FROM empresas JOIN decided USING (cnpj_basico)
WHERE action IN ('untouched', 'protected')
