-- uses: staged_keys
WITH known AS (
    SELECT 'Empresas' AS grupo, cnpj_basico AS key_value, true AS is_known FROM empresas
    UNION ALL SELECT 'Estabelecimentos', cnpj_completo, true FROM estabelecimentos
    UNION ALL SELECT 'Simples', cnpj_basico, true FROM simples
), judged AS (
    SELECT *, is_known IS NULL AND rank() OVER (PARTITION BY grupo, key_value ORDER BY snapshot_date, file_name) = 1
        AS is_new
    FROM staged_keys LEFT JOIN known USING (grupo, key_value)
    WHERE grupo IN ('Empresas', 'Estabelecimentos', 'Simples')
)
SELECT snapshot_date, file_name, grupo, count(*) AS staged, count(DISTINCT key_value) FILTER (is_new) AS inserted,
       count(DISTINCT key_value) FILTER (NOT is_new) AS updated
FROM judged GROUP BY ALL
