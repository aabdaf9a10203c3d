-- uses: staged_companies, staged_establishments, staged_tax_options, staged_codes
SELECT record_id, snapshot_date, file_name, line_no, grupo, key_value,
       row(*COLUMNS(* EXCLUDE (record_id, file_name, line_no))) AS staged_values
FROM (
    SELECT *, 'Empresas' AS grupo, cnpj_basico AS key_value FROM staged_companies
    UNION ALL BY NAME SELECT *, 'Estabelecimentos' AS grupo, cnpj_completo AS key_value FROM staged_establishments
    UNION ALL BY NAME SELECT *, 'Simples' AS grupo, cnpj_basico AS key_value FROM staged_tax_options
    UNION ALL BY NAME SELECT *, codigo AS key_value FROM staged_codes
)
