-- uses: establishment_view
WITH counts AS (
    SELECT count(*) AS has_rows, count(*) FILTER (uf = 'SP') AS has_sp,
           count(*) FILTER (length(cnpj_completo) <> 14) AS key_length,
           count(*) FILTER (NOT regexp_full_match(cnpj_formatado, '\d\d\.\d\d\d\.\d\d\d/\d\d\d\d-\d\d')) AS key_mask,
           count(*) FILTER (situacao_cadastral NOT IN ('01', '02', '03', '04', '08')) AS known_status,
           count(*) FILTER (tipo_unidade NOT IN ('Matriz', 'Filial', 'Desconhecido')) AS unit_type,
           count(situacao_cadastral) FILTER (situacao_cadastral_descricao IS NULL) AS status_decoded,
           count(*) FILTER (coalesce(razao_social, '') = '') AS company_name,
           count(*) FILTER (snapshot_date IS NULL) AS snapshot_filled,
           count(*) FILTER (opcao_pelo_simples IS NULL) AS without_tax_option
    FROM establishment_view
)
SELECT *, check_name = 'without_tax_option' OR starts_with(check_name, 'has_') = (observed > 0) AS passed
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE observed)
