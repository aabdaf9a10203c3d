-- uses: establishment_view
SELECT nullif(uf, '') AS uf, count(*) AS row_count, count(DISTINCT cnpj_basico) AS companies,
       count(nullif(razao_social, '')) AS named_rows, min(cnpj_completo) AS first_key, max(cnpj_completo) AS last_key
FROM establishment_view GROUP BY 1
