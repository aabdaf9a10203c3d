-- uses: last_companies
SELECT cnpj_basico,
       CASE WHEN a.snapshot_date IS NULL THEN 'new' WHEN b.snapshot_date IS NULL THEN 'absent' ELSE 'changed' END
           AS change_type,
       list_filter(if(change_type = 'changed', [
           if(a.razao_social <> b.razao_social, 'razao_social', NULL),
           if(a.natureza_juridica <> b.natureza_juridica, 'natureza_juridica', NULL),
           if(a.qualificacao_responsavel <> b.qualificacao_responsavel, 'qualificacao_responsavel', NULL),
           if(a.capital_social IS DISTINCT FROM b.capital_social, 'capital_social', NULL),
           if(a.porte_empresa IS DISTINCT FROM b.porte_empresa, 'porte_empresa', NULL),
           if(a.ente_federativo_responsavel IS DISTINCT FROM b.ente_federativo_responsavel,
               'ente_federativo_responsavel', NULL)
       ], []), lambda name: name IS NOT NULL) AS changed_columns,
       a.razao_social AS old_razao_social, b.razao_social AS new_razao_social,
       a.capital_social AS old_capital_social, b.capital_social AS new_capital_social
FROM empresas AS a FULL JOIN (FROM last_companies QUALIFY snapshot_date = max(snapshot_date) OVER ()) AS b
    USING (cnpj_basico)
WHERE change_type <> 'changed' OR len(changed_columns) > 0
