WITH listed AS (
    SELECT cnpj_completo, cnae_fiscal, cnae_fiscal AS codigo FROM estabelecimentos WHERE situacao_cadastral = '02'
    UNION SELECT cnpj_completo, cnae_fiscal, nullif(trim(unnest(string_split(cnae_fiscal_secundaria, ',')), ' '), '')
    FROM estabelecimentos WHERE situacao_cadastral = '02'
)
SELECT codigo, descricao, count(*) FILTER (codigo = cnae_fiscal) AS as_main,
       count(*) FILTER (codigo IS DISTINCT FROM cnae_fiscal) AS as_secondary_only
FROM listed LEFT JOIN (FROM codigos WHERE grupo = 'Cnaes') USING (codigo) WHERE codigo IS NOT NULL GROUP BY ALL
