SELECT column_name, code, count(*) AS row_count, min(row_key) AS example_key FROM (
    SELECT 'situacao_cadastral' AS column_name, situacao_cadastral AS code, cnpj_completo AS row_key
    FROM estabelecimentos WHERE situacao_cadastral NOT IN ('01', '02', '03', '04', '08')
    UNION ALL SELECT 'identificador_matriz_filial', identificador_matriz_filial, cnpj_completo
    FROM estabelecimentos WHERE identificador_matriz_filial NOT IN ('1', '2')
    UNION ALL SELECT 'porte_empresa', porte_empresa, cnpj_basico FROM empresas
    WHERE porte_empresa NOT IN ('00', '01', '03', '05')
) GROUP BY ALL
