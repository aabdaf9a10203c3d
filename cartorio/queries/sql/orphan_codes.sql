SELECT table_name, column_name, codigo, count(*) AS row_count FROM (
    SELECT 'empresas' AS table_name, 'natureza_juridica' AS column_name, 'Naturezas' AS grupo,
        natureza_juridica AS codigo FROM empresas
    UNION ALL SELECT 'empresas', 'qualificacao_responsavel', 'Qualificacoes', qualificacao_responsavel FROM empresas
    UNION ALL SELECT 'estabelecimentos', 'motivo_situacao_cadastral', 'Motivos', motivo_situacao_cadastral
    FROM estabelecimentos
    UNION ALL SELECT 'estabelecimentos', 'cnae_fiscal', 'Cnaes', cnae_fiscal FROM estabelecimentos
    UNION ALL SELECT 'estabelecimentos', 'municipio', 'Municipios', municipio FROM estabelecimentos
    UNION ALL SELECT 'estabelecimentos', 'pais', 'Paises', pais FROM estabelecimentos
    UNION ALL SELECT 'socios', 'qualificacao_socio', 'Qualificacoes', qualificacao_socio FROM socios
    UNION ALL SELECT 'socios', 'qualificacao_representante_legal', 'Qualificacoes', qualificacao_representante_legal
    FROM socios
    UNION ALL SELECT 'socios', 'pais', 'Paises', pais FROM socios
) ANTI JOIN codigos USING (grupo, codigo)
WHERE codigo IS NOT NULL GROUP BY ALL
