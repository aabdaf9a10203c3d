-- uses: parsed_records
WITH named AS (
    SELECT *, string_split(CASE grupo
        WHEN 'Empresas' THEN 'cnpj_basico razao_social natureza_juridica qualificacao_responsavel capital_social '
            || 'porte_empresa ente_federativo_responsavel'
        WHEN 'Estabelecimentos' THEN 'cnpj_basico cnpj_ordem cnpj_dv identificador_matriz_filial nome_fantasia '
            || 'situacao_cadastral data_situacao_cadastral motivo_situacao_cadastral nome_cidade_exterior pais '
            || 'data_inicio_atividade cnae_fiscal cnae_fiscal_secundaria tipo_logradouro logradouro numero complemento '
            || 'bairro cep uf municipio ddd_1 telefone_1 ddd_2 telefone_2 ddd_fax fax correio_eletronico '
            || 'situacao_especial data_situacao_especial'
        WHEN 'Socios' THEN 'cnpj_basico identificador_socio nome_socio_razao_social cnpj_cpf_socio qualificacao_socio '
            || 'data_entrada_sociedade pais representante_legal nome_representante qualificacao_representante_legal '
            || 'faixa_etaria'
        WHEN 'Simples' THEN 'cnpj_basico opcao_pelo_simples data_opcao_simples data_exclusao_simples opcao_mei '
            || 'data_opcao_mei data_exclusao_mei'
        ELSE 'codigo descricao' END, ' ') AS column_names
    FROM parsed_records WHERE fields IS NOT NULL
), single_values AS (
    SELECT grupo, unnest(column_names) AS column_name, unnest(widths) AS width, unnest(fields) AS delivered,
           unnest(trimmed) AS value
    FROM named
)
SELECT grupo, column_name, count(*) AS records,
       count(*) FILTER (value <> delivered) AS padded,
       count(*) FILTER (coalesce(value, '') = '') AS empty,
       count(*) FILTER (value IN string_split('nan NaN NAN None NONE none NULL null Null <NA> na NA N/A n/a', ' '))
           AS null_words,
       count(*) FILTER (regexp_matches(value, '[\x00\t\n\r]')) AS control_chars,
       count(*) FILTER (length(value) > width) AS over_width,
       coalesce(max(length(value)), 0)::INT AS max_length
FROM single_values GROUP BY ALL
