-- uses: screened_records
SELECT record_id, file_name, line_no, texts[1] AS cnpj_basico, texts[2] AS razao_social, texts[3] AS natureza_juridica,
       texts[4] AS qualificacao_responsavel,
       if(regexp_full_match(trimmed[5], '[+-]?(\d+[.,]?\d*|[.,]\d+)'),
          try_cast(replace(trimmed[5], ',', '.') AS DECIMAL(18, 2)), NULL) AS capital_social,
       texts[6] AS porte_empresa, texts[7] AS ente_federativo_responsavel, snapshot_date
FROM screened_records WHERE grupo = 'Empresas' AND reason IS NULL
