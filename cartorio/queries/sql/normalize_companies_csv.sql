-- uses: normalized_records
SELECT record_id, snapshot_date, file_name, texts[1] AS cnpj_basico, nullif(texts[2], '') AS razao_social,
       nullif(texts[3], '') AS natureza_juridica, nullif(texts[4], '') AS qualificacao_responsavel,
       if(regexp_full_match(texts[5], '[+-]?(\d+[.,]?\d*|[.,]\d+)'),
          try_cast(replace(texts[5], ',', '.') AS DECIMAL(18, 2)), NULL) AS capital_social,
       nullif(texts[6], '') AS porte_empresa, nullif(texts[7], '') AS ente_federativo_responsavel
FROM normalized_records WHERE grupo = 'Empresas' AND has_key
