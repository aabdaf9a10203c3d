-- uses: screened_records
SELECT record_id, file_name, line_no, texts[1] AS cnpj_basico, texts[2] AS identificador_socio,
       coalesce(texts[3], '') AS nome_socio_razao_social, texts[4] AS cnpj_cpf_socio, texts[5] AS qualificacao_socio,
       dates[6] AS data_entrada_sociedade, texts[7] AS pais, texts[8] AS representante_legal,
       texts[9] AS nome_representante, texts[10] AS qualificacao_representante_legal, texts[11] AS faixa_etaria,
       snapshot_date
FROM screened_records WHERE grupo = 'Socios' AND reason IS NULL
