-- uses: normalized_records
SELECT record_id, snapshot_date, file_name, line_no, given[1] AS cnpj_basico, given[2] AS identificador_socio,
       given[3] AS nome_socio_razao_social, given[4] AS cnpj_cpf_socio, given[5] AS qualificacao_socio,
       nullif(dates[6], '') AS data_entrada_sociedade, given[7] AS pais, given[8] AS representante_legal,
       given[9] AS nome_representante, given[10] AS qualificacao_representante_legal, given[11] AS faixa_etaria
FROM (SELECT *, list_transform(texts, lambda value: nullif(value, '')) AS given FROM normalized_records)
WHERE grupo = 'Socios' AND NOT has_key
