-- uses: normalized_records
SELECT record_id, snapshot_date, file_name,
       texts[1] AS cnpj_basico, texts[2] AS cnpj_ordem, texts[3] AS cnpj_dv, texts[4] AS identificador_matriz_filial,
       texts[5] AS nome_fantasia, texts[6] AS situacao_cadastral, dates[7] AS data_situacao_cadastral,
       texts[8] AS motivo_situacao_cadastral, texts[9] AS nome_cidade_exterior, texts[10] AS pais,
       dates[11] AS data_inicio_atividade, texts[12] AS cnae_fiscal, texts[13] AS cnae_fiscal_secundaria,
       texts[14] AS tipo_logradouro, texts[15] AS logradouro, texts[16] AS numero, texts[17] AS complemento,
       texts[18] AS bairro, texts[19] AS cep, texts[20] AS uf, texts[21] AS municipio, texts[22] AS ddd_1,
       texts[23] AS telefone_1, texts[24] AS ddd_2, texts[25] AS telefone_2, texts[26] AS ddd_fax, texts[27] AS fax,
       texts[28] AS correio_eletronico, texts[29] AS situacao_especial, dates[30] AS data_situacao_especial
FROM normalized_records WHERE grupo = 'Estabelecimentos' AND has_key
