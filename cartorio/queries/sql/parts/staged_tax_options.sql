-- uses: screened_records
SELECT record_id, file_name, line_no, texts[1] AS cnpj_basico, texts[2] AS opcao_pelo_simples,
       dates[3] AS data_opcao_simples, dates[4] AS data_exclusao_simples, texts[5] AS opcao_mei,
       dates[6] AS data_opcao_mei, dates[7] AS data_exclusao_mei, snapshot_date
FROM screened_records WHERE grupo = 'Simples' AND reason IS NULL
