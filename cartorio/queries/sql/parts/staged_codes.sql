-- uses: screened_records
SELECT record_id, file_name, line_no, grupo, texts[1] AS codigo, coalesce(texts[2], '') AS descricao, snapshot_date
FROM screened_records WHERE grupo NOT IN ('Empresas', 'Estabelecimentos', 'Socios', 'Simples') AND reason IS NULL
