-- uses: staged_partners loaded_files
-- Added rows have no id here, since any unused one will do.
WITH marked AS (
    SELECT staged.*, nome_arquivo IS NULL AS is_pending
    FROM staged_partners AS staged
    LEFT JOIN loaded_files ON staged.snapshot_date = loaded_files.snapshot_date AND file_name = nome_arquivo
), interrupted AS (
    SELECT DISTINCT snapshot_date, cnpj_basico FROM marked WHERE is_pending
)
SELECT * EXCLUDE (data_carga), NULL AS source_file, NULL AS source_line
FROM socios ANTI JOIN interrupted USING (snapshot_date, cnpj_basico)
UNION ALL
SELECT NULL, * EXCLUDE (record_id, file_name, line_no, is_pending),
       if(is_pending, file_name, NULL), if(is_pending, line_no, NULL)
FROM marked SEMI JOIN interrupted USING (snapshot_date, cnpj_basico)
