-- uses: staged_establishments
SELECT * EXCLUDE (record_id, file_name, line_no) FROM staged_establishments
QUALIFY row_number() OVER (PARTITION BY cnpj_completo ORDER BY snapshot_date DESC, file_name DESC, line_no DESC) = 1
