-- uses: staged_companies
SELECT * EXCLUDE (record_id, file_name, line_no) FROM staged_companies
QUALIFY row_number() OVER (PARTITION BY cnpj_basico ORDER BY snapshot_date DESC, file_name DESC, line_no DESC) = 1
