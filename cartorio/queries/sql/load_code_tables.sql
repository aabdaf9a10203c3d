-- uses: staged_codes
SELECT * EXCLUDE (record_id, file_name, line_no) FROM staged_codes
QUALIFY row_number() OVER (PARTITION BY grupo, codigo ORDER BY snapshot_date DESC, file_name DESC, line_no DESC) = 1
UNION ALL SELECT * EXCLUDE (data_carga) FROM codigos ANTI JOIN staged_codes USING (grupo, codigo)
