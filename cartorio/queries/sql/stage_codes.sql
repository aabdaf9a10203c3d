-- uses: staged_codes
SELECT record_id, snapshot_date, grupo, codigo, descricao FROM staged_codes
