-- uses: parsed_records
SELECT record_id, grupo, outcome, fields FROM parsed_records
