-- uses: staged_partners
-- Added rows have no id here, since any unused one will do.
SELECT * EXCLUDE (data_carga) FROM socios ANTI JOIN staged_partners USING (snapshot_date, cnpj_basico)
UNION ALL SELECT NULL, * EXCLUDE (record_id, file_name, line_no) FROM staged_partners
