-- uses: last_companies
SELECT * FROM last_companies
UNION ALL SELECT * EXCLUDE (data_carga) FROM empresas ANTI JOIN last_companies USING (cnpj_basico)
